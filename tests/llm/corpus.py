"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        dict(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
    ),
    "labels": pa.schema(dict(doc_id=LONG, quality=pa.int32())),
    "benchmark": pa.schema(dict(item_id=LONG, text=TEXT)),
    "embeddings": pa.schema(dict(vec_id=LONG, embedding=pa.list_(pa.float32()))),
}

# Edge cases for word tokenization, line splitting and character classification.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "İSTANBUL Kelvin ÉCOLE école",
    "no break here\x1cor\x85there",
    "nul\x00inside and\x00",
    "😀 梦 😀😀",
    "12 34 !!",
    "\n\nline\r\n\n",
    "x" * 3_000,
]

# Column names that the operators use internally or add to their output.
CLASHING_NAMES = (
    "row rows block blocks bucket place at line lines line_hash text_hash site size words score"
    " predicted shard slot target before after cuts node component fingerprint spans n_words n_hit"
    " item_ids found bytes label lang_pred language count vector page word_count lines_removed a.b"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sha vo ne di pul"
) -> str:
    """Generate synthetic text whose word 5-grams rarely repeat across seeds."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_words: int) -> str:
    """Replace `n_words` randomly chosen words in `text` with new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_words):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from `rows`, filling omitted trailing columns with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_df(spark, "documents", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


def preserves_clashing_columns(df: DataFrame, but: Sequence[str] = ()) -> bool:
    columns = [f"`{name}`" for name in CLASHING_NAMES if name not in but]
    return {value for row in df.select(*columns).collect() for value in row} == {"mine"}


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect rows in `doc_id` order, as values for one column or tuples for several."""
    rows = df.orderBy("doc_id").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, ())), data_dir / f"{name}.parquet")
    return str(data_dir)
