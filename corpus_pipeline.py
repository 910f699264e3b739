"""Corpus pipeline: filter, clean, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Null and duplicate handling is documented by each
stage's operator. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.decontamination import decontaminate
from paysieve.llm.frames import stored_steps
from paysieve.llm.jaccard_join import drop_near_duplicates
from paysieve.llm.line_dedup import remove_boilerplate
from paysieve.llm.pieces import Tokenizer
from paysieve.llm.quality import fit_rule_ensemble
from paysieve.llm.tables import in_fold, read_corpus_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier, holding out a third of labels for testing."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(1, 3))
    return fit_rule_ensemble(docs, train_labels).accepted(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sites from all but their first document, and update `n_chars`.

    Documents left blank are dropped. Those that were already blank or null pass through unchanged.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned_df = remove_boilerplate(
        docs.select("doc_id", "text", "source", metadata), keep_first=True
    )
    is_modified = F.col("lines_removed") > 0
    filtered_df = cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return filtered_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with any benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with SentencePiece `token_ids` (null for null text) and `n_tokens`."""
    encoded_df = docs.withColumn(
        "token_ids", Tokenizer.load(spark).encode("text")
    ).drop("text")
    return encoded_df.withColumn(
        "n_tokens", F.expr("coalesce(array_size(token_ids), 0L)")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with stored_steps(spark) as materialize_result:
        for _, stage in STAGES[:-1]:
            with stored_steps(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir))
