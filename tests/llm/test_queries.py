"""Tests comparing built-in corpus queries with SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import duckdb
import pytest

from paysieve.llm import queries
from paysieve.sql_checks import build_statement
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    replace_random_words,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_table, sample_dir

STATEMENTS = {
    "line_dedup": "texts_without_boilerplate",
    "lm_scoring": "unigram_scores",
    "license_scan": "license_phrases",
    "decontamination": "benchmark_overlap",
    "jaccard_join": "near_duplicate_components",
}
QUERIES_WITHOUT_SQL = [
    "sharding",
    "sentencepiece",
    "quality_classifier",
    "language_id",
    "nearest_neighbours",
]

TEXTS = [
    *EDGE_CASE_TEXTS * 6,
    *[
        f"{replace_random_words(generate_text(1, 80), n, n % 4)}\n Shared footer\r"
        for n in range(8)
    ],
    "Under the\nMIT-License; CC BY NC, cc_by_nc; apache license version 20, K cc by ncé",
    generate_text(2, 30_000),
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (n - 5, text, [None, "xx", "yy"][n % 3], f"site{n % 7}" if n % 11 else None)
            for n, text in enumerate(TEXTS)
        ],
        labels=[(n, [0, 1, None, 1][n % 4]) for n in range(200)],
        benchmark=[
            *enumerate(EDGE_CASE_TEXTS),
            (100, generate_text(1, 25)),
            (20, generate_text(1, 12)),
            (20, "footer"),
        ],
    )
    empty_dir = write_corpus(tmp_path_factory.mktemp("nothing"))
    return {"sample": sample_dir("sf0.001"), "odd": edge_case_dir, "empty": empty_dir}


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, folders, name, tables):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.sql(f"CREATE VIEW {table} AS FROM '{folders[tables]}/{table}.parquet'")
        expected = conn.sql(build_statement(STATEMENTS[name])).to_arrow_table()
    actual = getattr(queries, name)(spark, folders[tables]).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_tables_return_no_rows(spark, folders, name):
    assert getattr(queries, name)(spark, folders["empty"]).collect() == []


def test_shards_preserve_all_texts_and_sizes_differ_by_at_most_one_row(spark, folders):
    rows = queries.sharding(spark, folders["odd"]).orderBy("doc_id").collect()
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(data) + 1, zlib.crc32(data))
        for data in [(text or "").encode() for text in TEXTS]
    ]
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    )


def test_every_text_round_trips_through_its_token_ids(spark, folders):
    rows = queries.sentencepiece(spark, folders["odd"]).collect()
    assert len(rows) == len(TEXTS) and all(row.round_trips for row in rows)


@pytest.mark.parametrize(
    ("name", "fold", "folds"), [("quality_classifier", 1, 3), ("language_id", 0, 5)]
)
def test_classifiers_score_every_row_and_flag_held_out_fold(
    spark, folders, name, fold, folds
):
    rows = getattr(queries, name)(spark, folders["odd"]).collect()
    assert len(rows) == len(TEXTS) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )


@pytest.mark.parametrize("name", ["sentencepiece", "decontamination", "language_id"])
def test_scans_do_not_shuffle_the_corpus(spark, folders, name, capsys):
    getattr(queries, name)(spark, folders["sample"]).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan


def test_sharding_avoids_python_udfs_and_single_partition_stages(
    spark, folders, capsys
):
    queries.sharding(spark, folders["sample"]).explain("formatted")
    assert not re.search(
        "Python|Pandas|Arrow|RDD|SinglePartition", capsys.readouterr().out
    )
