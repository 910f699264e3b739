"""Tests for cross-site boilerplate removal. All texts are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysieve.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpus import (
    collect_by_doc_id,
    make_df,
    preserves_clashing_columns,
    with_clashing_columns,
)

PAGES = [
    (1, "Accept cookies\nfirst\n\nour menu", None, "a"),
    (2, "second\r\n\tAccept cookies \r\n\nour menu\nAccept cookies", None, "b"),
    (3, "Accept cookies", None, "c"),
    (4, "our menu\nour menu\n", None, "a"),
    (5, "our menu\nAccept cookies", None, None),
    (6, None, None, "d"),
    (7, "", None, "e"),
]


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    cleaned = remove_boilerplate(make_df(spark, "documents", PAGES), min_sites=3)
    assert collect_by_doc_id(cleaned, "text", "lines_removed") == [
        ("first\n\nour menu", 1),
        ("second\r\n\nour menu", 2),
        ("", 1),
        ("our menu\nour menu\n", 0),
        ("our menu", 1),
        (None, 0),
        ("", 0),
    ]


def test_keep_first_retains_line_in_first_document(spark):
    cleaned = remove_boilerplate(
        make_df(spark, "documents", PAGES), min_sites=3, keep_first=True
    )
    assert collect_by_doc_id(cleaned, "lines_removed") == [0, 2, 1, 0, 1, 0, 0]


def test_cleans_long_document_without_truncation_under_downstream_filter(spark):
    unique_text = "\n".join(f"line {n}" for n in range(100_000))
    docs = make_df(
        spark, "documents", [*PAGES, (9, f"{unique_text}\nAccept cookies", None, "a")]
    )
    cleaned = remove_boilerplate(docs, min_sites=3).filter("length(text) > 1000")
    assert collect_by_doc_id(cleaned, "text") == [unique_text]


def test_coarse_sketch_falls_back_to_exact_counts_only_near_threshold(spark):
    site_counts = [20, *range(290, 311), 900]
    pages = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            None,
            f"site{site}",
        )
        for site in range(900)
    ]
    boilerplate = find_boilerplate_lines(
        make_df(spark, "documents", pages), min_sites=300, sketch_bits=6
    )
    exact_counts = sorted(row.sites for row in boilerplate.collect() if row.is_exact)
    assert exact_counts == list(range(300, 311))
    assert boilerplate.filter(~F.col("is_exact")).count() == 1


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    pages = [
        *PAGES,
        PAGES[0],
        (1, "other\nAccept cookies"),
        (None, "Accept cookies\nanonymous"),
    ]
    docs = with_clashing_columns(make_df(spark, "documents", pages))
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert cleaned.columns == docs.columns
    assert preserves_clashing_columns(cleaned, but=["lines_removed"])
    texts = sorted(
        collect_by_doc_id(cleaned.filter("doc_id IS NULL OR doc_id = 1"), "text")
    )
    assert texts == ["anonymous", "first\n\nour menu", "first\n\nour menu", "other"]
