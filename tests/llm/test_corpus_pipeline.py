"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

from __future__ import annotations

import corpus_pipeline
from paysieve.llm.pieces import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    make_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
    write_corpus,
)

FOOTER = "Subscribe to our letter."


def test_each_stage_removes_targeted_text(spark, tmp_path):
    clean = {n: generate_text(n, 100) for n in range(60)}
    low_quality = {
        n: generate_text(n, 100).upper().replace(" ", "$$$ ") for n in range(60, 90)
    }
    with_footer = {n: f"{generate_text(n, 100)}\n{FOOTER}" for n in range(90, 96)}
    cases = {
        100: clean[0],
        101: replace_random_words(clean[1], 1, 2),
        102: f"{generate_text(102, 90)} {generate_text(500, 10)}",
    }
    texts = clean | low_quality | with_footer | cases
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "xx", f"site{n}", len(text)) for n, text in texts.items()],
        labels=[(n, int(n not in low_quality)) for n in range(96)],
        benchmark=[(1, generate_text(500, 30))],
    )
    encoded = corpus_pipeline.run(spark, data_dir)
    decoded = encoded.withColumn("text", Tokenizer.load(spark).decode("token_ids"))
    expected = (
        clean | {n: generate_text(n, 100) for n in with_footer} | {90: with_footer[90]}
    )
    assert collect_by_doc_id(decoded, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in expected.items()
    ]


def test_stages_preserve_columns_on_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    boilerplate = [(20 + n, f"{FOOTER}\n", None, f"site{n}") for n in range(5)]
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id"), *boilerplate]
    docs = with_clashing_columns(make_df(spark, "documents", rows)).coalesce(2)
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    # Document 4 duplicates the repeated document 3, and 21 to 24 contain only boilerplate.
    assert collect_by_doc_id(docs, "doc_id") == [
        None,
        0,
        1,
        2,
        3,
        *range(5, len(EDGE_CASE_TEXTS)),
        20,
    ]
    assert preserves_clashing_columns(docs)


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
