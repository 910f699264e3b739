"""Tests for benchmark decontamination of training texts. All texts and items are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from paysieve.llm.arrays import ALPHANUMERIC, TokenizedWords
from paysieve.llm.decontamination import WindowIndex, decontaminate, find_contamination
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (1, "what is the café called"),
    (10, "Forty-two"),
    (9, "forty two"),
    (None, "no id"),
]
TEXTS = [
    "Né: WHAT is... the café? Yes, forty,two!",
    "what is a café called",
    None,
    "",
    "no id",
    f"{generate_text(1, 200_000)} the café called",
]


@pytest.mark.parametrize("max_index_bytes", [10**6, 150])
def test_hits_match_brute_force_regardless_of_benchmark_chunking(
    spark, max_index_bytes
):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randint(3, 9)) for _ in range(25)]
    texts = [rng.choices("abcde", k=rng.randint(0, 70)) for _ in range(80)]
    expected = []
    for words in texts:
        matched_positions, matched_ids = set(), set()
        for item_id, item in enumerate(items):
            width = min(len(item), 5)
            windows = [item[i : i + width] for i in range(len(item) - width + 1)]
            for start in range(len(words)):
                if words[start : start + width] in windows:
                    matched_positions.update(range(start, start + width))
                    matched_ids.add(str(item_id))
        expected.append((len(words), len(matched_positions), sorted(matched_ids)))

    benchmark = make_df(spark, "benchmark", enumerate(map(" ".join, items)))
    docs = documents(spark, map(", ".join, texts))
    annotated = find_contamination(docs, benchmark, 5, max_index_bytes)
    assert collect_by_doc_id(annotated, "n_words", "n_hit", "item_ids") == expected


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        TokenizedWords, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    index = WindowIndex.of([("1", "a b"), ("2", "c d")], window_words=2)
    words = TokenizedWords.of(pa.array(["x y c d"]), ALPHANUMERIC)
    assert list(index.hits(words)) == [(0, 2, 4, {"2"})]


def test_removes_contaminated_spans_or_documents_and_keeps_clean_rows(spark):
    docs = with_clashing_columns(documents(spark, TEXTS))
    benchmark = make_df(spark, "benchmark", BENCHMARK_ITEMS * 2)
    redacted = decontaminate(docs, benchmark, remove="spans", window_words=3)
    assert collect_by_doc_id(redacted, "text") == [
        "Né: ? Yes, !",
        *TEXTS[1:4],
        "",
        f"{generate_text(1, 200_000)} ",
    ]
    assert redacted.columns == docs.columns and preserves_clashing_columns(redacted)
    filtered = decontaminate(docs.union(docs), benchmark, window_words=3)
    assert (
        collect_by_doc_id(filtered, "doc_id") == [1, 1, 2, 2, 3, 3]
        and filtered.columns == docs.columns
    )


def test_item_ids_are_deduplicated_and_sorted_lexicographically(spark):
    docs = with_clashing_columns(documents(spark, TEXTS[:5]))
    benchmark = with_clashing_columns(make_df(spark, "benchmark", BENCHMARK_ITEMS * 2))
    annotated = find_contamination(docs, benchmark, window_words=3)
    assert collect_by_doc_id(annotated, "item_ids") == [
        ["1", "10", "9"],
        [],
        [],
        [],
        [""],
    ]
    assert collect_by_doc_id(annotated, "spans")[0] == [(1, 5, 5, 25), (6, 8, 32, 41)]
    assert preserves_clashing_columns(
        annotated, but=["n_words", "n_hit", "spans", "item_ids"]
    )


def test_empty_benchmark_produces_no_hits(spark):
    annotated = find_contamination(
        documents(spark, TEXTS[:3]), make_df(spark, "benchmark", [])
    )
    assert collect_by_doc_id(annotated, "n_words", "n_hit") == [(8, 0), (5, 0), (0, 0)]
