"""Tests for the backoff automaton against the smoothing formula. All texts are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.language_model import score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import sample_dir

END = None


class ReferenceModel:
    """Dictionary-based reference implementation of the smoothed n-gram model."""

    def __init__(self, texts: list[str | None], order: int, smoothing: float):
        self.order, self.smoothing = order, smoothing
        self.seen, self.followed = Counter(), Counter()
        for text in texts:
            for context, token in self.steps(text):
                for start in range(len(context) + 1):
                    self.seen[context[start:], token] += 1
                    self.followed[context[start:]] += 1
        self.vocabulary = [token for context, token in self.seen if not context]

    def steps(self, text: str | None) -> list[tuple]:
        tokens = (END, *(text or "").encode().lower().split(), END)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context: tuple, token) -> float:
        count = self.seen[context, token]
        total = self.followed[context]
        if not context:
            return (count + 1) / (total + len(self.vocabulary) + 1)
        prior = self.smoothing * math.sqrt(total) or 1
        return (count + prior * self.chance(context[1:], token)) / (total + prior)

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.chance(*ngram)) for ngram in self.steps(text))


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_matches_reference_model_across_blocks(spark, order):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(n % 30, 7 * n, "a be Do") for n in range(45)),
        generate_text(1, 9_000),
    ]
    model = ReferenceModel(
        [text for n, text in enumerate(texts) if n % 5], order, smoothing=2.0
    )
    for context in [(END,), (b"a", b"be"), (b"never", b"a")]:
        outcomes = [*model.vocabulary, b"unknown"]
        assert sum(model.chance(context, token) for token in outcomes) == pytest.approx(
            1
        )

    is_training_row = F.col("doc_id") % 5 != 0
    scored = score_texts(
        documents(spark, texts), is_training_row, order, 2.0, block_bytes=4_000
    )
    assert collect_by_doc_id(scored, "score") == pytest.approx(
        [model.score(text) for text in texts]
    )


def test_counts_duplicate_rows_and_ignores_extra_columns(spark):
    rows = [(None, "b"), (1, "a b"), (1, "a b"), (2, "a c")]
    docs = with_clashing_columns(make_df(spark, "documents", rows))
    scored = score_texts(docs, F.col("doc_id") == 1, order=2)
    assert collect_by_doc_id(
        scored, "learned_from", "n_tokens", "n_known", "train_tokens"
    ) == [
        (False, 2, 2, 6),
        (True, 3, 3, 6),
        (True, 3, 3, 6),
        (False, 3, 2, 6),
    ]


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    scored = score_texts(documents(spark, ["a b", None]), learn_from=False, order=2)
    assert (
        collect_by_doc_id(scored, "n_known", "train_tokens", "base_score", "score")
        == [(0, 0, 0, 0)] * 2
    )


def test_context_improves_held_out_likelihood(spark):
    held_out = (
        queries.lm_scoring(spark, sample_dir("sf0.01")).filter("held_out").collect()
    )
    assert sum(row.score > row.base_score for row in held_out) > 0.85 * len(held_out)
