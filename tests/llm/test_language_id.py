"""Tests for language identification. All languages are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from paysieve.llm import queries
from paysieve.llm.language_id import (
    LanguageClassifier,
    NgramHasher,
    fit_language_classifier,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import sample_dir

EXAMPLES = [
    *[(1, "Abba", "aa")] * 2,
    (2, "éc b", "bb"),
    (3, None, "cc"),
    (4, "d", None),
]


def ngrams(text: str) -> Counter:
    padded = f" {text.lower()} "
    return Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )


def test_predicts_language_of_held_out_documents(spark):
    predictions = queries.language_id(spark, sample_dir("sf0.01")).filter("held_out")
    docs = spark.read.parquet(f"{sample_dir('sf0.01')}/documents.parquet")
    is_correct = [
        row.lang == row.lang_pred for row in predictions.join(docs, "doc_id").collect()
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_score_matches_naive_bayes_posterior(spark):
    def joint_probability(text: str, ngram_counts: Counter, prior: float) -> float:
        total = ngram_counts.total() + 0.5 * 2**20
        return prior * math.prod(
            (ngram_counts[g] + 0.5) / total for g in ngrams(text).elements()
        )

    examples = make_df(spark, "documents", EXAMPLES)
    model = fit_language_classifier(
        examples, hasher=NgramHasher(bits=20), smoothing=0.5
    )
    assert model.languages == ["aa", "bb"]
    texts = ["ab", "Éc", "z"]
    predictions = collect_by_doc_id(
        model.identify(documents(spark, texts).coalesce(1)), "lang_pred", "score"
    )
    for text, (language, score) in zip(texts, predictions):
        p_aa = joint_probability(text, ngrams("abba") + ngrams("abba"), 2 / 3)
        p_bb = joint_probability(text, ngrams("éc b"), 1 / 3)
        assert language == ("aa" if p_aa > p_bb else "bb")
        assert score == pytest.approx(max(p_aa, p_bb) / (p_aa + p_bb), rel=1e-4)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    examples = [
        (1, generate_text(1, 200, "ka lo"), "aa"),
        (2, generate_text(2, 200, "zü ße"), "bb"),
    ]
    model = fit_language_classifier(
        with_clashing_columns(make_df(spark, "documents", examples))
    )
    mixed_language_text = (
        f"{generate_text(3, 40_000, 'ka lo')} {generate_text(4, 90_000, 'zü ße')}"
    )
    docs = with_clashing_columns(
        documents(spark, [mixed_language_text, None, "", "12 !? 😀"])
    )
    predictions = model.identify(docs)
    assert collect_by_doc_id(predictions, "lang_pred", "score") == [
        ("bb", 1),
        *[("und", 0)] * 3,
    ]
    assert preserves_clashing_columns(predictions, but=["lang_pred", "score"])


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    tied_docs = make_df(spark, "documents", [(1, "same", "zz"), (2, "same", "aa")])
    assert (
        collect_by_doc_id(
            fit_language_classifier(tied_docs).identify(tied_docs), "lang_pred", "score"
        )
        == [("aa", 0.5)] * 2
    )
    untrained = fit_language_classifier(tied_docs.filter("false"))
    assert collect_by_doc_id(untrained.identify(tied_docs), "lang_pred") == ["und"] * 2
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_classifier(tied_docs, max_languages=1)


@pytest.mark.parametrize("examples", [EXAMPLES, []])
def test_save_and_load_preserves_predictions(spark, tmp_path, examples):
    model = fit_language_classifier(
        make_df(spark, "documents", examples), hasher=NgramHasher(2, 9)
    )
    model.save(spark, str(tmp_path / "model"))
    loaded = LanguageClassifier.load(spark, str(tmp_path / "model"))
    docs = documents(spark, ["ab", "Éc", None]).coalesce(1)
    assert loaded.identify(docs).collect() == model.identify(docs).collect()
