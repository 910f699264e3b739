"""Tests for the rule ensemble quality classifier. All texts are synthetic."""

from __future__ import annotations

import pytest

from paysieve.llm import queries
from paysieve.llm.quality import Rule, RuleEnsemble, fit_rule_ensemble
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import sample_dir

EXCESSIVE_CAPS_RULE = Rule((("capitals", ">", 0.5), ("word_count", "<=", 2.0)))
MODEL = RuleEnsemble(0.0, {EXCESSIVE_CAPS_RULE: -2.0})


def test_predicts_held_out_labels(spark):
    scored = queries.quality_classifier(spark, sample_dir("sf0.01")).filter("held_out")
    labels = spark.read.parquet(f"{sample_dir('sf0.01')}/labels.parquet")
    rows = scored.join(labels, "doc_id").collect()
    for label in (0, 1):
        is_correct = [row.predicted == label for row in rows if row.quality == label]
        assert sum(is_correct) >= 0.92 * len(is_correct) > 0


def test_ensemble_learns_feature_interactions(spark):
    # XOR pattern: a text is low quality if it is uppercase or digit-heavy, but not both.
    texts = [
        generate_text(n, 40, ["ka lo", "KA LO", "k1 l2", "K1 L2"][n % 4])
        for n in range(400)
    ]
    expected = [[1, 0, 0, 1][n % 4] for n in range(400)]
    labels = [
        *enumerate(expected[:300]),
        (0, 1),
        (300, None),
        (None, 0),
        (301, 7),
        (999, 0),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    model = fit_rule_ensemble(docs, make_df(spark, "labels", labels), max_examples=250)
    assert collect_by_doc_id(model.classify(docs), "predicted") == expected
    assert any(len(rule.conditions) > 1 for rule in model.weights)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = fit_rule_ensemble(docs, make_df(spark, "labels", labels))
    assert collect_by_doc_id(model.classify(docs), "score") == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )


def test_rules_compile_to_score_and_threshold_is_inclusive(spark):
    texts = ["BUY NOW", "BUY IT NOW", "buy", None, "BUY NOW"]
    docs = with_clashing_columns(documents(spark, texts))
    scored = MODEL.classify(docs)
    assert collect_by_doc_id(scored, "score") == pytest.approx(
        [0.1192029, 0.5, 0.5, 0.5, 0.1192029]
    )
    assert collect_by_doc_id(scored, "predicted") == [0, 1, 1, 1, 0]
    assert preserves_clashing_columns(scored, but=["score", "predicted"])
    assert collect_by_doc_id(MODEL.accepted(docs), "doc_id") == [1, 2, 3]
    assert MODEL.accepted(docs).columns == docs.columns


def test_filter_computes_features_once_without_python_udfs_or_shuffle(spark):
    docs = spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")
    weights = {
        EXCESSIVE_CAPS_RULE.narrowed(("capitals", ">", n / 10)): -1.0 for n in range(9)
    }
    plan = (
        RuleEnsemble(1.0, weights)
        .accepted(docs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("{Lu}") == 1 and "Python" not in plan and "Exchange" not in plan


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    model = RuleEnsemble(
        0.1,
        {
            EXCESSIVE_CAPS_RULE.narrowed(("digits", "<=", 1 / 3)): -2 / 7,
            EXCESSIVE_CAPS_RULE: 1.0,
        },
    )
    model_path = str(tmp_path / "models" / "quality.json")
    with pytest.raises(FileNotFoundError):
        RuleEnsemble.load(spark, model_path)
    model.save(spark, model_path)
    with pytest.raises(FileExistsError):
        MODEL.save(spark, model_path)
    assert RuleEnsemble.load(spark, model_path) == model
