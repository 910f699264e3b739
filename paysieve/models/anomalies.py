"""Unsupervised, histogram-based anomaly detection for payments.

The model holds one histogram per feature, conditioned on a context, such as the amount bucket
given the category. A feature's score is the log ratio of the mode's count to the observed value's
count in that context, and a payment's score is the sum over its features. Training is a single
aggregation of exact counts, and each score is reported with its top contributing feature.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.joins import join_on, broadcast_if_small
from paysieve.operators.sequences import RunningTotal, look_back

# Additive smoothing pseudocount, which keeps scores low in contexts with few observations.
_PRIOR_COUNT = 2

# Feature scores are summed as fixed-point integers so the result is independent of row order.
_FIXED_POINT_SCALE = 10**9

_CONTEXT = ["trait", "context"]
_CELL = ["trait", "context", "value"]


@dataclass(frozen=True)
class AnomalyFeature:
    """SQL expressions for a feature's value, its conditioning context and when it is available."""

    value: str
    context: str = "NULL"
    known: str = "true"


def _amount_deviation_feature(party: str) -> AnomalyFeature:
    mean = f"{party}_usual_amount"
    return AnomalyFeature(
        f"floor(log2(1 + amount) - {mean} + 0.5)", known=f"{mean} IS NOT NULL"
    )


ANOMALY_FEATURES = {
    "category": AnomalyFeature("category"),
    "amount_for_category": AnomalyFeature("floor(log2(1 + amount))", "category"),
    "amount_for_payer": _amount_deviation_feature("user"),
    "amount_for_payee": _amount_deviation_feature("merchant"),
    "hour_of_day": AnomalyFeature("hour(timestamp)"),
    "device": AnomalyFeature("device_type"),
    "away_from_home": AnomalyFeature("country <> user_country"),
    "currency_for_country": AnomalyFeature("currency", "country"),
    "authentication": AnomalyFeature("three_ds_verified", "payment_method"),
    "attempts": AnomalyFeature(
        "least(attempt_number, 10)", known="attempt_number IS NOT NULL"
    ),
    "payer_standing": AnomalyFeature("2 * int(user_active) + int(user_verified)"),
    "payee_standing": AnomalyFeature(
        "2 * int(merchant_active) + int(merchant_verified)"
    ),
    "payee_chargebacks": AnomalyFeature("floor(chargeback_rate * 2)"),
}


def with_amount_baselines(payments: DataFrame) -> DataFrame:
    """Add the leave-one-out mean log amount per user and merchant; null if no other payments."""
    # Sum integers so the mean is independent of row order.
    log_amount = "floor(100 * log2(1 + amount))"
    enriched = payments
    for party in ("user", "merchant"):
        by_party = payments.groupBy(f"{party}_id")
        totals = by_party.agg(
            F.expr(f"sum({log_amount}) AS total"), F.expr("count(*) AS n")
        )
        baseline = F.expr(f"try_divide(total - {log_amount}, 100 * (n - 1))")
        enriched = enriched.join(broadcast_if_small(totals), f"{party}_id", "left")
        enriched = enriched.withColumn(f"{party}_usual_amount", baseline).drop(
            "total", "n"
        )
    return enriched


def _unpivot_features(payments: DataFrame) -> DataFrame:
    """Unpivot to one row per payment and feature. Null counts as a distinct value or context."""
    stack_args = ", ".join(
        f"'{name}', string({feature.context}), string({feature.value}), {feature.known}"
        for name, feature in ANOMALY_FEATURES.items()
    )
    stack_sql = f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (trait, context, value, is_known)"
    return (
        payments.selectExpr("transaction_id", stack_sql)
        .filter("is_known")
        .drop("is_known")
    )


def fit(payments: DataFrame) -> DataFrame:
    """Count payments by `trait`, `context` and `value`. Requires party attributes and baselines."""
    return _unpivot_features(payments).groupBy(*_CELL).count()


def score(payments: DataFrame, model: DataFrame) -> DataFrame:
    """Return `transaction_id`, `anomaly_score` and `main_trait` (null when the score is 0)."""
    counts = broadcast_if_small(model)
    modes = broadcast_if_small(
        counts.groupBy(*_CONTEXT).agg(F.max("count").alias("commonest"))
    )
    ratio = f"(zeroifnull(commonest) + {_PRIOR_COUNT}) / (zeroifnull(count) + {_PRIOR_COUNT})"
    # Pack the score and feature index into one integer so Spark can use a hash aggregate. Taking
    # the max of a struct would force a sort over all features of all payments.
    names = sorted(ANOMALY_FEATURES)
    index = F.array_position(F.lit(names), F.col("trait")) - 1
    max_packed = F.max(
        F.when(F.col("surprise") > 0, F.col("surprise") * len(names) + index)
    )
    return (
        join_on(
            join_on(_unpivot_features(payments), counts, _CELL, "left"),
            modes,
            _CONTEXT,
            "left",
        )
        .withColumn("surprise", F.expr(f"floor({_FIXED_POINT_SCALE} * ln({ratio}))"))
        .groupBy("transaction_id")
        .agg(
            F.expr(f"sum(surprise) / {_FIXED_POINT_SCALE} AS anomaly_score"),
            F.get(F.lit(names), (max_packed % len(names)).cast("int")).alias(
                "main_trait"
            ),
        )
    )


def rank_anomalies(scored: DataFrame) -> DataFrame:
    """Add a `position` rank (1 is the most anomalous) without a single-partition sort."""
    df = scored.withColumn("_rarest_first", -F.col("anomaly_score"))
    ranked = look_back(
        df, [], ["_rarest_first", "transaction_id"], {"_ahead": RunningTotal(F.lit(1))}
    )
    return ranked.selectExpr(*scored.columns, "_ahead + 1 AS position")
