"""Queries that train and apply the models on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.execution import checkpoint, create_scratch_dir
from paysieve.models import anomalies, classifier, segments
from paysieve.models.context import with_party_attributes
from paysieve.plans.inputs import (
    read_parties,
    read_payments,
    read_payments_with_parties,
)
from paysieve.screening.cleaning import payments
from paysieve.screening.rules import assess, split, with_reason
from paysieve.sources.tables import read_raw, read_table


def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2026, 1, 1)
) -> DataFrame:
    """Train on reviewed payments before `cutoff_date` and score all payments from that date on."""
    enriched = checkpoint(read_payments_with_parties(spark, data_dir))
    in_scoring_period = F.col("timestamp").cast("date") >= cutoff_date
    reviews = read_table(spark, data_dir, "fraud_reviews")
    model_path = f"{create_scratch_dir(spark)}/fraud_model"
    classifier.train(enriched.filter(~in_scoring_period), reviews).save(model_path)
    return classifier.score(enriched.filter(in_scoring_period), model_path)


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants into five segments by payment activity for peer comparison."""
    return segments.segment_merchants(read_payments(spark, data_dir))


def payment_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payments that no rule flags by descending anomaly score to find new fraud patterns."""
    unflagged = split(payments(with_reason(assess(read_raw(spark, data_dir))))).normal
    enriched = checkpoint(
        with_party_attributes(unflagged, *read_parties(spark, data_dir))
    )
    features = anomalies.with_amount_baselines(enriched)
    return anomalies.rank_anomalies(anomalies.score(features, anomalies.fit(features)))
