"""Analysts' verdicts on transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.joins import broadcast_if_small


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `is_fraud` verdict for each `transaction_id`."""
    return (
        reviews.filter("is_fraud IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.max_by("is_fraud", F.struct("reviewed_at", "review_id")).alias("is_fraud")
        )
    )


def get_confirmed_fraud_users(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the distinct `user_id` values with a transaction confirmed as fraud."""
    fraud_ids = broadcast_if_small(
        verdicts(reviews).filter("is_fraud").select("transaction_id")
    )
    fraud_rows = transactions.filter("user_id IS NOT NULL").join(
        fraud_ids, "transaction_id", "left_semi"
    )
    return fraud_rows.select("user_id").distinct()
