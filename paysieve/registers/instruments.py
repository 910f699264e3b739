"""Stored payment methods: distribution, masking, expiry and matching to payments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.domain import CARD_METHODS, MASKED_METHODS, PAYMENT_METHODS
from paysieve.functions.logic import holds
from paysieve.functions.money import money_sum
from paysieve.operators.dedup import rank_by_count
from paysieve.operators.sequences import as_of_join


def distribution(
    methods_df: DataFrame,
    attributes: Sequence[str] = ("payment_type", "status", "country"),
) -> DataFrame:
    """Count stored payment methods per value of each attribute, ranked by descending count."""
    return (
        methods_df.unpivot([], list(attributes), "attribute", "value")
        .filter("value IS NOT NULL")
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("methods"))
        .withColumn("position", rank_by_count(["attribute"], "methods", "value"))
    )


def providers_by_type(methods_df: DataFrame) -> DataFrame:
    """Rank the providers of each known payment type by descending method count."""
    return (
        methods_df.filter(
            F.col("payment_type").isin(*PAYMENT_METHODS) & F.isnotnull("provider")
        )
        .groupBy("payment_type", "provider")
        .agg(F.count("*").alias("methods"))
        .withColumn("position", rank_by_count(["payment_type"], "methods", "provider"))
    )


def totals(methods_df: DataFrame) -> DataFrame:
    """Return one row with total and default method counts, mean transactions and total amount."""
    return methods_df.agg(
        F.count("*").alias("methods"),
        F.count_if("is_default").alias("default_methods"),
        F.avg("transactions_count").alias("mean_transactions"),
        money_sum("total_amount_processed").alias("total_amount"),
    )


def mask_corrections(methods_df: DataFrame) -> DataFrame:
    """Return the correct mask for each incorrectly masked card or account.

    The stored value is omitted from the output.
    """
    return (
        methods_df.withColumn("payment_type", F.lower("payment_type"))
        .filter(F.col("payment_type").isin(*MASKED_METHODS))
        .withColumn("new_details", F.expr("concat('****', right(last_four_digits, 4))"))
        .filter("masked_details IS DISTINCT FROM new_details")
        .select("payment_method_id", "payment_type", "new_details")
    )


def card_expiry(methods_df: DataFrame, as_of: date) -> DataFrame:
    """Return each card's expiry date and whether its status conflicts with it on `as_of`.

    A card that expires in the month of `as_of` is allowed to be marked expired already.
    """
    month_start = F.expr(
        "make_date(2000 + int(right(expiry_date, 2)), left(expiry_date, 2), 1)"
    )
    is_well_formed = F.col("expiry_date").rlike(r"\A(0[1-9]|1[0-2])/\d\d\z")
    expires_on = F.col("expires_on")
    status = F.lower("status")
    as_of_date = F.lit(as_of)
    active_after_expiry = (expires_on < as_of_date) & (status == "active")
    expired_early = (expires_on > F.last_day(as_of_date)) & (status == "expired")
    has_conflict = F.when(
        expires_on.isNotNull(), holds(active_after_expiry | expired_early)
    )
    return (
        methods_df.filter(F.lower("payment_type").isin(*CARD_METHODS))
        .withColumn("expires_on", F.when(is_well_formed, F.last_day(month_start)))
        .withColumns(
            {"is_expired": expires_on < as_of_date, "status_conflict": has_conflict}
        )
        .select(
            "payment_method_id",
            "user_id",
            "expires_on",
            "is_expired",
            "status_conflict",
        )
    )


def match_payments(payments_df: DataFrame, methods_df: DataFrame) -> DataFrame:
    """As-of join each payment to the user's latest stored method of the same type and provider."""
    join_keys = ["user_id", "payment_method", "payment_provider"]
    versions_df = methods_df.filter(
        "user_id IS NOT NULL AND payment_type IS NOT NULL"
    ).selectExpr(
        "user_id",
        "lower(payment_type) AS payment_method",
        "provider AS payment_provider",
        "registration_date AS timestamp",
        "payment_method_id",
        "lower(status) AS instrument_status",
    )
    events_df = payments_df.select("transaction_id", *join_keys, "timestamp")
    matched_df = as_of_join(
        events_df,
        versions_df,
        join_keys,
        "timestamp",
        event_id="transaction_id",
        version_id="payment_method_id",
    )
    return matched_df.select("transaction_id", "payment_method_id", "instrument_status")
