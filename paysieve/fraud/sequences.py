"""Fraud patterns in each user's time-ordered payments, across batch boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.execution import checkpoint
from paysieve.functions.dates import seconds_since_origin, seconds
from paysieve.functions.logic import holds
from paysieve.functions.money import MONEY_TOTAL_TYPE, money_sum
from paysieve.operators.joins import broadcast_if_small
from paysieve.operators.sequences import LastValue, RunningTotal, look_back

PAYMENT_ORDER = ("timestamp", "transaction_id")

_WINDOWS_PER_BUCKET = 20


def _select_user_payments(payments: DataFrame, *columns: str) -> DataFrame:
    return payments.filter("user_id IS NOT NULL").select(
        "user_id", *PAYMENT_ORDER, *columns
    )


def _with_previous_payment(
    payments: DataFrame, keys: Sequence[str], *lag_columns: str
) -> DataFrame:
    """Add the group's preceding payment as `previous` and the time since it as `gap_seconds`."""
    previous = LastValue(F.struct(*PAYMENT_ORDER, *lag_columns))
    with_previous = look_back(payments, keys, PAYMENT_ORDER, {"previous": previous})
    return with_previous.withColumn(
        "gap_seconds", F.expr("bigint(timestamp - previous.timestamp)")
    )


def country_hops(payments: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Find country changes between a user's consecutive payments at most `within_seconds` apart."""
    with_country = _select_user_payments(payments, "country").filter(
        "country IS NOT NULL"
    )
    return (
        _with_previous_payment(with_country, ["user_id"], "country")
        .filter(f"previous.country <> country AND gap_seconds <= {within_seconds:d}")
        .selectExpr(
            "transaction_id",
            "user_id",
            "country",
            "previous.transaction_id AS previous_id",
            "previous.country AS previous_country",
            "gap_seconds",
        )
    )


def double_charges(payments: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find approved payments repeated under a new id at most `within_seconds` later.

    Duplicates are matched on user, merchant, amount and currency.
    """
    charge_keys = ["merchant_id", "amount", "currency"]
    approved = _select_user_payments(
        payments.filter("status = 'approved' AND merchant_id IS NOT NULL"), *charge_keys
    )
    return (
        _with_previous_payment(approved, ["user_id", *charge_keys])
        .filter(F.col("gap_seconds") <= within_seconds)
        .selectExpr(
            "transaction_id",
            "previous.transaction_id AS previous_id",
            "user_id",
            "merchant_id",
            "amount",
            "gap_seconds",
        )
    )


def decline_streaks(payments: DataFrame, threshold: int = 3) -> DataFrame:
    """Find per-user streaks of more than `threshold` declines, flagging those ended by an approval.

    This is a gaps-and-islands grouping: the running count of earlier non-declined payments gives
    each streak an id, which it shares with the payment that ends it.
    """
    is_declined = holds(F.col("status") == "declined")
    run_id_spec = {"run": RunningTotal((~is_declined).cast("int"))}
    user_payments = _select_user_payments(payments, "merchant_id", "status")
    streaks = (
        look_back(
            user_payments,
            ["user_id"],
            PAYMENT_ORDER,
            {**run_id_spec, "after_decline": LastValue(is_declined)},
        )
        .filter(is_declined | F.col("after_decline"))
        .groupBy("user_id", "run")
        .agg(
            F.min(F.struct(*PAYMENT_ORDER)).alias("first"),
            F.max(F.when(is_declined, F.col("timestamp"))).alias("ended_at"),
            F.count_if(is_declined).alias("declines"),
            F.count_distinct(F.when(is_declined, F.col("merchant_id"))).alias(
                "merchants"
            ),
            F.bool_or(holds(F.col("status") == "approved")).alias("then_approved"),
        )
    )
    return streaks.filter(F.col("declines") > threshold).selectExpr(
        "first.transaction_id AS first_id",
        "user_id",
        "first.timestamp AS started_at",
        "ended_at",
        "declines",
        "merchants",
        "then_approved",
    )


def build_attribute_history(
    payments: DataFrame, attributes: Sequence[str] = ("country", "device_type")
) -> DataFrame:
    """Build an SCD Type 2 history with a new version each time a user's attributes change.

    A version's first payment also closes the previous version, so no second ordered pass is needed
    to find `valid_to`.
    """
    state = F.struct(*attributes)
    is_new_version = ~state.eqNullSafe(F.col("previous"))
    versioned = look_back(
        _select_user_payments(payments, *attributes),
        ["user_id"],
        PAYMENT_ORDER,
        {"previous": LastValue(state)},
        {"versions_before": RunningTotal(is_new_version.cast("int"))},
    )
    with_closing_rows = versioned.select("*", is_new_version.alias("opens")).selectExpr(
        "*",
        "explode(IF(opens AND versions_before > 0, array(true, false), array(true))) AS own",
    )
    version = F.expr("versions_before + int(own AND opens) AS version")
    return with_closing_rows.groupBy("user_id", version).agg(
        *[F.expr(f"max({name}) FILTER (WHERE own) AS {name}") for name in attributes],
        F.expr("min(timestamp) FILTER (WHERE own) AS valid_from"),
        F.expr("min(timestamp) FILTER (WHERE NOT own) AS valid_to"),
        F.count_if("own").alias("payments"),
    )


def find_payment_bursts(
    payments: DataFrame, threshold: int = 5, window_seconds: int = 60
) -> DataFrame:
    """Find payments where the user's payment count in a trailing window exceeds `threshold`.

    Payments are pre-aggregated per second into time buckets, each overlapping the previous bucket
    by one window. This bounds the size of a window partition regardless of the user's volume.
    """
    user_payments = _select_user_payments(payments, "amount")
    lookback_seconds = window_seconds - 1
    bucket_seconds = window_seconds * _WINDOWS_PER_BUCKET
    buckets = F.expr(
        f"explode(sequence(second div {bucket_seconds}, (second + {lookback_seconds}) div {bucket_seconds}))"
    )
    trailing_window = (
        Window.partitionBy("user_id", "slot")
        .orderBy("second")
        .rangeBetween(-lookback_seconds, 0)
    )
    bursts = (
        user_payments.groupBy("user_id", "timestamp")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
        .withColumn("second", seconds_since_origin("timestamp"))
        .withColumn("slot", buckets)
        .withColumn("burst_payments", F.sum("payments").over(trailing_window))
        .withColumn(
            "burst_amount", F.sum("amount").over(trailing_window).cast(MONEY_TOTAL_TYPE)
        )
        .filter(
            f"slot = second div {bucket_seconds} AND burst_payments > {threshold:d}"
        )
    )
    return user_payments.join(bursts, ["user_id", "timestamp"]).select(
        "transaction_id", "user_id", "timestamp", "burst_payments", "burst_amount"
    )


def find_decline_recoveries(
    attempts: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Match each distinct decline to the next approval for the same user and merchant.

    The approval must have a different transaction id and occur at most `within_seconds` later;
    otherwise the approval columns are null.

    A single reverse scan finds each attempt's next approval, plus the following approval with a
    different id as a fallback in case the first has the declined transaction's own id.
    """
    partition_keys = ["user_id", "merchant_id"]
    is_approved = F.col("status") == "approved"
    next_id_differs = F.expr("next.transaction_id <> transaction_id")
    with_next_approvals = look_back(
        attempts.select(
            *partition_keys, *PAYMENT_ORDER, "status", is_approved.alias("approved")
        ).distinct(),
        partition_keys,
        ["timestamp", "approved", "transaction_id", "status"],
        {"next": LastValue(F.when(is_approved, F.struct(*PAYMENT_ORDER)))},
        {
            "next_but_one": LastValue(
                F.when(is_approved & next_id_differs, F.col("next"))
            )
        },
        reverse=True,
    )
    candidate = F.when(next_id_differs, F.col("next")).otherwise(F.col("next_but_one"))
    is_within_window = candidate["timestamp"] <= F.col("timestamp") + seconds(
        within_seconds
    )
    return (
        with_next_approvals.filter("status = 'declined'")
        .withColumn("approval", F.when(is_within_window, candidate))
        .selectExpr(
            "transaction_id",
            *partition_keys,
            "timestamp AS declined_at",
            "approval.transaction_id AS approved_id",
            "approval.timestamp AS approved_at",
        )
    )


def find_limit_breaches(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find days when a user's approved total exceeds the daily limit, and the payment that crossed it.

    Only payments on days with a breach are sorted.
    """
    user_day_keys = ["user_id", "day"]
    approved = _select_user_payments(payments.filter("status = 'approved'"), "amount")
    dated_payments = checkpoint(
        approved.withColumn("day", F.col("timestamp").cast("date"))
    )
    breaches = broadcast_if_small(
        dated_payments.groupBy(*user_day_keys)
        .agg(F.count("*").alias("payments"), money_sum("amount").alias("total_amount"))
        .join(
            accounts.selectExpr("user_id", "transaction_limit_daily AS daily_limit"),
            "user_id",
        )
        .filter("total_amount > daily_limit")
    )
    prior_total_spec = {"before": RunningTotal(F.col("amount"))}
    return (
        look_back(
            dated_payments.join(breaches, user_day_keys),
            user_day_keys,
            PAYMENT_ORDER,
            prior_total_spec,
        )
        .filter("before + amount > daily_limit")
        .groupBy(*user_day_keys, "daily_limit", "payments", "total_amount")
        .agg(F.min_by("transaction_id", F.struct(*PAYMENT_ORDER)).alias("crossing_id"))
    )
