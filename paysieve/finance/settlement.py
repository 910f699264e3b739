"""Settlement lag and merchant payout statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.domain import SETTLEMENT_DAYS
from paysieve.functions.logic import holds, map_lookup
from paysieve.functions.money import MONEY_TOTAL_TYPE, money_sum

# A Monday on which a two-week payout period starts.
BIWEEKLY_ANCHOR = date(2025, 11, 3)


def settlement_lag(payments: DataFrame) -> DataFrame:
    """Count and sum payments by method and settlement lag. Only approved payments should settle."""
    lag = F.col("lag_days")
    on_schedule = F.when(F.col("approved"), lag.between(*SETTLEMENT_DAYS)).otherwise(
        lag.isNull()
    )
    return (
        payments.withColumn("approved", holds(F.col("status") == "approved"))
        .withColumn(
            "lag_days", F.datediff("settlement_date", F.col("timestamp").cast("date"))
        )
        .groupBy(
            "payment_method",
            "approved",
            "lag_days",
            holds(on_schedule).alias("on_schedule"),
        )
        .agg(F.count("*").alias("payments"), money_sum("amount").alias("total_amount"))
    )


def period_start(
    day: Column, frequency: Column, anchor: date = BIWEEKLY_ANCHOR
) -> Column:
    """Return the payout period start date for `day`. Unknown frequencies default to monthly."""
    start_dates = {
        "daily": day,
        "weekly": F.date_sub(day, F.weekday(day)),
        "biweekly": F.date_sub(day, F.pmod(F.datediff(day, F.lit(anchor)), 14)),
    }
    return map_lookup(F.lower(frequency), start_dates).otherwise(F.trunc(day, "month"))


def build_merchant_statements(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each registered merchant's payout by currency and period, with a running net total.

    Payments are pre-aggregated by day, so the join and window process at most one row per
    merchant, currency and day, even for high-volume merchants.
    """
    sum_cols = {"gross": "amount", "fees": "transaction_fee", "net": "net_amount"}
    daily_totals = (
        payments.filter("status = 'approved' AND settlement_date IS NOT NULL")
        .groupBy("merchant_id", "currency", "settlement_date")
        .agg(
            F.count("*").alias("payments"),
            *[F.sum(col).alias(name) for name, col in sum_cols.items()],
        )
    )
    start_date = period_start(F.col("settlement_date"), F.col("settlement_frequency"))
    running_window = Window.partitionBy("merchant_id", "currency").orderBy(
        "period_start"
    )
    return (
        daily_totals.join(
            companies.select("merchant_id", "settlement_frequency"), "merchant_id"
        )
        .groupBy("merchant_id", "currency", start_date.alias("period_start"))
        .agg(
            F.sum("payments").alias("payments"),
            *[money_sum(name).alias(name) for name in sum_cols],
        )
        .withColumn(
            "running_net", F.sum("net").over(running_window).cast(MONEY_TOTAL_TYPE)
        )
    )
