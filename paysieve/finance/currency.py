"""Currency conversion to USD at the latest known daily exchange rate."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.money import round_to_cents
from paysieve.operators.joins import broadcast_if_small
from paysieve.screening.rules import DEFAULT_RULES


def _forward_fill_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill rates to one row per `rate_day` from each currency's first quote to its last."""
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    intervals = rates.withColumn(
        "last_day", F.coalesce(F.date_sub(next_rate_date, 1), "rate_date")
    )
    rate_day = F.explode(F.sequence("rate_date", "last_day")).alias("rate_day")
    return intervals.select("currency", rate_day, "rate_date", "usd_rate")


def in_dollars(
    payments: DataFrame,
    rates: DataFrame,
    threshold: int | Decimal = DEFAULT_RULES.amount_threshold,
) -> DataFrame:
    """Convert amounts to USD and flag those above `threshold`. Both are null if no rate exists.

    Forward-filling rates to one row per currency and day turns the as-of join into an equi-join.
    Payments dated after a currency's last quote use that quote.
    """
    quotes = rates.filter("currency <> 'USD'")
    last_quote_dates = quotes.groupBy("currency").agg(
        F.max("rate_date").alias("last_quote")
    )
    rate = F.when(F.col("currency") == "USD", 1).otherwise(F.col("usd_rate"))
    return (
        payments.join(broadcast_if_small(last_quote_dates), "currency", "left")
        .withColumn("rate_day", F.least(F.col("timestamp").cast("date"), "last_quote"))
        .join(
            broadcast_if_small(_forward_fill_rates(quotes)),
            ["currency", "rate_day"],
            "left",
        )
        .select("transaction_id", "currency", "amount", "rate_date", "usd_rate")
        .withColumn("usd_rate", rate.cast(rates.schema["usd_rate"].dataType))
        .withColumn("amount_usd", round_to_cents(F.col("amount") * F.col("usd_rate")))
        .withColumn("high_amount", F.col("amount_usd") > threshold)
    )
