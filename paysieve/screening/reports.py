"""Reports on the rows that screening dropped, flagged and passed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.execution import checkpoint
from paysieve.functions.logic import map_lookup
from paysieve.functions.moments import to_exact_integer
from paysieve.functions.money import money_sum, percentage
from paysieve.screening.cleaning import INVALID_TIMESTAMP
from paysieve.screening.frequency import USER_FREQUENCY
from paysieve.screening.rules import DEFAULT_RULES, REASONS, FraudRules

HOURS_PER_WEEK = 7 * 24


def _traffic_aggregates() -> list[Column]:
    return [
        F.count("*").alias("transactions"),
        F.count("suspicion_reason").alias("suspicious"),
    ]


def batch_funnel(raw: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Count loaded, duplicate, quarantined, cleaned, suspicious and normal rows per batch.

    `labelled_df` is `with_reason(assess(raw))`, which still includes the rows to be quarantined.
    """
    is_clean = F.isnull(INVALID_TIMESTAMP)
    loaded_counts_df = raw.groupBy("batch_id").agg(F.count("*").alias("loaded"))
    outcome_counts_df = labelled_df.groupBy("batch_id").agg(
        F.count(INVALID_TIMESTAMP).alias("quarantined"),
        F.count_if(is_clean).alias("cleaned"),
        F.count_if(is_clean & F.isnotnull("suspicion_reason")).alias("suspicious"),
    )
    return outcome_counts_df.join(loaded_counts_df, "batch_id").select(
        "batch_id",
        "loaded",
        F.expr("loaded - quarantined - cleaned AS duplicates"),
        "quarantined",
        "cleaned",
        "suspicious",
        F.expr("cleaned - suspicious AS normal"),
        percentage("suspicious", "cleaned").alias("suspicious_pct"),
    )


def suspicious_rate(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the total count, suspicious count and percentage, even on empty input."""
    suspicious_pct = percentage("suspicious", "transactions")
    return labelled_df.agg(*_traffic_aggregates()).withColumn(
        "suspicious_pct", suspicious_pct
    )


def reason_breakdown(labelled_df: DataFrame) -> DataFrame:
    """Count suspicious rows per reason, most frequent first, with the overall suspicious rate."""
    per_reason_df = labelled_df.groupBy("suspicion_reason").agg(*_traffic_aggregates())
    entry = "IF(suspicious > 0, struct(-suspicious AS rank, suspicion_reason, transactions), NULL)"
    totals_df = per_reason_df.agg(
        F.sum("transactions").alias("total_rows"),
        F.sum("suspicious").alias("suspicious_rows"),
        F.expr(f"sort_array(collect_list({entry})) AS line_per_rule"),
    )
    return totals_df.select(
        "*", F.posexplode("line_per_rule").alias("place", "line")
    ).select(
        "line.suspicion_reason",
        "line.transactions",
        F.expr("place + 1 AS position"),
        "total_rows",
        "suspicious_rows",
        percentage("suspicious_rows", "total_rows").alias("suspicious_pct"),
    )


def rows_of_frequent_users(
    assessed_df: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Return the assessed rows whose user exceeds the frequency threshold within the batch."""
    return assessed_df.filter(F.col(USER_FREQUENCY) > rules.frequency_threshold)


def frequent_users(
    assessed_df: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize per-batch activity for each user above the frequency threshold."""
    return (
        rows_of_frequent_users(assessed_df, rules)
        .groupBy("batch_id", "user_id")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(F.col("status") == "declined").alias("declined"),
            F.count_distinct("merchant_id").alias("merchants"),
            money_sum("amount").alias("total_amount"),
        )
    )


def suspicious_by_hour_of_week(labelled_df: DataFrame) -> DataFrame:
    """Compute each country's traffic and suspicious rate for all 168 hours of the week."""
    hour_of_week = F.weekday("timestamp") * 24 + F.hour("timestamp")
    hourly_df = (
        labelled_df.filter("timestamp IS NOT NULL")
        .groupBy("country", hour_of_week.alias("cell"))
        .agg(F.struct(*_traffic_aggregates()).alias("traffic"))
    )
    week_df = hourly_df.groupBy("country").agg(
        F.map_from_entries(F.collect_list(F.struct("cell", "traffic"))).alias("week")
    )
    grid_df = week_df.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    )
    return grid_df.withColumn("traffic", F.try_element_at("week", "cell")).selectExpr(
        "country",
        "CAST(cell div 24 AS INT) AS day_of_week",
        "cell % 24 AS hour",
        "coalesce(traffic.transactions, 0) AS transactions",
        "coalesce(traffic.suspicious, 0) AS suspicious",
        "traffic.suspicious / traffic.transactions AS suspicious_rate",
    )


def high_risk_segments(
    labelled_df: DataFrame, min_transactions: int = 30, min_lift: int = 2
) -> DataFrame:
    """Compute the lift of each merchant's and country's suspicious rate over the overall rate."""
    merchant = F.col("merchant_id")
    country = F.col("country")
    segment = F.when(F.grouping(merchant) == 0, "merchant").otherwise("country")
    segments_df = checkpoint(
        labelled_df.groupingSets([[merchant], [country]], merchant, country).agg(
            segment.alias("segment"), *_traffic_aggregates()
        )
    )
    # The country segments, including the null country, cover every row exactly once.
    totals_df = (
        segments_df.filter("segment = 'country'")
        .groupBy()
        .sum("transactions", "suspicious")
    )
    total_rows, total_suspicious = (total or 0 for total in totals_df.first())
    observed = to_exact_integer(F.col("suspicious")) * total_rows
    expected = to_exact_integer(F.col("transactions")) * total_suspicious
    is_high_risk = (F.col("transactions") >= min_transactions) & (
        observed > expected * min_lift
    )
    return segments_df.filter("merchant_id IS NOT NULL OR country IS NOT NULL").select(
        "segment",
        "merchant_id",
        "country",
        "transactions",
        "suspicious",
        F.try_divide(observed.cast("double"), expected.cast("double")).alias("lift"),
        is_high_risk.alias("high_risk"),
    )


def user_risk_profile(
    labelled_df: DataFrame, accounts_df: DataFrame, methods_df: DataFrame
) -> DataFrame:
    """Return one row per account with its screening history, payment methods and risk score."""
    is_flagged = F.isnotnull("suspicion_reason")
    per_reason_df = labelled_df.groupBy("user_id", "suspicion_reason").agg(
        *_traffic_aggregates(),
        money_sum("amount", is_flagged).alias("amount"),
        F.max(F.when(is_flagged, F.col("timestamp"))).alias("latest"),
    )
    ranks = {reason: rank for rank, reason in enumerate(REASONS.values())}
    sort_key = F.struct(
        "suspicious", map_lookup(F.col("suspicion_reason"), ranks), "suspicion_reason"
    )
    history_df = per_reason_df.groupBy("user_id").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("suspicious").alias("suspicious"),
        money_sum("amount").alias("suspicious_amount"),
        F.max_by("suspicion_reason", sort_key).alias("top_reason"),
        F.max("latest").alias("last_suspicious_at"),
    )
    method_counts_df = methods_df.groupBy("user_id").agg(
        F.count("*").alias("stored_methods"),
        F.count_if(F.lower("status") == "blocked").alias("blocked_methods"),
    )
    return (
        accounts_df.select("user_id", "risk_score")
        .join(history_df, "user_id", "left")
        .fillna(0, ["transactions", "suspicious", "suspicious_amount"])
        .join(method_counts_df, "user_id", "left")
        .fillna(0, ["stored_methods", "blocked_methods"])
    )
