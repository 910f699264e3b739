"""Approximate distinct users, latency percentiles and heavy hitters without shuffling raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.dates import parse_timestamp

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def _day() -> Column:
    return parse_timestamp("timestamp").cast("date").alias("day")


def active_users(raw_df: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate distinct users per country for each day and for the trailing window ending on it.

    The trailing estimate merges the daily sketches, so the input is scanned only once.
    """
    daily_sketches_df = (
        raw_df.select(F.upper("country").alias("country"), _day(), "user_id")
        .filter("day IS NOT NULL AND user_id IS NOT NULL")
        .groupBy("country", "day")
        .agg(F.hll_sketch_agg("user_id", _HLL_PRECISION).alias("users"))
    )
    window = Window.partitionBy("country").orderBy(F.unix_date("day"))
    trailing_sketch = F.hll_union_agg("users").over(
        window.rangeBetween(1 - trailing_days, 0)
    )
    return daily_sketches_df.select(
        "country",
        "day",
        F.hll_sketch_estimate("users").alias("daily_users"),
        F.hll_sketch_estimate(trailing_sketch).alias(f"users_{trailing_days}d"),
    )


def latency_percentiles(raw_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate latency percentiles per provider and day, with a rank error of 1 / `accuracy`."""
    quantiles = F.percentile_approx(
        "processing_time_ms", list(_PERCENTILES.values()), accuracy
    )
    return (
        raw_df.select("payment_provider", _day(), "processing_time_ms")
        .filter("day IS NOT NULL AND processing_time_ms >= 0")
        .groupBy("payment_provider", "day")
        .agg(F.count("*").alias("measurements"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(_PERCENTILES)}
        )
        .drop("quantiles")
    )


def heavy_hitters(
    raw_df: DataFrame,
    columns: Sequence[str] = ("merchant_id", "user_id", "ip_address"),
    min_share: float = 0.01,
) -> DataFrame:
    """Return the values that occur in at least `min_share` of rows, with their row counts.

    A frequent-items sketch yields a few hundred candidates with no false negatives. A second pass
    counts only those candidates to remove false positives.
    """
    candidates = raw_df.freqItems(list(columns), support=min_share / 2).first()
    candidate_cols = [
        F.when(F.col(name).isin(frequent_values), F.col(name).cast("string")).alias(
            name
        )
        for name, frequent_values in zip(columns, candidates)
    ]
    counts_df = (
        raw_df.select(*candidate_cols)
        .unpivot([], list(columns), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("estimated_rows"))
    )
    total_rows = F.sum("estimated_rows").over(Window.partitionBy("attribute"))
    return (
        counts_df.withColumn("share", F.col("estimated_rows") / total_rows)
        .filter(F.isnotnull("value") & (F.col("share") >= min_share))
        .drop("share")
    )
