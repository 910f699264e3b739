"""Traffic queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.sources.tables import read_raw
from paysieve.traffic import sketches


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day active users per country with HyperLogLog sketches."""
    return sketches.active_users(read_raw(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail latency per provider to detect slowdowns."""
    return sketches.latency_percentiles(read_raw(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants, users and IP addresses that each account for at least 1% of rows."""
    return sketches.heavy_hitters(read_raw(spark, data_dir))
