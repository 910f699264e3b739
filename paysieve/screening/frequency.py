"""Per-user row counts within each batch, with salting for oversized batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.logic import holds
from paysieve.session import max_group_rows

USER_FREQUENCY = "user_frequency"

_MOST_LISTED_BATCHES = 1_000
_ROWS_PER_TASK = 100_000

# Lead with a hash: Spark's fast sort path compares an 8-byte prefix of the first key, and batch IDs
# share a common prefix.
_BATCH_USER_KEY = "shiftleft(xxhash64(batch_id), 32) ^ user_id, batch_id, user_id"


def with_user_frequency(
    rows: DataFrame,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    counted: str = "true",
) -> DataFrame:
    """Add the count of rows matching `counted` per batch and user, or 0 if `user_id` is null.

    Batches that fit in one task need a single shuffle, which is shared with `prepare`, an optional
    per-batch preprocessing step. Only larger batches use the more expensive salted plan.
    `row_seq` is unique within a batch, so its range identifies oversized batches. On Parquet, this
    check uses file statistics.
    """
    counted = f"({counted}) AND user_id IS NOT NULL"
    max_rows = max_group_rows(rows.sparkSession)

    def count_with_window(df: DataFrame) -> DataFrame:
        frequency = F.expr(f"count_if({counted}) OVER (PARTITION BY {_BATCH_USER_KEY})")
        return prepare(_repartition_by_batch(df)).withColumn(USER_FREQUENCY, frequency)

    def count_with_salt(df: DataFrame) -> DataFrame:
        return _with_salted_user_frequency(prepare(df), counted, max_rows)

    overflow_df = rows.filter(f"row_seq NOT BETWEEN 0 AND {max_rows}").select(
        "batch_id"
    )
    if overflow_df.isEmpty():
        return count_with_window(rows)
    large_ids = [
        row["batch_id"] for row in overflow_df.distinct().take(_MOST_LISTED_BATCHES + 1)
    ]
    if len(large_ids) > _MOST_LISTED_BATCHES:
        return count_with_salt(rows)
    is_large = holds(F.col("batch_id").isin(large_ids))
    return count_with_window(rows.filter(~is_large)).unionByName(
        count_with_salt(rows.filter(is_large))
    )


def _repartition_by_batch(rows: DataFrame) -> DataFrame:
    """Repartition by `batch_id`, scaling the partition count with the row count.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, but these rows expand to
    many times that size in each downstream sort. AQE chooses the partition count only when the
    input fits in one task per core.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(rows.count() / (_ROWS_PER_TASK * num_cores))
    if tasks_per_core > 1:
        return rows.repartition(tasks_per_core * num_cores, "batch_id")
    return rows.repartition("batch_id")


def _with_salted_user_frequency(
    rows: DataFrame, counted: str, bucket_size: int
) -> DataFrame:
    """Aggregate and join on keys salted by `row_seq` bucket to bound the rows per key."""
    keys = ["batch_id", "user_id", "_stretch"]
    salted_df = rows.withColumn("_stretch", F.expr(f"row_seq div {bucket_size}"))
    total = F.sum("count").over(Window.partitionBy("batch_id", "user_id"))
    totals_df = (
        salted_df.filter(counted)
        .groupBy(*keys)
        .count()
        .select(*keys, total.alias("_total"))
    )
    frequency = F.zeroifnull("_total").alias(USER_FREQUENCY)
    return salted_df.join(totals_df, keys, "left").select(*rows.columns, frequency)
