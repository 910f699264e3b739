"""Surrogate key generation without a global sort."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.session import max_group_rows


def with_surrogate_keys(
    df: DataFrame,
    key_col: str,
    natural_key: Sequence[str],
    row_count: int,
    highest_used: int,
) -> DataFrame:
    """Add `key_col`, a unique integer surrogate key greater than `highest_used`.

    Rows are hashed by `natural_key` into buckets that each fit in one task, and keys are
    interleaved across buckets. The keys have few gaps and are deterministic across task retries.
    """
    n_buckets = max(math.ceil(row_count / max_group_rows(df.sparkSession)), 1)
    index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*natural_key))
        .cast("long")
        - 1
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*natural_key), F.lit(n_buckets)))
        .withColumn(key_col, index * n_buckets + F.col("_lane") + highest_used + 1)
        .drop("_lane")
    )
