"""Ordered deduplication and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `n` rows per key by `order`, ranked from 1. Null keys compare as equal.

    For `n` up to 1000, Spark also applies the limit before the shuffle, so each task shuffles at
    most `n` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n:d}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order` (`dropDuplicates` keeps any row)."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def rank_by_count(keys: Sequence[str], count_col: str, tiebreak_col: str) -> Column:
    """Rank aggregated rows from 1 by descending `count_col`, partitioned by `keys`."""
    return F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(count_col), tiebreak_col)
    )
