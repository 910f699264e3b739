"""Skew-tolerant ordered window aggregations.

A window partitioned by user sorts each user's rows in a single task, and one user may account for
a third of all payments. `look_back` returns the same results as such a window, and uses one for
non-skewed groups. Groups larger than `spark.paysieve.maxGroupRows` are range-partitioned into
slices. Each slice is scanned independently, and a one-row summary per slice carries the state
across slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paysieve.execution import checkpoint, written
from paysieve.operators.joins import join_on, broadcast_if_small
from paysieve.session import max_group_rows

# Any group outside the 1,000 largest holds under 0.1% of the rows, so it needs no slicing.
_MAX_SKEWED_GROUPS = 1_000
_FEWEST_SLICES, _MOST_SLICES = 8, 20_000
_SAMPLED_ROWS_AT_LIMIT = 200


@dataclass(frozen=True)
class LastValue:
    """The last non-null `value` in the preceding rows, or null if there is none."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(window)

    def of_slice(self, sort_key: Column, reverse: bool) -> Column:
        agg_func = F.min_by if reverse else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))

    @staticmethod
    def combine(within_slice: Column, carryover: Column) -> Column:
        return F.coalesce(within_slice, carryover)


@dataclass(frozen=True)
class RunningTotal:
    """The sum of `value` over the preceding rows, or 0 if there are none."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(self.value).over(window), F.lit(0))

    def of_slice(self, sort_key: Column, reverse: bool) -> Column:
        return F.sum(self.value)

    @staticmethod
    def combine(within_slice: Column, carryover: Column) -> Column:
        return within_slice + carryover


Measures = Mapping[str, LastValue | RunningTotal]


def look_back(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: Measures,
    reverse: bool = False,
) -> DataFrame:
    """Add columns that aggregate the preceding rows in each row's group.

    Args:
        df: Input DataFrame. Its key columns are scanned an extra time to detect skewed groups.
        keys: Grouping columns; nulls compare equal. If empty, all rows form a single group.
        order_by: Sort columns. They must order each group without ties.
        steps: Mappings of output column name to measure. A step may reference columns added by
            earlier steps.
        reverse: Scan each group in descending order, aggregating the following rows instead.
    """
    scan = _LookBackScan(keys, order_by, steps, reverse)
    if not keys:
        df = written(df)
        return scan.in_slices(df, df.count())
    group_hash = F.xxhash64(*keys)
    skewed_sizes = _estimate_skewed_groups(df, group_hash)
    if not skewed_sizes:
        return scan.whole(df)
    df = written(df)
    is_skewed = group_hash.isin(list(skewed_sizes))
    sliced_df = scan.in_slices(df.filter(is_skewed), sum(skewed_sizes.values()))
    return scan.whole(df.filter(~is_skewed)).unionByName(sliced_df)


def _estimate_skewed_groups(df: DataFrame, group_hash: Column) -> dict[int, float]:
    """Estimate skewed group sizes from a sample. Estimation errors only affect performance."""
    max_rows = max_group_rows(df.sparkSession)
    fraction = min(_SAMPLED_ROWS_AT_LIMIT / max_rows, 1.0)
    sizes_df = df.sample(fraction, seed=0).groupBy(group_hash.alias("group")).count()
    skewed_df = sizes_df.filter(F.col("count") > max_rows * fraction).orderBy(
        F.desc("count")
    )
    return {
        row["group"]: row["count"] / fraction
        for row in skewed_df.take(_MAX_SKEWED_GROUPS)
    }


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_measures(df: DataFrame, step: Measures, window: WindowSpec) -> DataFrame:
    return df.withColumns(
        {name: measure.over(window) for name, measure in step.items()}
    )


@dataclass(frozen=True)
class _LookBackScan:
    """Executes `look_back` with either a plain window or range-partitioned slices."""

    keys: Sequence[str]
    order: Sequence[str]
    steps: Sequence[Measures]
    reverse: bool

    def whole(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = _with_measures(
                df, step, _preceding_rows_window(self.keys, self._direction())
            )
        return df

    def in_slices(self, df: DataFrame, row_count: float) -> DataFrame:
        required_slices = math.ceil(row_count / max_group_rows(df.sparkSession))
        num_slices = min(max(required_slices, _FEWEST_SLICES), _MOST_SLICES)
        # Range boundaries are resampled on every evaluation; checkpoint to keep them stable.
        partitioned_df = df.repartitionByRange(
            num_slices, *self.keys, *self._direction()
        )
        df = checkpoint(partitioned_df.withColumn("_slice", F.spark_partition_id()))
        slice_keys = ["_slice", *self.keys]
        for step in self.steps:
            carryover_df = broadcast_if_small(self._carried_into_slices(df, step))
            scanned_df = _with_measures(
                df, step, _preceding_rows_window(slice_keys, self._direction())
            )
            combined = {
                name: measure.combine(F.col(name), F.col("_carried")[name])
                for name, measure in step.items()
            }
            df = (
                join_on(scanned_df, carryover_df, slice_keys)
                .withColumns(combined)
                .drop("_carried")
            )
        return df.drop("_slice")

    def _carried_into_slices(self, df: DataFrame, step: Measures) -> DataFrame:
        """For each group and slice, compute the step's measures over all preceding slices."""
        sort_key = F.struct(*self.order)
        summary_df = df.groupBy("_slice", *self.keys).agg(
            *[
                measure.of_slice(sort_key, self.reverse).alias(name)
                for name, measure in step.items()
            ]
        )
        summary_step = {
            name: replace(measure, value=F.col(name)) for name, measure in step.items()
        }
        carryover_df = _with_measures(
            summary_df, summary_step, _preceding_rows_window(self.keys, ["_slice"])
        )
        return carryover_df.select(
            "_slice", *self.keys, F.struct(*step).alias("_carried")
        )

    def _direction(self) -> list[Column]:
        return [F.desc(name) if self.reverse else F.asc(name) for name in self.order]


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_id: str,
    version_id: str,
) -> DataFrame:
    """Left-join each event to the latest version with the same keys at or before its `time_col`.

    Key matching is null-safe, and timestamp ties are broken by the highest `version_id`. Both
    inputs are unioned into a single timeline, so each event matches at most one version.
    """
    value_cols = [name for name in versions_df.columns if name not in (*keys, time_col)]
    timeline_df = events_df.withColumn("_is_event", F.lit(True)).unionByName(
        versions_df.filter(F.col(time_col).isNotNull()).select(
            *keys,
            time_col,
            F.lit(False).alias("_is_event"),
            F.col(version_id).alias("_version_id"),
            F.struct(*value_cols).alias("_version"),
        ),
        allowMissingColumns=True,
    )
    order_by = [time_col, "_is_event", "_version_id", event_id]
    matched_df = look_back(
        timeline_df, keys, order_by, {"_match": LastValue(F.col("_version"))}
    )
    return matched_df.filter("_is_event").select(*events_df.columns, "_match.*")
