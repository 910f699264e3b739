"""Completeness profiles and previews of transactions at each stage of screening."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.dates import parse_landing_date, parse_timestamp
from paysieve.functions.money import percentage
from paysieve.operators.dedup import rank_by_count, top_n_per_key
from paysieve.schemas import ARRIVAL_ORDER, TRANSACTION_COLUMNS

_PREVIEW_COLUMNS = ("transaction_id", "amount", "currency", "status")


def profile_columns(
    df: DataFrame,
    stage_filters: Mapping[str, str],
    columns: Sequence[str] = TRANSACTION_COLUMNS,
) -> DataFrame:
    """Profile the data type and null count of `columns` for each stage's SQL filter in one pass."""
    profile_exprs = [
        F.expr(
            f"struct('{stage}' AS stage, count_if({condition}) AS total_rows, array("
            + ", ".join(
                f"count_if({condition} AND `{name}` IS NOT NULL)" for name in columns
            )
            + ") AS filled)"
        )
        for stage, condition in stage_filters.items()
    ]
    dtypes = dict(df.dtypes)
    return (
        df.agg(F.array(*profile_exprs).alias("profiles"))
        .select(F.inline("profiles"))
        .selectExpr(
            "stage", "total_rows", "posexplode(filled) AS (place, non_null_rows)"
        )
        .select(
            "stage",
            F.get(F.lit(list(columns)), "place").alias("column_name"),
            F.get(F.lit([dtypes[name] for name in columns]), "place").alias(
                "data_type"
            ),
            "total_rows",
            "non_null_rows",
            F.expr("total_rows - non_null_rows AS null_rows"),
        )
    )


def profile_stages(raw_df: DataFrame, screened_df: DataFrame) -> DataFrame:
    """Run `profile_columns` on the raw, clean and suspicious rows."""
    stage_filters = {"clean": "true", "suspicious": "suspicion_reason IS NOT NULL"}
    return profile_columns(raw_df, {"raw": "true"}).union(
        profile_columns(screened_df, stage_filters)
    )


def count_nulls_per_batch(
    raw_df: DataFrame, columns: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Return the columns with nulls in each batch, ranked by descending null count."""
    null_counts_sql = ", ".join(
        f"'{name}', count(*) - count(`{name}`)" for name in columns
    )
    return (
        raw_df.groupBy("batch_id")
        .agg(F.count("*").alias("rows"), F.expr(f"map({null_counts_sql}) AS nulls"))
        .selectExpr("batch_id", "rows", "explode(nulls) AS (column_name, null_rows)")
        .filter("null_rows > 0")
        .select(
            "batch_id",
            "column_name",
            "null_rows",
            percentage("null_rows", "rows").alias("null_pct"),
            rank_by_count(["batch_id"], "null_rows", "column_name").alias("position"),
        )
    )


def preview_stages(
    raw_df: DataFrame, screened_df: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the first `limit` raw, clean and suspicious rows of each batch."""
    columns = [*ARRIVAL_ORDER, *_PREVIEW_COLUMNS]
    stages = (
        "IF(suspicion_reason IS NULL, array('clean'), array('clean', 'suspicious'))"
    )
    exploded_df = screened_df.selectExpr(
        *columns, "suspicion_reason", f"explode({stages}) AS stage"
    )
    stage_dfs = [
        raw_df.selectExpr(
            *columns, "string(NULL) AS suspicion_reason", "'raw' AS stage"
        ),
        exploded_df.selectExpr(
            *columns, "IF(stage = 'clean', NULL, suspicion_reason)", "stage"
        ),
    ]
    preview_dfs = [
        top_n_per_key(df, ["batch_id", "stage"], ["row_seq"], limit) for df in stage_dfs
    ]
    return reduce(DataFrame.union, preview_dfs).select(
        "stage",
        "batch_id",
        "position",
        "row_seq",
        *_PREVIEW_COLUMNS,
        "suspicion_reason",
    )


def compute_arrival_delays(raw_df: DataFrame) -> DataFrame:
    """Count rows by payment date and days late, with each date's cumulative completeness."""
    arrivals_df = (
        raw_df.groupBy(
            "batch_id", parse_timestamp("timestamp").cast("date").alias("day")
        )
        .count()
        .groupBy(
            "day", F.datediff(parse_landing_date("batch_id"), "day").alias("days_late")
        )
        .agg(F.sum("count").alias("arrived_rows"))
        .filter("days_late IS NOT NULL")
    )
    day_window = Window.partitionBy("day")
    row_count = F.sum("arrived_rows")
    completeness = row_count.over(day_window.orderBy("days_late")) / row_count.over(
        day_window
    )
    return arrivals_df.withColumn("complete_share", completeness)
