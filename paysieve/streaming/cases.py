"""Sessionize each user's alerts into cases.

Spark's session windows either require a watermark or re-emit every case on each trigger, and they
sort all of a user's alerts in a single task. Instead, a case is stored as one *span* per reason,
holding the case's start and end times and that reason's alert count and total amount. Each new
alert starts as its own span, and spans within the session gap are merged. The cost of a
micro-batch therefore scales with its alerts and the cases they affect.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.execution import checkpoint, run_concurrently
from paysieve.functions.dates import floor_time, seconds
from paysieve.functions.money import money_sum
from paysieve.schemas import LONG, MONEY_TOTAL, TEXT, TIME, build_schema
from paysieve.sources.stored import KeyedTable
from paysieve.streaming.subscribers import AlertSubscriber

_CASE_KEY = ("user_id", "opened_at")
_SESSION_BASE_SCHEMA = build_schema(
    user_id=LONG, opened_at=TIME, last_alert_at=TIME, alerts=LONG
)
_SPAN_SCHEMA = build_schema(
    _SESSION_BASE_SCHEMA, suspicion_reason=TEXT, total_amount=MONEY_TOTAL
)
_CASE_SCHEMA = build_schema(
    _SESSION_BASE_SCHEMA, reasons=LONG, total_amount=MONEY_TOTAL
)


def _as_spans(alerts_df: DataFrame) -> DataFrame:
    return alerts_df.filter("user_id IS NOT NULL").selectExpr(
        "user_id",
        "published_at AS opened_at",
        "published_at AS last_alert_at",
        "1L AS alerts",
        "suspicion_reason",
        "amount AS total_amount",
    )


def _aggregate_spans(spans_df: DataFrame, *group_cols: str) -> DataFrame:
    return spans_df.groupBy("user_id", *group_cols).agg(
        F.min("opened_at").alias("opened_at"),
        F.max("last_alert_at").alias("last_alert_at"),
        F.sum("alerts").alias("alerts"),
        money_sum("total_amount").alias("total_amount"),
    )


def _merge_spans(spans_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's spans that are at most `gap_seconds` apart.

    Spans that start in the same `gap_seconds` time slot always merge, so only one aggregate row
    per slot is sorted. For skewed users, the sort is bounded by the time range, not the alert count.
    """
    slotted_df = spans_df.withColumn("slot", floor_time("opened_at", gap_seconds))
    per_reason_df = _aggregate_spans(slotted_df, "slot", "suspicion_reason")
    user_window = Window.partitionBy("user_id").orderBy("slot")
    previous_end = F.max("last_alert_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_case = previous_end.isNull() | (
        F.col("opened_at") > previous_end + seconds(gap_seconds)
    )
    case_window = Window.partitionBy("user_id", "case_start")
    cases_df = (
        _aggregate_spans(per_reason_df, "slot")
        .withColumn("case_start", F.when(is_new_case, F.col("opened_at")))
        .withColumn("case_start", F.max("case_start").over(user_window))
        .withColumn("case_end", F.max("last_alert_at").over(case_window))
        .select("user_id", "slot", "case_start", "case_end")
    )
    assigned_df = per_reason_df.join(cases_df, ["user_id", "slot"])
    merged_df = _aggregate_spans(
        assigned_df, "case_start", "case_end", "suspicion_reason"
    )
    case_bounds = {"opened_at": F.col("case_start"), "last_alert_at": F.col("case_end")}
    return merged_df.withColumns(case_bounds).select(*_SPAN_SCHEMA.names)


class AlertCases(AlertSubscriber):
    """Maintain one case per session of a user's alerts. A late alert may merge two cases."""

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 1800
    ) -> None:
        super().__init__(spark, folder)
        self.cases = KeyedTable(
            spark, f"{folder}/cases", _CASE_SCHEMA, _CASE_KEY, "opened_at"
        )
        span_key = [*_CASE_KEY, "last_alert_at", "suspicion_reason"]
        self._spans = KeyedTable(
            spark, f"{folder}/spans", _SPAN_SCHEMA, span_key, "last_alert_at"
        )
        self._gap_seconds = gap_seconds

    def update(self, changes_df: DataFrame, epoch: int) -> None:
        affected_users_df = changes_df.groupBy("user_id").agg(
            (F.min("published_at") - seconds(self._gap_seconds)).alias("reach"),
            F.expr("bool_or(weight < 0) AS has_withdrawal"),
        )
        first_day, has_retractions = affected_users_df.selectExpr(
            f"coalesce(unix_date(date(min(reach))), {sys.maxsize})",
            "bool_or(has_withdrawal)",
        ).first()
        days = None if has_retractions else range(first_day, sys.maxsize)
        stored_df = self._spans.read(
            before=epoch, only=affected_users_df.select("user_id"), days=days
        )
        reopened_df = checkpoint(
            stored_df.join(affected_users_df, "user_id").filter(
                "has_withdrawal OR last_alert_at >= reach"
            )
        )
        spans_df = reopened_df.select(*_SPAN_SCHEMA.names).unionByName(
            _as_spans(changes_df)
        )

        # An alert cannot be subtracted from a span, so recompute users with retractions from the log.
        recompute_users_df = affected_users_df.filter("has_withdrawal")
        if has_retractions:
            alerts_df = self.log.standing(
                self.log.entries().join(recompute_users_df, "user_id", "left_semi")
            )
            spans_df = spans_df.join(
                recompute_users_df, "user_id", "left_anti"
            ).unionByName(_as_spans(alerts_df))

        merged_df = checkpoint(_merge_spans(spans_df, self._gap_seconds))
        cases_df = merged_df.groupBy(*_CASE_KEY, "last_alert_at").agg(
            F.sum("alerts").alias("alerts"),
            F.count("*").alias("reasons"),
            money_sum("total_amount").alias("total_amount"),
        )
        run_concurrently(
            self.spark,
            lambda: self._spans.upsert(merged_df, epoch, remove=reopened_df),
            lambda: self.cases.upsert(cases_df, epoch, remove=reopened_df),
        )

    def read(self) -> DataFrame:
        return self.cases.read()
