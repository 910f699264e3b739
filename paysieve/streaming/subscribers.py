"""Alert topic subscribers that never drop late data.

Each stores its checkpoint and tables in its own directory, so they run independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paysieve.execution import checkpoint, run_concurrently
from paysieve.functions.dates import floor_time
from paysieve.functions.money import money_sum
from paysieve.schemas import ALERT_MESSAGE, LONG, MONEY_TOTAL, TEXT, TIME, build_schema
from paysieve.sources.stored import EventLog, KeyedTable
from paysieve.streaming.arrivals import ArrivalLog, deduplicate_by_key
from paysieve.streaming.messages import ALERT, decode_alerts
from paysieve.streaming.runner import EVERY_MINUTE, Schedule, Source, start_job


class AlertSubscriber:
    """Emit one alert per transaction, using the valid message with the lowest `message_id`.

    Invalid messages are deduplicated and written to `dead_letters`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.log = ArrivalLog(
            spark, f"{folder}/alerts", ALERT, ["message_id"], time="published_at"
        )
        self.dead_letters = EventLog(
            spark, f"{folder}/dead_letters", ALERT_MESSAGE, "published_at"
        )

    def start(self, topic: Source, schedule: Schedule = EVERY_MINUTE) -> StreamingQuery:
        decoded_df = decode_alerts(topic.stream()).selectExpr(
            *ALERT.names,
            "IF(is_valid, NULL, message_id) AS invalid_id",
            "IF(is_valid, NULL, payload) AS payload",
        )
        deduped_df = deduplicate_by_key(
            decoded_df, ["transaction_id", "invalid_id"], ["message_id"]
        )
        return start_job(deduped_df, self.handle, f"{self.folder}/_progress", schedule)

    def handle(self, batch_df: DataFrame, epoch: int) -> None:
        batch_df = checkpoint(batch_df)
        valid_df = batch_df.filter("invalid_id IS NULL")
        invalid_df = batch_df.filter("invalid_id IS NOT NULL")
        run_concurrently(
            self.spark,
            lambda: self.dead_letters.append(invalid_df, epoch),
            lambda: self.update(self.log.record(valid_df, epoch), epoch),
        )

    def update(self, changes_df: DataFrame, epoch: int) -> None:
        """Hook for subclasses to apply new and retracted alerts to their output table."""

    def read(self) -> DataFrame:
        """Return the subscriber's current result."""
        return self.log.standing(self.log.entries())


class AlertTotals(AlertSubscriber):
    """Maintain the alert count and total amount per group.

    `add_group_columns` adds the grouping columns, the first of which must be a timestamp. Each
    micro-batch reads stored totals only for the days it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key_schema: StructType,
        add_group_columns: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, folder)
        schema = build_schema(key_schema, alerts=LONG, total_amount=MONEY_TOTAL)
        self.totals = KeyedTable(
            spark, f"{folder}/totals", schema, key_schema.names, key_schema.names[0]
        )
        self._classify = add_group_columns

    def update(self, changes_df: DataFrame, epoch: int) -> None:
        keys = self.totals.keys
        deltas_df = self._classify(changes_df).selectExpr(
            *keys, "weight AS alerts", "weight * amount AS total_amount"
        )
        totals_df = (
            deltas_df.unionByName(
                self.totals.read(before=epoch, only=deltas_df.select(*keys))
            )
            .groupBy(*keys)
            .agg(
                F.sum("alerts").alias("alerts"),
                money_sum("total_amount").alias("total_amount"),
            )
        )
        self.totals.upsert(totals_df, epoch)

    def read(self) -> DataFrame:
        return self.totals.read().filter("alerts > 0")


def minute_totals(spark: SparkSession, folder: str) -> AlertTotals:
    """Create a subscriber that aggregates alerts by the minute they were published."""

    def add_group_columns(alerts_df: DataFrame) -> DataFrame:
        return alerts_df.withColumn("minute_start", floor_time("published_at", 60))

    return AlertTotals(
        spark, folder, build_schema(minute_start=TIME), add_group_columns
    )


def hourly_dashboard(
    spark: SparkSession, folder: str, read_accounts: Callable[[], DataFrame]
) -> AlertTotals:
    """Create a subscriber that aggregates alerts by hour, reason, account country and KYC level.

    Accounts are reloaded for each micro-batch.
    """

    def add_group_columns(alerts_df: DataFrame) -> DataFrame:
        accounts_df = read_accounts().selectExpr(
            "user_id", "upper(country) AS country", "lower(kyc_level) AS kyc_level"
        )
        hourly_df = alerts_df.withColumn("hour_start", floor_time("published_at", 3600))
        return hourly_df.join(accounts_df, "user_id", "left")

    key_schema = build_schema(
        hour_start=TIME, suspicion_reason=TEXT, country=TEXT, kyc_level=TEXT
    )
    return AlertTotals(spark, folder, key_schema, add_group_columns)
