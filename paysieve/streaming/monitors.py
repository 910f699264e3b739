"""Stateful monitors that track users across batches of raw rows, including arbitrarily late data.

Each stores its checkpoint and tables in its own directory. `COLUMNS` lists its required columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.execution import checkpoint
from paysieve.fraud.sequences import (
    PAYMENT_ORDER,
    find_decline_recoveries,
    find_limit_breaches,
)
from paysieve.functions.dates import seconds_since_origin
from paysieve.operators.joins import broadcast_if_small
from paysieve.schemas import (
    ARRIVAL_ORDER,
    CLEAN_TRANSACTION,
    DATE,
    INT,
    LONG,
    MONEY_TOTAL,
    TEXT,
    TIME,
    build_schema,
    select_fields,
)
from paysieve.screening.cleaning import standardize
from paysieve.sources.stored import EventLog, KeyedTable, get_day_partitions
from paysieve.streaming.arrivals import ArrivalLog, deduplicate_rows, deduplicate_by_key
from paysieve.streaming.runner import EVERY_MINUTE, Schedule, Source, start_job


def _read_standardized_stream(source: Source, columns: Sequence[str]) -> DataFrame:
    return standardize(source.stream().select(*columns))


class VelocityMonitor:
    """Flag sliding windows in which a user's distinct transaction count exceeds `threshold`."""

    COLUMNS = ("transaction_id", "user_id", "timestamp")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = 5,
        window_duration: str = "60 seconds",
        slide_duration: str = "30 seconds",
    ) -> None:
        self.folder = folder
        self._more_than = threshold
        self._periods = F.window("timestamp", window_duration, slide_duration)
        schema = build_schema(user_id=LONG, period_start=TIME, transactions=LONG)
        keys = ["user_id", "period_start"]
        self.flagged = KeyedTable(
            spark, f"{folder}/flagged", schema, keys, "period_start"
        )

    def start(
        self, source: Source, schedule: Schedule = EVERY_MINUTE
    ) -> StreamingQuery:
        windowed_df = (
            _read_standardized_stream(source, self.COLUMNS)
            .dropna()
            .select(
                "user_id",
                self._periods["start"].alias("period_start"),
                "transaction_id",
            )
        )
        flagged_df = (
            deduplicate_rows(windowed_df)
            .groupBy(*self.flagged.keys)
            .agg(F.count("*").alias("transactions"))
            .filter(F.col("transactions") > self._more_than)
        )
        return start_job(flagged_df, self.handle, f"{self.folder}/_progress", schedule)

    def handle(self, flagged_df: DataFrame, epoch: int) -> None:
        self.flagged.upsert(flagged_df, epoch)

    def read(self) -> DataFrame:
        return self.flagged.read()


class RecoveryMonitor:
    """Match each decline to the next approval by event time, regardless of arrival order.

    A stream-stream join would require a watermark and would match every decline to every nearby
    approval. Instead, attempts are persisted and each micro-batch reprocesses only the declines
    in the time slots that its rows can affect.
    """

    COLUMNS = ("transaction_id", "user_id", "merchant_id", "timestamp", "status")

    def __init__(
        self, spark: SparkSession, folder: str, within_seconds: int = 600
    ) -> None:
        self.folder = folder
        self._within_seconds = within_seconds
        attempt_schema = select_fields(CLEAN_TRANSACTION, self.COLUMNS)
        self._attempts = EventLog(
            spark, f"{folder}/attempts", attempt_schema, "timestamp", ["user_id"]
        )
        decline_schema = build_schema(
            transaction_id=TEXT, user_id=LONG, merchant_id=LONG, declined_at=TIME
        )
        pair_schema = build_schema(decline_schema, approved_id=TEXT, approved_at=TIME)
        self.pairs = KeyedTable(
            spark, f"{folder}/pairs", pair_schema, decline_schema.names, "declined_at"
        )

    def start(
        self, source: Source, schedule: Schedule = EVERY_MINUTE
    ) -> StreamingQuery:
        attempts_df = _read_standardized_stream(source, self.COLUMNS).dropna()
        completed_df = attempts_df.filter("status IN ('approved', 'declined')")
        return start_job(
            completed_df, self.handle, f"{self.folder}/_progress", schedule
        )

    def handle(self, attempts_df: DataFrame, epoch: int) -> None:
        new_df = self._attempts.append(attempts_df, epoch)
        slot = F.floor(seconds_since_origin("timestamp") / self._within_seconds)
        stored_df = self._attempts.read(
            days=get_day_partitions(new_df, "timestamp", 4 * self._within_seconds)
        )

        def find_nearby_attempts(
            status: str, reference_df: DataFrame, slot_offset: int
        ) -> DataFrame:
            slots_df = reference_df.select(
                "user_id",
                "merchant_id",
                F.explode(F.array(slot, slot + slot_offset)).alias("slot"),
            )
            candidates_df = stored_df.filter(F.col("status") == status).withColumn(
                "slot", slot
            )
            return candidates_df.join(
                broadcast_if_small(slots_df.distinct()), slots_df.columns, "left_semi"
            )

        declines_df = checkpoint(
            find_nearby_attempts("declined", new_df, slot_offset=-1)
        )
        affected_df = declines_df.unionByName(
            find_nearby_attempts("approved", declines_df, slot_offset=1)
        )
        self.pairs.upsert(
            find_decline_recoveries(affected_df, self._within_seconds), epoch
        )

    def read(self) -> DataFrame:
        return self.pairs.read()


class DailyLimitMonitor:
    """Report the days on which a user's approved payments exceed the account's daily limit.

    Accounts are reloaded for each micro-batch.
    """

    COLUMNS = (*ARRIVAL_ORDER, *PAYMENT_ORDER, "user_id", "amount", "status")

    def __init__(
        self, spark: SparkSession, folder: str, read_accounts: Callable[[], DataFrame]
    ) -> None:
        self.folder = folder
        self._read_accounts = read_accounts
        payment_schema = select_fields(CLEAN_TRANSACTION, self.COLUMNS)
        self._log = ArrivalLog(
            spark, f"{folder}/payments", payment_schema, ARRIVAL_ORDER, time="timestamp"
        )
        breach_schema = build_schema(
            user_id=LONG,
            day=DATE,
            daily_limit=INT,
            payments=LONG,
            total_amount=MONEY_TOTAL,
            crossing_id=TEXT,
        )
        self.breaches = KeyedTable(
            spark, f"{folder}/breaches", breach_schema, ["user_id", "day"], "day"
        )

    def start(
        self, source: Source, schedule: Schedule = EVERY_MINUTE
    ) -> StreamingQuery:
        transactions_df = _read_standardized_stream(source, self.COLUMNS).filter(
            "transaction_id IS NOT NULL"
        )
        deduplicated_df = deduplicate_by_key(
            transactions_df, ["transaction_id"], ARRIVAL_ORDER
        )
        return start_job(
            deduplicated_df, self.handle, f"{self.folder}/_progress", schedule
        )

    def handle(self, batch_df: DataFrame, epoch: int) -> None:
        """Recompute limit breaches for each user and day affected by the new payments."""
        changes_df = _get_approved_payments(
            self._log.record(checkpoint(batch_df), epoch)
        )
        affected_keys_df = broadcast_if_small(
            changes_df.select(*self.breaches.keys).distinct()
        )
        entries_df = _get_approved_payments(
            self._log.entries(get_day_partitions(changes_df, "day"))
        )
        payments_df = self._log.standing(
            entries_df.join(affected_keys_df, self.breaches.keys, "left_semi")
        )
        previous_df = self.breaches.read(before=epoch, only=affected_keys_df)
        self.breaches.upsert(
            find_limit_breaches(payments_df, self._read_accounts()),
            epoch,
            remove=previous_df,
        )

    def read(self) -> DataFrame:
        return self.breaches.read()


def _get_approved_payments(df: DataFrame) -> DataFrame:
    approved_df = df.filter("status = 'approved'").dropna()
    return approved_df.withColumn("day", F.col("timestamp").cast("date"))
