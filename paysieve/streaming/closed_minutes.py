"""Per-minute fraud metrics that are final once emitted, computed with bounded state.

Spark's watermark tracks the maximum event time seen. A single message from a producer whose clock
is hours ahead would close hours of windows, and on an idle topic the last windows would never
close. This job therefore maintains its own event-time clock, along with the open windows' totals.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import StreamingQuery

from paysieve.execution import checkpoint, run_concurrently
from paysieve.functions.dates import floor_time
from paysieve.functions.logic import holds
from paysieve.functions.money import money_sum
from paysieve.operators.dedup import first_per_key
from paysieve.schemas import LONG, MONEY_TOTAL, TEXT, TIME, build_schema
from paysieve.sources.stored import EventLog
from paysieve.streaming.messages import ALERT, decode_alerts
from paysieve.streaming.runner import EVERY_MINUTE, Schedule, Source, start_job

_DAY_SECONDS = 24 * 3600
_MINUTE_TOTALS_SCHEMA = build_schema(
    minute_start=TIME, alerts=LONG, total_amount=MONEY_TOTAL
)
_SEEN_TRANSACTION_SCHEMA = build_schema(transaction_id=TEXT, seen_at=TIME)
_CLOCK_SCHEMA = build_schema(reading=LONG, stamps=ArrayType(LONG), set_at=LONG)


class EventTimeClock(NamedTuple):
    """Monotonic clock that tracks the topic's publish time, in Unix seconds.

    `stamps` holds the most recent alerts' timestamps. `set_at` is the last update's wall-clock time.
    """

    reading: int | None = None
    stamps: Sequence[int] = ()
    set_at: int | None = None

    def after_alerts(
        self, timestamps: Sequence[int], quorum: int, now: int
    ) -> EventTimeClock:
        """Advance to the latest time reached by `quorum` of the last `2 * quorum - 1` alerts."""
        timestamps = [*self.stamps, *timestamps][1 - 2 * quorum :]
        quorum_time = sorted(timestamps)[-quorum] if len(timestamps) >= quorum else None
        return EventTimeClock(self._towards(quorum_time, now), timestamps, now)

    def after_silence(self, idle_seconds: int, now: int) -> EventTimeClock:
        """Advance by the elapsed wall-clock time once the topic has been idle for `idle_seconds`."""
        if not self.stamps or now - self.set_at < idle_seconds:
            return self
        base_time = min(self.stamps) if self.reading is None else self.reading
        return EventTimeClock(
            self._towards(base_time + now - self.set_at, now), self.stamps, now
        )

    def _towards(self, target: int | None, now: int) -> int | None:
        if target is None:
            return self.reading
        return (
            min(target, now)
            if self.reading is None
            else max(self.reading, min(target, now))
        )


class ClosedMinuteMetrics:
    """Emit each one-minute window once the `EventTimeClock` is `delay_seconds` past its end.

    Alerts for closed windows are routed to `late`. A future-dated alert stays pending in its window
    without advancing the clock. Transactions are deduplicated for `memory_seconds` of event time.
    `now` returns the wall-clock time in Unix seconds, on the same time base as the producers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delay_seconds: int = 120,
        memory_seconds: int = _DAY_SECONDS,
        quorum: int = 5,
        idle_seconds: int = 120,
        now: Callable[[], float] = time.time,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.delay_seconds = delay_seconds
        self.memory_seconds = memory_seconds
        self.quorum = quorum
        self.idle_seconds = idle_seconds
        self.now = now
        self.minutes = EventLog(
            spark, f"{folder}/minutes", _MINUTE_TOTALS_SCHEMA, "minute_start"
        )
        self.late = EventLog(spark, f"{folder}/late_alerts", ALERT, "published_at")
        self._seen = EventLog(
            spark, f"{folder}/seen", _SEEN_TRANSACTION_SCHEMA, "seen_at"
        )
        self._open = EventLog(
            spark, f"{folder}/open_minutes", _MINUTE_TOTALS_SCHEMA, "minute_start"
        )
        self._clocks = EventLog(spark, f"{folder}/clock", _CLOCK_SCHEMA, time=None)

    def start(self, topic: Source, schedule: Schedule = EVERY_MINUTE) -> StreamingQuery:
        """Consume `topic`. An empty heartbeat row per trigger keeps batches running when it is idle."""
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        heartbeat_df = rate_reader.load(rowsPerBatch=1, numPartitions=1)
        messages_df = topic.stream().unionByName(
            heartbeat_df.select(), allowMissingColumns=True
        )
        return start_job(messages_df, self.handle, f"{self.folder}/_progress", schedule)

    def handle(self, messages_df: DataFrame, epoch: int) -> None:
        previous_clock = EventTimeClock(*self._clocks.previous(epoch).first() or ())
        new_alerts_df = self._new_alerts(messages_df, previous_clock, epoch)
        latest_df = new_alerts_df.orderBy(F.desc("message_id")).select(
            _to_epoch_seconds("published_at")
        )
        if timestamps := [ts for (ts,) in reversed(latest_df.take(2 * self.quorum))]:
            clock = previous_clock.after_alerts(
                timestamps, self.quorum, int(self.now())
            )
        else:
            clock = previous_clock.after_silence(self.idle_seconds, int(self.now()))

        on_time_df = new_alerts_df.filter(~self._is_closed(previous_clock))
        minute_totals_df = checkpoint(
            on_time_df.selectExpr(
                "minute_start", "1L AS alerts", "amount AS total_amount"
            )
            .unionByName(self._open.previous(epoch))
            .groupBy("minute_start")
            .agg(
                F.sum("alerts").alias("alerts"),
                money_sum("total_amount").alias("total_amount"),
            )
        )
        clock_cols = [
            F.lit(clock.reading),
            F.lit(list(clock.stamps)),
            F.lit(clock.set_at),
        ]
        seen_at = F.greatest("published_at", _time(previous_clock.reading))
        outputs = {
            self.minutes: minute_totals_df.filter(self._is_closed(clock)),
            self._open: minute_totals_df.filter(~self._is_closed(clock)),
            self.late: new_alerts_df.filter(self._is_closed(previous_clock)),
            self._seen: new_alerts_df.withColumn("seen_at", seen_at),
            self._clocks: self.spark.range(1, numPartitions=1)
            .select(*clock_cols)
            .toDF(*_CLOCK_SCHEMA.names),
        }
        append_tasks = [partial(log.append, df, epoch) for log, df in outputs.items()]
        run_concurrently(self.spark, *append_tasks)

    def read(self) -> DataFrame:
        """Return per-minute totals of emitted alerts, late alerts and alerts in open windows."""
        (last_epoch,) = self._clocks.read(with_part=True).agg(F.max("part")).first()
        pending_df = self._open.previous((last_epoch or 0) + 1).selectExpr(
            "minute_start", "alerts pending"
        )
        minute_start = floor_time("published_at", 60).alias("minute_start")
        late_df = self.late.read().select(
            minute_start, F.lit(1).alias("late"), "amount"
        )
        return (
            self.minutes.read()
            .unionByName(pending_df, allowMissingColumns=True)
            .unionByName(late_df, allowMissingColumns=True)
            .groupBy("minute_start")
            .agg(
                F.zeroifnull(F.sum("alerts")).alias("alerts"),
                money_sum("total_amount").alias("total_amount"),
                F.count("late").alias("late_alerts"),
                money_sum("amount").alias("late_amount"),
                F.zeroifnull(F.sum("pending")).alias("pending_alerts"),
            )
        )

    def _new_alerts(
        self, messages_df: DataFrame, clock: EventTimeClock, epoch: int
    ) -> DataFrame:
        """Return the first valid alert per transaction not in the dedup state, with `minute_start`."""
        if clock.reading is None:
            seen_df = self._seen.read(before=epoch)
        else:
            retention_cutoff = clock.reading - self.memory_seconds
            recent_df = self._seen.read(
                epoch, days=range(retention_cutoff // _DAY_SECONDS, sys.maxsize)
            )
            seen_df = recent_df.filter(F.col("seen_at") >= _time(retention_cutoff))
        alerts_df = checkpoint(
            decode_alerts(messages_df).select(*ALERT.names, "is_valid")
        )
        deduplicated_df = first_per_key(
            alerts_df.filter("is_valid"), ["transaction_id"], ["message_id"]
        )
        new_alerts_df = deduplicated_df.join(seen_df, "transaction_id", "left_anti")
        return checkpoint(
            new_alerts_df.withColumn("minute_start", floor_time("published_at", 60))
        )

    def _is_closed(self, clock: EventTimeClock) -> Column:
        return holds(
            _to_epoch_seconds("minute_start") + 60 + self.delay_seconds
            <= F.lit(clock.reading)
        )


# Both conversions treat timestamps as UTC, regardless of the session time zone.
def _to_epoch_seconds(timestamp_col: str) -> Column:
    return F.expr(f"bigint({timestamp_col} - TIMESTAMP_NTZ '1970-01-01')")


def _time(epoch_seconds: int | None) -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr("INTERVAL '1' SECOND") * F.lit(
        epoch_seconds
    )
