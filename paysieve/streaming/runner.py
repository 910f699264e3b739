"""Start and stop Structured Streaming jobs."""

from __future__ import annotations

import signal
import threading
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paysieve.execution import scratch_scope
from paysieve.session import state_partitions, temporary_settings

# Jobs that never drop late data retain their keys indefinitely, so state is stored in RocksDB.
# They chain stateful operators without a watermark, so Spark's correctness check does not apply.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

# A duplicate JSON key inside one field should invalidate only that field, not the whole message.
_JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# A query copies the session config on start; the original config is restored right afterwards.
_START_LOCK = threading.Lock()


class Source(Protocol):
    """A streaming source: an inbox, a file-based topic or a Kafka topic."""

    def stream(self) -> DataFrame:
        """Return the source as a streaming DataFrame."""


@dataclass(frozen=True)
class Schedule:
    """A job's trigger interval. If None, the job processes the available data and stops."""

    interval_seconds: float | None = 60

    def trigger(self) -> dict[str, str | bool]:
        if self.interval_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.interval_seconds} seconds"}


EVERY_MINUTE = Schedule()
AVAILABLE_NOW = Schedule(None)


def start_job(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    progress: str,
    schedule: Schedule,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its epoch to `batch_handler`.

    `progress` is the checkpoint location. After a failure, the last micro-batch is replayed with
    the same epoch and rows. Scratch tables and checkpoints created by `batch_handler` are cleaned
    up after each micro-batch.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        with scratch_scope(spark):
            batch_handler(batch_df, epoch)

    settings = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": state_partitions(spark),
    }
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        **schedule.trigger()
    )
    with _START_LOCK, temporary_settings(spark, settings | _JSON_SETTINGS):
        return writer.start(outputMode=output_mode, checkpointLocation=progress)


def await_jobs(*jobs: StreamingQuery, stop: threading.Event | None = None) -> None:
    """Block until all jobs terminate, one fails or `stop` is set, then stop every job."""
    running = list(jobs)
    try:
        while running and not (stop and stop.is_set()):
            running = [job for job in running if not job.awaitTermination(timeout=1)]
    finally:
        for job in jobs:
            job.stop()


def serve(*jobs: StreamingQuery) -> None:
    """Wait for the jobs in the main thread and shut down gracefully on SIGINT or SIGTERM."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    ]
    try:
        await_jobs(*jobs, stop=stop_event)
    finally:
        for signum, handler in zip(signals, previous_handlers):
            signal.signal(signum, handler)
