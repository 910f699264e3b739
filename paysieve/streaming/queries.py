"""Queries that replay the input tables through the streaming jobs, restarting between deliveries."""

from __future__ import annotations

import time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.execution import run_concurrently, create_scratch_dir, written
from paysieve.lake.raw_zone import BATCH_NAME_SQL
from paysieve.lake.zones import ZONES, Lake
from paysieve.schemas import ARRIVAL_ORDER
from paysieve.sources.tables import read_raw, read_table
from paysieve.streaming import subscribers
from paysieve.streaming.batches import (
    AlertPublisher,
    ContinuousLoading,
    ContinuousScreening,
)
from paysieve.streaming.cases import AlertCases
from paysieve.streaming.closed_minutes import ClosedMinuteMetrics
from paysieve.streaming.inbox import Inbox, replay
from paysieve.streaming.messages import PUBLISHED_MESSAGE, decode_alerts
from paysieve.streaming.monitors import (
    DailyLimitMonitor,
    RecoveryMonitor,
    VelocityMonitor,
)
from paysieve.streaming.runner import AVAILABLE_NOW, await_jobs
from paysieve.warehouse.model import DIM_MERCHANTS, DIM_USERS
from paysieve.warehouse.store import Warehouse


def _run_subscriber(
    data_dir: str, subscriber: subscribers.AlertSubscriber
) -> DataFrame:
    replay(
        read_table(subscriber.spark, data_dir, "alert_messages"),
        "message_id",
        subscriber.start,
    )
    return subscriber.read()


def _run_monitor(
    raw_df: DataFrame, monitor: VelocityMonitor | RecoveryMonitor | DailyLimitMonitor
) -> DataFrame:
    replay(
        raw_df.select(*dict.fromkeys(["batch_id", *monitor.COLUMNS])),
        "batch_id",
        monitor.start,
    )
    return monitor.read()


def stream_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen batches on arrival and return both lake zones, which match the batch job's output."""
    lake = Lake(spark, create_scratch_dir(spark))
    replay(read_raw(spark, data_dir), "batch_id", ContinuousScreening(lake).start)
    output_cols = [
        "transaction_id",
        "user_id",
        "amount",
        "status",
        "timestamp",
        "suspicion_reason",
    ]
    return lake.snapshot().screened().select(*ARRIVAL_ORDER, "zone", *output_cols)


def stream_alert_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON alert per flagged row and return the messages with their decoded fields."""
    topic = Inbox(spark, create_scratch_dir(spark), PUBLISHED_MESSAGE)
    publisher = AlertPublisher(topic, progress=create_scratch_dir(spark))
    replay(read_raw(spark, data_dir), "batch_id", publisher.start)
    decoded_cols = [
        "transaction_id",
        "amount",
        "payment_time AS timestamp",
        "suspicion_reason",
    ]
    return decode_alerts(topic.read()).selectExpr(
        *ARRIVAL_ORDER, "topic", "payload", *decoded_cols
    )


def _count_stored_per_batch(
    batches_df: DataFrame, lake: Lake, topic: Inbox
) -> DataFrame:
    snapshot = lake.snapshot()
    stores = {zone.counted_as: snapshot.read(zone) for zone in ZONES} | {
        "alerts": topic.read()
    }
    labeled_dfs = [
        df.selectExpr("batch_id", f"'{name}' AS store") for name, df in stores.items()
    ]
    combined_df = reduce(
        DataFrame.union, labeled_dfs, batches_df.selectExpr("batch_id", "'' AS store")
    )
    count_exprs = [F.count_if(F.col("store") == name).alias(name) for name in stores]
    return combined_df.groupBy("batch_id").agg(*count_exprs)


def stream_object_store_inbox(
    spark: SparkSession, data_dir: str, cutover: str = "20260101"
) -> DataFrame:
    """Count stored rows and alerts per batch, before and after partial deliveries are completed."""
    raw_df = read_raw(spark, data_dir)
    batches_df = written(
        raw_df.selectExpr("batch_id", f"{BATCH_NAME_SQL} AS name").distinct()
    )
    lake = Lake(spark, create_scratch_dir(spark))
    inbox = Inbox(spark, create_scratch_dir(spark), raw_df.schema)
    topic = Inbox(spark, create_scratch_dir(spark), PUBLISHED_MESSAGE)
    jobs = [
        ContinuousScreening(lake),
        AlertPublisher(topic, progress=create_scratch_dir(spark)),
    ]
    odd_df = raw_df.filter("row_seq % 2 <> 0")
    even_df = raw_df.filter("row_seq % 2 = 0")
    delivery_name = F.expr(BATCH_NAME_SQL)
    phase_dfs = []
    for in_phase in (F.col("batch_id") < cutover, F.col("batch_id") >= cutover):
        uploads = (
            [] if phase_dfs else [partial(inbox.upload, odd_df, delivery_name, "odd")]
        )
        run_concurrently(
            spark,
            *uploads,
            partial(inbox.upload, even_df.filter(in_phase), delivery_name, "even"),
        )
        inbox.complete_all(
            name for _, name in batches_df.filter(in_phase).toLocalIterator()
        )
        await_jobs(*[job.start(inbox, AVAILABLE_NOW) for job in jobs])
        counts_df = _count_stored_per_batch(batches_df, lake, topic)
        phase_dfs.append(
            written(counts_df.select(F.lit(len(phase_dfs) + 1).alias("phase"), "*"))
        )
    return reduce(DataFrame.union, phase_dfs)


def stream_alert_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised by a subscriber, with redeliveries deduplicated by transaction."""
    return _run_subscriber(
        data_dir, subscribers.AlertSubscriber(spark, create_scratch_dir(spark))
    )


def stream_fraud_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running alert totals per minute, including updates from late messages."""
    return _run_subscriber(
        data_dir, subscribers.minute_totals(spark, create_scratch_dir(spark))
    )


def stream_alert_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running alert totals by hour, reason, account country and verification level."""
    read_accounts = partial(read_table, spark, data_dir, "user_accounts")
    dashboard = subscribers.hourly_dashboard(
        spark, create_scratch_dir(spark), read_accounts
    )
    return _run_subscriber(data_dir, dashboard)


def stream_alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's alerts with a 30-minute gap, so one analyst can review them as a case."""
    return _run_subscriber(data_dir, AlertCases(spark, create_scratch_dir(spark)))


def stream_closed_minute_metrics(
    spark: SparkSession, data_dir: str, memory_seconds: int = 24 * 3600
) -> DataFrame:
    """Return finalized alert totals per minute, with late and pending alerts counted separately."""
    create_job = partial(
        ClosedMinuteMetrics,
        spark,
        create_scratch_dir(spark),
        memory_seconds=memory_seconds,
    )
    messages_df = read_table(spark, data_dir, "alert_messages")
    topic = replay(messages_df, "message_id", create_job().start, deliveries=5)
    # Simulate an idle topic for the full dedup retention period to close the last windows.
    flush_job = create_job(now=lambda: time.time() + memory_seconds)
    await_jobs(flush_job.start(topic, AVAILABLE_NOW))
    return flush_job.read()


def stream_user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute sliding windows in which a user had over five transactions, across batches."""
    return _run_monitor(
        read_raw(spark, data_dir), VelocityMonitor(spark, create_scratch_dir(spark))
    )


def stream_decline_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each decline to the next approval within ten minutes, a common card testing pattern."""
    return _run_monitor(
        read_raw(spark, data_dir), RecoveryMonitor(spark, create_scratch_dir(spark))
    )


def stream_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily limit breaches and the payment that first exceeded the limit."""
    read_accounts = partial(read_table, spark, data_dir, "user_accounts")
    monitor = DailyLimitMonitor(spark, create_scratch_dir(spark), read_accounts)
    return _run_monitor(read_raw(spark, data_dir), monitor)
