"""Subcommands for the streaming jobs."""

from __future__ import annotations

from argparse import Namespace
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from paysieve.cli.options import (
    RULE_OPTIONS,
    SCHEDULE_OPTIONS,
    WAREHOUSE_OPTIONS,
    command,
    build_fraud_rules,
    build_warehouse,
)
from paysieve.lake.zones import Lake
from paysieve.schemas import ALERT_MESSAGE, RAW_TRANSACTION, USER_ACCOUNT
from paysieve.sources.delivered_csv import TRANSACTION_FILES
from paysieve.sources.tables import read_declared
from paysieve.streaming import batches, monitors, subscribers
from paysieve.streaming.cases import AlertCases
from paysieve.streaming.closed_minutes import ClosedMinuteMetrics
from paysieve.streaming.inbox import Inbox
from paysieve.streaming.kafka import KafkaTopic
from paysieve.streaming.messages import PUBLISHED_MESSAGE, TOPIC
from paysieve.streaming.runner import AVAILABLE_NOW, Schedule, Source, serve


@command("--input --inbox")
def deliver(spark: SparkSession, args: Namespace) -> None:
    """Write complete raw batches to the streaming jobs' input directory."""
    raw_df = read_declared(spark, args.input, RAW_TRANSACTION)
    Inbox(spark, args.inbox, RAW_TRANSACTION).deliver(raw_df)


def _build_schedule(args: Namespace) -> Schedule:
    return AVAILABLE_NOW if args.once else Schedule(args.interval)


def _open_topic(
    spark: SparkSession, location: str, schema: StructType
) -> Inbox | KafkaTopic:
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.strip("/") or TOPIC)
    return Inbox(spark, location, schema)


def _build_raw_stream(spark: SparkSession, args: Namespace) -> tuple[Inbox, Schedule]:
    return Inbox(spark, args.inbox, RAW_TRANSACTION), _build_schedule(args)


def _build_alert_stream(
    spark: SparkSession, args: Namespace
) -> tuple[Source, Schedule]:
    return _open_topic(spark, args.topic, ALERT_MESSAGE), _build_schedule(args)


@command("--inbox --lake", RULE_OPTIONS, SCHEDULE_OPTIONS)
def stream_screen(spark: SparkSession, args: Namespace) -> None:
    """Screen batches as they arrive and write the results to the lake."""
    job = batches.ContinuousScreening(Lake(spark, args.lake), build_fraud_rules(args))
    serve(job.start(*_build_raw_stream(spark, args)))


@command("--files --pattern --lake", RULE_OPTIONS, SCHEDULE_OPTIONS)
def stream_screen_files(spark: SparkSession, args: Namespace) -> None:
    """Screen CSV files as they arrive in a directory and write the results to the lake."""
    lake = Lake(spark, args.lake)
    pattern = args.pattern or TRANSACTION_FILES
    job = batches.ContinuousFileScreening(
        lake, args.files, pattern, build_fraud_rules(args)
    )
    serve(job.start(_build_schedule(args)))


@command("--inbox", WAREHOUSE_OPTIONS, RULE_OPTIONS, SCHEDULE_OPTIONS)
def stream_load(spark: SparkSession, args: Namespace) -> None:
    """Load batches into the warehouse as they arrive."""
    job = batches.ContinuousLoading(
        build_warehouse(spark, args), build_fraud_rules(args)
    )
    serve(job.start(*_build_raw_stream(spark, args)))


@command("--inbox --topic --progress", RULE_OPTIONS, SCHEDULE_OPTIONS)
def stream_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish an alert for each suspicious row as batches arrive."""
    topic = _open_topic(spark, args.topic, PUBLISHED_MESSAGE)
    job = batches.AlertPublisher(topic, args.progress, build_fraud_rules(args))
    serve(job.start(*_build_raw_stream(spark, args)))


@command("--inbox --output", SCHEDULE_OPTIONS)
def watch_velocity(spark: SparkSession, args: Namespace) -> None:
    """Flag users with too many transactions within a minute."""
    serve(
        monitors.VelocityMonitor(spark, args.output).start(
            *_build_raw_stream(spark, args)
        )
    )


@command("--inbox --output", SCHEDULE_OPTIONS)
def watch_recoveries(spark: SparkSession, args: Namespace) -> None:
    """Match declined payments to subsequent approvals."""
    serve(
        monitors.RecoveryMonitor(spark, args.output).start(
            *_build_raw_stream(spark, args)
        )
    )


@command("--inbox --accounts --output", SCHEDULE_OPTIONS)
def watch_limits(spark: SparkSession, args: Namespace) -> None:
    """Report breaches of the accounts' daily limits."""
    read_accounts = partial(read_declared, spark, args.accounts, USER_ACCOUNT)
    job = monitors.DailyLimitMonitor(spark, args.output, read_accounts)
    serve(job.start(*_build_raw_stream(spark, args)))


@command("--topic --output", SCHEDULE_OPTIONS)
def alerts(spark: SparkSession, args: Namespace) -> None:
    """Store alerts, deduplicated by transaction."""
    serve(
        subscribers.AlertSubscriber(spark, args.output).start(
            *_build_alert_stream(spark, args)
        )
    )


@command("--topic --output", SCHEDULE_OPTIONS)
def alert_minutes(spark: SparkSession, args: Namespace) -> None:
    """Maintain per-minute alert totals, including all late-arriving alerts."""
    serve(
        subscribers.minute_totals(spark, args.output).start(
            *_build_alert_stream(spark, args)
        )
    )


@command("--topic --output", SCHEDULE_OPTIONS)
def alert_closed_minutes(spark: SparkSession, args: Namespace) -> None:
    """Emit final per-minute alert totals and route late alerts to a separate output."""
    serve(
        ClosedMinuteMetrics(spark, args.output).start(*_build_alert_stream(spark, args))
    )


@command("--topic --accounts --output", SCHEDULE_OPTIONS)
def alert_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly alert totals by reason, country and verification level."""
    read_accounts = partial(read_declared, spark, args.accounts, USER_ACCOUNT)
    job = subscribers.hourly_dashboard(spark, args.output, read_accounts)
    serve(job.start(*_build_alert_stream(spark, args)))


@command("--topic --output", SCHEDULE_OPTIONS)
def alert_cases(spark: SparkSession, args: Namespace) -> None:
    """Sessionize each user's alerts, maintaining one case per session."""
    serve(AlertCases(spark, args.output).start(*_build_alert_stream(spark, args)))
