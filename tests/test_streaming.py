"""Tests for streaming jobs under crashes, restarts and out-of-order data, on synthetic messages."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paysieve.schemas import (
    ALERT_MESSAGE,
    RAW_TRANSACTION,
    TRANSACTION_COLUMNS,
    USER_ACCOUNT,
)
from paysieve.screening.rules import screen
from paysieve.session import temporary_settings
from paysieve.sources import folders
from paysieve.streaming import batches, kafka, monitors, queries, subscribers
from paysieve.streaming.cases import AlertCases
from paysieve.streaming.closed_minutes import EventTimeClock, ClosedMinuteMetrics
from paysieve.streaming.inbox import Inbox, replay
from paysieve.streaming.messages import PUBLISHED_MESSAGE, decode_alerts, encode_alerts
from paysieve.streaming.runner import AVAILABLE_NOW, Schedule, await_jobs, start_job
from paysieve.warehouse.model import DIM_USERS
from tests.support import (
    list_checkpoints,
    column,
    run_reference_sql,
    make_df,
    make_raw_df,
    sample_dir,
    collect_sorted,
)

NOON = datetime(2026, 1, 25, 12)


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def message(message_id: int, transaction_id: str, minutes: float, **fields) -> dict:
    alert = {
        "transaction_id": transaction_id,
        "suspicion_reason": "Odd",
        "amount": 1,
        **fields,
    }
    return dict(
        message_id=message_id,
        user_id=1,
        published_at=at(minutes),
        payload=json.dumps(alert),
    )


def make_messages_df(spark, *records):
    return make_df(spark, ALERT_MESSAGE, records)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Deliver rows to a job and run it until all available input is processed.

    With `crash`, the job first fails after processing the rows but before checkpointing, so
    that the restart has to reprocess them.
    """

    def deliver_and_run(job, df, crash=False):
        inbox = Inbox(spark, str(tmp_path / "inbox"), df.schema)
        inbox.deliver(df)
        original_handle = type(job).handle

        def handle_then_fail(*args):
            original_handle(*args)
            raise OSError("power cut")

        if crash:
            with monkeypatch.context() as patch:
                patch.setattr(type(job), "handle", handle_then_fail)
                with pytest.raises(StreamingQueryException, match="power cut"):
                    await_jobs(job.start(inbox, AVAILABLE_NOW))
        await_jobs(job.start(inbox, AVAILABLE_NOW))

    return deliver_and_run


def test_replay_delivers_complete_batches_once_in_order(spark, folder):
    received_batches = []

    def record_batch(batch_df, epoch):
        received_batches.append(column(batch_df, "batch_id"))

    def start(inbox, schedule):
        return start_job(inbox.stream(), record_batch, folder, schedule)

    replay(
        make_raw_df(spark, *[{"batch_id": batch_id} for batch_id in "cabcaa"]),
        "batch_id",
        start,
        5,
    )
    assert received_batches == [["a"] * 3, ["b"], ["c"] * 2]


def test_running_job_picks_up_new_batches_and_stops_cleanly(spark, lake, folder):
    assert Schedule().trigger() == {"processingTime": "60 seconds"}
    inbox = Inbox(spark, folder, RAW_TRANSACTION)
    job = batches.ContinuousScreening(lake).start(inbox, Schedule(0.2))
    inbox.upload(make_raw_df(spark, {"batch_id": "still being written"}), F.lit("open"))
    inbox.deliver(make_raw_df(spark, {"batch_id": "whole"}))
    job.processAllAvailable()
    job.stop()
    assert job.exception() is None
    assert collect_sorted(lake.snapshot().screened(), "batch_id") == [("whole",)]


def test_multipart_delivery_is_screened_only_after_commit(
    spark, lake, folder, monkeypatch
):
    inbox = Inbox(spark, folder, RAW_TRANSACTION)
    job = batches.ContinuousScreening(lake)
    burst_df = make_raw_df(spark, *[{"user_id": 1}] * 6).coalesce(1)
    original_move = folders.move
    for part in ("0", "1", "1"):
        inbox.upload(burst_df.filter(f"row_seq % 2 = {part}"), F.lit("burst"), part)
    assert inbox.read().isEmpty()

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "move", move_then_fail)
        inbox.complete("burst")
    await_jobs(job.start(inbox, AVAILABLE_NOW))
    assert lake.snapshot().screened().isEmpty()
    inbox.complete("burst")
    await_jobs(job.start(inbox, AVAILABLE_NOW))
    assert column(lake.snapshot().screened(), "zone") == ["suspicious"] * 6


def test_retried_batch_is_screened_once_without_leaking_checkpoints(spark, lake, feed):
    checkpoints_before = list_checkpoints(spark)
    feed(
        batches.ContinuousScreening(lake),
        make_raw_df(spark, {}, {"amount": 2000}),
        crash=True,
    )
    assert list_checkpoints(spark) <= checkpoints_before
    assert column(lake.snapshot().screened(), "zone") == ["processed", "suspicious"]
    for zone in ("processed", "suspicious"):
        assert spark.read.parquet(f"{lake.root}/{zone}").count() == 1


def test_alerts_are_published_once_and_reach_subscriber(spark, tmp_path, folder, feed):
    topic = Inbox(spark, str(tmp_path / "topic"), PUBLISHED_MESSAGE)
    flagged = {"transaction_id": "A", "attempt_number": 4, "currency": None}
    publisher = batches.AlertPublisher(topic, str(tmp_path / "progress"))
    feed(publisher, make_raw_df(spark, flagged, {}), crash=True)
    feed(publisher, make_raw_df(spark, {**flagged, "batch_id": "b", "amount": 5}))

    first, second = map(json.loads, column(topic.read(), "payload", "message_id"))
    assert list(first) == [*TRANSACTION_COLUMNS, "suspicion_reason"]
    assert (first["amount"], first["currency"], first["three_ds_verified"]) == (
        10,
        None,
        True,
    )
    assert (first["timestamp"], first["settlement_date"]) == (
        "2025-12-01 12:00:00",
        "2025-12-02",
    )
    assert second["amount"] == 5

    subscriber = subscribers.AlertSubscriber(spark, folder)
    await_jobs(subscriber.start(Inbox(spark, topic.path, ALERT_MESSAGE), AVAILABLE_NOW))
    assert collect_sorted(
        subscriber.read(), "transaction_id", "amount", "suspicion_reason"
    ) == [("A", 10, "Múltiples intentos fallidos")]


def test_alerts_round_trip_through_kafka_records(spark):
    flagged_df = make_raw_df(
        spark, {"amount": 2000}, {"attempt_number": 4, "user_id": None}
    )
    sent_df = encode_alerts(screen(flagged_df))
    # Simulate the metadata columns that a broker would add.
    broker_columns = [
        "3 AS partition",
        "7L AS offset",
        "current_timestamp() AS timestamp",
    ]
    received_df = kafka.from_records(
        kafka.to_records(sent_df).selectExpr("*", *broker_columns)
    )
    assert received_df.dtypes == make_messages_df(spark).dtypes
    assert collect_sorted(received_df, "user_id", "payload") == collect_sorted(
        sent_df, "user_id", "payload"
    )


def test_valid_message_requires_single_complete_json_object(spark):
    body = '"transaction_id": "A", "suspicion_reason": "caf\\u00e9"'
    cases = [
        (f'{{{body}, "amount": 1.005}}', True, Decimal("1.01")),
        (f'{{{body}, "amount": -1.005e2}}', True, Decimal("-100.50")),
        (f'{{{body}, "amount": 9999999999.995}}', True, None),
        (
            f'{{{body}, "amount": "1", "Amount": 2, "x": {{"amount": 3, "amount": 4}}}}',
            True,
            None,
        ),
        (f'{{{body}, "amount": true, "malformed": "no"}}', True, None),
        (f'{{{body}, "amount": NaN}}', False, None),
        (f"{{{body}, 'x': 1}}", False, None),
        (f"{{{body},}}", False, None),
        (f"{{{body}}}}}", False, None),
        (f"{{{body}}}]", False, None),
        (f'{{{body}}}, "x": 1', False, None),
        ('{"transaction_id": 7, "suspicion_reason": "x"}', False, None),
        ("null", False, None),
        (None, False, None),
    ]
    records = [
        {"message_id": n, "payload": payload} for n, (payload, *_) in enumerate(cases)
    ]
    decoded = (
        decode_alerts(make_messages_df(spark, *records)).orderBy("message_id").collect()
    )
    assert [(row.payload, row.is_valid, row.amount) for row in decoded] == cases
    assert decoded[0].suspicion_reason == "café"


def test_invalid_fields_become_null_without_rejecting_message(spark, folder, feed):
    subscriber = subscribers.AlertSubscriber(spark, folder)
    digits = "9" * 1_200
    template = message(1, digits, 0, amount="AMOUNT", currency="CURRENCY")
    payload = (
        template["payload"]
        .replace('"AMOUNT"', digits)
        .replace('"CURRENCY"', '{"a": 1, "a": 2}')
    )
    feed(subscriber, make_messages_df(spark, {**template, "payload": payload}))
    (alert,) = subscriber.read().collect()
    assert (alert.transaction_id, alert.amount, alert.currency) == (digits, None, None)


def test_minute_totals_deduplicate_keeping_lowest_message_id(spark, folder, feed):
    totals = subscribers.minute_totals(spark, folder)
    malformed = {**message(7, "C", 0), "payload": "ping"}
    feed(
        totals,
        make_messages_df(
            spark, message(5, "A", 9), message(6, "B", 0), malformed, malformed
        ),
    )
    out_of_order = [
        message(6, "B", 0),
        message(8, "B", 3),
        message(1, "A", 0.5, amount=4),
        malformed,
    ]
    feed(totals, make_messages_df(spark, *out_of_order), crash=True)
    assert collect_sorted(totals.read()) == [(NOON, 2, 5)]
    assert collect_sorted(totals.dead_letters.read(), "message_id", "payload") == [
        (7, "ping")
    ]


def test_late_alert_merges_cases_and_retraction_splits_them(spark, folder, feed):
    cases = AlertCases(spark, folder)

    def get_case_spans():
        return set(collect_sorted(cases.read(), "opened_at", "last_alert_at", "alerts"))

    feed(
        cases,
        make_messages_df(
            spark, message(2, "A", 0), message(3, "B", 60), message(4, "Z", -99)
        ),
    )
    feed(cases, make_messages_df(spark, message(5, "C", 30)), crash=True)
    assert get_case_spans() == {(at(-99), at(-99), 1), (at(0), at(60), 3)}
    feed(cases, make_messages_df(spark, message(1, "C", 61)))
    assert get_case_spans() == {
        (at(-99), at(-99), 1),
        (at(0), at(0), 1),
        (at(60), at(61), 2),
    }


def test_closed_minute_is_emitted_once_and_late_alerts_are_stored_separately(
    spark, folder, feed
):
    metrics = ClosedMinuteMetrics(
        spark, folder, delay_seconds=120, quorum=1, now=lambda: 2e9
    )

    def publish(*records, crash=False):
        feed(metrics, make_messages_df(spark, *records), crash)

    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        publish(message(1, "A", 0.1), message(2, "B", 1.1), message(3, "C", 3.5))
        assert collect_sorted(metrics.minutes.read()) == [(at(0), 1, 1)]
        late = message(4, "D", 0.9)
        on_time = message(5, "E", 1)
        duplicate = message(6, "A", 4)
        publish(late, on_time, duplicate, message(7, "F", 4), crash=True)
    assert collect_sorted(metrics.minutes.read()) == [(at(0), 1, 1), (at(1), 2, 2)]
    assert collect_sorted(metrics.late.read(), "transaction_id") == [("D",)]
    assert column(metrics.read(), "pending_alerts", "minute_start") == [0, 0, 1, 1]


def test_future_dated_message_does_not_mark_on_time_alerts_late(spark, folder):
    metrics = ClosedMinuteMetrics(spark, folder)
    metrics.handle(make_messages_df(spark, message(0, "ahead", 180)), epoch=0)
    for epoch in range(1, 7):
        on_time = [
            message(n, str(n), n / 4) for n in range(10 * epoch, 10 * epoch + 10)
        ]
        late = [message(99, "late", 3)] * (epoch == 6)
        metrics.handle(make_messages_df(spark, *on_time, *late), epoch)
    assert collect_sorted(metrics.late.read(), "transaction_id") == [("late",)]
    assert column(metrics.minutes.read(), "alerts", "minute_start") == [2, *[4] * 11]


def test_event_time_clock_is_monotonic_and_capped_at_wall_clock():
    assert EventTimeClock().after_alerts([500] * 9, quorum=5, now=100).reading == 100
    assert (
        EventTimeClock(reading=90).after_alerts([10] * 9, quorum=5, now=100).reading
        == 90
    )


def test_last_minute_is_emitted_when_topic_is_idle(spark, folder, tmp_path):
    topic = Inbox(spark, str(tmp_path / "topic"), ALERT_MESSAGE)
    topic.deliver(make_messages_df(spark, message(1, "A", 0.5)))
    for elapsed, expected in ((0, []), (100, []), (150, [(NOON, 1, 1)])):
        metrics = ClosedMinuteMetrics(
            spark, folder, now=lambda elapsed=elapsed: 2e9 + elapsed
        )
        await_jobs(metrics.start(topic, AVAILABLE_NOW))
        assert collect_sorted(metrics.minutes.read()) == expected


@pytest.mark.parametrize("first_epoch", [0, 59])
def test_deduplication_state_expires_by_age_only(spark, folder, first_epoch):
    metrics = ClosedMinuteMetrics(spark, folder, memory_seconds=3600, quorum=1)
    replayed_df = make_messages_df(
        spark, message(1, "old", 0), message(2, "recent", 61)
    )
    newer_df = make_messages_df(spark, message(3, "new", 90))
    for epoch, batch_df in enumerate([replayed_df, newer_df, replayed_df], first_epoch):
        metrics.handle(batch_df, epoch)
    assert collect_sorted(metrics.late.read(), "transaction_id") == [("old",)]


def test_closed_minutes_account_for_every_alert(spark, awkward_dir, empty_dir):
    # The edge-case dataset has duplicates months apart, so it needs longer state retention.
    for data_dir, days in (
        (sample_dir("sf0.01"), 1),
        (awkward_dir, 366),
        (empty_dir, 1),
    ):
        minutes = queries.stream_closed_minute_metrics(
            spark, data_dir, days * 24 * 3600
        ).collect()
        assert {
            m.minute_start: m.alerts + m.late_alerts + m.pending_alerts for m in minutes
        } == {
            row["minute_start"]: row["alerts"]
            for row in run_reference_sql(
                "stream_fraud_per_minute", data_dir
            ).to_pylist()
        }
        assert sum(m.pending_alerts > 0 for m in minutes) <= 3
        assert not any(m.alerts and m.pending_alerts for m in minutes)


def test_velocity_counts_distinct_ids_across_batches(spark, folder, feed):
    monitor = monitors.VelocityMonitor(spark, folder)
    burst = [{"user_id": 1, "transaction_id": txn_id} for txn_id in "ABCDEFG"]
    feed(monitor, make_raw_df(spark, *burst[:5], *burst[:5]))
    assert monitor.read().isEmpty()
    feed(monitor, make_raw_df(spark, *burst[3:]), crash=True)
    assert collect_sorted(monitor.read(), "period_start", "transactions") == [
        (datetime(2025, 12, 1, 11, 59, 30), 7),
        (datetime(2025, 12, 1, 12), 7),
    ]


def test_decline_matches_earliest_approval_regardless_of_arrival_order(
    spark, folder, feed
):
    monitor = monitors.RecoveryMonitor(spark, folder)

    def make_attempt(txn_id, status, minutes):
        return dict(
            transaction_id=txn_id, user_id=1, status=status, timestamp=str(at(minutes))
        )

    feed(
        monitor,
        make_raw_df(
            spark,
            make_attempt("late", "approved", 19),
            make_attempt("X", "declined", 12),
        ),
    )
    second_batch = [
        make_attempt("Y", "declined", 3),
        make_attempt("Z", "declined", 2),
        make_attempt("Z", "approved", 2),
    ]
    feed(
        monitor,
        make_raw_df(spark, *second_batch, make_attempt("soon", "approved", 13)),
        crash=True,
    )
    assert column(monitor.read(), "approved_id", "transaction_id") == [
        "soon",
        "soon",
        None,
    ]


def test_late_payment_changes_which_transaction_exceeds_daily_limit(
    spark, folder, feed
):
    account = {"user_id": 1, "transaction_limit_daily": 20}
    monitor = monitors.DailyLimitMonitor(
        spark, folder, lambda: make_df(spark, USER_ACCOUNT, [account])
    )

    def make_payment(txn_id, minutes, batch_id):
        return dict(
            transaction_id=txn_id,
            user_id=1,
            timestamp=str(at(minutes)),
            batch_id=batch_id,
        )

    feed(
        monitor,
        make_raw_df(
            spark,
            make_payment("A", 1, "1"),
            make_payment("B", 2, "1"),
            make_payment("C", 3, "1"),
        ),
    )
    assert collect_sorted(monitor.read(), "payments", "crossing_id") == [(3, "C")]
    feed(
        monitor,
        make_raw_df(spark, make_payment("D", 0, "2"), make_payment("C", -5, "2")),
        crash=True,
    )
    assert collect_sorted(monitor.read(), "payments", "crossing_id") == [(4, "B")]
    account["transaction_limit_daily"] = 50
    feed(monitor, make_raw_df(spark, make_payment("E", 4, "3")))
    assert monitor.read().isEmpty()
