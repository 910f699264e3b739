"""Tests for the CLI, run in-process with the test SparkSession."""

from __future__ import annotations

import os
import signal
import threading

import pytest

from paysieve.catalog import get_all_queries
from paysieve.cli import main
from paysieve.session import temporary_settings
from paysieve.sources.jdbc import JDBC_SETTINGS, embedded_database
from paysieve.streaming import runner, subscribers
from paysieve.warehouse.model import FACTS
from paysieve.warehouse.status import payment_states
from tests.support import (
    column,
    csv_text,
    make_raw_records,
    sample_dir,
    collect_sorted,
    write_tables,
)

ROWS = make_raw_records([{}, {"amount": 1500}, {"amount": 2500}])


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    return write_tables(tmp_path / "data", raw_transactions=ROWS)


def test_list_prints_every_query_with_description(capsys):
    assert run("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_saves_result_as_parquet(spark, data_dir, tmp_path):
    assert (
        run("query", "suspicious_rate", "--data", data_dir, "--save", tmp_path / "out")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().suspicious == 2


def test_batch_pipeline_runs_from_landing_to_database(spark, data_dir, lake, warehouse):
    raw_path = f"{data_dir}/raw_transactions.parquet"
    assert run("land", "--input", raw_path, "--lake", lake.root) == 0
    assert run("screen", "--lake", lake.root, "--amount-threshold", "2000") == 0
    relative_path = os.path.relpath(warehouse.root.removeprefix("file:"))
    assert (
        run(
            "load",
            "--lake",
            lake.root,
            "--warehouse",
            relative_path,
            "--database",
            "dw",
        )
        == 0
    )
    assert spark.sql("SELECT count(*) FROM dw.fact_transactions").first()[0] == 2
    assert run("audit-keys", "--warehouse", warehouse.root) == 0
    assert run("revenue", "--warehouse", warehouse.root, "--month", "2025-12") == 0
    assert (
        run("merge-companies", "--data", data_dir, "--warehouse", warehouse.root) == 0
    )
    assert run("merge-states", "--input", raw_path, "--warehouse", warehouse.root) == 0
    assert payment_states(warehouse).read().count() == 3
    with embedded_database(spark) as database:
        with temporary_settings(spark, {f"{JDBC_SETTINGS}.url": database.url}):
            assert run("reset-database") == 0
            assert run("publish", "--warehouse", warehouse.root) == 0
        assert database.read(FACTS.name).count() == 2
    assert (
        run("setup", "--drop", "--warehouse", warehouse.root, "--database", "dw") == 0
    )
    assert spark.table("dw.fact_transactions").isEmpty()


def test_screens_and_loads_csv_files_directly_from_directory(tmp_path, lake, warehouse):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for name in ("transactions_a b+[c].csv", "processed_1.csv"):
        (input_dir / name).write_text(csv_text(ROWS))
    (input_dir / "transactions_empty.csv").touch()
    assert run("screen-files", "--files", input_dir, "--lake", lake.root) == 0
    assert collect_sorted(
        lake.snapshot().report(), "batch_id", "outcome", "normal"
    ) == [
        ("transactions_a b+[c].csv", "ok", 1),
        ("transactions_empty.csv", "bad_header", 0),
    ]

    (input_dir / "processed_2.csv").write_text("not,a,header")
    assert run("load-files", "--files", input_dir, "--warehouse", warehouse.root) == 1
    assert column(warehouse.read(FACTS), "amount", "amount") == [10, 1500, 2500]


def test_streaming_pipeline_runs_from_inbox_to_minute_totals(spark, data_dir, tmp_path):
    inbox, topic, output = (
        str(tmp_path / name) for name in ("inbox", "topic", "minutes")
    )
    assert (
        run(
            "deliver",
            "--input",
            f"{data_dir}/raw_transactions.parquet",
            "--inbox",
            inbox,
        )
        == 0
    )
    publish_args = [
        "--inbox",
        inbox,
        "--topic",
        topic,
        "--progress",
        tmp_path / "progress",
    ]
    assert run("stream-publish", *publish_args, "--once") == 0
    assert run("alert-minutes", "--topic", topic, "--output", output, "--once") == 0
    totals = subscribers.minute_totals(spark, output).read()
    assert collect_sorted(totals, "alerts", "total_amount") == [(2, 4000)]


def test_csv_stream_screens_each_file_exactly_once(tmp_path, lake):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for name in (
        "transactions_1.csv",
        "transactions_2 b.csv",
        "transactions_empty.csv",
    ):
        (input_dir / name).write_text("" if "empty" in name else csv_text(ROWS))
        (input_dir / f"{name}.tmp").write_text("half a file")
        assert (
            run(
                "stream-screen-files",
                "--files",
                input_dir,
                "--lake",
                lake.root,
                "--once",
            )
            == 0
        )
    assert collect_sorted(
        lake.snapshot().report(), "batch_id", "run", "suspicious"
    ) == [
        ("transactions_1.csv", 1, 2),
        ("transactions_2 b.csv", 2, 2),
        ("transactions_empty.csv", 3, 0),
    ]


def test_sigint_stops_stream_gracefully(spark, tmp_path, lake, monkeypatch):
    original_await_jobs = runner.await_jobs

    def await_jobs_with_sigint(*jobs, stop):
        threading.Timer(0.5, os.kill, (os.getpid(), signal.SIGINT)).start()
        original_await_jobs(*jobs, stop=stop)

    monkeypatch.setattr(runner, "await_jobs", await_jobs_with_sigint)
    assert run("stream-screen", "--inbox", tmp_path / "inbox", "--lake", lake.root) == 0
    assert not spark.streams.active


def test_score_uses_model_saved_by_train(spark, data_dir, tmp_path):
    model_path = tmp_path / "model"
    scores_path = tmp_path / "scores"
    # The smallest sample has no high-value labelled payments to train on.
    assert run("train", "--data", sample_dir("sf0.01"), "--model", model_path) == 0
    assert (
        run("score", "--data", data_dir, "--model", model_path, "--output", scores_path)
        == 0
    )
    baseline_score, *high_value_scores = column(
        spark.read.parquet(str(scores_path)), "fraud_score", "transaction_id"
    )
    assert baseline_score < min(high_value_scores)
