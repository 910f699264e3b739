"""Tests for loading, validating, merging and resetting the star schema."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from paysieve.lake.zones import PROCESSED, REPORTS
from paysieve.plans import maintenance, pipeline
from paysieve.schemas import FRAUD_REVIEW
from paysieve.screening.cleaning import clean
from paysieve.screening.rules import FraudRules
from paysieve.warehouse import integrity, status
from paysieve.warehouse.dimensions import merge_company_register
from paysieve.warehouse.load import load_new_runs, load_processed_zone, load_rows
from paysieve.warehouse.model import (
    DIM_MERCHANTS,
    DIM_PAYMENT_METHODS,
    DIM_TIME,
    DIM_USERS,
    FACTS,
    REJECTS,
    STAR,
)
from paysieve.warehouse.release import release_cleared
from paysieve.warehouse.store import Warehouse
from tests.support import column, make_df, make_raw_df, collect_sorted


def load(warehouse, *overrides):
    return load_rows(clean(make_raw_df(warehouse.spark, *overrides)), warehouse)


def collect_tables(warehouse) -> dict:
    return {
        table.name: collect_sorted(warehouse.read(table)) for table in (*STAR, REJECTS)
    }


def test_incremental_load_skips_loaded_runs_until_reset(spark, lake, warehouse):
    lake.screen(make_raw_df(spark, {"batch_id": "a", "transaction_id": "A"}))
    assert load_new_runs(lake, warehouse).inserted[FACTS.name] == 1
    warehouse.recreate()
    assert load_new_runs(lake, warehouse).inserted[FACTS.name] == 1

    # Corrupt the loaded files so that a load that reread them would report them as unreadable.
    for file in Path(lake.root, PROCESSED.name).rglob("*.parquet"):
        file.write_text("not Parquet")
    lake.screen(
        make_raw_df(
            spark, *[{"batch_id": "b", "transaction_id": txn_id} for txn_id in "AB"]
        )
    )
    report = load_new_runs(lake, warehouse)
    assert (report.inserted[FACTS.name], report.unreadable_files) == (1, [])
    assert set(load_new_runs(lake, warehouse).inserted.values()) == {0}


def test_run_committed_out_of_order_is_still_loaded(spark, lake, warehouse):
    for batch_id in "AB":
        lake.screen(
            make_raw_df(spark, {"batch_id": batch_id, "transaction_id": batch_id})
        )
    marker = Path(lake.root, REPORTS, "run=1", "_SUCCESS")
    marker.unlink()
    assert load_new_runs(lake, warehouse).inserted[FACTS.name] == 1
    marker.touch()
    assert load_new_runs(lake, warehouse).inserted[FACTS.name] == 1


def test_load_validates_keys_only_when_facts_are_inserted(spark, lake, warehouse):
    lake.screen(make_raw_df(spark, {}))
    load_processed_zone(lake, warehouse)
    warehouse.append(DIM_USERS, warehouse.read(DIM_USERS))
    assert set(load_processed_zone(lake, warehouse).inserted.values()) == {0}
    lake.screen(make_raw_df(spark, {"batch_id": "later", "transaction_id": "new"}))
    with pytest.raises(integrity.IntegrityError):
        load_processed_zone(lake, warehouse)


def test_cleared_rows_are_released_once(spark, lake, warehouse):
    cases = [("A", {}, "released"), ("A", {}, "already_loaded"), ("B", {}, "fraud")]
    cases += [
        ("C", {"user_id": None}, "rejected"),
        ("D", {}, "undecided"),
        (None, {}, "undecided"),
    ]
    flagged = [
        {"transaction_id": txn_id, "batch_id": str(n), "amount": 5000 + n, **overrides}
        for n, (txn_id, overrides, _) in enumerate(cases)
    ]
    fraud_labels = [
        ("A", True),
        ("A", False),
        ("A", None),
        ("B", True),
        ("C", False),
        ("D", None),
    ]
    reviews = [
        dict(
            review_id=n,
            transaction_id=txn_id,
            reviewed_at=datetime(2026, 1, 1),
            is_fraud=is_fraud,
        )
        for n, (txn_id, is_fraud) in enumerate(fraud_labels)
    ]
    lake.screen(make_raw_df(spark, *flagged))
    outcomes_df = release_cleared(
        lake, warehouse, make_df(spark, FRAUD_REVIEW, reviews)
    )
    assert column(outcomes_df, "outcome") == [outcome for *_, outcome in cases]
    rerun_df = release_cleared(lake, warehouse, make_df(spark, FRAUD_REVIEW, reviews))
    assert "released" not in column(rerun_df, "outcome")
    assert collect_sorted(warehouse.read(FACTS), "transaction_id", "amount") == [
        ("A", 5000)
    ]
    assert collect_sorted(warehouse.read(REJECTS), "transaction_id") == [("C",)]


def test_compaction_merges_files_and_deletes_only_files_it_owns(
    spark, lake, warehouse, new_process
):
    for minute in range(3):
        batch = {"batch_id": f"20260101_120{minute}00", "transaction_id": str(minute)}
        lake.screen(make_raw_df(spark, batch))
        load_new_runs(lake, warehouse)
    report = {
        row.storage: row for row in maintenance.compact(lake, warehouse).collect()
    }
    assert all(row.unchanged for row in report.values())
    for root, name in ((lake.root, PROCESSED.name), (warehouse.root, FACTS.name)):
        assert report[name].files_before >= 3 and report[name].rows_after == 3
        assert len(list(Path(root.removeprefix("file:"), name).rglob("*.parquet"))) == 1

    new_process()
    superseded = warehouse.stored(FACTS).location()
    load(warehouse, {})
    assert (
        warehouse.compact() == [superseded]
        and Path(superseded.removeprefix("file:")).is_dir()
    )


def test_rows_violating_constraints_are_recorded_as_rejects_and_not_loaded(warehouse):
    load(
        warehouse,
        {"amount": None, "country": "MEXICO"},
        {"net_amount": "-100000000.00"},
        {"timestamp": "9999-12-31 23:00:00"},
        {
            "timestamp": "2147-12-31 23:00:00",
            "net_amount": "99999999.99",
            "country": "ÑÑÑÑÑ",
        },
    )
    assert collect_sorted(
        warehouse.read(REJECTS), "row_seq", "column_name", "violation"
    ) == [
        (1, "amount", "missing"),
        (1, "country", "too_long"),
        (2, "net_amount", "out_of_range"),
        (3, "timestamp", "out_of_range"),
    ]
    assert collect_sorted(warehouse.read(DIM_USERS), "user_id") == [(4,)]
    assert collect_sorted(warehouse.read(FACTS), "time_key") == [(2147123123,)]


def test_loading_empty_zone_creates_empty_star_tables(lake, warehouse):
    assert set(load_processed_zone(lake, warehouse).inserted.values()) == {0}
    for table in STAR:
        part_dirs = warehouse.stored(table).folders()
        stored_df = warehouse.spark.read.parquet(*part_dirs, recursiveFileLookup=True)
        assert (stored_df.schema, stored_df.count()) == (table.schema, 0)


def test_rerun_recovers_from_interrupted_fact_write(spark, lake, warehouse):
    lake.screen(make_raw_df(spark, {}, {}))
    load_processed_zone(lake, warehouse)
    expected_tables = collect_tables(warehouse)
    # Remove the part's _SUCCESS marker to simulate a crash while committing its files.
    *_, marker = sorted(
        Path(warehouse.root.removeprefix("file:"), FACTS.name).rglob("_SUCCESS")
    )
    marker.unlink()
    assert warehouse.read(FACTS).isEmpty()
    load_processed_zone(lake, warehouse)
    assert collect_tables(warehouse) == expected_tables


# Ways to corrupt a Parquet file on purpose.
CORRUPTIONS = {
    "footer": lambda data: data[: len(data) // 2],
    "pages": lambda data: data[:4] + bytes(60) + data[64:],
    "emptied": lambda data: b"",
}


@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_corrupt_file_is_reported_and_other_files_still_load(
    spark, lake, warehouse, damage
):
    lake.screen(make_raw_df(spark, {"batch_id": "a", "transaction_id": "lost"}))
    lake.screen(make_raw_df(spark, {"batch_id": "b", "transaction_id": "safe"}))
    files = Path(lake.root, PROCESSED.name, "run=1").rglob("*.parquet")
    (file,) = [path for path in files if pq.read_metadata(path).num_rows]
    file.write_bytes(CORRUPTIONS[damage](file.read_bytes()))
    file.with_name(f".{file.name}.crc").unlink()

    report = load_processed_zone(lake, warehouse)
    assert [Path(path).name for path in report.unreadable_files] == [file.name]
    assert report.unread_rows == 1
    assert collect_sorted(warehouse.read(FACTS), "transaction_id") == [("safe",)]


def test_recreated_schema_is_empty_in_other_sessions(spark, warehouse):
    load(warehouse, {})
    warehouse.recreate()
    reopened = Warehouse(spark.newSession(), warehouse.root)
    reopened.create()
    assert all(reopened.read(table).isEmpty() for table in STAR)


def test_older_batch_does_not_overwrite_newer_payment_state(spark, warehouse):
    older = {"batch_id": "1", "status": "pending"}
    newer = {"batch_id": "2", "status": None, "amount": 20}
    for overrides in (newer, older, older):
        status.upsert_payment_states(warehouse, clean(make_raw_df(spark, overrides)))
    state_df = status.payment_states(warehouse).read()
    assert collect_sorted(
        state_df, "status", "amount", "last_batch", "first_status", "first_batch"
    ) == [(None, 20, "2", "pending", "1")]


def test_pipeline_accounts_for_every_row_and_is_idempotent(spark, lake, warehouse):
    cases = [
        ({"batch_id": "1", "amount": 2000}, "suspicious"),
        ({"batch_id": "1"}, "duplicate"),
        ({"batch_id": "2", "timestamp": "never"}, "bad_timestamp"),
        ({"batch_id": "3", "payment_method": ""}, "rejected"),
        ({"batch_id": "4"}, "loaded"),
        ({"batch_id": "5"}, "already_loaded"),
    ]
    raw_df = make_raw_df(
        spark, *[{**row, "transaction_id": "same"} for row, _ in cases]
    )
    snapshots = []
    for _ in range(2):
        outcomes_df = pipeline.run_pipeline(raw_df, lake, warehouse)
        assert column(outcomes_df, "fate") == [outcome for _, outcome in cases]
        snapshots.append(
            (collect_sorted(lake.snapshot().screened()), collect_tables(warehouse))
        )
    assert snapshots[0] == snapshots[1]

    strict_rules = FraudRules(amount_threshold=1)
    strict_outcomes_df = pipeline.run_pipeline(
        make_raw_df(spark, {"batch_id": "6"}), lake, warehouse, strict_rules
    )
    assert collect_sorted(strict_outcomes_df, "batch_id", "fate") == [
        ("6", "suspicious")
    ]
    assert set(snapshots[0][0]) < set(collect_sorted(lake.snapshot().screened()))

    with pytest.raises(integrity.IntegrityError, match="1 batches do not add up"):
        pipeline.reconcile(
            raw_df.union(make_raw_df(spark, {"batch_id": "5"})),
            outcomes_df,
            lake,
            warehouse,
        )
