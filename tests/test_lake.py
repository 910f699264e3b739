"""The raw zone, the screened zones and the exports."""

from __future__ import annotations

import csv
import random
from functools import partial
from pathlib import Path

import pytest

from paysieve.execution import run_concurrently
from paysieve.lake import exports, raw_zone
from paysieve.lake.zones import PROCESSED, QUARANTINE, REPORTS, SUSPICIOUS, ZONES, Lake
from paysieve.screening.rules import FraudRules
from paysieve.sources import folders
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.support import column, make_raw_df, collect_sorted

TWO_BATCHES = [
    {"batch_id": "a"},
    {"batch_id": "a", "amount": 1500},
    {"batch_id": "a", "timestamp": "never"},
    {"batch_id": "a", "transaction_id": "TXN00000001"},
    {"batch_id": "b", "amount": 1500},
]


def collect_row_zones(snapshot) -> list[tuple]:
    return collect_sorted(snapshot.screened(), "row_seq", "zone")


def parquet_matches_snapshot(lake) -> bool:
    """Return whether every zone, read as plain Parquet, matches the current snapshot."""

    def collect_parquet_rows(zone) -> list[tuple]:
        df = lake.spark.read.schema(zone.schema).parquet(f"{lake.root}/{zone.name}")
        return collect_sorted(df, *zone.schema.names)

    snapshot = lake.snapshot()
    return all(
        collect_parquet_rows(zone) == collect_sorted(snapshot.read(zone))
        for zone in ZONES
    )


def test_raw_zone_round_trips_arbitrary_text(spark, lake):
    # Random strings of CSV special characters.
    rng = random.Random(3)
    fuzzed = [
        "".join(rng.choices('",\\\r\n \t#a\0\ufeff', k=n % 7 + 1)) for n in range(500)
    ]
    texts = [*EDGE_CASE_STRINGS, *fuzzed, "long " * 20_000]
    rows = [
        {"transaction_id": text, "settlement_date": text, "batch_id": "007"}
        for text in texts
    ]
    lake.raw.land(make_raw_df(spark, *rows))
    landed_rows = lake.raw.read().orderBy("row_seq").collect()
    assert [
        (row.transaction_id, row.settlement_date, row.batch_id) for row in landed_rows
    ] == [(text or None, text or None, "007") for text in texts]


def test_reingesting_a_batch_overwrites_only_that_batch(spark, lake):
    assert lake.raw.read().isEmpty()
    lake.raw.land(
        make_raw_df(spark, {"batch_id": "a"}, {"batch_id": "a"}, {"batch_id": "b/é"})
    )
    lake.raw.land(make_raw_df(spark, {"batch_id": "a", "row_seq": 9}))
    assert collect_sorted(lake.raw.read(), "batch_id", "row_seq") == [
        ("a", 9),
        ("b/é", 3),
    ]


def test_raw_read_prunes_other_batches_and_validates_headers(spark, lake):
    lake.raw.land(make_raw_df(spark, {"batch_id": "a"}, {"batch_id": "b/é"}))
    (csv_file,) = Path(lake.raw.path, "batch=a").glob("*.csv")
    csv_file.with_name("foreign.csv").write_text(
        csv_file.read_text().replace("user_id", "client")
    )
    assert column(lake.raw.read(["b/é"]), "row_seq") == [2]
    with pytest.raises(Exception, match="header does not conform"):
        lake.raw.read().collect()


def test_raw_read_prunes_partitions_above_batch_list_limit(spark, lake, monkeypatch):
    monkeypatch.setattr(raw_zone, "_MOST_NAMED_BATCHES", 1)
    df = make_raw_df(
        spark, {"batch_id": "007"}, {"batch_id": "b/é"}, {"batch_id": "other"}
    )
    lake.raw.land(df)
    # Corrupt this batch so that the read fails unless it is pruned.
    Path(lake.raw.path, "batch=other", "broken.csv").write_text("no,header\n1,2")
    assert column(lake.raw.read_batches_of(df.filter("row_seq < 3")), "batch_id") == [
        "007",
        "b/é",
    ]


def test_screening_populates_zones_and_reports_each_batch(spark, lake):
    lake.screen(make_raw_df(spark, *TWO_BATCHES))
    snapshot = lake.snapshot()
    assert collect_row_zones(snapshot) == [
        (1, "processed"),
        (2, "suspicious"),
        (5, "suspicious"),
    ]
    assert collect_sorted(
        snapshot.read(QUARANTINE), "timestamp", "quarantine_reason"
    ) == [("never", "bad_timestamp")]
    assert collect_sorted(snapshot.report().drop("run")) == [
        ("a", "ok", 4, 1, 1, 2, 1, 1),
        ("b", "ok", 1, 0, 0, 1, 1, 0),
    ]
    assert (
        "suspicion_reason" not in spark.read.parquet(f"{lake.root}/processed").columns
    )


def test_empty_zone_has_directory_but_no_files(spark, lake):
    lake.screen(make_raw_df(spark, {}))
    assert list(Path(lake.root, SUSPICIOUS.name).iterdir()) == []


@pytest.mark.parametrize("other_batch", ["b", "20260102_000000"])
def test_rerun_replaces_its_batches_in_every_zone(
    spark, lake, new_process, other_batch
):
    raw_df = make_raw_df(spark, *TWO_BATCHES).replace("b", other_batch, "batch_id")
    lake.screen(raw_df)
    initial_files = {file.name for file in Path(lake.root).rglob("*.parquet")}
    new_process()
    lake.screen(raw_df.filter("batch_id = 'a'"), FraudRules(amount_threshold=2000))
    expected = [(1, "processed"), (2, "processed"), (5, "suspicious")]
    assert collect_row_zones(lake.snapshot()) == expected
    assert lake.snapshot().read(QUARANTINE).count() == 1
    assert parquet_matches_snapshot(lake)

    compaction_run = lake.compact()
    assert collect_row_zones(lake.snapshot()) == expected
    assert all(
        f"run={compaction_run}" in file
        for file in lake.snapshot().screened().inputFiles()
    )
    assert parquet_matches_snapshot(lake)
    assert initial_files <= {file.name for file in Path(lake.root).rglob("*.parquet")}


def test_failure_before_report_write_leaves_snapshot_unchanged(
    spark, lake, monkeypatch
):
    raw_df = make_raw_df(spark, {"amount": 1500})
    lake.screen(raw_df)
    original_write_folder = folders.write_folder

    def fail_on_report_write(df, folder, *partition_by):
        if REPORTS in folder:
            raise OSError("storage went away")
        original_write_folder(df, folder, *partition_by)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(folders, "write_folder", fail_on_report_write)
        lake.screen(raw_df, FraudRules(amount_threshold=2000))
    assert collect_row_zones(lake.snapshot()) == [(1, "suspicious")]
    lake.screen(raw_df, FraudRules(amount_threshold=2000))
    assert collect_row_zones(lake.snapshot()) == [(1, "processed")]
    assert parquet_matches_snapshot(lake)


def test_run_interrupted_before_cleanup_still_replaces_its_batches(
    spark, lake, monkeypatch
):
    raw_df = make_raw_df(spark, {"amount": 1500})
    lake.screen(raw_df)
    monkeypatch.setattr(Lake, "_retire", lambda *_: None)
    lake.screen(raw_df, FraudRules(amount_threshold=2000))
    assert collect_row_zones(lake.snapshot()) == [(1, "processed")]


def test_concurrent_jobs_get_distinct_run_ids(spark, lake):
    jobs = [
        partial(lake.screen, make_raw_df(spark, {"batch_id": name})) for name in "abc"
    ]
    assert sorted(run_concurrently(spark, *jobs)) == [1, 2, 3]
    assert lake.snapshot().read(PROCESSED).count() == 3 and parquet_matches_snapshot(
        lake
    )


def test_screening_new_batches_does_not_list_previous_runs(spark, lake, listings):
    for day in range(1, 4):
        assert (
            lake.screen(make_raw_df(spark, {"batch_id": f"2026010{day}_120000"})) == day
        )
    assert listings and not any("/run=" in path for path in listings)
    assert Path(lake.root, PROCESSED.name, "run=3", "landing_day=20260103").is_dir()


def test_reexporting_a_table_overwrites_previous_export(spark, tmp_path):
    for df in (make_raw_df(spark, {}, {}, {}), make_raw_df(spark, {"amount": 7})):
        exported = exports.export_tables(spark, {"rows": df}, str(tmp_path))
    assert collect_sorted(exported["rows"]) == collect_sorted(df)


def test_reexporting_a_batch_replaces_its_files(spark, lake, tmp_path, new_process):
    def export_and_read_row_seqs() -> dict[str, list[str]]:
        exports.export_zones(lake, str(tmp_path / "export"))
        files = (tmp_path / "export").glob("*.csv")
        readers = {
            file.name: csv.DictReader(file.read_text().splitlines()) for file in files
        }
        return {
            name: [row["row_seq"] for row in reader] for name, reader in readers.items()
        }

    raw_df = make_raw_df(spark, *TWO_BATCHES)
    lake.screen(raw_df)
    initial = {
        "processed_a.csv": ["1"],
        "suspicious_a.csv": ["2"],
        "suspicious_b.csv": ["5"],
    }
    assert export_and_read_row_seqs() == initial
    new_process()
    lake.screen(raw_df.filter("batch_id = 'a'"), FraudRules(amount_threshold=2000))
    assert export_and_read_row_seqs() == {
        "processed_a.csv": ["1", "2"],
        "suspicious_b.csv": ["5"],
    }
    assert {
        file.name for file in (tmp_path / "export").glob("_replaced/*/*.csv")
    } == set(initial)
