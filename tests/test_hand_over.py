"""Avoiding unnecessary shuffles in CSV export, CSV ingestion and warehouse loads."""

from __future__ import annotations

import csv

import pytest

from paysieve.lake import exports
from paysieve.screening.cleaning import clean
from paysieve.sources import delivered_csv
from paysieve.warehouse import store
from paysieve.warehouse.load import load_rows
from paysieve.warehouse.model import FACTS
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.support import column, csv_text, physical_plan, make_raw_df, make_raw_records


def read_csv(path) -> list[dict[str, str]]:
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.DictReader(file))


def test_single_partition_batch_is_exported_without_shuffle(
    spark, lake, tmp_path, calls_of
):
    # Synthetic values that require CSV quoting.
    texts = [*EDGE_CASE_STRINGS, "\r", "a\rb", '"', "a,b"]
    lake.screen(make_raw_df(spark, *[{"user_agent": text} for text in texts]))
    writer_calls = calls_of(exports, "csv_writer")
    exports.export_zones(lake, str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("processed_*.csv")
    assert [record["user_agent"] for record in read_csv(file)] == [
        text or "" for text in texts
    ]
    assert writer_calls and not any(
        "Exchange" in physical_plan(df) for (df,) in writer_calls
    )


def test_multi_partition_batch_is_exported_as_one_file(spark, tmp_path):
    df = spark.range(0, 12, 1, 3).selectExpr(
        "IF(id < 2, 'a', 'b') batch_id", "11 - id row_seq"
    )
    files = exports._write_csv_per_batch(
        df.selectExpr("*", "batch_id AS batch"), str(tmp_path)
    )
    records = {
        name: read_csv(file.removeprefix("file:")) for name, file in files.items()
    }
    row_seqs = {
        name: [int(row["row_seq"]) for row in rows] for name, rows in records.items()
    }
    assert row_seqs == {"a": [10, 11], "b": list(range(10))}


@pytest.mark.parametrize("stretch_lines", [3, 1024])
def test_line_numbering_scan_excludes_line_text(
    spark, tmp_path, monkeypatch, calls_of, stretch_lines
):
    # Synthetic multiline values, in a file with blank lines between records.
    texts = ["one", "two\n\n\nlines", "three", 'a "\n" b', "five"]
    records = make_raw_records({"user_agent": text} for text in texts)
    content = csv_text(records, lineterminator="\r\n").replace("\r\n", "\r\n\r\n")
    (tmp_path / "transactions_1.csv").write_bytes(content.encode())
    monkeypatch.setattr(delivered_csv, "_STRETCH_LINES", stretch_lines, raising=False)
    scan_calls = calls_of(delivered_csv, "look_back")
    parsed_df = delivered_csv.from_folder(spark, str(tmp_path)).records
    assert column(parsed_df, "user_agent") == texts
    assert column(parsed_df, "row_seq") == [1, 2, 3, 4, 5]
    assert ["line" in df.columns for df, *_ in scan_calls] == [False]


@pytest.mark.parametrize(
    ("broadcast_bytes", "ranked_ids"), [(1000, "acc"), (0, "abcc")]
)
def test_only_duplicate_ids_are_ranked_when_broadcastable(
    spark, warehouse, monkeypatch, calls_of, broadcast_bytes, ranked_ids
):
    load_rows(
        clean(make_raw_df(spark, {"transaction_id": "a", "amount": 9})), warehouse
    )
    rows = [
        {"transaction_id": x, "batch_id": str(n), "amount": n}
        for n, x in enumerate("abcc")
    ]
    monkeypatch.setattr(store, "max_broadcast_bytes", lambda _: broadcast_bytes)
    dedup_calls = calls_of(
        store, "first_per_key", lambda df, *_: column(df, "transaction_id")
    )
    load_rows(clean(make_raw_df(spark, *rows)), warehouse)
    assert column(warehouse.read(FACTS), "amount", "transaction_id") == [9, 1, 2]
    assert dedup_calls == [list(ranked_ids)]
