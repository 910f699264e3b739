"""Tests comparing CSV ingestion with Python's CSV reader. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter
from fnmatch import fnmatchcase

import pytest

from paysieve.lake import deliveries, queries
from paysieve.schemas import LANDING_FILE, TRANSACTION_COLUMNS
from paysieve.session import temporary_settings
from paysieve.sources.delivered_csv import from_contents, from_folder
from paysieve.sources.tables import read_table
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.support import (
    csv_text,
    make_df,
    make_raw_records,
    sample_dir,
    collect_sorted,
    write_tables,
)

HEADER = ",".join(TRANSACTION_COLUMNS)


def make_files_df(spark, **contents: str):
    file_records = [
        {"file_name": f"transactions_{n}.csv", "content": c}
        for n, c in contents.items()
    ]
    return make_df(spark, LANDING_FILE, file_records)


def parse_with_python_csv(files_df) -> Counter:
    records = Counter()
    for name, content in files_df.select("file_name", "content").collect():
        lines = io.StringIO(content.removeprefix("\ufeff"), newline="")
        header, *rows = [row for row in csv.reader(lines) if row] or [[]]
        has_valid_header = all(
            header.count(column) == 1 for column in TRANSACTION_COLUMNS
        )
        if has_valid_header and fnmatchcase(name, "transactions_*.csv"):
            records.update(
                (
                    name,
                    row_seq,
                    *[row[header.index(c)] or None for c in TRANSACTION_COLUMNS],
                )
                for row_seq, row in enumerate(rows, start=1)
                if len(row) == len(header)
            )
    return records


def test_sample_files_match_python_csv_reader(spark):
    data_dir = sample_dir("sf0.01")
    expected = parse_with_python_csv(read_table(spark, data_dir, "landing_files"))
    assert (
        Counter(collect_sorted(queries.ingest_csv_files(spark, data_dir))) == expected
    )


@pytest.mark.usefixtures("either_plan")
def test_fuzzed_files_match_python_csv_reader(spark, lake, tmp_path):
    rng = random.Random(5)
    field_values = [
        *EDGE_CASE_STRINGS,
        *("".join(rng.choices('",\r\n\\ a', k=4)) for _ in range(99)),
    ]
    contents = {"long": csv_text(make_raw_records([{"user_agent": '"a",' * 30_000}]))}
    for file_index in range(30):
        header = rng.sample([*TRANSACTION_COLUMNS, "extra", "extra", 'odd,"\nname'], 28)
        records = [
            {name: rng.choice(field_values) for name in header} for _ in range(5)
        ]
        line_ending = rng.choice(["\n", "\r\n", "\n\r\n\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        text = csv_text(records, header, lineterminator=line_ending, quoting=quoting)
        prefix = rng.choice(["", "\ufeff", "\n"])
        suffix = rng.choice(["", line_ending])
        contents[f"n{file_index}"] = prefix + text.removesuffix(line_ending) + suffix
    files_df = make_files_df(spark, **contents)
    records = Counter(
        collect_sorted(deliveries.ingest_files(from_contents(files_df), lake))
    )
    assert records == parse_with_python_csv(files_df)
    assert records.total() == 151

    for name, content in contents.items():
        (tmp_path / f"transactions_{name}.csv").write_bytes(content.encode())
    # Use small input splits so that boundaries fall inside records and quoted fields.
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        from_disk = deliveries.ingest_files(from_folder(spark, str(tmp_path)), lake)
    assert Counter(collect_sorted(from_disk)) == records


def test_bad_headers_and_malformed_records_are_quarantined_idempotently(spark, lake):
    valid_line = csv_text(make_raw_records([{}])).splitlines()[1]
    files_df = make_files_df(
        spark,
        empty="",
        lacking=HEADER.replace("amount,", "Amount,", 1),
        repeating=f"{HEADER},amount\n{valid_line},1",
        ragged=f"{HEADER}\n{valid_line},more\n \n{valid_line}\n",
        unclosed=f'{HEADER}\n"never closed',
    )
    for _ in range(2):
        records = deliveries.ingest_files(from_contents(files_df), lake)
    assert collect_sorted(records, "file_name", "row_seq") == [
        ("transactions_ragged.csv", 3)
    ]
    assert collect_sorted(
        deliveries.refused_records(lake).read(), "file_name", "row_seq", "reason"
    ) == [
        ("transactions_empty.csv", 0, "bad_header"),
        ("transactions_lacking.csv", 0, "bad_header"),
        ("transactions_ragged.csv", 1, "bad_record"),
        ("transactions_ragged.csv", 2, "bad_record"),
        ("transactions_repeating.csv", 0, "bad_header"),
        ("transactions_unclosed.csv", 1, "bad_record"),
    ]


def test_returns_no_rows_when_no_file_names_match_glob(spark, tmp_path):
    names = ["Transactions_1.csv", "transactions_1.csv.tmp", "transactionsX1.csv"]
    file_records = [
        {"file_name": name, "content": csv_text(make_raw_records([{}]))}
        for name in names
    ]
    data_dir = write_tables(tmp_path, landing_files=file_records)
    assert queries.ingest_csv_files(spark, data_dir).isEmpty()
    assert queries.screen_csv_files(spark, data_dir).isEmpty()
    assert from_folder(spark, data_dir).headers.isEmpty()
    assert from_folder(spark, f"{data_dir}/absent").records.isEmpty()


@pytest.mark.parametrize(
    ("name", "good", "bad"),
    [
        (
            "user_id",
            ["7.0", "-007", str(2**63 - 1)],
            ["7.", "7.5", "+7", " 7", "7\n", str(2**63)],
        ),
        ("installments", ["3.000", "2147483647"], ["2147483648", "1e1", "٣"]),
        (
            "amount",
            ["1.500", "-0.5", "9999999999.99"],
            ["1.505", ".5", "10000000000", "NaN"],
        ),
        (
            "timestamp",
            [None, "2024-02-29 23:59:59"],
            ["2025-02-29 00:00:00", "2025-12-01"],
        ),
    ],
)
def test_values_are_strictly_validated_against_column_type(spark, name, good, bad):
    content = csv_text(make_raw_records({name: value} for value in good + bad))
    errors = deliveries.find_file_errors(
        from_contents(make_files_df(spark, values=content))
    )
    assert collect_sorted(errors, "row_seq", "reason", "text") == [
        (len(good) + offset, "bad_value", name) for offset in range(1, len(bad) + 1)
    ]


def test_invalid_file_is_rejected_entirely_without_blocking_other_files(spark, lake):
    rows = [
        {"user_id": "7.0", "is_international": "FALSE", "amount": 2000},
        {"is_international": "no", "amount": 2000},
        {},
        {"transaction_id": "TXN00000003"},
    ]
    invalid_csv = csv_text(
        make_raw_records([*rows, {"transaction_id": "TXN00000003", "amount": "x"}])
    )
    valid_csv = csv_text(make_raw_records(rows))
    files_df = make_files_df(
        spark, a=valid_csv, b=invalid_csv, c=invalid_csv + "1", d=HEADER, e=""
    )
    for _ in range(2):
        deliveries.screen_files(from_contents(files_df), lake)
    snapshot = lake.snapshot()
    assert collect_sorted(
        snapshot.report(), "batch_id", "outcome", "loaded", "cleaned", "suspicious"
    ) == [
        ("transactions_a.csv", "ok", 4, 3, 2),
        ("transactions_b.csv", "bad_value", 0, 0, 0),
        ("transactions_c.csv", "bad_record", 0, 0, 0),
        ("transactions_d.csv", "ok", 0, 0, 0),
        ("transactions_e.csv", "bad_header", 0, 0, 0),
    ]
    assert collect_sorted(
        snapshot.screened(), "row_seq", "user_id", "is_international", "response_code"
    ) == [
        (1, 7, False, "00"),
        (2, 2, True, "00"),
        (3, 3, False, "00"),
    ]
