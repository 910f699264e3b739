"""Helpers for building small test inputs and comparing Spark results with DuckDB."""

from __future__ import annotations

import csv
import io
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from paysieve.execution import get_scratch_root
from paysieve.schemas import INPUT_TABLES, RAW_TRANSACTION, TRANSACTION_COLUMNS
from paysieve.sql_checks import build_statement

Record = Mapping[str, Any]

# A typical synthetic payment that supplies the defaults for test records.
DEFAULT_TRANSACTION = {
    "merchant_id": 1,
    "amount": "10.00",
    "currency": "MXN",
    "status": "approved",
    "timestamp": "2025-12-01 12:00:00",
    "payment_method": "credit_card",
    "payment_provider": "Velora",
    "country": "MX",
    "response_code": "00",
    "response_message": "Payment accepted",
    "fee_percentage": "3.00",
    "transaction_fee": "0.30",
    "net_amount": "9.70",
    "device_type": "mobile",
    "ip_address": "192.0.2.1",
    "user_agent": "Test/1.0",
    "attempt_number": 1,
    "processing_time_ms": 500,
    "three_ds_verified": True,
    "installments": 1,
    "category": "retail",
    "is_international": False,
    "settlement_date": "2025-12-02",
    "batch_id": "20251202_000000",
}


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def list_checkpoints(spark: SparkSession) -> set[Path]:
    """Return the paths of the session's on-disk checkpoints."""
    get_scratch_root(spark)
    return set(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_raw_records(overrides: Iterable[Record]) -> list[dict[str, Any]]:
    """Build default raw records with unique IDs, users and `row_seq`, then apply `overrides`."""
    return [
        {
            **DEFAULT_TRANSACTION,
            "transaction_id": f"TXN{n:08d}",
            "user_id": n,
            "row_seq": n,
            **override,
        }
        for n, override in enumerate(overrides, start=1)
    ]


def csv_text(
    records: Iterable[Record],
    header: Sequence[str] = TRANSACTION_COLUMNS,
    **dialect: Any,
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def arrow_table(schema: StructType, records: Iterable[Record]) -> pa.Table:
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    typed_records = [
        {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, records: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, records), schema)


def make_raw_df(spark: SparkSession, *overrides: Record) -> DataFrame:
    return make_df(spark, RAW_TRANSACTION, make_raw_records(overrides))


def write_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write every input table to `data_dir` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def column(df: DataFrame, name: str, *order_by: str) -> list[Any]:
    return [row[name] for row in df.orderBy(*(order_by or ["row_seq"])).collect()]


def _sort_rows(rows: Iterable[Sequence[Any]]) -> list[tuple[Any, ...]]:
    def non_float_sort_key(row: Sequence[Any]) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    return sorted(map(tuple, rows), key=non_float_sort_key)


def _arrow_rows(table: pa.Table) -> list[tuple[Any, ...]]:
    return _sort_rows(zip(*(values.to_pylist() for values in table.columns)))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect rows as tuples, sorted by their non-float values so results can be compared."""
    return _arrow_rows(df.select(*(columns or df.columns)).toArrow())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the library's reference SQL statement `name` in DuckDB and return the result."""
    return run_sql(build_statement(name), data_dir)


def _values_match(actual: Any, wanted: Any) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted


def assert_same_table(actual: pa.Table, wanted: pa.Table) -> None:
    assert actual.schema.names == wanted.schema.names
    assert actual.schema.types == wanted.schema.types
    assert actual.num_rows == wanted.num_rows
    for actual_row, expected_row in zip(_arrow_rows(actual), _arrow_rows(wanted)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
