"""CSV exports of master tables and lake zones, with control totals for reconciliation."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.execution import run_concurrently
from paysieve.lake.raw_zone import BATCH_NAME_SQL
from paysieve.lake.zones import PROCESSED, SUSPICIOUS, Lake, Zone
from paysieve.schemas import TEXT
from paysieve.sources import folders
from paysieve.sources.csv_tables import csv_reader, csv_writer

MASTER_TABLES = ("user_accounts", "companies", "payment_methods")

# Multiline CSV is not splittable (one task reads each file), so file size is capped.
_ROWS_PER_FILE = 500_000


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each table to `<folder>/<name>.csv`, overwriting any prior export, and read it back."""

    def export_table(name: str) -> DataFrame:
        path = f"{folder}/{name}.csv"
        csv_writer(tables[name]).save(
            path, mode="overwrite", maxRecordsPerFile=_ROWS_PER_FILE
        )
        return csv_reader(spark, tables[name].schema).load(path)

    return dict(
        zip(
            tables,
            run_concurrently(spark, *[partial(export_table, name) for name in tables]),
        )
    )


def export_zones(
    lake: Lake, folder: str, batch_ids: Collection[str] | None = None
) -> None:
    """Export all screened batches, or only `batch_ids`, for consumers that cannot read Parquet.

    Normal rows are written to `processed_<batch>.csv` and flagged rows to `suspicious_<batch>.csv`,
    in their original order and with `batch_id` and `row_seq`. No file is written for a zone in
    which the batch has no rows. Re-exporting a batch overwrites its files; files written by another
    process are archived under `_replaced`.
    """
    spark, snapshot = lake.spark, lake.snapshot()
    archive_dir = f"{folder}/_replaced/{uuid.uuid4().hex}"
    batch_filter = (
        F.lit(True) if batch_ids is None else F.col("batch_id").isin(list(batch_ids))
    )
    batch_names = [
        name
        for (name,) in snapshot.report()
        .filter(batch_filter)
        .selectExpr(BATCH_NAME_SQL)
        .collect()
    ]

    def export_zone(zone: Zone, staging_dir: str) -> None:
        rows = (
            snapshot.read(zone)
            .filter(batch_filter)
            .withColumn("batch", F.expr(BATCH_NAME_SQL))
        )
        staged_files = _write_csv_per_batch(rows, staging_dir)
        for name in batch_names:
            file_name = f"{zone.name}_{name}.csv"
            folders.remove_or_archive(
                spark, f"{folder}/{file_name}", f"{archive_dir}/{file_name}"
            )
            if staged_path := staged_files.get(name):
                folders.move(spark, staged_path, f"{folder}/{file_name}")
                folders.mark_owned(spark, f"{folder}/{file_name}")

    with folders.staging_folder(spark, folder) as staging_dir:
        zones = (PROCESSED, SUSPICIOUS)
        run_concurrently(
            spark,
            *[
                partial(export_zone, zone, f"{staging_dir}/{zone.name}")
                for zone in zones
            ],
        )


def _write_csv_per_batch(rows: DataFrame, folder: str) -> dict[str, str]:
    """Write each `batch` as one CSV file under `folder` and return the file paths by batch.

    Screening stores most batches contiguously, so only those spanning partitions are shuffled.
    """

    def write_batches(batches: DataFrame, path: str) -> list[tuple[str, str]]:
        writer = csv_writer(batches.sortWithinPartitions("batch", "row_seq"))
        writer.save(path, partitionBy="batch", maxRecordsPerFile=0, quoteAll=False)
        files = folders.matching(rows.sparkSession, f"{path}/*/*.csv")
        return [(file.split("/")[-2].removeprefix("batch="), file) for file in files]

    def is_batch_in(names: Collection[str]) -> Column:
        return F.expr(f"batch IN ({', '.join(map(repr, names))})" if names else "false")

    partition_counts = (
        rows.select("batch_id", F.spark_partition_id())
        .distinct()
        .groupBy("batch_id")
        .count()
    )
    split_batches = {
        name
        for (name,) in partition_counts.filter("count > 1")
        .selectExpr(BATCH_NAME_SQL)
        .collect()
    }
    files = write_batches(rows.filter(~is_batch_in(split_batches)), f"{folder}/whole")
    # Input partitioning can change between scans as executors are added or removed.
    split_batches |= {
        name
        for name, file_count in Counter(name for name, _ in files).items()
        if file_count > 1
    }
    if split_batches:
        files += write_batches(
            rows.filter(is_batch_in(split_batches)).repartition("batch"),
            f"{folder}/gathered",
        )
    return dict(files)


def _unpivot_table(name: str, table: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-count row per column so empty tables still appear."""
    as_strings = table.selectExpr(
        *[f"string(`{c}`) AS `{c}`" for c in table.columns], "1 AS rows"
    )
    placeholder_row = table.sparkSession.sql("SELECT 0 AS rows")
    text_columns = [field.name for field in table.schema if field.dataType == TEXT]
    return (
        as_strings.unionByName(placeholder_row, allowMissingColumns=True)
        .unpivot("rows", table.columns, "column_name", "value")
        .withColumn("table_name", F.lit(name))
        .withColumn("is_text", F.col("column_name").isin(text_columns))
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, non-null, distinct and character counts per column, for reconciling table copies."""
    cells = reduce(
        DataFrame.unionByName,
        [_unpivot_table(name, table) for name, table in tables.items()],
    )
    value_counts = cells.groupBy("table_name", "column_name", "is_text", "value").agg(
        F.sum("rows").alias("rows")
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.expr("sum(rows) AS total_rows"),
        F.expr("sum(IF(value IS NULL, 0, rows)) AS non_null_rows"),
        F.expr("count(value) AS distinct_values"),
        F.expr(
            "sum(IF(is_text, rows * coalesce(length(value), 0), NULL)) AS total_chars"
        ),
    )
