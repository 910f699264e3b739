"""Operational procedures, simulated in scratch storage from a directory of input tables.

Each query runs the production jobs as an operator would: incrementally, as a retry after a
failure, or as a full load. Its result can be used to verify the stored tables.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.execution import checkpoint, create_scratch_dir
from paysieve.lake.deliveries import screen_files
from paysieve.lake.exports import export_zones
from paysieve.lake.zones import Lake
from paysieve.plans import maintenance, pipeline
from paysieve.plans.inputs import build_loaded_warehouse, build_screened_lake
from paysieve.screening.cleaning import clean
from paysieve.screening.rules import screen, split
from paysieve.sources.delivered_csv import CsvFiles, from_contents, from_folder
from paysieve.sources.jdbc import session_database
from paysieve.sources.tables import read_raw, read_table
from paysieve.streaming.inbox import split_by_range
from paysieve.warehouse import model, status
from paysieve.warehouse.load import load_new_runs, load_processed_zone, load_rows
from paysieve.warehouse.release import release_cleared
from paysieve.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Boundaries at which the multi-run simulations split their input.
CUTOVER_BATCH = "20260101"
CUTOVER_HOUR = 2026010100

_DIMENSION_COLUMNS = (
    *("full_timestamp", "user_id", "country", "device_type", "merchant_id", "category"),
    *("payment_method", "payment_provider"),
)


def _split_at_cutover(raw_df: DataFrame, cutover: str) -> list[DataFrame]:
    return [
        raw_df.filter(F.col("batch_id") < cutover),
        raw_df.filter(F.col("batch_id") >= cutover),
    ]


@contextmanager
def _temporary_catalog_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a scratch warehouse with its own catalog database, which is dropped on exit."""
    database = f"paysieve_{uuid.uuid4().hex}"
    try:
        yield Warehouse(spark, create_scratch_dir(spark), database)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def lake_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return every raw row's outcome, to detect silent data loss."""
    lake = Lake(spark, create_scratch_dir(spark))
    warehouse = Warehouse(spark, create_scratch_dir(spark))
    return pipeline.run_pipeline(read_raw(spark, data_dir), lake, warehouse)


def release_cleared_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flagged rows that analysts cleared and return each flagged row's outcome."""
    lake = build_screened_lake(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_dir(spark))
    load_processed_zone(lake, warehouse)
    return release_cleared(
        lake, warehouse, read_table(spark, data_dir, "fraud_reviews")
    )


def compact_storage(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Compact several runs' output and compare file and row counts per zone and table."""
    lake = Lake(spark, create_scratch_dir(spark))
    warehouse = Warehouse(spark, create_scratch_dir(spark))
    for increment_df in split_by_range(read_raw(spark, data_dir), "batch_id", runs):
        lake.screen(increment_df)
        load_new_runs(lake, warehouse)
    return maintenance.compact(lake, warehouse)


def upsert_payment_status(
    spark: SparkSession, data_dir: str, cutover: str = CUTOVER_BATCH
) -> DataFrame:
    """Upsert the batches in two runs and return each payment's first and latest status."""
    warehouse = Warehouse(spark, create_scratch_dir(spark))
    for increment_df in _split_at_cutover(read_raw(spark, data_dir), cutover):
        status.upsert_payment_states(warehouse, clean(increment_df))
    return status.payment_states(warehouse).read()
