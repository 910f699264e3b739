"""Lake jobs that run on a folder of input tables, using a lake in a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.execution import create_scratch_dir
from paysieve.lake import backfill, deliveries, exports
from paysieve.lake.zones import Lake
from paysieve.plans.inputs import build_screened_lake
from paysieve.schemas import ARRIVAL_ORDER, TRANSACTION_COLUMNS
from paysieve.screening.rules import FraudRules
from paysieve.sources.delivered_csv import from_contents
from paysieve.sources.tables import read_raw, read_table


def land_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all batches unmodified in the raw CSV zone for backfills, and return its contents."""
    raw_zone = Lake(spark, create_scratch_dir(spark)).raw
    raw_zone.land(read_raw(spark, data_dir))
    return raw_zone.read().selectExpr(*ARRIVAL_ORDER, *TRANSACTION_COLUMNS)


def screen_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all batches in one run and return the stored processed and suspicious rows."""
    screened = build_screened_lake(spark, data_dir).snapshot().screened()
    return screened.selectExpr(
        *ARRIVAL_ORDER, "zone", *TRANSACTION_COLUMNS, "suspicion_reason"
    )


def rescreen_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescreen stored batches with relaxed thresholds and return the reclassified rows."""
    relaxed_rules = FraudRules(amount_threshold=2000, frequency_threshold=10)
    return backfill.rescreen(
        build_screened_lake(spark, data_dir), read_raw(spark, data_dir), relaxed_rules
    )


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered CSV files and return well-formed records as text, with file and position."""
    files = from_contents(read_table(spark, data_dir, "landing_files"))
    return deliveries.ingest_files(files, Lake(spark, create_scratch_dir(spark)))


def csv_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid headers, records and values in delivered files for the sender to fix."""
    return deliveries.find_file_errors(
        from_contents(read_table(spark, data_dir, "landing_files"))
    )


def screen_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen delivered files into the lake and return each file's outcome and row counts."""
    lake = Lake(spark, create_scratch_dir(spark))
    deliveries.screen_files(
        from_contents(read_table(spark, data_dir, "landing_files")), lake
    )
    report = lake.snapshot().report().withColumnRenamed("batch_id", "file_name")
    return report.select(
        "file_name", "outcome", "loaded", "cleaned", "suspicious", "normal"
    )


def export_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three master tables to CSV and return control totals to verify completeness."""
    master_tables = {
        name: read_table(spark, data_dir, name) for name in exports.MASTER_TABLES
    }
    return exports.compute_control_totals(
        exports.export_tables(spark, master_tables, create_scratch_dir(spark))
    )
