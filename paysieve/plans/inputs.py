"""Shared inputs for the built-in queries, derived from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.execution import create_scratch_dir
from paysieve.lake.zones import Lake
from paysieve.models.context import with_party_attributes
from paysieve.screening.cleaning import payments
from paysieve.screening.rules import screen, split
from paysieve.sources.tables import read_raw, read_table
from paysieve.warehouse.load import load_rows
from paysieve.warehouse.store import Warehouse


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per payment."""
    return payments(read_raw(spark, data_dir))


def read_payments_with_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments enriched with user and merchant attributes, for use as model input."""
    return with_party_attributes(
        read_payments(spark, data_dir), *read_parties(spark, data_dir)
    )


def read_parties(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the `user_accounts` and `companies` tables."""
    return read_table(spark, data_dir, "user_accounts"), read_table(
        spark, data_dir, "companies"
    )


def read_normal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows not flagged by any fraud rule."""
    return split(screen(read_raw(spark, data_dir))).normal


def build_screened_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and screen all raw batches into its zones."""
    lake = Lake(spark, create_scratch_dir(spark))
    lake.screen(read_raw(spark, data_dir))
    return lake


def build_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and load the cleaned, unflagged rows from all raw batches."""
    warehouse = Warehouse(spark, create_scratch_dir(spark))
    load_rows(read_normal_rows(spark, data_dir), warehouse)
    return warehouse
