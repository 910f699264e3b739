"""Warehouse jobs and reports over a directory of input tables, using a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.execution import create_scratch_dir
from paysieve.plans.inputs import (
    build_loaded_warehouse,
    read_normal_rows,
    build_screened_lake,
)
from paysieve.sources.tables import read_table
from paysieve.warehouse import constraints, dimensions, model
from paysieve.warehouse.load import load_processed_zone
from paysieve.warehouse.store import Warehouse


def _build_warehouse_with_dimension(
    spark: SparkSession, data_dir: str, dimension: model.Table
) -> Warehouse:
    warehouse = Warehouse(spark, create_scratch_dir(spark))
    valid_df = constraints.loadable(read_normal_rows(spark, data_dir))
    warehouse.insert_absent(dimension, dimensions.derive_members(dimension, valid_df))
    return warehouse


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension, with calendar attributes for each hour that has valid rows."""
    return _build_warehouse_with_dimension(spark, data_dir, model.DIM_TIME).read(
        model.DIM_TIME
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension, taking country and device type from each user's first row."""
    return _build_warehouse_with_dimension(spark, data_dir, model.DIM_USERS).read(
        model.DIM_USERS
    )


def dim_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension, taking the category from each merchant's first row."""
    return _build_warehouse_with_dimension(spark, data_dir, model.DIM_MERCHANTS).read(
        model.DIM_MERCHANTS
    )


def dim_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment method dimension, with one row per method and provider."""
    warehouse = _build_warehouse_with_dimension(
        spark, data_dir, model.DIM_PAYMENT_METHODS
    )
    return warehouse.read(model.DIM_PAYMENT_METHODS)


def merge_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the merchant dimension with names from the company register, as payments lack them."""
    warehouse = _build_warehouse_with_dimension(spark, data_dir, model.DIM_MERCHANTS)
    return dimensions.merge_company_register(
        warehouse, read_table(spark, data_dir, "companies")
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value that keeps a normal row out of the warehouse: missing, too long or too large."""
    return constraints.find_violations(read_normal_rows(spark, data_dir))
