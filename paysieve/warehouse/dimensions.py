"""Derive dimension members from transactions and enrich them from the company register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.execution import checkpoint
from paysieve.functions.dates import calendar_parts, seconds_since_origin, time_key
from paysieve.operators.dedup import first_per_key
from paysieve.schemas import ARRIVAL_ORDER
from paysieve.warehouse import model
from paysieve.warehouse.model import DIM_MERCHANTS, MERCHANT_NAME, Table
from paysieve.warehouse.store import Warehouse


def _build_dim_time(rows: DataFrame) -> DataFrame:
    # Pre-aggregate to the first row per batch and hour. This needs no sort and leaves few to rank.
    per_batch_df = rows.groupBy(
        "batch_id", F.floor(seconds_since_origin("timestamp") / 3600)
    ).agg(
        F.min("row_seq").alias("row_seq"),
        F.min_by("timestamp", "row_seq").alias("timestamp"),
    )
    keyed_df = per_batch_df.withColumn("time_key", time_key("timestamp"))
    deduped_df = first_per_key(keyed_df, ["time_key"], ARRIVAL_ORDER)
    hours_df = deduped_df.selectExpr("time_key", "timestamp AS full_timestamp")
    return hours_df.withColumns(calendar_parts("full_timestamp"))


def _build_dim_users(rows: DataFrame) -> DataFrame:
    deduped_df = first_per_key(rows, ["user_id"], ARRIVAL_ORDER)
    return deduped_df.select("user_id", "country", "device_type")


def _build_dim_merchants(rows: DataFrame) -> DataFrame:
    deduped_df = first_per_key(rows, ["merchant_id"], ARRIVAL_ORDER)
    return deduped_df.selectExpr(
        "merchant_id", "string(NULL) AS merchant_name", "category"
    )


def _build_dim_payment_methods(rows: DataFrame) -> DataFrame:
    return rows.select("payment_method", "payment_provider").distinct()


_DIMENSION_BUILDERS = {
    model.DIM_TIME: _build_dim_time,
    model.DIM_USERS: _build_dim_users,
    model.DIM_MERCHANTS: _build_dim_merchants,
    model.DIM_PAYMENT_METHODS: _build_dim_payment_methods,
}


def derive_members(dimension: Table, valid_df: DataFrame) -> DataFrame:
    """Build one dimension row per natural key, with attributes from the first row to arrive."""
    return _DIMENSION_BUILDERS[dimension](valid_df)


def merge_company_register(warehouse: Warehouse, companies_df: DataFrame) -> DataFrame:
    """Upsert the company register into the merchant dimension, updating merchant names.

    Existing merchants keep their surrogate key and category. Returns the merged dimension with an
    `action` column: updated, unchanged or inserted.
    """
    existing_df = warehouse.read(DIM_MERCHANTS)
    register_df = companies_df.select(
        "merchant_id",
        F.substring("company_name", 1, MERCHANT_NAME.max_length).alias("name"),
        F.lower("category").alias("category"),
    )
    enriched_df = existing_df.join(
        register_df.drop("category"), "merchant_id", "left"
    ).selectExpr(
        "merchant_key",
        "merchant_id",
        "coalesce(name, merchant_name) AS merchant_name",
        "category",
        "IF(name IS NULL OR name <=> merchant_name, 'unchanged', 'updated') AS action",
    )
    inserts_df = register_df.join(existing_df, "merchant_id", "left_anti").selectExpr(
        "merchant_id", "name AS merchant_name", "category", "'inserted' AS action"
    )
    keyed_inserts_df = warehouse.with_unused_keys(
        DIM_MERCHANTS, inserts_df, inserts_df.count()
    )
    merged_df = checkpoint(enriched_df.unionByName(keyed_inserts_df))
    warehouse.replace(DIM_MERCHANTS, merged_df)
    actions_df = merged_df.select("merchant_key", "action")
    return warehouse.read(DIM_MERCHANTS).join(actions_df, "merchant_key")
