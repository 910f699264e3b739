"""Track the current state of each payment, which the insert-only fact table does not reflect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.execution import written
from paysieve.schemas import DATE, MONEY, TEXT, build_schema
from paysieve.sources.stored import KeyedTable
from paysieve.warehouse.store import Warehouse

_TRACKED_COLUMNS = ("status", "amount", "settlement_date")
_STATE_SCHEMA = build_schema(
    transaction_id=TEXT,
    status=TEXT,
    amount=MONEY,
    settlement_date=DATE,
    last_batch=TEXT,
    first_status=TEXT,
    first_batch=TEXT,
)


def payment_states(warehouse: Warehouse) -> KeyedTable:
    """Return the warehouse's payment state table."""
    path = f"{warehouse.root}/payment_status"
    return KeyedTable(warehouse.spark, path, _STATE_SCHEMA, ["transaction_id"])


def upsert_payment_states(warehouse: Warehouse, clean_df: DataFrame) -> None:
    """Upsert the payments in `clean_df` into the payment state table.

    A payment's current state comes from its highest batch ID and its first status from its lowest,
    so runs can be replayed or merged in any order. Only changed rows are written.
    """
    state_table = payment_states(warehouse)
    valid_df = clean_df.filter("transaction_id IS NOT NULL")
    staged_df = written(
        valid_df.select("transaction_id", "batch_id", *_TRACKED_COLUMNS)
    )
    incoming_df = staged_df.selectExpr(
        "transaction_id",
        "struct(status, amount, settlement_date, batch_id AS last_batch) AS latest",
        "struct(status AS first_status, batch_id AS first_batch) AS earliest",
        "false AS is_stored",
    )
    existing_df = state_table.read(only=staged_df.select("transaction_id")).selectExpr(
        "transaction_id",
        "struct(status, amount, settlement_date, last_batch) AS latest",
        "struct(first_status, first_batch) AS earliest",
        "true AS is_stored",
    )
    # When a batch is replayed, the incoming row takes precedence over the existing one.
    merged_df = (
        incoming_df.unionByName(existing_df)
        .groupBy("transaction_id")
        .agg(
            F.expr("max_by(latest, (latest.last_batch, NOT is_stored)) AS latest"),
            F.expr("min_by(earliest, (earliest.first_batch, is_stored)) AS earliest"),
            F.expr("max(IF(is_stored, (latest, earliest), NULL)) AS before"),
        )
    )
    changed_df = merged_df.filter("before IS DISTINCT FROM (latest, earliest)")
    state_table.upsert(changed_df.select("transaction_id", "latest.*", "earliest.*"))
