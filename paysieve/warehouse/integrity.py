"""Key uniqueness and referential integrity checks for the stored star schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.schemas import TEXT
from paysieve.warehouse.model import DIMENSIONS, FACTS, STAR, Table
from paysieve.warehouse.store import Warehouse


class IntegrityError(RuntimeError):
    """Raised when stored tables are inconsistent with each other or with their input."""


def _extract_key_values(table: Table, df: DataFrame) -> DataFrame:
    """Unpivot each row's primary, natural and foreign key values into `number` or `text`."""
    unique_keys = dict.fromkeys([(table.key,), table.natural_key], True)
    foreign_keys = {
        (dimension.key,): False for dimension in DIMENSIONS if table is FACTS
    }
    stack_args = []
    for columns, is_unique_key in (unique_keys | foreign_keys).items():
        key_name = ", ".join(columns)
        if len(columns) > 1:
            value_sql = f"bigint(NULL), to_json(array({key_name}))"
        elif table.schema[key_name].dataType == TEXT:
            value_sql = f"bigint(NULL), {key_name}"
        else:
            value_sql = f"bigint({key_name}), string(NULL)"
        stack_args.append(f"'{key_name}', {value_sql}, {is_unique_key}")
    return df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (key, number, text, is_own)"
    )


def find_key_violations(
    warehouse: Warehouse, among: Mapping[Table, DataFrame] | None = None
) -> DataFrame:
    """Return null keys, duplicate keys and orphaned foreign keys.

    `among` limits the check to a subset of facts and the dimension rows they can reference. The
    keys of all tables are counted in a single aggregation.
    """
    tables = among or {table: warehouse.read(table) for table in STAR}
    keys_df = reduce(
        DataFrame.union,
        [_extract_key_values(table, df) for table, df in tables.items()],
    )
    counts_df = keys_df.groupBy("key", "number", "text").agg(
        F.count_if("is_own").alias("holders"),
        F.expr("count_if(NOT is_own) AS references"),
    )
    value_sql = "coalesce(string(number), text) AS value"
    key_stats_df = counts_df.selectExpr("key", value_sql, "holders", "references")
    return key_stats_df.filter("holders <> 1 OR value IS NULL")


def verify_integrity(
    warehouse: Warehouse, among: Mapping[Table, DataFrame] | None = None
) -> None:
    """Raise `IntegrityError` with a few examples if `find_key_violations` returns any rows."""
    if (
        examples := find_key_violations(warehouse, among)
        .orderBy("key", "value")
        .take(5)
    ):
        raise IntegrityError(f"broken keys in {warehouse.root}, for example {examples}")
