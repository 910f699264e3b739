"""Whole batch pipelines, from raw rows or from CSV files to the warehouse."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.execution import run_concurrently, scratch_scope, written
from paysieve.functions.dates import parse_timestamp
from paysieve.lake import deliveries
from paysieve.lake.zones import PROCESSED, QUARANTINE, SUSPICIOUS, Lake
from paysieve.operators.joins import broadcast_if_small
from paysieve.schemas import ARRIVAL_ORDER
from paysieve.screening.rules import DEFAULT_RULES, FraudRules
from paysieve.sources.delivered_csv import CsvFiles, as_raw_batches
from paysieve.sources.folders import PARQUET_WRITE_OPTIONS
from paysieve.warehouse.constraints import IS_LOADABLE
from paysieve.warehouse.integrity import IntegrityError
from paysieve.warehouse.load import load_processed_zone, load_rows
from paysieve.warehouse.model import FACTS
from paysieve.warehouse.store import Warehouse

PROCESSED_FILE_GLOB = "processed_*.csv"

# Outcomes are aggregated by their index in this list, because max() on strings requires a sort.
_ROW_OUTCOMES = [
    "duplicate",
    "already_loaded",
    "bad_timestamp",
    "loaded",
    "rejected",
    "suspicious",
]


def get_row_outcomes(landed_df: DataFrame, lake: Lake) -> DataFrame:
    """Return the outcome of each landed row in the `fate` column, reading each zone only once."""
    snapshot = lake.snapshot()
    key_cols = [*ARRIVAL_ORDER, "transaction_id"]
    processed_df = written(
        snapshot.read(PROCESSED).selectExpr(*key_cols, f"{IS_LOADABLE} is_loadable")
    )
    # Count by hash first, which needs no sort, so only candidate duplicate IDs are sorted.
    hashed_df = processed_df.filter("is_loadable").withColumn(
        "id_hash", F.xxhash64("transaction_id")
    )
    duplicate_hashes_df = (
        hashed_df.groupBy("id_hash").count().filter("count > 1").select("id_hash")
    )
    duplicates_df = (
        hashed_df.join(broadcast_if_small(duplicate_hashes_df), "id_hash", "left_semi")
        .groupBy("transaction_id")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("earliest"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    load_outcome = f"""CASE
        WHEN NOT is_loadable THEN {_ROW_OUTCOMES.index("rejected")}
        WHEN (batch_id, row_seq) > earliest THEN {_ROW_OUTCOMES.index("already_loaded")}
        ELSE {_ROW_OUTCOMES.index("loaded")}
    END"""
    sources = [
        (landed_df, _ROW_OUTCOMES.index("duplicate")),
        (snapshot.read(QUARANTINE), _ROW_OUTCOMES.index("bad_timestamp")),
        (snapshot.read(SUSPICIOUS), _ROW_OUTCOMES.index("suspicious")),
        (
            processed_df.join(
                broadcast_if_small(duplicates_df), "transaction_id", "left"
            ),
            load_outcome,
        ),
    ]
    outcome_dfs = [
        df.selectExpr(*key_cols, f"{outcome} AS fate") for df, outcome in sources
    ]
    return (
        reduce(DataFrame.union, outcome_dfs)
        .groupBy(*key_cols)
        .agg(
            F.get(F.lit(_ROW_OUTCOMES), F.max("fate")).alias("fate"),
            F.expr("any(fate = 0) is_landed"),
        )
        .filter("is_landed")
        .drop("is_landed")
    )


def reconcile(
    raw_df: DataFrame, outcomes_df: DataFrame, lake: Lake, warehouse: Warehouse
) -> None:
    """Raise `IntegrityError` unless input, batch reports, zones and facts agree for each batch."""
    snapshot = lake.snapshot()
    input_counts_df = raw_df.groupBy("batch_id").agg(F.count("*").alias("loaded"))
    outcome_counts_df = outcomes_df.groupBy("batch_id").agg(
        F.expr("count(*) AS loaded"),
        F.expr("count_if(fate = 'duplicate') AS duplicates"),
        F.expr("count_if(fate = 'bad_timestamp') AS quarantined"),
        F.expr("count_if(fate = 'suspicious') AS suspicious"),
    )
    matched_df = outcome_counts_df.join(
        snapshot.report(), outcome_counts_df.columns, "left_semi"
    )
    mismatched_df = input_counts_df.join(
        matched_df, input_counts_df.columns, "left_anti"
    )
    loadable_df = outcomes_df.filter("fate IN ('loaded', 'already_loaded')")
    missing_df = loadable_df.join(warehouse.read(FACTS), "transaction_id", "left_anti")
    num_mismatched, num_missing = run_concurrently(
        lake.spark, mismatched_df.count, missing_df.count
    )
    if num_mismatched or num_missing:
        raise IntegrityError(
            f"{num_mismatched} batches do not add up; {num_missing} loadable rows have no fact"
        )


def run_pipeline(
    raw_df: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Land `raw`, screen it from the raw zone, load the warehouse, and return each row's fate."""
    lake.raw.land(raw_df)
    with scratch_scope(lake.spark) as retain:
        landed_df = written(lake.raw.read_batches_of(raw_df), **PARQUET_WRITE_OPTIONS)
        lake.screen(landed_df, rules)
        load = partial(load_processed_zone, lake, warehouse)
        _, outcomes_df = run_concurrently(
            lake.spark, load, lambda: retain(get_row_outcomes(landed_df, lake))
        )
        reconcile(raw_df, outcomes_df, lake, warehouse)
    return outcomes_df


def load_processed_files(
    files: CsvFiles, warehouse: Warehouse, keep_arrival_order: bool = True
) -> DataFrame:
    """Load pre-screened CSV files into the warehouse and return each file's outcome.

    Values are cast but not cleaned. An invalid file is skipped entirely without blocking the
    others. Rows are ordered by file name and record position, unless `keep_arrival_order` is set
    and they include their own `batch_id` and `row_seq`, as the output of `export_zones` does.
    """
    with scratch_scope(warehouse.spark) as retain:
        records_df = written(files.records, **PARQUET_WRITE_OPTIONS)
        outcomes_df = retain(deliveries.get_file_outcomes(files.headers, records_df))
        valid_df = as_raw_batches(
            deliveries.filter_valid_records(records_df, outcomes_df), keep_arrival_order
        )
        parsed_df = valid_df.withColumn("timestamp", parse_timestamp("timestamp"))
        load_rows(parsed_df, warehouse, verified=True)
    return outcomes_df
