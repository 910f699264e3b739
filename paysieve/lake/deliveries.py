"""Jobs that ingest delivered CSV files into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.execution import checkpoint, scratch_scope, written
from paysieve.lake.zones import Lake
from paysieve.operators.joins import broadcast_if_small
from paysieve.schemas import LONG, TEXT, build_schema
from paysieve.screening.rules import DEFAULT_RULES, FraudRules
from paysieve.sources import delivered_csv
from paysieve.sources.delivered_csv import CsvFiles
from paysieve.sources.stored import KeyedTable


def refused_records(lake: Lake) -> KeyedTable:
    """Return the quarantine table for invalid headers and records with the wrong field count."""
    schema = build_schema(file_name=TEXT, row_seq=LONG, reason=TEXT, text=TEXT)
    return KeyedTable(
        lake.spark, f"{lake.root}/refused_records", schema, ["file_name", "row_seq"]
    )


def ingest_files(files: CsvFiles, lake: Lake) -> DataFrame:
    """Return the files' well-formed records as text and quarantine the rest."""
    records = checkpoint(files.records)
    refused_records(lake).upsert(
        delivered_csv.get_rejected_records(files.headers, records)
    )
    return delivered_csv.get_well_formed_records(records)


def find_file_errors(files: CsvFiles) -> DataFrame:
    """List each file's validation errors by record so that the sender can fix them.

    `text` holds the invalid header, the malformed record, or the name of the unparseable column.
    """
    records = checkpoint(files.records)
    value_errors = delivered_csv.get_well_formed_records(records).select(
        "file_name",
        "row_seq",
        F.lit("bad_value").alias("reason"),
        delivered_csv.first_invalid_column().alias("text"),
    )
    return delivered_csv.get_rejected_records(files.headers, records).union(
        value_errors.filter("text IS NOT NULL")
    )


def get_file_outcomes(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Return each file's `outcome`, in order of precedence: bad_header, bad_record, bad_value or ok."""
    file_errors = (
        records.filter(
            F.col("is_ragged") | delivered_csv.first_invalid_column().isNotNull()
        )
        .groupBy("file_name")
        .agg(F.expr("IF(bool_or(is_ragged), 'bad_record', 'bad_value') AS fault"))
    )
    return (
        headers.select("file_name", "header_ok")
        .join(file_errors, "file_name", "left")
        .selectExpr(
            "file_name", "IF(header_ok, coalesce(fault, 'ok'), 'bad_header') AS outcome"
        )
    )


def filter_valid_records(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Keep only the records from files whose outcome is ok."""
    failed_files = broadcast_if_small(
        outcomes.filter("outcome <> 'ok'").select("file_name")
    )
    return records.join(failed_files, "file_name", "left_anti")


def screen_files(files: CsvFiles, lake: Lake, rules: FraudRules = DEFAULT_RULES) -> int:
    """Screen each file as one batch and return the run number.

    Any validation error rejects the entire file: the batch report records the reason and none of
    its rows are written to a zone. Other files are still processed.
    """
    with scratch_scope(lake.spark):
        records = written(files.records)
        outcomes = checkpoint(get_file_outcomes(files.headers, records))
        raw = delivered_csv.as_raw_batches(filter_valid_records(records, outcomes))
        return lake.screen(
            raw, rules, outcomes.withColumnRenamed("file_name", "batch_id")
        )
