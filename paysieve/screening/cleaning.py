"""Deduplicate, standardize and validate raw transactions.

There are two grains. *Clean rows* are deduplicated within each batch, because batches are screened
independently. *Payments* are deduplicated across all batches and feed the downstream analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.dates import parse_date, parse_timestamp
from paysieve.operators.dedup import first_per_key
from paysieve.schemas import ARRIVAL_ORDER, require_columns

# String columns to case-normalize, and default values for nulls.
LOWERCASE_COLUMNS = ("status", "payment_method", "category", "device_type")
UPPERCASE_COLUMNS = ("currency", "country")
DEFAULTS = {
    "ip_address": "Unknown",
    "three_ds_verified": False,
    "is_international": True,
}

INVALID_TIMESTAMP = "invalid_timestamp"
_REQUIRED_COLUMNS = (*ARRIVAL_ORDER, "transaction_id", "timestamp", "amount")


def standardize(df: DataFrame) -> DataFrame:
    """Parse dates, fill defaults, normalize case and make amounts non-negative.

    Invalid dates become null. Strings are not trimmed, large amounts are kept for the fraud
    rules to detect, and columns missing from `df` are skipped.
    """
    column_exprs = {
        "timestamp": parse_timestamp("timestamp"),
        "settlement_date": parse_date("settlement_date"),
        "amount": F.abs("amount"),
        **{name: F.lower(name) for name in LOWERCASE_COLUMNS},
        **{name: F.upper(name) for name in UPPERCASE_COLUMNS},
        **{name: F.coalesce(name, F.lit(value)) for name, value in DEFAULTS.items()},
    }
    existing = set(df.columns)
    return df.withColumns(
        {name: expr for name, expr in column_exprs.items() if name in existing}
    )


def triage(raw: DataFrame) -> DataFrame:
    """Deduplicate and standardize each batch, and flag invalid timestamps.

    Keeps the first row per transaction ID in each batch, treating null IDs as a single key. The
    added `invalid_timestamp` column holds the raw value of an unparseable timestamp and is null
    for clean rows.
    """
    require_columns(raw, _REQUIRED_COLUMNS, "cleaning")
    deduped_df = first_per_key(raw, ["batch_id", "transaction_id"], ["row_seq"])
    df = standardize(
        deduped_df.withColumn(INVALID_TIMESTAMP, F.col("timestamp").cast("string"))
    )
    unparsed_timestamp = F.when(F.isnull("timestamp"), F.col(INVALID_TIMESTAMP))
    return df.withColumn(INVALID_TIMESTAMP, unparsed_timestamp)


def accepted(triaged_df: DataFrame) -> DataFrame:
    """Return the triaged rows whose timestamp is valid or missing."""
    return triaged_df.filter(f"{INVALID_TIMESTAMP} IS NULL").drop(INVALID_TIMESTAMP)


def get_quarantined_rows(triaged_df: DataFrame) -> DataFrame:
    """Return rows with an invalid timestamp, with its raw value and a `quarantine_reason`."""
    return (
        triaged_df.filter(f"{INVALID_TIMESTAMP} IS NOT NULL")
        .withColumn("timestamp", F.col(INVALID_TIMESTAMP))
        .withColumn("quarantine_reason", F.lit("bad_timestamp"))
        .drop(INVALID_TIMESTAMP)
    )


def clean(raw: DataFrame) -> DataFrame:
    """Return the clean rows from raw batches. Cleaning is idempotent."""
    return accepted(triage(raw))


def payments(raw: DataFrame) -> DataFrame:
    """Deduplicate across batches and standardize, keeping the first row to arrive for each ID.

    A payment is dropped if its first row has no amount or no valid timestamp; later duplicates
    are not used as a fallback.
    """
    require_columns(raw, _REQUIRED_COLUMNS, "cleaning")
    with_id_df = raw.filter("transaction_id IS NOT NULL")
    deduped_df = standardize(
        first_per_key(with_id_df, ["transaction_id"], ARRIVAL_ORDER)
    )
    return deduped_df.filter("amount IS NOT NULL AND timestamp IS NOT NULL")


def get_payments_with_duplicate_counts(raw: DataFrame) -> DataFrame:
    """Return `payments` with a `copies` column counting the raw rows per transaction ID."""
    counts_df = raw.groupBy("transaction_id").agg(F.count("*").alias("copies"))
    return payments(raw).join(counts_df, "transaction_id")
