"""Checks for duplicate, malformed and missing transaction IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.identifiers import (
    format_transaction_id,
    parse_transaction_number,
)
from paysieve.operators.joins import broadcast_if_small
from paysieve.operators.sequences import LastValue, look_back
from paysieve.schemas import ARRIVAL_ORDER, TRANSACTION_COLUMNS


def build_duplicate_report(raw_df: DataFrame) -> DataFrame:
    """Summarize the copies, batches and distinct row versions of each duplicate ID.

    Duplicate IDs are first identified from two columns, so only their rows are shuffled in full.
    """
    duplicates_df = broadcast_if_small(
        raw_df.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .filter("copies > 1")
    )
    # Group by a struct of the row rather than the join key, so adaptive query execution can
    # still split a skewed join when an ID has many duplicates.
    summary_cols = [name for name in duplicates_df.columns if name != "transaction_id"]
    version = F.struct(*TRANSACTION_COLUMNS).alias("version")
    versions_df = (
        raw_df.join(duplicates_df, "transaction_id")
        .select(version, *summary_cols)
        .distinct()
    )
    version_counts_df = versions_df.groupBy(
        "version.transaction_id", *summary_cols
    ).count()
    return version_counts_df.selectExpr(
        "transaction_id",
        "copies",
        "batches",
        "copies - batches AS removed_in_batch",
        "count AS versions",
        "first_batch",
        "last_batch",
    )


def find_nonstandard_ids(raw_df: DataFrame) -> DataFrame:
    """Return rows with a nonstandard ID, along with its canonical form if it can be parsed."""
    return (
        raw_df.filter(~F.col("transaction_id").rlike(r"\ATXN(\d{8}|[1-9]\d{8,17})\z"))
        .withColumn("number", parse_transaction_number("transaction_id"))
        .withColumn("canonical_id", format_transaction_id(F.col("number")))
        .select(*ARRIVAL_ORDER, "transaction_id", "canonical_id")
    )


def find_id_gaps(raw_df: DataFrame) -> DataFrame:
    """Return the ranges of missing transaction numbers between the minimum and the maximum.

    Numbers are packed into 64-bit bitmaps before the shuffle. Each bitmap is expanded into runs
    of consecutive numbers, and a gap is reported wherever successive runs are not contiguous.
    """
    bitmaps_df = (
        raw_df.select(parse_transaction_number("transaction_id").alias("number"))
        .groupBy(F.expr("number - number % 64 AS base"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number % 64))) AS bits"))
        .filter("base IS NOT NULL")
    )
    starts = (
        "filter(sequence(0, 63), bit -> getbit(bits & ~shiftleft(bits, 1), bit) = 1)"
    )
    ends = "filter(sequence(0, 63), bit -> getbit(bits & ~shiftrightunsigned(bits, 1), bit) = 1)"
    runs_df = bitmaps_df.selectExpr(
        "base", f"inline(arrays_zip({starts}, {ends})) AS (low, high)"
    )
    runs_df = runs_df.selectExpr("base + low AS low", "base + high AS high")
    return (
        look_back(runs_df, [], ["low"], {"previous": LastValue(F.col("high"))})
        .filter("low - previous > 1")
        .selectExpr(
            "previous + 1 AS first_missing",
            "low - 1 AS last_missing",
            "low - previous - 1 AS missing_ids",
        )
    )
