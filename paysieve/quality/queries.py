"""Data quality queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.quality import audits, identifiers, profiling, rehearsal
from paysieve.schemas import ARRIVAL_ORDER
from paysieve.screening.rules import screen
from paysieve.sources.tables import read_raw, read_table


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column types and nulls in raw, clean and flagged rows, to assess cleaning."""
    raw_df = read_raw(spark, data_dir)
    return profiling.profile_stages(raw_df, screen(raw_df))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each batch's incomplete columns by null count, to detect fields dropped upstream."""
    return profiling.count_nulls_per_batch(read_raw(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five raw, clean and flagged rows of each batch."""
    raw_df = read_raw(spark, data_dir)
    return profiling.preview_stages(raw_df, screen(raw_df))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving rows per payment date, to decide when a date can be closed."""
    return profiling.compute_arrival_delays(read_raw(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicate transaction ID, its batches, and whether its copies differ."""
    return identifiers.build_duplicate_report(read_raw(spark, data_dir))


def transaction_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed IDs, which deduplication misses, with their canonical form."""
    return identifiers.find_nonstandard_ids(read_raw(spark, data_dir))


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the transaction number sequence, which suggest lost deliveries."""
    return identifiers.find_id_gaps(read_raw(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that are missing from their parent tables."""
    names = {
        name
        for fk in audits.FOREIGN_KEYS
        for name in (fk.referring_table, fk.referred_table)
    }
    return audits.find_orphaned_keys(
        {name: read_table(spark, data_dir, name) for name in names}
    )


def currency_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with an invalid currency for their country or an incorrect international flag."""
    return audits.currency_flag_audit(read_raw(spark, data_dir))


def consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate consistency rules, such as installments on a declined payment."""
    return audits.consistency_audit(
        read_raw(spark, data_dir),
        read_table(spark, data_dir, "provider_catalog"),
        read_table(spark, data_dir, "response_catalog"),
    )


def inject_nulls(spark: SparkSession, data_dir: str, seed: int = 2025) -> DataFrame:
    """Generate test data by nulling 0.5% of currencies and 1% of IP addresses in the raw rows."""
    fractions = {"currency": 0.005, "ip_address": 0.01}
    raw_df = read_raw(spark, data_dir).select(
        *ARRIVAL_ORDER, "transaction_id", *fractions
    )
    nulled_df = rehearsal.inject_nulls(raw_df, fractions, seed)
    return nulled_df.withColumnRenamed("ip_address_picked", "ip_picked")
