"""Master data queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paysieve.plans.inputs import read_parties, read_payments
from paysieve.registers import instruments, parties
from paysieve.sources.tables import read_table


def payment_method_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored payment methods by type, by status and by country."""
    return instruments.distribution(read_table(spark, data_dir, "payment_methods"))


def providers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the providers of each payment type by number of stored payment methods."""
    return instruments.providers_by_type(read_table(spark, data_dir, "payment_methods"))


def payment_method_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all stored payment methods in a single row."""
    return instruments.totals(read_table(spark, data_dir, "payment_methods"))


def mask_payment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected masks where stored details could expose a card or account number."""
    return instruments.mask_corrections(read_table(spark, data_dir, "payment_methods"))


def card_expiry(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 2, 1)
) -> DataFrame:
    """Return each card's expiry date and whether its status conflicts with it."""
    return instruments.card_expiry(
        read_table(spark, data_dir, "payment_methods"), as_of
    )


def match_payment_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each payment to the stored card, account or wallet it most likely used."""
    methods_df = read_table(spark, data_dir, "payment_methods")
    return instruments.match_payments(read_payments(spark, data_dir), methods_df)


def kyc_tier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose daily limit or verified flag is inconsistent with their KYC level."""
    return parties.kyc_tier_audit(read_table(spark, data_dir, "user_accounts"))


def merchant_tier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose declared activity or commission is out of range for their size tier."""
    return parties.merchant_tier_audit(read_table(spark, data_dir, "companies"))


def merchant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly merchant metrics from payments, for comparison with declared values."""
    companies_df = read_table(spark, data_dir, "companies")
    return parties.merchant_activity(read_payments(spark, data_dir), companies_df)


def normalize_master_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize addresses, codes and legal forms in user and company records for matching."""
    return parties.normalize_text_fields(*read_parties(spark, data_dir))
