"""Finance queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.finance import currency, fees, settlement
from paysieve.plans.inputs import read_payments
from paysieve.sources.tables import read_table


def fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with an invalid fee rate, fee or net amount, and report expected amounts."""
    return fees.audit_fees(read_payments(spark, data_dir))


def settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment counts and amounts by days to settlement, flagging off-schedule groups."""
    return settlement.settlement_lag(read_payments(spark, data_dir))


def merchant_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merchant payouts by currency and payout period, with a running total."""
    companies = read_table(spark, data_dir, "companies")
    return settlement.build_merchant_statements(
        read_payments(spark, data_dir), companies
    )


def convert_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert payments to USD at the as-of exchange rate for comparison across currencies."""
    rates = read_table(spark, data_dir, "fx_rates")
    return currency.in_dollars(read_payments(spark, data_dir), rates)
