"""Recalculation and validation of fees and net amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.domain import FEE_BANDS
from paysieve.functions.logic import holds, in_band
from paysieve.functions.money import round_to_cents


def with_expected_charges(payments: DataFrame) -> DataFrame:
    """Add `expected_fee` and `expected_net`. Both are 0 unless the payment was approved."""
    is_approved = F.col("status") == "approved"
    fee = F.when(is_approved, F.expr("amount * fee_percentage * 0.01")).otherwise(0)
    net = F.when(is_approved, F.expr("amount - expected_fee")).otherwise(0)
    payments_with_fee = payments.withColumn("expected_fee", round_to_cents(fee))
    return payments_with_fee.withColumn("expected_net", round_to_cents(net))


def audit_fees(payments: DataFrame, tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """Return payments with an out-of-range fee rate, or a fee or net amount outside `tolerance`."""
    rate = F.col("fee_percentage")
    rate_in_band = in_band(rate, F.col("payment_method"), FEE_BANDS)
    checks = {
        "rate_ok": F.when(F.col("status") == "approved", rate_in_band).otherwise(
            rate == 0
        ),
        "fee_ok": F.expr("abs(transaction_fee - expected_fee)") <= tolerance,
        "net_ok": F.expr("abs(net_amount - expected_net)") <= tolerance,
    }
    return (
        with_expected_charges(payments)
        .withColumns({name: holds(check) for name, check in checks.items()})
        .filter("NOT (rate_ok AND fee_ok AND net_ok)")
        .select("transaction_id", "expected_fee", "expected_net", *checks)
    )
