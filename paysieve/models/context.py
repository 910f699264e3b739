"""Payment enrichment with user and merchant attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

PAYMENT_FIELDS = (
    "transaction_id",
    "user_id",
    "merchant_id",
    "timestamp",
    "amount",
    "currency",
    "country",
    "category",
    "status",
    "payment_method",
    "device_type",
    "attempt_number",
    "three_ds_verified",
    "is_international",
)


def with_party_attributes(
    payments: DataFrame, users: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Select the model input columns and join user and merchant attributes (null if unmatched)."""
    user_attrs = users.selectExpr(
        "user_id",
        "upper(country) AS user_country",
        "registration_date AS user_since",
        "lower(account_status) = 'active' AS user_active",
        "kyc_verified AS user_verified",
        "risk_score AS user_risk",
    )
    merchant_attrs = merchants.selectExpr(
        "merchant_id",
        "registration_date AS merchant_since",
        "lower(merchant_status) = 'active' AS merchant_active",
        "kyc_verified AS merchant_verified",
        "risk_score AS merchant_risk",
        "chargeback_rate",
    )
    df = payments.selectExpr(*PAYMENT_FIELDS)
    return df.join(user_attrs, "user_id", "left").join(
        merchant_attrs, "merchant_id", "left"
    )
