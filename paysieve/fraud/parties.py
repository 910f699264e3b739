"""Detection of payments involving suspended, unverified or not yet registered parties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.logic import matching_condition_names


def _select_party_status(
    master_table: DataFrame, party_type: str, status_column: str
) -> DataFrame:
    return master_table.selectExpr(
        f"'{party_type}' AS party",
        f"{party_type}_id AS party_id",
        f"lower({status_column}) = 'suspended' AS suspended",
        "NOT kyc_verified AS unverified",
        "registration_date",
    )


def find_restricted_party_payments(
    payments: DataFrame, accounts: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return one row per approved payment, party and finding (suspended, unverified, not_registered)."""
    parties = _select_party_status(accounts, "user", "account_status").unionByName(
        _select_party_status(companies, "merchant", "merchant_status")
    )
    payment_parties = payments.filter("status = 'approved'").selectExpr(
        "transaction_id",
        "timestamp",
        "amount",
        "stack(2, 'user', user_id, 'merchant', merchant_id) AS (party, party_id)",
    )
    findings = matching_condition_names(
        {
            "suspended": F.col("suspended"),
            "unverified": F.col("unverified"),
            "not_registered": F.col("registration_date") > F.col("timestamp"),
        }
    )
    return payment_parties.join(parties, ["party", "party_id"]).select(
        "transaction_id", "party", F.explode(findings).alias("finding"), "amount"
    )
