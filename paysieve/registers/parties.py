"""Users and companies: tier audits, reported activity and text normalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.domain import (
    INACTIVE_SHARE,
    KYC_DAILY_LIMITS,
    LEGAL_FORMS,
    MERCHANT_TIERS,
)
from paysieve.functions.logic import first_match, holds, in_band, map_lookup
from paysieve.functions.money import divide_half_up, money_sum, round_to_cents
from paysieve.schemas import MONEY


def _reported_fraction() -> Column:
    return F.when(F.lower("merchant_status") == "active", 1).otherwise(INACTIVE_SHARE)


def kyc_tier_audit(accounts_df: DataFrame) -> DataFrame:
    """Return accounts whose daily limit or verified flag is inconsistent with their KYC level."""
    level = F.col("kyc_level")
    should_be_verified = map_lookup(
        level, {name: name != "none" for name in KYC_DAILY_LIMITS}
    )
    return (
        accounts_df.withColumn("kyc_level", F.lower(level))
        .select(
            "user_id",
            "kyc_level",
            "transaction_limit_daily",
            in_band(F.col("transaction_limit_daily"), level, KYC_DAILY_LIMITS).alias(
                "limit_ok"
            ),
            holds(F.col("kyc_verified") == should_be_verified).alias("verified_ok"),
        )
        .filter("NOT (limit_ok AND verified_ok)")
    )


def merchant_tier_audit(companies_df: DataFrame) -> DataFrame:
    """Return companies whose volume, transaction count or commission is outside their size tier."""
    tiers = {
        size: F.struct(
            *[F.lit(list(band)).alias(name) for name, band in tier._asdict().items()]
        )
        for size, tier in MERCHANT_TIERS.items()
    }
    return (
        companies_df.withColumn("company_size", F.lower("company_size"))
        .withColumns(
            {
                "tier": map_lookup(F.col("company_size"), tiers),
                "share": _reported_fraction(),
            }
        )
        .selectExpr(
            "merchant_id",
            "company_size",
            """(monthly_volume BETWEEN tier.volume[0] * share AND tier.volume[1] * share)
                IS TRUE AS volume_ok""",
            """(monthly_transactions BETWEEN floor(tier.transactions[0] * share)
                AND floor(tier.transactions[1] * share)) IS TRUE AS count_ok""",
            """(commission_rate BETWEEN tier.commission[0] AND tier.commission[1])
                IS TRUE AS commission_ok""",
        )
        .filter("NOT (volume_ok AND count_ok AND commission_ok)")
    )


def merchant_activity(payments_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Return actual and reported monthly totals of approved payments per registered merchant.

    Reported totals are scaled by `INACTIVE_SHARE` for merchants that are not active. The average
    ticket uses the actual totals.
    """
    is_approved = F.col("status") == "approved"
    monthly_df = payments_df.groupBy(
        "merchant_id",
        F.trunc(F.col("timestamp").cast("date"), "month").alias("month_start"),
    ).agg(
        F.count_if(is_approved).alias("base_count"),
        money_sum("amount", is_approved).alias("base_volume"),
    )
    fractions_df = companies_df.select(
        "merchant_id", _reported_fraction().alias("share")
    )
    count = F.col("base_count")
    volume = F.col("base_volume")
    fraction = F.col("share")
    return monthly_df.join(fractions_df, "merchant_id").select(
        *monthly_df.columns,
        F.floor(count * fraction).cast("long").alias("reported_count"),
        round_to_cents(volume * fraction).alias("reported_volume"),
        F.zeroifnull(divide_half_up(volume, count)).cast(MONEY).alias("average_ticket"),
    )


def normalize_text_fields(accounts_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Normalize addresses and codes, and extract company legal forms and subcategory numbers."""
    address = F.regexp_replace("address", r"\r?\n", ", ").alias("address")
    users_df = accounts_df.select(
        F.lit("user").alias("entity"),
        F.col("user_id").alias("entity_id"),
        address,
        F.expr("upper(left(referral_code, 8)) AS code"),
    )
    name = F.lower("legal_name")
    legal_form = first_match(
        (name.endswith(f" {form.lower()}"), form) for form in LEGAL_FORMS
    )
    digit = F.regexp_substr("subcategory", F.lit(r"[1-9]\z"))
    is_numbered = F.col("subcategory") == F.concat("category", F.lit("_"), digit)
    merchants_df = companies_df.select(
        F.lit("company").alias("entity"),
        F.col("merchant_id").alias("entity_id"),
        address,
        F.expr("replace(upper(left(tax_id, 12)), '-') AS code"),
        legal_form.alias("legal_form"),
        F.when(is_numbered, digit.cast("int")).alias("subcategory_number"),
    )
    return users_df.unionByName(merchants_df, allowMissingColumns=True)
