"""Validation of raw transactions for internal consistency and against catalogs and master data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.domain import API_USER_AGENT, CARD_METHODS, HOME_CURRENCIES
from paysieve.functions.logic import holds, map_lookup, matching_condition_names
from paysieve.operators.joins import broadcast_if_small
from paysieve.schemas import ARRIVAL_ORDER


class ForeignKey(NamedTuple):
    """A foreign key that references the column of the same name in another table."""

    name: str
    column: str
    referring_table: str
    referred_table: str


FOREIGN_KEYS = (
    ForeignKey("transaction_user", "user_id", "raw_transactions", "user_accounts"),
    ForeignKey("transaction_merchant", "merchant_id", "raw_transactions", "companies"),
    ForeignKey("method_user", "user_id", "payment_methods", "user_accounts"),
    ForeignKey(
        "review_transaction", "transaction_id", "fraud_reviews", "raw_transactions"
    ),
)


def find_orphaned_keys(
    tables: Mapping[str, DataFrame], foreign_keys: tuple[ForeignKey, ...] = FOREIGN_KEYS
) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its child row count.

    Both sides are reduced to one row per key before the join to avoid skew. This requires an
    outer join, because Spark would push an anti-join below the aggregation.
    """

    def find_orphans(fk: ForeignKey) -> DataFrame:
        key = fk.column
        child_counts_df = (
            tables[fk.referring_table].filter(F.isnotnull(key)).groupBy(key).count()
        )
        parent_keys_df = tables[fk.referred_table].select(key).distinct()
        joined_df = child_counts_df.join(
            parent_keys_df.withColumn("found", F.lit(True)), key, "left"
        )
        return joined_df.filter("found IS NULL").selectExpr(
            f"'{fk.name}' AS relation",
            f"string({key}) AS missing_key",
            "count AS referring_rows",
        )

    return reduce(DataFrame.union, map(find_orphans, foreign_keys))


def currency_flag_audit(raw_df: DataFrame) -> DataFrame:
    """Return rows whose currency or international flag is inconsistent with their country."""
    df = raw_df.withColumns(
        {"country": F.upper("country"), "currency": F.upper("currency")}
    )
    expected_df = df.withColumns(
        {
            "home_currency": map_lookup(F.col("country"), HOME_CURRENCIES).otherwise(
                "USD"
            ),
            "expected_international": F.expr(
                "currency <=> 'USD' AND NOT country <=> 'US'"
            ),
        }
    )
    return expected_df.selectExpr(
        *ARRIVAL_ORDER,
        "country",
        "currency",
        "home_currency",
        "expected_international",
        "(currency IN (home_currency, 'USD')) IS TRUE AS currency_ok",
        "is_international <=> expected_international AS flag_ok",
    ).filter("NOT (currency_ok AND flag_ok)")


def consistency_audit(
    raw_df: DataFrame, providers_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Check catalog and cross-field rules, returning one row per raw row and violated rule."""
    valid_pairs = {
        "provider": providers_df.select("payment_method", "payment_provider"),
        "code": responses_df.select("status", "response_code"),
        "message": responses_df.select("status", "response_message"),
    }
    df = raw_df.withColumns(
        {c: F.lower(c) for c in ("status", "payment_method", "device_type")}
    )
    for rule, pairs_df in valid_pairs.items():
        lookup_df = pairs_df.distinct().withColumn(f"{rule}_listed", F.lit(True))
        df = df.join(broadcast_if_small(lookup_df), pairs_df.columns, "left")

    status = F.col("status")
    method = F.col("payment_method")
    is_approved_credit = holds((status == "approved") & (method == "credit_card"))
    is_non_api_agent = ~holds(F.col("user_agent") == API_USER_AGENT)
    violations = {
        **{rule: F.isnull(f"{rule}_listed") for rule in valid_pairs},
        "retry": (F.col("attempt_number") > 1) & ~holds(status == "declined"),
        "three_ds": F.isnotnull("three_ds_verified")
        & ~holds(method.isin(*CARD_METHODS)),
        "installments": (F.col("installments") > 1) & ~is_approved_credit,
        "api_agent": (F.col("device_type") == "api") & is_non_api_agent,
    }
    rule = F.explode(matching_condition_names(violations)).alias("rule")
    return df.select(*ARRIVAL_ORDER, rule, "transaction_id")
