"""Fraud rule definitions and the transformations that label and split clean rows."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.logic import any_of, first_match, holds
from paysieve.schemas import ARRIVAL_ORDER, require_columns
from paysieve.screening.cleaning import INVALID_TIMESTAMP, accepted, triage
from paysieve.screening.frequency import USER_FREQUENCY, with_user_frequency

# The label stored for each built-in rule. If several rules match, the last takes precedence.
REASONS = {
    "high_amount": "Monto inusualmente alto",
    "many_attempts": "Múltiples intentos fallidos",
    "security_decline": "Declinada por violación de seguridad",
    "international_high_value": "Internacional de alto valor",
    "user_velocity": "Patrón anómalo (alta frecuencia de usuario)",
}

# Keywords in a decline message that indicate a security problem.
SECURITY_KEYWORDS = ("security", "fraud", "stolen", "lost card")

RULE_COLUMNS = (
    *ARRIVAL_ORDER,
    "user_id",
    "amount",
    "status",
    "response_message",
    "attempt_number",
    "is_international",
)


class Rule(NamedTuple):
    """A predicate on clean rows and the reason stored for matching rows."""

    name: str
    reason: str
    test: Column


@dataclass(frozen=True)
class FraudRules:
    """Thresholds for the five built-in rules, plus any custom rules appended after them.

    All thresholds are exclusive. The amount threshold ignores the currency. The frequency
    threshold applies to a user's clean rows within one batch, regardless of status.
    """

    amount_threshold: int | Decimal = 1000
    attempt_threshold: int = 3
    frequency_threshold: int = 5
    security_keywords: tuple[str, ...] = SECURITY_KEYWORDS
    extra: tuple[Rule, ...] = ()

    def in_order(self) -> list[Rule]:
        """Return all rules from lowest to highest priority. Their predicates are never null."""
        is_high_amount = F.col("amount") > self.amount_threshold
        message = F.lower("response_message")
        has_keyword = any_of(
            message.contains(word.lower()) for word in self.security_keywords
        )
        predicates = {
            "high_amount": is_high_amount,
            "many_attempts": F.col("attempt_number") > self.attempt_threshold,
            "security_decline": (F.col("status") == "declined") & has_keyword,
            "international_high_value": F.col("is_international") & is_high_amount,
            "user_velocity": F.col(USER_FREQUENCY) > self.frequency_threshold,
        }
        built_in = [
            Rule(name, reason, predicates[name]) for name, reason in REASONS.items()
        ]
        return [
            rule._replace(test=holds(rule.test)) for rule in (*built_in, *self.extra)
        ]

    def reason(self) -> Column:
        """Return the reason of the highest-priority matching rule, or null if none matches."""
        return first_match(
            (rule.test, rule.reason) for rule in reversed(self.in_order())
        )


DEFAULT_RULES = FraudRules()


def assess(raw: DataFrame) -> DataFrame:
    """Triage raw batches and add `user_frequency`, the only rule input aggregated across rows."""
    require_columns(raw, RULE_COLUMNS, "fraud screening")
    return with_user_frequency(
        raw, prepare=triage, counted=f"{INVALID_TIMESTAMP} IS NULL"
    )


def with_reason(assessed_df: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Add `suspicion_reason` to assessed rows and drop `user_frequency`."""
    return assessed_df.withColumn("suspicion_reason", rules.reason()).drop(
        USER_FREQUENCY
    )


def with_rule_flags(
    assessed_df: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Add a boolean column named after each rule, marking its matches regardless of priority."""
    return assessed_df.withColumns({rule.name: rule.test for rule in rules.in_order()})


def label(clean_df: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Add `suspicion_reason` to already cleaned rows, raising if a rule column is missing."""
    require_columns(clean_df, RULE_COLUMNS, "fraud screening")
    return with_reason(with_user_frequency(clean_df), rules)


def screen(raw: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Clean and label raw batches. Equivalent to `label(clean(raw))` with one fewer shuffle."""
    return with_reason(accepted(assess(raw)), rules)


class ScreeningSplit(NamedTuple):
    """Labelled rows split by screening outcome. Only `suspicious` has `suspicion_reason`."""

    normal: DataFrame
    suspicious: DataFrame


def split(labelled_df: DataFrame) -> ScreeningSplit:
    """Split labelled rows into normal and suspicious DataFrames."""
    return ScreeningSplit(
        normal=labelled_df.filter("suspicion_reason IS NULL").drop("suspicion_reason"),
        suspicious=labelled_df.filter("suspicion_reason IS NOT NULL"),
    )
