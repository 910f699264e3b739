"""Analyses for tuning the fraud rules. Each takes clean rows with a `user_frequency` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.logic import any_of
from paysieve.functions.money import money_sum
from paysieve.screening.frequency import USER_FREQUENCY
from paysieve.screening.rules import DEFAULT_RULES, FraudRules, with_rule_flags


def rule_overlap(
    assessed_df: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the row count and total amount per combination of matching rules.

    This exposes overlaps that `suspicion_reason` hides by recording only one rule per row.
    """
    return assessed_df.groupBy(
        *[rule.test.alias(rule.name) for rule in rules.in_order()]
    ).agg(F.count("*").alias("transactions"), money_sum("amount").alias("total_amount"))


def _highest_exceeded_threshold(column: str, thresholds: Sequence[int]) -> Column:
    cases = " ".join(
        f"WHEN {column} > {t:d} THEN {t:d}" for t in sorted(thresholds, reverse=True)
    )
    return F.expr(f"CASE {cases} END")


def threshold_sweep(
    assessed_df: DataFrame,
    amounts: Sequence[int] = (500, 1000, 2000, 5000),
    attempts: Sequence[int] = (2, 3, 4),
    frequencies: Sequence[int] = (3, 5, 10),
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the row count and amount the built-in rules would flag per threshold combination.

    A single pass pre-aggregates the rows into a few buckets by the highest threshold of each type
    they exceed. Only those buckets are evaluated against the combinations.
    """
    grid = {
        "amount_threshold": ("amount", amounts),
        "attempt_threshold": ("attempt_number", attempts),
        "frequency_threshold": (USER_FREQUENCY, frequencies),
    }
    bucket_cols = [
        _highest_exceeded_threshold(*axis).alias(f"over_{name}")
        for name, axis in grid.items()
    ]
    buckets_df = (
        with_rule_flags(assessed_df, rules)
        .groupBy("security_decline", *bucket_cols)
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    # Add an empty bucket so that every combination is reported even when the input is empty.
    empty_bucket_df = assessed_df.sparkSession.sql("SELECT 0L AS rows")
    sweep_df = buckets_df.unionByName(empty_bucket_df, allowMissingColumns=True)
    for name, (_, thresholds) in grid.items():
        sweep_df = sweep_df.withColumn(name, F.explode(F.lit(sorted(set(thresholds)))))
    is_flagged = F.col("security_decline") | any_of(
        F.expr(f"over_{name} >= {name}") for name in grid
    )
    return sweep_df.groupBy(*grid).agg(
        F.sum(F.when(is_flagged, F.col("rows")).otherwise(0)).alias("suspicious"),
        money_sum("amount", is_flagged).alias("suspicious_amount"),
    )


def rule_precision_recall(
    assessed_df: DataFrame, verdicts_df: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall over reviewed transactions.

    Rule 0 means "any rule". A transaction matches a rule if any of its clean rows does.
    """
    ordered_rules = rules.in_order()
    matches_df = assessed_df.groupBy("transaction_id").agg(
        *[F.bool_or(rule.test).alias(rule.name) for rule in ordered_rules]
    )
    rule_cols = [f"`{rule.name}`" for rule in ordered_rules]
    matrices = [
        F.expr(f"""struct(
                {rule_number} AS rule_number,
                count_if({predicate} AND is_fraud) AS true_positives,
                count_if({predicate} AND NOT is_fraud) AS false_positives,
                count_if(NOT {predicate} AND is_fraud) AS false_negatives,
                count_if(NOT {predicate} AND NOT is_fraud) AS true_negatives
            )""")
        for rule_number, predicate in enumerate(
            [f"({' OR '.join(rule_cols)})", *rule_cols]
        )
    ]
    counts_df = matches_df.join(verdicts_df, "transaction_id").agg(
        F.array(*matrices).alias("matrices")
    )
    return counts_df.select(F.inline("matrices")).selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
        "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
    )
