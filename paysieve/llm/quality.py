"""An interpretable, rule-based quality classifier over text statistics.

Implements the RuleFit rule ensemble of Friedman and Popescu (2008). Rules are extracted from the
decision paths of a shallow random forest, and L1-regularized logistic regression selects a sparse,
weighted subset. The model compiles to one column expression, so scoring needs no UDF or shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, gt, le
from typing import TypeVar

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.execution import scratch_scope, written
from paysieve.llm.frames import bounded_sample
from paysieve.llm.lasso import fit_lasso
from paysieve.sources.folders import create_file_if_absent, read_text

# SQL expression for each feature, over `text`, its non-empty `words` and its non-blank `lines`.
STATISTICS = {
    "word_count": "size(words)",
    "word_length": "length(text) / greatest(size(words), 1)",
    "line_length": "size(words) / greatest(size(lines), 1)",
    "short_words": "size(filter(words, w -> length(w) BETWEEN 2 AND 3)) / greatest(size(words), 1)",
    "distinct_words": "size(array_distinct(words)) / greatest(size(words), 1)",
    "distinct_pairs": "size(array_distinct(transform(words, (w, i) -> hash(w, get(words, i + 1)))))"
    " / greatest(size(words), 1)",
    "distinct_lines": "size(array_distinct(lines)) / greatest(size(lines), 1)",
    "finished_lines": "size(filter(lines, line -> endswith(line, '.'))) / greatest(size(lines), 1)",
    "capitals": r"length(regexp_replace(text, r'\P{Lu}+', '')) / greatest(length(text), 1)",
    "digits": "length(regexp_replace(text, '[^0-9]+', '')) / greatest(length(text), 1)",
    "symbols": r"length(regexp_replace(text, r'[\pL\s.,\pN]+', '')) / greatest(length(text), 1)",
}

# (feature name, ">" or "<=", threshold)
Condition = tuple[str, str, float]
Values = TypeVar("Values", Column, np.ndarray)

_COMPARISONS = {">": gt, "<=": le}


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of threshold conditions on text features."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(
            f"{name} {op} {bound:.4g}" for name, op, bound in self.conditions
        )

    def narrowed(self, condition: Condition) -> Rule:
        """Return a copy with `condition`, replacing any with the same feature and operator."""
        others = [
            existing for existing in self.conditions if existing[:2] != condition[:2]
        ]
        return Rule(tuple(sorted([*others, condition])))

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the rule as a boolean mask over Spark columns or NumPy arrays."""
        masks = [
            _COMPARISONS[op](features[name], bound)
            for name, op, bound in self.conditions
        ]
        return reduce(and_, masks)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as `intercept` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to `path` as human-readable JSON. Fails if the file already exists."""
        rules = [
            {"if": rule.conditions, "weight": weight}
            for rule, weight in self.weights.items()
        ]
        content = json.dumps({"intercept": self.intercept, "rules": rules}, indent=1)
        if not create_file_if_absent(spark, path, content):
            raise FileExistsError(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleEnsemble:
        """Load a model written by `save`."""
        if not (content := read_text(spark, path)):
            raise FileNotFoundError(path)
        saved = json.loads(content)
        weights = {
            Rule(tuple(map(tuple, rule["if"]))): rule["weight"]
            for rule in saved["rules"]
        }
        return cls(saved["intercept"], weights)

    def probability(self) -> Column:
        """Build the probability expression over the feature columns named in `STATISTICS`."""
        columns = {name: F.col(name) for name in STATISTICS}
        terms = [
            rule.holds(columns).cast("int") * weight
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_pairwise_sum([F.lit(self.intercept), *terms])))

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5, otherwise 0).

        The score depends only on the full `text`, with null treated as an empty string. Existing
        `score` and `predicted` columns are overwritten; all rows and other columns are preserved.
        """
        scored = _with_statistics(docs).select("row", self.probability().alias("score"))
        row = F.col("row").withField("score", F.col("score"))
        row = row.withField("predicted", (F.col("score") >= 0.5).cast("int"))
        return scored.select(row.alias("row")).select("row.*")

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that `classify` predicts as 1, leaving the columns unchanged."""
        return _with_statistics(docs).filter(self.probability() >= 0.5).select("row.*")


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    n_trees: int = 16,
    depth: int = 4,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to the binary `label_col` of `labels`, joined to `docs` on `doc_id`.

    At most `max_examples` labels are sampled by ID hash; only this sample is broadcast and has its
    features collected. Labels that are null, not 0 or 1, or have no matching document are ignored.
    Duplicate labels count as separate examples. If either class is missing, the model always
    predicts the smoothed positive rate, which is 0.5 when there are no examples.
    """
    valid = labels.filter(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
    valid = valid.select("doc_id", F.col(label_col).cast("double").alias("label"))
    sample = F.broadcast(bounded_sample(valid, "doc_id", max_examples, seed))
    features = _with_statistics(docs.select("doc_id", "text").join(sample, "doc_id"))
    features = features.select("row.doc_id", "row.label", *STATISTICS)
    with scratch_scope(docs.sparkSession):
        # Write a single sorted file so the fit does not depend on the input partitioning.
        examples = written(features.orderBy(*features.columns).limit(max_examples))
        arrow_table = examples.toArrow()
        arrays = {name: arrow_table[name].to_numpy() for name in ("label", *STATISTICS)}
        total = len(arrow_table)
        n_pos = int(arrays["label"].sum())
        rules = (
            _extract_forest_rules(examples, n_trees, depth, seed)
            if 0 < n_pos < total
            else []
        )
    if not rules:
        return RuleEnsemble(math.log((n_pos + 1) / (total - n_pos + 1)), {})
    design_matrix = np.column_stack([rule.holds(arrays) for rule in rules])
    intercept, weights = fit_lasso(design_matrix, arrays["label"] == 1, penalty)
    return RuleEnsemble(
        intercept, {rules[i]: weights.item(i) for i in np.flatnonzero(weights)}
    )


def _pairwise_sum(terms: list[Column]) -> Column:
    """Sum as a balanced tree; chaining hundreds of terms could overflow the planner's stack."""
    mid = len(terms) // 2
    return _pairwise_sum(terms[:mid]) + _pairwise_sum(terms[mid:]) if mid else terms[0]


def _with_statistics(docs: DataFrame) -> DataFrame:
    """Pack each input row into a `row` struct and add its text features as columns.

    A generator emits the features so that a filter on the score does not recompute them per rule.
    """
    df = docs.select(
        F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")
    )
    df = df.selectExpr(
        "*",
        r"array_remove(split(text, r'\s+'), '') AS words",
        r"array_remove(transform(split(text, '\n'), line -> btrim(line, ' \t\r')), '') AS lines",
    )
    feature_cols = [
        F.expr(sql).cast("double").alias(name) for name, sql in STATISTICS.items()
    ]
    return df.select("row", F.inline(F.array(F.struct(*feature_cols))))


def _extract_forest_rules(
    examples: DataFrame, n_trees: int, depth: int, seed: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, maxBins=128, minInstancesPerNode=2, seed=seed
    ).fit(
        examples.select(
            "label", array_to_vector(F.array(*STATISTICS)).alias("features")
        )
    )
    roots = [tree._call_java("rootNode") for tree in forest.trees]
    return sorted({rule for root in roots for rule in _extract_path_rules(root, [])})


def _extract_path_rules(
    node: JavaObject, path_prefix: list[Condition]
) -> Iterator[Rule]:
    """Yield two rules per descendant of `node`: its full decision path and its last two splits.

    The shorter rule isolates a useful pair of splits from any spurious split earlier in the path.
    """
    if node.numDescendants() == 0:
        return
    split = node.split()
    feature = list(STATISTICS)[split.featureIndex()]
    for child, op in ((node.leftChild(), "<="), (node.rightChild(), ">")):
        path = [*path_prefix, (feature, op, split.threshold())]
        yield from (
            reduce(Rule.narrowed, conditions, Rule(()))
            for conditions in (path, path[-2:])
        )
        yield from _extract_path_rules(child, path)
