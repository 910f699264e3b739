"""Helpers for null-safe predicates, literal lookups and named conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(condition: Column) -> Column:
    """Evaluate `condition`, treating null as false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR, returning false for empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND, returning true for empty input."""
    return reduce(operator.and_, conditions, F.lit(True))


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Return the value paired with the first true condition, or null if none matches."""
    (first_condition, first_value), *rest = cases
    return reduce(
        lambda acc, case: acc.when(*case), rest, F.when(first_condition, first_value)
    )


def map_lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up `key` in a small literal `mapping`, returning null if it is missing."""
    return first_match((key == name, value) for name, value in mapping.items())


def in_band(
    value: Column, key: Column, ranges: Mapping[str, tuple[Any, Any]]
) -> Column:
    """Check whether `value` is in the inclusive range for `key`; false for nulls and unknown keys."""
    return holds(
        map_lookup(
            key, {name: value.between(*bounds) for name, bounds in ranges.items()}
        )
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
