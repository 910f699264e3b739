"""Row-level constraints for the star schema, checked on load because Parquet enforces none."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from paysieve.schemas import ARRIVAL_ORDER, TRANSACTION_COLUMNS
from paysieve.warehouse.model import STAR

# Timestamps in later years overflow the 32-bit hourly time key.
LAST_KEYED_YEAR = 2147


class Constraint(NamedTuple):
    """A transaction column, a violation type and the SQL predicate that detects the violation."""

    column: str
    violation: str
    broken: str


def _generate_constraints() -> Iterator[Constraint]:
    yield Constraint("timestamp", "missing", "timestamp IS NULL")
    yield Constraint(
        "timestamp", "out_of_range", f"year(timestamp) > {LAST_KEYED_YEAR}"
    )
    for field in (
        f for table in STAR for f in table.fields if f.name in TRANSACTION_COLUMNS
    ):
        if field.required:
            yield Constraint(field.name, "missing", f"{field.name} IS NULL")
        if field.max_length:
            # Check byte length first: it is O(1), whereas counting code points scans the string.
            over_limit = f"({field.name}) > {field.max_length}"
            yield Constraint(
                field.name,
                "too_long",
                f"(octet_length{over_limit} AND length{over_limit})",
            )
        if isinstance(field.kind, DecimalType):
            bound = 10 ** (field.kind.precision - field.kind.scale)
            yield Constraint(
                field.name, "out_of_range", f"abs({field.name}) >= {bound}"
            )


def _build_validity_predicate(constraints: Sequence[Constraint]) -> str:
    return f"({' OR '.join(c.broken for c in constraints) or 'false'}) IS NOT TRUE"


CONSTRAINTS = tuple(_generate_constraints())
IS_LOADABLE = _build_validity_predicate(CONSTRAINTS)


def loadable(
    df: DataFrame, constraints: Sequence[Constraint] = CONSTRAINTS
) -> DataFrame:
    """Return the rows that satisfy `constraints`. Constraints known to hold can be omitted."""
    return df.filter(_build_validity_predicate(constraints))


def find_violations(
    df: DataFrame, constraints: Sequence[Constraint] = CONSTRAINTS
) -> DataFrame:
    """Return one violation per failing row and column. `constraints` must not be empty."""
    stack_args = ", ".join(
        f"'{c.column}', '{c.violation}', {c.broken}" for c in constraints
    )
    stack_expr = (
        f"stack({len(constraints)}, {stack_args}) AS (column_name, violation, broken)"
    )
    invalid_df = df.filter(f"NOT ({_build_validity_predicate(constraints)})")
    check_results_df = invalid_df.selectExpr(
        *ARRIVAL_ORDER, stack_expr, "transaction_id"
    )
    return check_results_df.filter("broken").drop("broken")
