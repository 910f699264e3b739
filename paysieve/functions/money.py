"""Exact arithmetic on money and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(22,2)"


def money_sum(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null amounts of rows matching `where`, returning 0 if there are none."""
    if where is not None:
        amount = F.when(where, F.col(amount) if isinstance(amount, str) else amount)
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def round_to_cents(amount: Column) -> Column:
    """Round a decimal `amount` half up to cents."""
    return F.round(amount, 2).cast(MONEY_TOTAL_TYPE)


def to_cents(amount: str) -> Column:
    """Convert the amount column to integer cents."""
    return (F.col(amount) * 100).cast("long")


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative numbers, rounding half up to two decimal places; null if `divisor` is 0.

    Integer division avoids the double rounding of decimal division followed by `round`.
    """
    twice_divisor = F.nullifzero(divisor * 2)
    return F.call_function("div", dividend * 200 + divisor, twice_divisor) * F.expr(
        "0.01"
    )


def percentage(part: str, total: str) -> Column:
    """Return `part` as a percentage of `total`, rounded half up; null if `total` is 0."""
    return divide_half_up(F.col(part) * 100, F.col(total)).cast("decimal(5,2)")
