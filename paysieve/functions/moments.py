"""Mean and variance from exact integer sums.

Counts, sums and sums of squares of cents accumulate without rounding error in any order. Derived
statistics are independent of partitioning, and a value exactly on a threshold does not drift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_INTEGER_TYPE = "decimal(38,0)"


def to_exact_integer(number: Column) -> Column:
    """Cast an integer to a wide decimal so that products and their sums do not overflow."""
    return number.cast(EXACT_INTEGER_TYPE)


def scaled_variance(count: Column, total: Column, sum_squares: Column) -> Column:
    """Return the population variance multiplied by `count` squared, as a double.

    To avoid catastrophic cancellation, the sums are centred on the integer part of the mean in
    exact arithmetic before casting. The result is 0 if and only if all values are equal.
    """
    integer_mean = to_exact_integer(F.call_function("div", total, F.nullifzero(count)))
    remainder = total - integer_mean * count
    centred_sum_squares = sum_squares - integer_mean * (total + remainder)
    return centred_sum_squares.cast("double") * count - F.pow(remainder, 2)
