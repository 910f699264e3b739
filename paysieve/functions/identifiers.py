"""Transaction id parsing and formatting. The canonical form is `TXN` plus at least eight digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRANSACTION_ID_PATTERN = r"\A *(?i:TXN)-?0*(\d{1,18}) *\z"


def parse_transaction_number(transaction_id: Column | str) -> Column:
    """Extract the number from a transaction id, returning null if the id is malformed.

    Case, an optional hyphen, leading zeros and surrounding spaces are ignored.
    """
    return F.nullif(
        F.regexp_extract(transaction_id, _TRANSACTION_ID_PATTERN, 1), F.lit("")
    ).cast("long")


def format_transaction_id(number: Column) -> Column:
    """Format `number` as a canonical id, zero-padded to eight digits and never truncated."""
    digits = number.cast("string")
    return F.concat(F.lit("TXN"), F.repeat(F.lit("0"), 8 - F.length(digits)), digits)
