"""Deterministic, exact-size random sampling without sorting or shuffling the full input."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_PASS = 12
_HASH_BITS = 64


def exact_share(
    rows: DataFrame,
    identity: Sequence[str],
    share: float,
    seed: str,
    finalists: int = 20_000,
) -> Column:
    """Return a predicate that selects exactly `floor(share * n)` of the n `rows`.

    Rows are hashed on `seed` and the unique key `identity`, and the lowest hashes are selected.
    The cutoff is found by radix selection: each pass counts rows per hash prefix and narrows the
    search 4096-fold, until at most `finalists` candidates remain to be sorted.
    """
    rank = math.floor(Fraction(str(share)) * rows.count())
    if not rank:
        return F.lit(False)
    row_hash = F.xxhash64(F.lit(seed), *identity)
    for shift in range(_HASH_BITS - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        prefix = F.shiftright(row_hash, shift)
        bucket, rank, size = _find_bucket_for_rank(
            rank, rows.groupBy(prefix).count().collect()
        )
        rows = rows.filter(prefix == bucket)
        if size <= finalists:
            break
    sort_key = F.struct(row_hash.alias("ticket"), *identity)
    candidates = rows.select(sort_key.alias("place"))
    cutoff = candidates.orderBy("place").take(rank)[-1]["place"]
    return sort_key <= F.struct(*map(F.lit, cutoff)).cast(
        candidates.schema["place"].dataType
    )


def _find_bucket_for_rank(
    rank: int, histogram: Iterable[tuple[int, int]]
) -> tuple[int, int, int]:
    """Return (bucket, rank within the bucket, bucket size) for the item at 1-based `rank`."""
    for bucket, size in sorted(histogram):
        if rank <= size:
            return bucket, rank, size
        rank -= size
    raise RuntimeError("the rows changed while they were being counted")
