"""A uniformly random shuffle into shards of exactly equal size.

This is the parallel permutation of Gustedt (2003). First a communication matrix is drawn, which
says how many rows each source part sends to each target. Its distribution is the multivariate
hypergeometric one that a uniform permutation would give. Then each part permutes its rows and cuts
them by its row of the matrix, the pieces are exchanged, and each target permutes what it got.

A shard is made of several interleaved lanes, and the lanes are the targets. So even a few huge
shards are numbered by many tasks. Rows are handled by built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.execution import written
from paysieve.llm.frames import create_literal_table

_MIN_PARTS = 256
_ROWS_PER_PART = 20_000


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
    max_parts: int = 2048,
) -> DataFrame:
    """Add each row's `shard` and its `slot` there, both gapless from 0, replacing such columns.

    Shard sizes differ by at most one row. The result depends on the `key` values and the `seed`,
    not on how `rows` is partitioned, and equal texts go their own ways. Rows with equal or null
    keys all get places of their own, in no particular order among them, but they start from one
    part. `rows` is read more than once, so it must be repeatable. An empty table stays empty.

    The matrix is broadcast. It has at most `max_parts` rows, and that many columns rounded up to a
    multiple of `shards`, whatever the size of the table.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    total = rows.count()
    parts = max(
        1, min(max_parts, total // 16, max(_MIN_PARTS, total // _ROWS_PER_PART))
    )
    lanes = -(-parts // shards)
    targets = shards * lanes

    def drawn(purpose: str) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(purpose), *key).alias(purpose)

    source = F.pmod(drawn("source"), F.lit(parts)).alias("source")
    part_sizes = np.zeros(parts, np.int64)
    for part, size in rows.groupBy(source).count().collect():
        part_sizes[part] = size
    target_sizes = total // targets + (np.arange(targets) < total % targets)
    matrix = sample_communication_matrix(
        part_sizes, target_sizes, np.random.default_rng(seed)
    )
    cuts = [
        {"source": part, "cuts": row}
        for part, row in enumerate(matrix.cumsum(1).tolist())
    ]
    cuts = written(
        create_literal_table(rows.sparkSession, cuts, "source: long, cuts: array<long>")
    )

    def place(within: str, order: str) -> Column:
        return (
            F.row_number().over(Window.partitionBy(within).orderBy(order)).cast("long")
            - 1
        )

    placed = (
        rows.select(F.struct("*").alias("row"), source, drawn("before"), drawn("after"))
        .withColumn("place", place("source", "before"))
        .join(F.broadcast(cuts), "source")
        .select("row", "after", _bisect_right("cuts", "place", targets).alias("target"))
        .withColumn("place", place("target", "after"))
    )
    row = F.col("row").withField("shard", F.col("target") % shards)
    row = row.withField("slot", F.expr(f"place * {lanes} + target div {shards}"))
    return placed.select(row.alias("row")).select("row.*")


def write_shards(
    sharded: DataFrame, location: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of `shuffle_into_shards` as Parquet to a `location` that does not exist yet.

    Each folder `shard=S/chunk=C` holds one file with `rows_per_file` consecutive slots in order.
    """
    chunked = sharded.withColumn("chunk", F.expr(f"slot div {rows_per_file}"))
    ordered = chunked.repartition("shard", "chunk").sortWithinPartitions(
        "shard", "chunk", "slot"
    )
    ordered.write.partitionBy("shard", "chunk").parquet(location)


def sample_communication_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """How many rows each source sends to each target under a uniformly random permutation."""
    left = np.array(source_sizes, np.int64)
    columns = []
    for size in target_sizes:
        columns.append(_draw_without_replacement(left, int(size), random))
        left = left - columns[-1]
    return np.stack(columns, axis=1)


def _draw_without_replacement(
    sizes: np.ndarray, wanted: int, random: np.random.Generator
) -> np.ndarray:
    """A multivariate hypergeometric draw. Unlike NumPy's, it is not limited to a billion rows.

    Tossing a coin for every row picks a uniform subset of nearly the wanted size. It stays uniform
    when the few rows too many or too few are then chosen uniformly.
    """
    taken = random.binomial(sizes, wanted / max(sizes.sum(), 1))
    missing = wanted - int(taken.sum())
    if not missing:
        return taken
    pool = np.cumsum(sizes - taken if missing > 0 else taken)
    chosen = np.searchsorted(
        pool, random.choice(pool[-1], abs(missing), replace=False), "right"
    )
    return taken + np.sign(missing) * np.bincount(chosen, minlength=len(sizes))


def _bisect_right(cuts: str, place: str, length: int) -> Column:
    """How many of the `length` ascending `cuts` are at most `place`, by binary search."""
    steps = ", ".join(str(2**power) for power in reversed(range(length.bit_length())))
    advance = f"if(get({cuts}, passed + step - 1) <= {place}, passed + step, passed)"
    return F.expr(f"aggregate(array({steps}), 0, (passed, step) -> {advance})")
