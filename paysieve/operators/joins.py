"""Null-safe joins and size-based broadcast hints."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.execution import checkpoint
from paysieve.session import max_broadcast_bytes

_DECOMPRESSION_RATIO = 100


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nullable: Collection[str] | None = None,
) -> DataFrame:
    """Join on the shared column names `keys`, keeping only the left side's key columns.

    Keys in `nullable` (all by default) use null-safe equality. Specify them where possible: only
    plain equality lets Spark reuse an input's existing partitioning.
    """
    nullable = keys if nullable is None else nullable
    renames = {key: f"_right_{key}" for key in keys}
    cond = " AND ".join(
        f"`{key}` {'<=>' if key in nullable else '='} `{alias}`"
        for key, alias in renames.items()
    )
    return left.join(right.withColumnsRenamed(renames), F.expr(cond), how).drop(
        *renames.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate and broadcast it if small, before it is joined back to its input.

    Broadcasting avoids shuffling the large side. An aggregate too large to broadcast gets its own
    shuffle, which matters for hot keys: AQE splits a skewed join only if both sides read directly
    from a shuffle, and an aggregate on the join key does not.

    A DataFrame read directly from small files is broadcast without checkpointing or measuring it.
    """
    if get_source_file_bytes(df) * _DECOMPRESSION_RATIO <= max_broadcast_bytes(
        df.sparkSession
    ):
        return F.broadcast(df)
    checkpointed = checkpoint(df)
    is_small = _estimate_size_bytes(checkpointed) <= max_broadcast_bytes(
        df.sparkSession
    )
    return F.broadcast(checkpointed) if is_small else checkpointed


def get_source_file_bytes(df: DataFrame) -> float:
    """Return the source file size if `df` only projects or filters a scan, otherwise infinity."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.relation().sizeInBytes()
        if plan.nodeName() == "LogicalRelation"
        else math.inf
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate size as 8 bytes per row and per value, plus the length of variable-width values."""
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "struct", "array", "map"))
    ]
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 1)}L", *length_exprs])
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
