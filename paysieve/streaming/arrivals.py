"""Deterministic stream deduplication and a changelog of the retained records."""

from __future__ import annotations

from collections.abc import Container, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.operators.dedup import first_per_key
from paysieve.schemas import INT, build_schema
from paysieve.sources.stored import EventLog


def _track_first_and_last_seen(
    stream: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Track the first and last micro-batch in which each key appeared.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. Micro-batches are
    identified by their start time, which Spark preserves across retries.
    """
    first_seen = F.min("_seen").alias("_first_seen")
    last_seen = F.max("_seen").alias("_last_seen")
    return (
        stream.withColumn("_seen", F.current_timestamp())
        .groupBy(*keys)
        .agg(first_seen, last_seen, *extra_aggs)
    )


def deduplicate_rows(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in an update-mode stream."""
    new_rows = _track_first_and_last_seen(stream, stream.columns).filter(
        "_first_seen = _last_seen"
    )
    return new_rows.select(*stream.columns)


def deduplicate_by_key(
    stream: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Emit each key's first row by `order` once, in an update-mode stream.

    If a row that sorts earlier arrives in a later micro-batch, it is emitted with `is_correction` set.
    """
    value_columns = [name for name in stream.columns if name not in (*keys, *order)]
    return (
        _track_first_and_last_seen(
            stream, keys, F.min(F.struct(*order, "_seen", *value_columns)).alias("_row")
        )
        .filter("_row._seen = _last_seen")
        .selectExpr(*keys, "_row.*", "_first_seen < _last_seen AS is_correction")
        .drop("_seen")
    )


class ArrivalLog:
    """Changelog of transactions from `deduplicate_by_key`: `weight` is 1 for inserts, -1 for retractions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order: Sequence[str],
        time: str,
    ) -> None:
        self._entries = EventLog(
            spark, path, build_schema(schema, weight=INT), time, ["user_id"]
        )
        self._columns = schema.names
        self._order = order

    def record(self, batch_df: DataFrame, epoch: int) -> DataFrame:
        """Store a checkpointed micro-batch, retract the rows it corrects, and return those changes."""
        changes = batch_df.select(*self._columns, F.lit(1).alias("weight"))
        corrected_ids = batch_df.filter("is_correction").select("transaction_id")
        if corrected_ids.count():
            previous_entries = self._entries.read(before=epoch)
            candidates = previous_entries.join(
                corrected_ids, "transaction_id", "left_semi"
            )
            superseded_rows = first_per_key(candidates, ["transaction_id"], self._order)
            changes = changes.unionByName(
                superseded_rows.withColumn("weight", F.lit(-1))
            )
        return self._entries.append(changes, epoch)

    def entries(self, days: Container[int] | None = None) -> DataFrame:
        """Read the stored changes, covering at least `days`. Filter them, then call `standing`."""
        return self._entries.read(days=days)

    def standing(self, entries: DataFrame) -> DataFrame:
        """Return the rows in `entries` that have not been retracted."""
        net_weights = entries.groupBy(*self._columns).agg(
            F.sum("weight").alias("weight")
        )
        return net_weights.filter("weight > 0").drop("weight")
