"""SparkSession setup and the size limits used to choose query plans."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.paysieve.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.paysieve.maxBroadcastBytes"
STATE_PARTITIONS = "spark.paysieve.statePartitions"

_PARALLEL_LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "paysieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    if is_local(spark) and _PARALLEL_LISTING_THRESHOLD not in config:
        # In local mode, listing date partitions in parallel only adds job startup overhead.
        spark.conf.set(_PARALLEL_LISTING_THRESHOLD, 10_000)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply `settings` to the session and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a batch, user or other key is split across tasks.

    The limit only affects plan selection. It never changes a result.
    """
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, which applies to a table's measured uncompressed size."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 2**20)))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new streaming query.

    State partitions are fixed for the query's lifetime and are never coalesced. Defaults to the
    session's shuffle partition count, capped at the number of cores in local mode.
    """
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local(spark):
        default = min(default, spark.sparkContext.defaultParallelism)
    return int(spark.conf.get(STATE_PARTITIONS, str(default)))
