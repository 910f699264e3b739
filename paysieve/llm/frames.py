"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from json import dumps
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.execution import scratch_scope, get_scratch_root
from paysieve.session import temporary_settings
from paysieve.sources.folders import hadoop_path

_STEP_SETTINGS = {
    # Shuffle files are as large as the corpus and are not needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # By default, AQE does not split a skewed join that feeds an aggregate on the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Open a `scratch_scope` with forced skew join optimization and eager shuffle file cleanup."""
    with temporary_settings(spark, _STEP_SETTINGS), scratch_scope(spark) as materialize:
        yield materialize


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as columns, replacing existing columns with the same names.

    The struct is computed once per row. Passing it through a generator prevents the optimizer from
    inlining an expensive expression into every downstream projection and filter.
    """
    temp_name = f"fields_{uuid.uuid4().hex}"
    struct_df = df.select("*", F.explode(F.array(struct_col)).alias(temp_name))
    return (
        struct_df.drop(*struct_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def bounded_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample the `size` rows with the lowest hashes of `key`, independent of partitioning.

    Rows with much higher hashes are filtered out first, so not every task has to emit `size` rows.
    """
    (n_keys,) = df.agg(F.approx_count_distinct(key)).first()
    key_hash = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(2**62))
    candidates_df = df.filter(key_hash / 2**62 <= (2 * size + 100) / max(n_keys, 1))
    return candidates_df.orderBy(key_hash, *df.columns).limit(size)


def create_literal_table(
    spark: SparkSession, records: Sequence[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame that is parsed in the JVM, so reading it starts no Python worker."""
    parsed = F.from_json(F.lit(dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors so Python workers can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_location = (
        f"{get_scratch_root(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    file_system, path = hadoop_path(spark, zip_location)
    stream = file_system.create(path, False)
    stream.write(zip_buffer.getvalue())
    stream.close()
    file_system.deleteOnExit(path)
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toUri().toString())
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)
