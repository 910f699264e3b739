"""Runtime helpers: shared scratch space, checkpoints, scoped caches and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from paysieve.session import is_local, temporary_settings
from paysieve.sources.folders import hadoop_path, make_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Let AQE coalesce cached plans. Otherwise caches and their writes keep every tiny shuffle partition.
_COALESCE_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_MAX_CONCURRENT_ACTIONS = 16

_SCOPED_SCRATCH_DIRS: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root directory for intermediate data, shared by all executors.

    Uses `spark.checkpoint.dir` or the SparkContext's checkpoint directory. Only local sessions may
    leave both unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="paysieve-")
        file_system, path = hadoop_path(spark, root)
        file_system.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the scratch root.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    scratch_dir = f"{get_scratch_root(spark)}/paysieve-{uuid.uuid4().hex}"
    make_folder(spark, scratch_dir)
    _register_for_cleanup(spark, scratch_dir)
    return scratch_dir


def _register_for_cleanup(spark: SparkSession, directory: str) -> None:
    if (scratch_dirs := _SCOPED_SCRATCH_DIRS.get()) is not None:
        scratch_dirs.append(directory)
    else:
        file_system, path = hadoop_path(spark, directory)
        file_system.deleteOnExit(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """On exit, delete the scratch directories and checkpoints created inside the block.

    Yields a variant of `written` for materializing results that must outlive the scope.
    """
    outer_context = copy_context()
    scratch_dirs: list[str] = []
    token = _SCOPED_SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield lambda rows, **options: outer_context.copy().run(written, rows, **options)
    finally:
        _SCOPED_SCRATCH_DIRS.reset(token)
        for directory in scratch_dirs:
            file_system, path = hadoop_path(spark, directory)
            file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the scratch root so the data survives executor loss."""
    get_scratch_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    )
    if checkpoint_path.isDefined():
        _register_for_cleanup(rows.sparkSession, checkpoint_path.get())
    return checkpointed_df


def written(rows: DataFrame, **options: str | int) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet for accurate size statistics.

    A checkpoint inherits its plan's size estimate. When a loop joins two of its own results, the
    estimate is squared on each iteration, until planning takes longer than execution.
    `options` are passed to the Parquet writer.
    """
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist on exit. Lost cache blocks are recomputed."""
    with temporary_settings(rows.sparkSession, _COALESCE_CACHED_PARTITIONS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
