"""A file-based streaming source, with helpers to replay a stored table through it."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paysieve.execution import run_concurrently, create_scratch_dir
from paysieve.sources import folders
from paysieve.sources.tables import conform_to_schema, create_empty_df
from paysieve.streaming.runner import AVAILABLE_NOW, Schedule, await_jobs, start_job

_MAX_DELIVERIES_PER_TRIGGER = 200
_BOUNDARY_SAMPLE_SIZE = 256


class Inbox:
    """A directory of Parquet deliveries that are hidden from streams until they are complete.

    Uploads are staged in `incoming`. Committing a delivery moves its files to `files` one by one,
    then adds a commit marker listing them to `markers`. This only requires individual files to
    appear atomically, so it also works on object stores.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        for folder in ("files", "markers"):
            folders.make_folder(spark, f"{path}/{folder}")

    def deliver(self, df: DataFrame, name: str | None = None) -> None:
        """Upload and commit `df` as a single delivery, unless `name` is already committed."""
        name = name or uuid.uuid4().hex
        if not any(folders.exists(self.spark, path) for path in self._manifests(name)):
            self.upload(df, F.lit(name))
        self.complete(name)

    def upload(self, df: DataFrame, name: Column, piece: str = "whole") -> None:
        """Stage each row under its uncommitted delivery `name`, overwriting the `piece` partition.

        Names may only contain letters, digits, `_`, `.` and `-`. Missing columns raise an error.
        """
        staged_df = conform_to_schema(df, self.schema).withColumns(
            {"delivery": name, "piece": F.lit(piece)}
        )
        folders.overwrite_partitions(
            staged_df, f"{self.path}/incoming", "delivery", "piece"
        )

    def complete(self, name: str) -> None:
        """Commit all staged files of a delivery. Retrying after a failure resumes the commit."""
        manifest_path, marker_path = self._manifests(name)
        if folders.exists(self.spark, marker_path):
            return
        staged_files = folders.matching(
            self.spark, f"{self._incoming(name)}/piece=*/*.parquet"
        )
        source_paths = {
            "-".join(["delivery", name, *file.split("/")[-2:]]): file
            for file in staged_files
        }
        if not folders.exists(self.spark, manifest_path):
            folders.write_text(
                self.spark, f"{manifest_path}.new", "\n".join(source_paths)
            )
            folders.move(self.spark, f"{manifest_path}.new", manifest_path)
        for file_name in (
            source_paths.keys()
            & folders.read_text(self.spark, manifest_path).splitlines()
        ):
            # Update the mtime, because the file source skips files much older than those it has seen.
            fs, path = folders.hadoop_path(self.spark, source_paths[file_name])
            fs.setTimes(path, time.time_ns() // 10**6, -1)
            folders.move(
                self.spark, source_paths[file_name], f"{self.path}/files/{file_name}"
            )
        folders.move(self.spark, manifest_path, marker_path)

    def complete_all(self, names: Iterable[str]) -> None:
        """Commit deliveries concurrently, since commits are I/O-bound. Order is not guaranteed."""
        run_concurrently(
            self.spark, *[partial(self.complete, name) for name in set(names)]
        )

    def stream(self) -> DataFrame:
        """Stream the rows of committed deliveries. A delivery may span multiple micro-batches."""
        return self.spark.readStream.schema(self.schema).parquet(f"{self.path}/files")

    def start_on_deliveries(
        self,
        batch_handler: Callable[[DataFrame, int], object],
        checkpoint_dir: str,
        schedule: Schedule,
    ) -> StreamingQuery:
        """Like `start_job`, but each micro-batch contains a bounded number of whole deliveries."""
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", _MAX_DELIVERIES_PER_TRIGGER
        )

        def handle_markers(markers_df: DataFrame, epoch: int) -> None:
            batch_handler(self._named_by(markers_df), epoch)

        return start_job(
            reader.text(f"{self.path}/markers"),
            handle_markers,
            checkpoint_dir,
            schedule,
        )

    def read(self) -> DataFrame:
        """Read all committed deliveries as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/files")

    def _named_by(self, markers_df: DataFrame) -> DataFrame:
        if files := [f"{self.path}/files/{name}" for (name,) in markers_df.collect()]:
            return self.spark.read.schema(self.schema).parquet(*files)
        return create_empty_df(self.spark, self.schema)

    def _incoming(self, name: str) -> str:
        return f"{self.path}/incoming/delivery={name}"

    def _manifests(self, name: str) -> tuple[str, str]:
        """Return the paths of a delivery's in-progress manifest and its commit marker."""
        return (
            f"{self._incoming(name)}/_manifest",
            f"{self.path}/markers/delivery-{name}",
        )


def split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split `df` into at most `num_splits` ranges of a non-null `column`, using sampled boundaries."""
    key_col = F.col(column)
    key_hash = F.xxhash64(key_col)
    sample_df = df.groupBy(F.pmod(key_hash, _BOUNDARY_SAMPLE_SIZE)).agg(
        F.min_by(key_col, key_hash), F.max_by(key_col, key_hash)
    )
    values = sorted({value for _, *pair in sample_df.collect() for value in pair})
    boundaries = [
        values[index]
        for index in {len(values) * i // num_splits for i in range(num_splits)} - {0}
    ]
    splits = []
    for boundary in sorted(boundaries):
        splits.append(df.filter(key_col < boundary))
        df = df.filter(key_col >= boundary)
    return [*splits, df]


def replay(
    df: DataFrame,
    order_col: str,
    start_query: Callable[[Inbox, Schedule], StreamingQuery],
    deliveries: int = 2,
) -> Inbox:
    """Replay a table through a streaming job by ascending `order_col`, for backfills or testing.

    Rows with the same `order_col` value are delivered together. The job stops after each delivery
    and restarts from its checkpoint for the next. Returns the inbox used as the source.
    """
    spark = df.sparkSession
    inbox = Inbox(spark, create_scratch_dir(spark), df.schema)
    splits = dict(enumerate(split_by_range(df, order_col, deliveries)))
    run_concurrently(
        spark,
        *[partial(inbox.upload, split_df, F.lit(i)) for i, split_df in splits.items()],
    )
    for delivery_id in splits:
        inbox.complete(str(delivery_id))
        await_jobs(start_query(inbox, AVAILABLE_NOW))
    return inbox
