"""Parquet tables that support appends and updates across runs without rewriting files in place.

Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.functions.dates import seconds
from paysieve.operators.dedup import first_per_key
from paysieve.operators.joins import join_on
from paysieve.schemas import FLAG, LONG, build_schema
from paysieve.sources import folders
from paysieve.sources.folders import (
    list_committed_folders,
    matching,
    parse_partition_number,
    read_folders,
    write_folder,
)
from paysieve.sources.tables import conform_to_schema, create_empty_df

_ROWS_PER_TASK = 2_000_000
_SMALL_WRITE_TASKS = 8


def _list_partition_numbers(spark: SparkSession, folder: str, label: str) -> list[int]:
    return [
        parse_partition_number(path, label)
        for path in matching(spark, f"{folder}/{label}=*")
    ]


class StoredTable:
    """A versioned table with atomic appends and overwrites.

    Data is stored in `<path>/version=V/part=N`. Appending adds a part to the latest version, and
    replacing starts a new version. If `day`, an integer SQL expression, is given, each part is
    partitioned into `day=D` folders whose files are sorted by the table's first column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._day = day

    def location(self) -> str | None:
        """Return the folder of the current version: the latest whose first part is committed."""
        for version in sorted(
            _list_partition_numbers(self.spark, self.path, "version"), reverse=True
        ):
            folder = f"{self.path}/version={version}"
            if list_committed_folders(self.spark, f"{folder}/part={version}"):
                return folder
        return None

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self.location() is not None

    def folders(self) -> list[str]:
        """List the committed parts of the current version, oldest first."""
        location = self.location()
        committed_parts = (
            list_committed_folders(self.spark, f"{location}/part=*") if location else []
        )
        return sorted(
            committed_parts, key=lambda folder: parse_partition_number(folder, "part")
        )

    def read(
        self, parts: Sequence[str] | None = None, days: Container[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to `parts` (from `folders`) and `days`. Opens no other files."""
        parts = self.folders() if parts is None else parts
        if days is not None:
            day_folders = [
                path for part in parts for path in matching(self.spark, f"{part}/day=*")
            ]
            parts = [
                folder
                for folder in day_folders
                if parse_partition_number(folder, "day") in days
            ]
        if not parts:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *parts, recursiveFileLookup=True
        )

    def append(self, rows: DataFrame, row_count: int = 0) -> DataFrame:
        """Append `rows` and return them as stored. The estimated `row_count` sizes the write tasks."""
        return self._write(rows, row_count, into=self.location())

    def replace(self, rows: DataFrame, row_count: int = 0) -> DataFrame:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        return self._write(rows, row_count, into=None)

    def start_empty(self) -> None:
        """Overwrite the table with an empty, schema-only file."""
        part_folder = self._new_part(into=None)
        empty_df = create_empty_df(self.spark, self.schema)
        write_folder(empty_df, f"{part_folder}/day=0" if self._day else part_folder)
        folders.create_file_if_absent(self.spark, f"{part_folder}/_SUCCESS")

    def expire(self) -> list[str]:
        """Delete old versions created by this process and return the remaining old version folders."""
        current_version = parse_partition_number(
            self.location() or "/version=0", "version"
        )
        old_versions = [
            v
            for v in _list_partition_numbers(self.spark, self.path, "version")
            if v < current_version
        ]
        version_folders = [f"{self.path}/version={version}" for version in old_versions]
        return [
            folder
            for folder in version_folders
            if not folders.remove_if_owned(self.spark, folder)
        ]

    def _write(self, rows: DataFrame, row_count: int, into: str | None) -> DataFrame:
        part_folder = self._new_part(into)
        rows = conform_to_schema(rows, self.schema)
        if self._day:
            rows = rows.withColumn("day", F.expr(self._day))
            sort_columns = ["day", self.schema.names[0]]
            # Rebalancing splits a large day across tasks without range partitioning's sampling pass.
            if row_count > _ROWS_PER_TASK:
                rows = rows.hint("rebalance", "day")
            else:
                rows = rows.repartition(_SMALL_WRITE_TASKS, "day")
            write_folder(rows.sortWithinPartitions(*sort_columns), part_folder, "day")
        else:
            write_folder(rows, part_folder)
        return self.read([part_folder])

    def _new_part(self, into: str | None) -> str:
        """Return a part folder numbered above all existing parts. A version is named after its first part."""
        location = into or self.location()
        part_numbers = (
            _list_partition_numbers(self.spark, location, "part") if location else []
        )
        next_number = (
            max(
                [
                    *_list_partition_numbers(self.spark, self.path, "version"),
                    *part_numbers,
                ],
                default=-1,
            )
            + 1
        )
        version_folder = into or f"{self.path}/version={next_number}"
        folders.make_owned_folder(self.spark, version_folder)
        return f"{version_folder}/part={next_number}"


def get_day_partitions(rows: DataFrame, time: str, margin_seconds: int = 0) -> set[int]:
    """Return the `EventLog` day partitions within `margin_seconds` of any `time` value in `rows`."""
    event_time = F.col(time).cast("timestamp_ntz")
    margin = seconds(margin_seconds)
    day_bounds = [
        F.unix_date(bound.cast("date"))
        for bound in (event_time - margin, event_time + margin)
    ]
    days = F.coalesce(F.sequence(*day_bounds), F.array(F.lit(0)))
    return {day for (day,) in rows.select(F.explode(days)).distinct().collect()}


class EventLog:
    """An append-only log of micro-batches, read back by the day of the `time` column.

    Micro-batch N writes `recent/fold=F/part=N/attempt=A`, and readers use its last committed attempt.
    Each group of `fold_parts` micro-batches (a fold) is compacted once into `daily/log_day=D/fold=F`,
    reduced by `condense` and sorted by `order`. Compacted history is never rewritten. Reading
    specific days therefore opens only their files and a bounded number of recent parts, regardless
    of the stream's age. Days are counted from the Unix epoch; rows without a time go to day 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str | None,
        order: Sequence[str] = (),
        fold_parts: int = 60,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._numbered = build_schema(schema, part=LONG, fold=LONG)
        self._day = f"coalesce(unix_date(date({time})), 0)" if time else "0"
        self._order = order
        self._fold_parts = fold_parts
        self._condense = condense

    def read(
        self,
        before: int | None = None,
        days: Container[int] | None = None,
        with_part: bool = False,
    ) -> DataFrame:
        """Read all rows, or only those from micro-batches earlier than `before`.

        With `days`, rows from other days may be pruned. `with_part` adds the micro-batch ID as `part`.
        """
        open_fold = self._open_fold()
        daily_root = f"{self._path}/daily"
        day_folders = matching(self._spark, f"{daily_root}/log_day=*")
        selected_folders = [
            path
            for path in day_folders
            if days is None or parse_partition_number(path, "log_day") in days
        ]
        compacted_df = read_folders(
            self._spark, daily_root, selected_folders, self._numbered
        )
        df = compacted_df.filter(F.col("fold") < open_fold).union(
            self._recent(open_fold)
        )
        df = df if before is None else df.filter(F.col("part") < before)
        return df.drop("fold") if with_part else df.drop("fold", "part")

    def previous(self, part: int) -> DataFrame:
        """Read the micro-batch just before `part`, which must be the current micro-batch."""
        return self._recent((part - 1) // self._fold_parts, part - 1).drop(
            "fold", "part"
        )

    def append(self, rows: DataFrame, part: int | None = None) -> DataFrame:
        """Append `rows` as micro-batch `part` (by default the next one) and return them as stored."""
        open_fold = self._open_fold()
        if part is None:
            existing_parts = _list_partition_numbers(
                self._spark, self._fold_folder(open_fold), "part"
            )
            part = max(existing_parts, default=open_fold * self._fold_parts - 1) + 1
        fold = part // self._fold_parts
        for completed_fold in range(open_fold, fold):
            self._fold(completed_fold)
        folders.make_owned_folder(self._spark, self._fold_folder(fold))
        part_folder = f"{self._fold_folder(fold)}/part={part}"
        attempt = (
            max(_list_partition_numbers(self._spark, part_folder, "attempt"), default=0)
            + 1
        )
        write_folder(
            conform_to_schema(rows, self._schema), f"{part_folder}/attempt={attempt}"
        )
        return self._spark.read.schema(self._schema).parquet(
            f"{part_folder}/attempt={attempt}"
        )

    def _open_fold(self) -> int:
        return folders.find_latest_file_number(self._spark, f"{self._path}/_folded")

    def _fold_folder(self, fold: int) -> str:
        return f"{self._path}/recent/fold={fold}"

    def _recent(self, fold: int, part: int | str = "*") -> DataFrame:
        committed_attempts = list_committed_folders(
            self._spark, f"{self._fold_folder(fold)}/part={part}/attempt=*"
        )
        sorted_attempts = sorted(
            committed_attempts,
            key=lambda folder: parse_partition_number(folder, "attempt"),
        )
        latest_attempts = list(
            {
                parse_partition_number(folder, "part"): folder
                for folder in sorted_attempts
            }.values()
        )
        return read_folders(
            self._spark, f"{self._path}/recent", latest_attempts, self._numbered
        )

    def _fold(self, fold: int) -> None:
        """Compact a full fold into daily partitions, retaining its source one more fold for in-flight reads."""
        df = self._condense(self._recent(fold)).withColumn("log_day", F.expr(self._day))
        partition_columns = ["log_day", "fold"]
        df = df.hint("rebalance", "log_day").sortWithinPartitions(
            *partition_columns, *self._order
        )
        folders.overwrite_partitions(df, f"{self._path}/daily", *partition_columns)
        folders.create_file_if_absent(self._spark, f"{self._path}/_folded/{fold + 1}")
        folders.remove_if_owned(self._spark, self._fold_folder(fold - 1))


class KeyedTable:
    """A table with one row per key, stored as a changelog in an `EventLog`.

    `time` may name a date or timestamp key column, used to partition the log by day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        time: str | None = None,
        fold_parts: int = 60,
    ) -> None:
        self.schema = schema
        self.keys = list(keys)
        self._time = time
        changelog_schema = build_schema(schema, is_removal=FLAG)
        self._changes = EventLog(
            spark, path, changelog_schema, time, keys, fold_parts, self._latest
        )

    def read(
        self,
        before: int | None = None,
        only: DataFrame | None = None,
        days: Container[int] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot at the start of micro-batch `before`.

        `only`, a DataFrame with some of the key columns, filters rows before deduplication. If it has
        the `time` column, or `days` is given, other day partitions are pruned and their rows may be missing.
        """
        if only is not None and self._time in only.columns:
            days = get_day_partitions(only, self._time)
        changes = self._changes.read(before, days, with_part=True)
        if only is not None:
            changes = join_on(changes, only.distinct(), only.columns, "left_semi")
        return self._latest(changes).filter("NOT is_removal").drop("is_removal", "part")

    def upsert(
        self, rows: DataFrame, part: int | None = None, remove: DataFrame | None = None
    ) -> None:
        """Delete the keys in `remove`, then upsert `rows`, in a single commit."""
        changes = conform_to_schema(rows, self.schema).withColumn(
            "is_removal", F.lit(False)
        )
        if remove is not None:
            tombstones = remove.select(*self.keys, F.lit(True).alias("is_removal"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.append(changes, part)

    def _latest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self.keys, [F.desc("part"), "is_removal"])
