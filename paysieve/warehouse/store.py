"""Star schema storage: table creation, reset, reads and insert-if-absent loads."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.execution import checkpoint, run_concurrently
from paysieve.operators.dedup import first_per_key
from paysieve.operators.joins import get_source_file_bytes, join_on
from paysieve.operators.keys import with_surrogate_keys
from paysieve.session import max_broadcast_bytes
from paysieve.sources.folders import qualify_path
from paysieve.sources.stored import StoredTable
from paysieve.warehouse.model import FACTS, LOADED_RUN, REJECTS, STAR, Table

# A table is fragmented if it exceeds this part count and its average part is below this size.
_FEW_PARTS, _FAIR_PART_BYTES = 50, 32 * 2**20

_HASH_ROW_BYTES = 16


class Warehouse:
    """Parquet tables under `root`. Concurrent writers are not supported.

    If `database` is set, the five star schema tables are registered in Spark's catalog for SQL use.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.database = database
        self._days: range | None = None

    def stored(self, table: Table) -> StoredTable:
        """Return the storage for `table`. Facts are partitioned by day, as a yyyyMMdd integer."""
        partition_expr = "time_key div 100" if table is FACTS else None
        return StoredTable(
            self.spark, f"{self.root}/{table.name}", table.schema, partition_expr
        )

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of `table`. Later loads do not change the result."""
        return self.stored(table).read(days=self._days if table is FACTS else None)

    def during(self, start_date: date, end_date: date) -> Warehouse:
        """Return a reporting view that reads only the facts in the inclusive date range."""
        view = copy(self)
        view._days = range(int(f"{start_date:%Y%m%d}"), int(f"{end_date:%Y%m%d}") + 1)
        return view

    def sql_name(self, table: Table) -> str:
        """Return the qualified name of `table` in Spark's catalog."""
        return f"`{self.database}`.{table.name}"

    def create(self) -> None:
        """Create any missing tables as empty tables with their declared schemas."""
        missing_tables = [table for table in STAR if not self.stored(table).exists()]
        run_concurrently(
            self.spark, *[self.stored(table).start_empty for table in missing_tables]
        )
        if self.database:
            location = _quote_sql_string(f"{self.root}/catalog")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
            )
            for table in STAR:
                self._register(table)

    def recreate(self) -> None:
        """Drop the five tables (facts first), recreate them empty, and clear the load history.

        The dropped rows stay on disk as each table's previous version.
        """
        for audit_table in (LOADED_RUN, REJECTS):
            if self.stored(audit_table).exists():
                self.stored(audit_table).start_empty()
        for table in reversed(STAR):
            self._unregister(table)
            self.stored(table).start_empty()
        self.create()

    def absent(
        self, table: Table, candidates: DataFrame, known: DataFrame | None = None
    ) -> DataFrame:
        """Return the candidates whose natural key is not in `table`, using a null-safe anti join.

        Pass `known` to limit the join to the stored rows that a candidate could match.
        """
        stored_keys = (self.read(table) if known is None else known).select(
            *table.natural_key
        )
        return join_on(
            candidates, stored_keys, table.natural_key, "left_anti", table.nullable
        )

    def first_absent(
        self, table: Table, rows: DataFrame, order: Sequence[str], known: DataFrame
    ) -> DataFrame:
        """Return the first row by `order` for each natural key that is not in `known`.

        A row with a unique key hash is new and needs no deduplication. If the duplicate
        hashes are few enough to broadcast, only their rows are sorted and shuffled.
        """

        def deduplicate(candidates: DataFrame, existing: DataFrame) -> DataFrame:
            return self.absent(
                table, first_per_key(candidates, table.natural_key, order), existing
            )

        key_hash = F.xxhash64(*table.natural_key)
        hashes = rows.select(key_hash.alias("_hash")).union(known.select(key_hash))
        duplicate_hashes = checkpoint(
            hashes.groupBy("_hash").count().filter("count > 1").drop("count")
        )
        if duplicate_hashes.count() * _HASH_ROW_BYTES > max_broadcast_bytes(self.spark):
            return deduplicate(rows, known)

        def join_on_hash(df: DataFrame, how: str) -> DataFrame:
            return df.join(
                F.broadcast(duplicate_hashes), key_hash == F.col("_hash"), how
            )

        deduplicated = deduplicate(
            join_on_hash(rows, "left_semi"), join_on_hash(known, "left_semi")
        )
        return join_on_hash(rows, "left_anti").unionByName(deduplicated)

    def insert_absent(
        self, table: Table, candidates: DataFrame, known: DataFrame | None = None
    ) -> int:
        """Insert the `absent` candidates and return their count. Candidate keys must be unique."""
        new_rows = checkpoint(self.absent(table, candidates, known))
        if count := new_rows.count():
            self.append(table, self.with_unused_keys(table, new_rows, count))
        return count

    def with_unused_keys(
        self, table: Table, new_rows: DataFrame, count: int
    ) -> DataFrame:
        """Assign unused surrogate keys to `count` new rows, if the table has a surrogate key."""
        if not table.surrogate_key:
            return new_rows
        (max_key,) = self.read(table).groupBy().max(table.key).first()
        return with_surrogate_keys(
            new_rows, table.key, table.natural_key, count, max_key or 0
        )

    def append(self, table: Table, rows: DataFrame, row_count: int = 0) -> DataFrame:
        """Atomically append `rows` to `table` and return them as stored.

        `row_count` is an approximate upper bound on the number of rows.
        """
        appended = self.stored(table).append(rows, row_count)
        if self.database and table in STAR:
            self.spark.catalog.refreshTable(self.sql_name(table))
        return appended

    def replace(self, table: Table, rows: DataFrame, row_count: int = 0) -> None:
        """Atomically overwrite `table` with `rows`."""
        self.stored(table).replace(rows, row_count)
        if self.database and table in STAR:
            self._unregister(table)
            self._register(table)

    def compact(self, only_fragmented: bool = False) -> list[str]:
        """Compact each table into one part and return the superseded folders left on disk.

        These hold versions created by another process and are safe to delete. Scheduled
        compaction with `only_fragmented` has a constant amortized cost per load.
        """

        def compact_table(table: Table) -> list[str]:
            stored = self.stored(table)
            part_count = len(stored.folders())
            rows = stored.read()
            fragmentation_threshold = max(
                _FEW_PARTS, get_source_file_bytes(rows) / _FAIR_PART_BYTES
            )
            max_parts = fragmentation_threshold if only_fragmented else 1
            if part_count > max_parts and table is FACTS:
                self.replace(table, rows, rows.count())
            elif part_count > max_parts:
                self.replace(table, rows.orderBy(*table.natural_key))
            return stored.expire()

        tasks = [
            partial(compact_table, table) for table in (*STAR, REJECTS, LOADED_RUN)
        ]
        return [
            folder
            for remaining in run_concurrently(self.spark, *tasks)
            for folder in remaining
        ]

    def _register(self, table: Table) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(table)} ({table.schema.toDDL()})"
            " USING parquet OPTIONS (recursiveFileLookup 'true')"
            f" LOCATION {_quote_sql_string(self.stored(table).location())}"
        )

    def _unregister(self, table: Table) -> None:
        if self.database:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(table)}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
