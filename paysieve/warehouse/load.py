"""Load normal (non-suspicious) transactions into the star schema.

A load inserts only missing rows, dimensions before facts. It is therefore idempotent, and
rerunning it is enough to recover from a partial load.
"""

from __future__ import annotations

import logging
import math
import operator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import compress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.execution import run_concurrently, scratch_scope, written
from paysieve.functions.dates import time_key
from paysieve.lake.zones import PROCESSED, Lake, Snapshot
from paysieve.operators.joins import get_source_file_bytes, join_on, broadcast_if_small
from paysieve.schemas import ARRIVAL_ORDER, TRANSACTION_COLUMNS
from paysieve.session import max_broadcast_bytes
from paysieve.sources.folders import PARQUET_WRITE_OPTIONS
from paysieve.warehouse.constraints import CONSTRAINTS, loadable, find_violations
from paysieve.warehouse.dimensions import derive_members
from paysieve.warehouse.integrity import verify_integrity
from paysieve.warehouse.model import (
    DIM_TIME,
    DIMENSIONS,
    FACTS,
    KEYED_DIMENSIONS,
    LOADED_RUN,
    REJECTS,
    STAR,
    Table,
)
from paysieve.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_STORED_COLUMNS = [
    f.name for table in STAR for f in table.fields if f.name in TRANSACTION_COLUMNS
]
_LOAD_COLUMNS = [*ARRIVAL_ORDER, "timestamp", *_STORED_COLUMNS]

# Above this many stored bytes per incoming row, the target counts as much larger than the input.
_LARGE_TARGET_BYTES_PER_ROW = 200
_MAX_ID_PREFIXES = 64


@dataclass
class LoadReport:
    """Inserted row counts per table, plus the zone's unreadable files and unread row count."""

    inserted: dict[str, int]
    unreadable_files: list[str] = field(default_factory=list)
    unread_rows: int = 0


class _Load:
    """A single load of normal transactions. `rows` should be cheap to rescan.

    Each table scans only its own columns and those of constraints with at least one violation.
    `revisiting` indicates that entire input batches may already have been loaded.
    """

    def __init__(
        self, rows: DataFrame, warehouse: Warehouse, revisiting: bool = False
    ) -> None:
        self._warehouse = warehouse
        self._rows = rows
        self._revisiting = revisiting
        # Decode all values up front so a corrupt file fails before any of its rows are written.
        checks = [F.expr(f"any({constraint.broken})") for constraint in CONSTRAINTS]
        stats_df = rows.agg(F.count("*"), F.max(F.hash(*_LOAD_COLUMNS)), *checks)
        stats, _ = run_concurrently(warehouse.spark, stats_df.first, warehouse.create)
        self.row_count, _, *violation_flags = stats
        self._broken = list(compress(CONSTRAINTS, violation_flags))
        self._loadable = loadable(rows, self._broken)

    def run(self, stop_after: Table = FACTS, verified: bool = False) -> dict[str, int]:
        tables = [REJECTS, *STAR[: STAR.index(stop_after) + 1]]
        if not self.row_count:
            return {table.name: 0 for table in tables}
        insert_tasks = [
            partial(self._insert, table) for table in tables if table is not FACTS
        ]
        counts = run_concurrently(self._warehouse.spark, *insert_tasks)
        if FACTS in tables:
            counts.append(self._insert_facts(verified))
        return {table.name: count for table, count in zip(tables, counts)}

    def _insert(self, table: Table) -> int:
        if table is REJECTS and not self._broken:
            return 0
        if table is REJECTS:
            return self._warehouse.insert_absent(
                table, find_violations(self._rows, self._broken)
            )
        members_df = derive_members(table, self._loadable)
        return self._warehouse.insert_absent(table, members_df, self._relevant(table))

    def _insert_facts(self, verified: bool) -> int:
        """Insert the first row for each new transaction ID, looking up its dimension keys.

        Spark broadcasts dimensions whose files are small. For larger ones, adaptive query
        execution splits partitions skewed by a high-volume user or merchant.
        """
        dimensions = {dim: self._relevant(dim) for dim in DIMENSIONS}
        existing_df = self._relevant(FACTS)
        facts_df = self._warehouse.first_absent(
            FACTS, self._unfinished(existing_df), ARRIVAL_ORDER, existing_df
        )
        for dim in KEYED_DIMENSIONS:
            lookup_df = dimensions[dim].select(dim.key, *dim.natural_key)
            facts_df = join_on(
                facts_df, lookup_df, dim.natural_key, "left", dim.nullable
            )
        facts_df = facts_df.withColumn("time_key", time_key("timestamp"))
        inserted_df = self._warehouse.append(FACTS, facts_df, self.row_count)
        if (count := inserted_df.count()) and verified:
            verify_integrity(self._warehouse, among={**dimensions, FACTS: inserted_df})
        return count

    def _unfinished(self, existing_df: DataFrame) -> DataFrame:
        """Return the valid rows, skipping fully loaded batches when reprocessing.

        Those batches are detected by transaction ID alone, which avoids sorting or shuffling their
        other columns.
        """
        if not self._revisiting or existing_df.isEmpty():
            return self._loadable
        pending_batches_df = (
            self._warehouse.absent(FACTS, self._loadable, existing_df)
            .select("batch_id")
            .distinct()
        )
        return join_on(
            self._loadable,
            broadcast_if_small(pending_batches_df),
            ["batch_id"],
            "left_semi",
        )

    def _relevant(self, table: Table) -> DataFrame:
        """Return the existing rows to match the input against.

        If the input is small and the target much larger, a broadcast semi-join on the incoming
        keys avoids shuffling the target. The constraints bound the size of those keys. Fact files
        are also skipped unless their ID range overlaps an incoming ID prefix.
        """
        existing_df = self._warehouse.stored(table).read()
        can_broadcast = self.row_count * table.max_key_bytes <= max_broadcast_bytes(
            existing_df.sparkSession
        )
        is_large_target = (
            self.row_count * _LARGE_TARGET_BYTES_PER_ROW
            < get_source_file_bytes(existing_df)
            < math.inf
        )
        if table is DIM_TIME or not (can_broadcast and is_large_target):
            return existing_df
        if table is FACTS:
            existing_df = existing_df.filter(self._near_a_new_id())
        incoming_keys_df = F.broadcast(
            self._loadable.select(*table.natural_key).distinct()
        )
        return join_on(
            existing_df,
            incoming_keys_df,
            table.natural_key,
            "left_semi",
            table.nullable,
        )

    def _near_a_new_id(self) -> Column:
        """Build an ID prefix filter for Parquet pushdown. Sequential IDs let it skip whole files."""
        prefix_expr = "left(transaction_id, length(transaction_id) - 3)"
        prefixes = (
            self._loadable.selectExpr(prefix_expr).distinct().take(_MAX_ID_PREFIXES + 1)
        )
        predicates = [
            F.col("transaction_id").startswith(prefix) for (prefix,) in prefixes
        ]
        return reduce(operator.or_, predicates, F.lit(len(prefixes) > _MAX_ID_PREFIXES))


def load_rows(
    normal_df: DataFrame, warehouse: Warehouse, verified: bool = False
) -> LoadReport:
    """Load cleaned, normal transactions and record constraint violations in `rejected_rows`.

    If `verified` is set, check key integrity of the new facts and their dimensions afterwards.
    """
    with scratch_scope(warehouse.spark):
        staged_df = written(normal_df.select(*_LOAD_COLUMNS), **PARQUET_WRITE_OPTIONS)
        return LoadReport(_Load(staged_df, warehouse).run(FACTS, verified))


def load_processed_zone(
    lake: Lake, warehouse: Warehouse, stop_after: Table = FACTS
) -> LoadReport:
    """Load the lake's entire processed zone and check key integrity of the new facts.

    Corrupt files are reported and skipped entirely. `stop_after` is the last table to load.
    """
    with scratch_scope(lake.spark):
        return _load_readable_files(
            lake.snapshot(), warehouse, stop_after, revisiting=True
        )


def load_new_runs(lake: Lake, warehouse: Warehouse) -> LoadReport:
    """Incrementally load the lake runs screened since the last complete call.

    Intended for frequent schedules. The warehouse stores a single high-water mark, so it can track
    only one lake this way.
    """
    *pending_runs, last_loaded = sorted(
        run for (run,) in warehouse.read(LOADED_RUN).collect()
    ) or [0]
    runs_to_load = [*pending_runs, *range(last_loaded + 1, lake.runs.last() + 1)]
    with scratch_scope(lake.spark):
        snapshot = lake.snapshot(among=runs_to_load)
        report = _load_readable_files(
            snapshot, warehouse, stop_after=FACTS, revisiting=False
        )
    if snapshot.runs and not report.unread_rows:
        last_loaded = max(last_loaded, snapshot.runs[-1])
        load_state = [
            run for run in set(runs_to_load) - set(snapshot.runs) if run < last_loaded
        ] + [last_loaded]
        warehouse.replace(
            LOADED_RUN, lake.spark.sql("SELECT explode(?) AS run", [load_state])
        )
        warehouse.stored(LOADED_RUN).expire()
    return report


def _load_readable_files(
    snapshot: Snapshot, warehouse: Warehouse, stop_after: Table, revisiting: bool
) -> LoadReport:
    """Load the processed zone, scanning for corrupt files only on a read error or count mismatch."""
    expected_count = snapshot.reported_rows(PROCESSED)
    try:
        load = _Load(snapshot.read(PROCESSED), warehouse, revisiting)
        if load.row_count == expected_count:
            return LoadReport(load.run(stop_after, verified=True))
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
    corrupt_files = snapshot.unreadable_files(PROCESSED)
    load = _Load(
        snapshot.read(PROCESSED, skip_files=corrupt_files), warehouse, revisiting
    )
    unread_count = expected_count - load.row_count
    log.error(
        "%d processed rows cannot be read; damaged files: %s",
        unread_count,
        corrupt_files,
    )
    return LoadReport(load.run(stop_after, verified=True), corrupt_files, unread_count)
