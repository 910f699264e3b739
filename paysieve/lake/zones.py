"""The screening job and the lake zones it writes to.

Each zone is plain Parquet partitioned as `run=N/landing_day=D`. A run adds its partitions and then
commits by writing its batch report. A batch's current rows come from the latest run that reported
it, so a failed run is invisible to a `Snapshot`. After committing, the run removes its batches from
earlier partitions, so that any Parquet reader sees each row once. Partitions written by another
process are archived under `replaced` instead of being deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Mapping
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.execution import checkpoint, run_concurrently, scratch_scope
from paysieve.lake.raw_zone import RawZone
from paysieve.lake.runs import BatchRange, RunLog
from paysieve.operators.joins import broadcast_if_small
from paysieve.schemas import (
    CLEAN_TRANSACTION,
    INT,
    LONG,
    RAW_TRANSACTION,
    TEXT,
    build_schema,
)
from paysieve.screening.cleaning import (
    INVALID_TIMESTAMP,
    accepted,
    get_quarantined_rows,
)
from paysieve.screening.reports import batch_funnel
from paysieve.screening.rules import DEFAULT_RULES, FraudRules, assess, with_reason
from paysieve.sources import folders
from paysieve.sources.tables import conform_to_schema


class Zone(NamedTuple):
    """A lake zone: its folder name, schema, and the report column that holds its row count."""

    name: str
    schema: StructType
    counted_as: str


PROCESSED = Zone("processed", CLEAN_TRANSACTION, "normal")
SUSPICIOUS = Zone(
    "suspicious", build_schema(CLEAN_TRANSACTION, suspicion_reason=TEXT), "suspicious"
)
QUARANTINE = Zone(
    "quarantine", build_schema(RAW_TRANSACTION, quarantine_reason=TEXT), "quarantined"
)
ZONES = (PROCESSED, SUSPICIOUS, QUARANTINE)

REPORTS = "batch_reports"
REPLACED = "replaced"
_COUNT_COLUMNS = (
    "loaded",
    "duplicates",
    "quarantined",
    "cleaned",
    "suspicious",
    "normal",
)
_REPORT_SCHEMA = build_schema(
    batch_id=TEXT, outcome=TEXT, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)

# The date in the batch ID as a yyyyMMdd integer, or 0 if the ID contains no date.
LANDING_DAY_COLUMN = "landing_day"
_LANDING_DAY_SQL = (
    r"coalesce(try_cast(regexp_extract(batch_id, r'(\d{8})_\d{6}') AS int), 0)"
)

# Sentinel partition value for staged rows that belong in a zone other than `processed`.
_NON_NORMAL_PARTITION = -1

# Snapshots with more runs than this discover their partitions with a single directory listing.
_MAX_RUNS_BY_NAME = 20


class Lake:
    """The zones under `root`. Jobs may append batches concurrently, but only one may replace any."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.raw = RawZone(spark, f"{root}/raw")
        self.runs = RunLog(spark, f"{root}/_runs")

    def screen(
        self,
        raw_df: DataFrame,
        rules: FraudRules = DEFAULT_RULES,
        outcomes: DataFrame | None = None,
    ) -> int:
        """Clean, label and write whole batches, replacing their earlier output. Return the run ID.

        Pass `outcomes` (`batch_id`, `outcome`), listing every batch of the run, if some were empty
        or rejected and so have no rows in `raw_df`. Those batches are reported with counts of 0.
        """
        with scratch_scope(self.spark), folders.staging_folder(
            self.spark, self.root
        ) as staging_path:
            normal_df, flagged_df = _write_classified_rows(
                with_reason(assess(raw_df), rules), f"{staging_path}/rows"
            )
            report_df = batch_funnel(
                raw_df, flagged_df.unionByName(normal_df, allowMissingColumns=True)
            )
            if outcomes is None:
                report_df = report_df.withColumn("outcome", F.lit("ok"))
            else:
                report_df = outcomes.join(report_df, "batch_id", "left").fillna(
                    0, _COUNT_COLUMNS
                )
            zone_dfs = {
                SUSPICIOUS.name: accepted(flagged_df),
                QUARANTINE.name: get_quarantined_rows(flagged_df),
            }
            return self._commit(f"{staging_path}/rows", zone_dfs, report_df)

    def snapshot(self, among: Iterable[int] | None = None) -> Snapshot:
        """Return a snapshot of the committed runs, optionally limited to the run IDs in `among`."""
        report_prefix = f"{self.root}/{REPORTS}/run="
        if among is None:
            committed_paths = folders.list_committed_folders(
                self.spark, f"{report_prefix}*"
            )
            return Snapshot(
                self,
                sorted(
                    folders.parse_partition_number(path, "run")
                    for path in committed_paths
                ),
            )
        run_ids = [
            run_id
            for run_id in among
            if folders.exists(self.spark, f"{report_prefix}{run_id}/_SUCCESS")
        ]
        return Snapshot(self, sorted(run_ids))

    def compact(self) -> int:
        """Compact the current rows into a single run with few files, and return its ID.

        Earlier runs are removed from the zones. No other job may reprocess stored batches while
        compaction is running.
        """
        with scratch_scope(self.spark), folders.staging_folder(
            self.spark, self.root
        ) as staging_path:
            snapshot = self.snapshot()
            zone_dfs = {
                z.name: _with_landing_day(snapshot.read(z)).hint(
                    "rebalance", LANDING_DAY_COLUMN
                )
                for z in ZONES
            }
            run_id = self._commit(f"{staging_path}/rows", zone_dfs, snapshot.report())
        for old_run_id in snapshot.runs:
            folders.remove_if_owned(
                self.spark, f"{self.root}/{REPORTS}/run={old_run_id}"
            )
        return run_id

    def _commit(
        self, staging_path: str, zone_dfs: Mapping[str, DataFrame], report_df: DataFrame
    ) -> int:
        """Stage `zone_dfs` next to any zones already in `staging_path`, and commit all as one run."""

        def stage_zone(zone: Zone) -> None:
            df = _with_landing_day(conform_to_schema(zone_dfs[zone.name], zone.schema))
            folders.write_folder(
                df, f"{staging_path}/zone={zone.name}", LANDING_DAY_COLUMN
            )

        write_tasks = [
            partial(stage_zone, zone) for zone in ZONES if zone.name in zone_dfs
        ]
        report_df, *_ = run_concurrently(
            self.spark, partial(checkpoint, report_df), *write_tasks
        )
        batch_range = BatchRange.of(report_df)
        run_id = self.runs.claim(batch_range)
        for zone in ZONES:
            source = f"{staging_path}/zone={zone.name}"
            target = f"{self.root}/{zone.name}/run={run_id}"
            folders.make_folder(self.spark, f"{self.root}/{zone.name}")
            if folders.matching(self.spark, f"{source}/{LANDING_DAY_COLUMN}=*"):
                folders.move(self.spark, source, target)
                folders.mark_owned(self.spark, target)
        folders.write_folder(
            conform_to_schema(report_df, _REPORT_SCHEMA),
            f"{self.root}/{REPORTS}/run={run_id}",
        )
        if earlier_runs := self.runs.overlapping(batch_range, run_id):
            self._retire(earlier_runs, run_id, batch_range)
        return run_id

    def _retire(
        self, earlier_runs: range, run_id: int, batch_range: BatchRange
    ) -> None:
        """Remove the batches superseded by `run_id` from the daily partitions of `earlier_runs`."""
        snapshot = self.snapshot([*earlier_runs, run_id])
        uncommitted_runs = set(earlier_runs) - set(snapshot.runs)
        obsolete = {
            f"run={old_run_id}"
            for old_run_id in uncommitted_runs
            if self.runs.had(old_run_id, batch_range)
        }
        tasks = []
        for (
            old_run_id,
            day,
            is_day_obsolete,
            is_run_obsolete,
        ) in snapshot.days_replaced_by(run_id):
            partition = (
                f"run={old_run_id}"
                if is_run_obsolete
                else f"run={old_run_id}/{LANDING_DAY_COLUMN}={day}"
            )
            if is_day_obsolete:
                obsolete.add(partition)
            else:
                retained_df = snapshot.report().filter(F.col("run") == old_run_id)
                tasks += [
                    partial(self._rewrite, zone, partition, retained_df, run_id)
                    for zone in ZONES
                ]
        tasks += [
            partial(self._withdraw, zone, partition, run_id)
            for zone in ZONES
            for partition in obsolete
        ]
        run_concurrently(self.spark, *tasks)

    def _rewrite(
        self, zone: Zone, partition: str, retained_df: DataFrame, new_run_id: int
    ) -> None:
        """Rewrite a daily partition, keeping only the batches listed in `retained_df`."""
        path = f"{self.root}/{zone.name}/{partition}"
        existing_paths = folders.matching(self.spark, path)
        df = folders.read_folders(self.spark, path, existing_paths, zone.schema)
        df = conform_to_schema(
            df.join(retained_df, "batch_id", "left_semi"), zone.schema
        )
        if df.isEmpty():
            self._withdraw(zone, partition, new_run_id)
            return
        temp_path = f"{self.root}/_rewritten-{uuid.uuid4().hex}"
        df.write.parquet(temp_path)
        self._withdraw(zone, partition, new_run_id)
        folders.move(self.spark, temp_path, path)

    def _withdraw(self, zone: Zone, partition: str, new_run_id: int) -> None:
        archive_path = (
            f"{self.root}/{REPLACED}/by_run={new_run_id}/{zone.name}/{partition}"
        )
        folders.remove_or_archive(
            self.spark, f"{self.root}/{zone.name}/{partition}", archive_path
        )


def _with_landing_day(df: DataFrame) -> DataFrame:
    return df.withColumn(LANDING_DAY_COLUMN, F.expr(_LANDING_DAY_SQL))


def _write_classified_rows(
    classified_df: DataFrame, staging_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write all classified rows in one pass, and return the normal rows and the few flagged ones.

    The files of normal rows need no rewrite. A write has a single schema, so flagged (suspicious
    or quarantined) rows keep their classification as JSON in a string column until they are copied
    to their own zones. Partitioning by a single integer lets the writer sort without comparing
    full rows.
    """
    payload_schema = build_schema(
        user_agent=TEXT, suspicion_reason=TEXT, **{INVALID_TIMESTAMP: TEXT}
    )
    is_normal = f"suspicion_reason IS NULL AND {INVALID_TIMESTAMP} IS NULL"
    routing_exprs = {
        "user_agent": f"IF({is_normal}, user_agent, to_json(struct({', '.join(payload_schema.names)})))",
        LANDING_DAY_COLUMN: f"IF({is_normal}, {_LANDING_DAY_SQL}, {_NON_NORMAL_PARTITION})",
    }
    routed_df = classified_df.withColumns(
        {name: F.expr(sql) for name, sql in routing_exprs.items()}
    )
    spark = classified_df.sparkSession
    schema = build_schema(CLEAN_TRANSACTION, **{LANDING_DAY_COLUMN: INT})
    normal_path = f"{staging_path}/zone={PROCESSED.name}"
    flagged_path = f"{staging_path}/zone=others"
    folders.write_folder(
        conform_to_schema(routed_df, schema), normal_path, LANDING_DAY_COLUMN
    )
    folders.make_folder(spark, flagged_path)
    for partition_path in folders.matching(
        spark, f"{normal_path}/{LANDING_DAY_COLUMN}={_NON_NORMAL_PARTITION}"
    ):
        folders.move(
            spark,
            partition_path,
            f"{flagged_path}/{LANDING_DAY_COLUMN}={_NON_NORMAL_PARTITION}",
        )
    normal_df, flagged_df = (
        folders.read_folders(spark, path, [path], schema)
        for path in (normal_path, flagged_path)
    )
    flagged_df = flagged_df.withColumn("own", F.from_json("user_agent", payload_schema))
    return normal_df, flagged_df.drop("user_agent").select("*", "own.*")


class Snapshot:
    """A view of all zones for a set of committed runs, valid until its batches are replaced."""

    def __init__(self, lake: Lake, run_ids: list[int]) -> None:
        self._spark = lake.spark
        self._root = lake.root
        self.runs = run_ids

    def report(self) -> DataFrame:
        """Return each batch's outcome, row counts, and the latest `run` that screened it."""
        return self._reports.filter("run = last_run").drop("last_run")

    def read(self, zone: Zone, skip_files: Collection[str] = ()) -> DataFrame:
        """Read the current rows of a zone, excluding those in `skip_files`."""
        df = self._read(zone.name, zone.schema, skip_files)
        # Superseded rows remain on disk if the newer run crashed between commit and cleanup.
        if self._replaced is not None:
            df = df.join(self._replaced, ["batch_id", "run"], "left_anti")
        return df.selectExpr(*zone.schema.names)

    def screened(self) -> DataFrame:
        """Return the union of the processed and suspicious zones, with a `zone` column."""
        processed_df, suspicious_df = (
            self.read(zone).withColumn("zone", F.lit(zone.name))
            for zone in (PROCESSED, SUSPICIOUS)
        )
        return processed_df.unionByName(suspicious_df, allowMissingColumns=True)

    def reported_rows(self, zone: Zone) -> int:
        """Return the zone's row count according to the batch reports."""
        return self.report().groupBy().sum(zone.counted_as).first()[0] or 0

    def unreadable_files(self, zone: Zone) -> list[str]:
        """List the zone's corrupt files. This requires a full scan."""
        return folders.unreadable_files(
            self._spark, self._folders(zone.name), zone.schema
        )

    def days_replaced_by(self, run_id: int) -> list[tuple[int, int, bool, bool]]:
        """List the earlier partitions that contain a batch superseded by `run_id`.

        Each row holds the run, the day, and whether that day and that run are fully superseded.
        """
        return (
            _with_landing_day(self._reports.filter(F.col("run") < run_id))
            .groupBy("run", LANDING_DAY_COLUMN)
            .agg(
                F.expr(f"bool_or(last_run = {run_id}) hit"),
                F.expr("bool_and(last_run > run) spent"),
            )
            .withColumn("all_spent", F.expr("bool_and(spent) OVER (PARTITION BY run)"))
            .filter("hit")
            .drop("hit")
            .collect()
        )

    @cached_property
    def _reports(self) -> DataFrame:
        batch_window = Window.partitionBy("batch_id")
        last_run = (
            F.max("run").over(batch_window) if len(self.runs) > 1 else F.col("run")
        )
        return self._read(REPORTS, _REPORT_SCHEMA).withColumn("last_run", last_run)

    @cached_property
    def _replaced(self) -> DataFrame | None:
        replaced_df = self._reports.filter("run < last_run").select("batch_id", "run")
        return (
            None
            if len(self.runs) < 2 or replaced_df.isEmpty()
            else broadcast_if_small(replaced_df)
        )

    def _folders(self, table_name: str) -> list[str]:
        run_ids = set(self.runs)
        table_path = f"{self._root}/{table_name}"
        patterns = run_ids if len(run_ids) <= _MAX_RUNS_BY_NAME else ["*"]
        paths = [
            p
            for pattern in patterns
            for p in folders.matching(self._spark, f"{table_path}/run={pattern}")
        ]
        return [
            path
            for path in paths
            if folders.parse_partition_number(path, "run") in run_ids
        ]

    def _read(
        self, table_name: str, schema: StructType, skip_files: Collection[str] = ()
    ) -> DataFrame:
        table_path = f"{self._root}/{table_name}"
        read_schema = build_schema(schema, run=LONG)
        return folders.read_folders(
            self._spark, table_path, self._folders(table_name), read_schema, skip_files
        )
