"""Lake and warehouse compaction, with checksums to verify that no row or key changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from paysieve.execution import run_concurrently, scratch_scope, written
from paysieve.functions.checksums import row_hash
from paysieve.lake.zones import ZONES, Lake
from paysieve.warehouse.model import REJECTS, STAR
from paysieve.warehouse.store import Warehouse


def build_storage_inventory(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Return the file count, row count and content checksum of each zone and table."""
    snapshot = lake.snapshot()
    datasets = {zone.name: snapshot.read(zone) for zone in ZONES}
    datasets |= {table.name: warehouse.read(table) for table in (*STAR, REJECTS)}
    stats_dfs = [
        df.selectExpr(
            f"'{name}' AS storage",
            f"{len(df.inputFiles())}L AS files",
            "count(*) AS rows",
            f"sum(CAST({row_hash(df.columns)} AS decimal(28, 0))) AS checksum",
        )
        for name, df in datasets.items()
    ]
    return reduce(DataFrame.union, stats_dfs)


def compact(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Compact small files in all zones and tables, and return a before/after comparison."""
    with scratch_scope(lake.spark) as retain:
        before_df = written(build_storage_inventory(lake, warehouse)).alias("before")
        run_concurrently(lake.spark, lake.compact, warehouse.compact)
        joined_df = before_df.join(
            build_storage_inventory(lake, warehouse).alias("after"), "storage"
        )
        return retain(
            joined_df.selectExpr(
                "storage",
                "before.files AS files_before",
                "after.files AS files_after",
                "before.rows AS rows_before",
                "after.rows AS rows_after",
                "before.checksum <=> after.checksum AS unchanged",
            )
        )
