"""The raw zone: unmodified batches stored as CSV, partitioned by batch."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.schemas import RAW_TRANSACTION, TEXT, build_schema
from paysieve.session import max_group_rows
from paysieve.sources.csv_tables import csv_reader, csv_writer
from paysieve.sources.folders import make_folder, matching
from paysieve.sources.tables import conform_to_schema, create_empty_df

_MOST_NAMED_BATCHES = 2_000

# A partition is named after its batch id if that is filesystem-safe, else after its SHA-256 hash.
_SAFE_NAME_PATTERN = "[A-Za-z0-9_.-]{1,120}"
BATCH_NAME_SQL = (
    rf"IF(batch_id RLIKE r'\A{_SAFE_NAME_PATTERN}\z', batch_id, sha2(batch_id, 256))"
)


def _batch_dir_name(batch_id: str) -> str:
    is_safe_name = re.fullmatch(_SAFE_NAME_PATTERN, batch_id)
    return batch_id if is_safe_name else hashlib.sha256(batch_id.encode()).hexdigest()


class RawZone:
    """Raw batch storage under `path`. The files store `batch_id` and `row_seq` as data columns."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def land(self, raw: DataFrame) -> None:
        """Write the batches in `raw`, overwriting only their own partitions.

        Multiline CSV is not splittable on read, so a large batch is
        written as several files.
        """
        make_folder(self.spark, self.path)
        max_rows = max_group_rows(self.spark)
        rows = (
            conform_to_schema(raw, RAW_TRANSACTION)
            .repartition("batch_id", F.expr(f"row_seq div {max_rows}"))
            .withColumn("batch", F.expr(BATCH_NAME_SQL))
            .sortWithinPartitions("batch", "row_seq")
        )
        writer = csv_writer(rows).options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=max_rows
        )
        writer.save(self.path, mode="overwrite", partitionBy="batch")

    def read(self, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Read all landed rows, or scan only the partitions for `batch_ids` if given."""
        path_glob = self.path
        if batch_ids is not None:
            path_glob += "/batch={" + ",".join(map(_batch_dir_name, batch_ids)) + "}"
        folders = matching(self.spark, path_glob)
        if not folders:
            return create_empty_df(self.spark, RAW_TRANSACTION)
        reader = csv_reader(self.spark, RAW_TRANSACTION)
        return _fill_null_batch_id(reader.load(folders, recursiveFileLookup=True))

    def read_batches_of(self, rows: DataFrame) -> DataFrame:
        """Read the landed batches referenced in `rows` without scanning other partitions."""
        batches = rows.select("batch_id").distinct()
        batch_ids = [row["batch_id"] for row in batches.take(_MOST_NAMED_BATCHES + 1)]
        if len(batch_ids) <= _MOST_NAMED_BATCHES:
            return self.read(batch_ids)
        # A glob with this many names is slow, so list the whole zone and use partition pruning.
        quoted_names = ",".join(
            f"'{name}'" for (name,) in batches.selectExpr(BATCH_NAME_SQL).collect()
        )
        landed = csv_reader(self.spark, build_schema(RAW_TRANSACTION, batch=TEXT)).load(
            self.path
        )
        return _fill_null_batch_id(
            landed.filter(f"batch IN ({quoted_names})").drop("batch")
        )


def _fill_null_batch_id(rows: DataFrame) -> DataFrame:
    """Restore empty batch ids: CSV reads empty strings as null, but a batch id is never null."""
    return rows.fillna({"batch_id": ""})
