"""Allocate screening run IDs and find the runs that may contain a given batch."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from paysieve.sources import folders

# Batch IDs contain their landing timestamp, so new batches usually sort after all earlier ones.
_LANDING_ORDER_SQL = (
    r"concat(regexp_extract(batch_id, r'\d{8}_\d{6}', 0), ' ', batch_id)"
)


class BatchRange(NamedTuple):
    """The first and last batch of a run in landing order, and a digest of all its batch IDs."""

    first: str
    last: str
    digest: int

    @classmethod
    def of(cls, report_df: DataFrame) -> BatchRange:
        first, last, digest = report_df.selectExpr(
            f"min({_LANDING_ORDER_SQL})",
            f"max({_LANDING_ORDER_SQL})",
            "bit_xor(xxhash64(batch_id))",
        ).first()
        return cls(first or "", last or "", digest or 0)


class RunLog:
    """A log with one small file per run, numbered from 1. No operation lists the directory.

    Each entry stores a high-water mark (`reach`): the latest batch across all runs up to that one.
    A run with only new batches, which streaming produces every minute, can therefore tell
    immediately that it replaces nothing.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def last(self) -> int:
        """Return the highest claimed run ID, or 0 if there is none."""
        return folders.find_latest_file_number(self._spark, self._folder)

    def claim(self, batch_range: BatchRange) -> int:
        """Claim the next run ID. Concurrent jobs get distinct IDs."""
        run_id = self.last()
        while True:
            entry = {
                "reach": max(self._reach(run_id), batch_range.last),
                "digest": batch_range.digest,
            }
            run_id += 1
            if folders.create_file_if_absent(
                self._spark, f"{self._folder}/{run_id}", json.dumps(entry)
            ):
                return run_id

    def overlapping(self, batch_range: BatchRange, run_id: int) -> range:
        """Return the runs before `run_id` that may contain a batch in `batch_range`."""
        if not batch_range.first or self._reach(run_id - 1) < batch_range.first:
            return range(0)
        return range(
            bisect_left(range(run_id), batch_range.first, key=self._reach), run_id
        )

    def had(self, run_id: int, batch_range: BatchRange) -> bool:
        """Return whether `run_id` was claimed for exactly the batches of `batch_range`."""
        return self._entry(run_id).get("digest") == batch_range.digest

    def _entry(self, run_id: int) -> dict:
        """Read a run's entry, which is empty if its job has not written it yet or crashed first."""
        return json.loads(
            folders.read_text(self._spark, f"{self._folder}/{run_id}") or "{}"
        )

    def _reach(self, run_id: int) -> str:
        entries = filter(None, map(self._entry, range(run_id, 0, -1)))
        return next(entries, {"reach": ""})["reach"]
