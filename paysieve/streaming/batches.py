"""Streaming jobs that apply the batch screening, loading and alerting logic to incoming batches.

Deduplication and the frequency rule are scoped to a single batch, so a batch must not span
multiple deliveries. Results do not depend on how many batches share a micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.lake.deliveries import screen_files
from paysieve.lake.zones import Lake
from paysieve.operators.keys import with_surrogate_keys
from paysieve.schemas import ARRIVAL_ORDER
from paysieve.screening.rules import DEFAULT_RULES, FraudRules, screen, split
from paysieve.sources import folders
from paysieve.sources.delivered_csv import TRANSACTION_FILES, from_paths
from paysieve.streaming.inbox import Inbox
from paysieve.streaming.kafka import KafkaTopic
from paysieve.streaming.messages import encode_alerts
from paysieve.streaming.runner import EVERY_MINUTE, Schedule, start_job
from paysieve.warehouse.load import load_rows
from paysieve.warehouse.store import Warehouse

# Size of the message ID range reserved for each micro-batch.
_POSITIONS_PER_EPOCH = 2**40

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class ContinuousScreening:
    """Screen batches and write them to the lake. A retried batch overwrites its previous output."""

    lake: Lake
    rules: FraudRules = DEFAULT_RULES

    def start(self, inbox: Inbox, schedule: Schedule = EVERY_MINUTE) -> StreamingQuery:
        return inbox.start_on_deliveries(
            self.handle, f"{self.lake.root}/_progress", schedule
        )

    def handle(self, raw_df: DataFrame, epoch: int) -> None:
        self.lake.screen(raw_df, self.rules)


@dataclass(frozen=True)
class ContinuousFileScreening:
    """Screen new CSV files in `folder` and write them to the lake, one batch per file.

    A file must be fully written before its name matches `pattern`.
    """

    lake: Lake
    folder: str
    pattern: str = TRANSACTION_FILES
    rules: FraudRules = DEFAULT_RULES
    _inspected: set[str] = field(default_factory=set, init=False, repr=False)

    def start(self, schedule: Schedule = EVERY_MINUTE) -> StreamingQuery:
        folders.make_folder(self.lake.spark, self.folder)
        reader = self.lake.spark.readStream.format("binaryFile").schema(
            _BINARY_FILE_SCHEMA
        )
        paths_df = reader.load(self.folder, pathGlobFilter=self.pattern).select("path")
        return start_job(
            paths_df, self.handle, f"{self.lake.root}/_file_progress", schedule
        )

    def handle(self, paths_df: DataFrame, epoch: int) -> None:
        files = [*(path for (path,) in paths_df.collect()), *self._new_empty_files()]
        screen_files(from_paths(self.lake.spark, files), self.lake, self.rules)

    def _new_empty_files(self) -> list[str]:
        """List new empty files, which trigger a micro-batch but do not appear in its rows."""
        spark = self.lake.spark
        new_files = (
            set(folders.matching(spark, f"{self.folder}/{self.pattern}"))
            - self._inspected
        )
        self._inspected.update(new_files)
        hadoop_paths = {file: folders.hadoop_path(spark, file) for file in new_files}
        return [
            file
            for file, (fs, path) in hadoop_paths.items()
            if not fs.getFileStatus(path).getLen()
        ]


@dataclass(frozen=True)
class ContinuousLoading:
    """Screen batches and load their normal rows into the warehouse. Retries are idempotent.

    Fragmented tables are compacted every `compact_every` micro-batches.
    """

    warehouse: Warehouse
    rules: FraudRules = DEFAULT_RULES
    compact_every: int = 60

    def start(self, inbox: Inbox, schedule: Schedule = EVERY_MINUTE) -> StreamingQuery:
        return inbox.start_on_deliveries(
            self.handle, f"{self.warehouse.root}/_progress", schedule
        )

    def handle(self, raw_df: DataFrame, epoch: int) -> None:
        load_rows(split(screen(raw_df, self.rules)).normal, self.warehouse)
        if (epoch + 1) % self.compact_every == 0:
            self.warehouse.compact(only_fragmented=True)


@dataclass(frozen=True)
class AlertPublisher:
    """Publish one message per suspicious row to `topic`, checkpointing to `progress`.

    Deliveries are named by micro-batch ID, so retries are idempotent for a file-based topic.
    """

    topic: Inbox | KafkaTopic
    progress: str
    rules: FraudRules = DEFAULT_RULES

    def start(self, inbox: Inbox, schedule: Schedule = EVERY_MINUTE) -> StreamingQuery:
        return inbox.start_on_deliveries(self.handle, self.progress, schedule)

    def handle(self, raw_df: DataFrame, epoch: int) -> None:
        messages_df = encode_alerts(split(screen(raw_df, self.rules)).suspicious)
        id_offset = epoch * _POSITIONS_PER_EPOCH
        numbered_df = with_surrogate_keys(
            messages_df, "message_id", ARRIVAL_ORDER, raw_df.count(), id_offset
        )
        self.topic.deliver(
            numbered_df.withColumn("published_at", F.localtimestamp()), f"{epoch:09d}"
        )
