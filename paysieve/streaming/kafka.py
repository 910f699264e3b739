"""Kafka-backed alternative to the file-based alert topic. Requires Spark's Kafka connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from paysieve.streaming.messages import TOPIC

# Offsets are only unique within a partition. Interleaving them gives each message a unique ID
# that preserves ordering per partition, and therefore per user.
_MAX_PARTITIONS = 2**16


def to_records(messages_df: DataFrame) -> DataFrame:
    """Convert encoded alerts to Kafka records keyed by user, with source row lineage in headers."""
    headers = """array(
        named_struct('key', 'batch_id', 'value', binary(batch_id)),
        named_struct('key', 'row_seq', 'value', binary(string(row_seq)))
    ) AS headers"""
    key = "binary(string(user_id)) AS key"
    value = "binary(payload) AS value"
    return messages_df.selectExpr(key, value, headers)


def from_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema that subscribers expect."""
    return records_df.selectExpr(
        f"offset * {_MAX_PARTITIONS} + partition AS message_id",
        "try_cast(string(key) AS bigint) AS user_id",
        "cast(timestamp AS timestamp_ntz) AS published_at",
        "string(value) AS payload",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with the same `deliver` and `stream` interface as `Inbox`.

    Delivery is at-least-once: a retried micro-batch resends its messages, and subscribers
    deduplicate them.
    """

    spark: SparkSession
    servers: str
    name: str = TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def deliver(self, df: DataFrame, name: str | None = None) -> None:
        to_records(df).write.save(format="kafka", topic=self.name, **self._connection())

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "startingOffsets", "earliest"
        )
        return from_records(reader.load(subscribe=self.name, **self._connection()))

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}
