"""Compute exact corpus-wide counts of 64-bit keys and join them back to the texts with those keys.

Joining one row per n-gram with a count table would shuffle many times the corpus size, and would
skew every occurrence of a common word into one task. Instead, the corpus is stored in blocks of a
few megabytes. Each block sends its distinct keys once, with their local counts, to the buckets that
own their key ranges. Each bucket sums the counts and responds with the totals in request order, so
the keys are not shuffled back. A key therefore costs at most one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.execution import written
from paysieve.llm.arrays import sizes_to_offsets, slice_by_bytes, count_distinct_values
from paysieve.llm.frames import ship_library

BLOCK_BYTES = 4 * 2**20

# Returns a block's distinct keys in ascending order, and the count of each within the block.
KeyCounter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]

# Parquet options that limit writer and reader memory when individual values are large.
LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class CorpusBlocks:
    """A corpus with one row per block, materialized in scratch space to be stable across retries."""

    stored: DataFrame
    buckets: int

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> CorpusBlocks:
        """Pack `df` into blocks of about `block_bytes` of `text` each, without a shuffle."""
        spark = df.sparkSession
        ship_library(spark)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_by_bytes(batch["text"], block_bytes):
                    yield pa.record_batch({"rows": [_serialize_table(batch[chunk])]})

        packed_df = df.mapInArrow(pack_blocks, "rows binary")
        blocks_df = packed_df.withColumn("block", F.monotonically_increasing_id())
        stored_df = written(blocks_df, **LARGE_VALUE_PARQUET_OPTIONS)
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(stored_df, max(2 * stored_df.count(), 2 * n_partitions))

    def count(self, key_counter: KeyCounter) -> DataFrame:
        """Materialize the corpus-wide totals of each block's keys, for `map` and `corpus_totals`."""
        n_buckets = self.buckets

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"], batch["rows"]):
                    yield _build_count_requests(
                        block_id.as_py(),
                        *key_counter(_deserialize_table(payload)),
                        n_buckets,
                    )

        requests_df = self.stored.mapInArrow(
            emit_requests, "block long, bucket long, keys binary, own binary"
        )
        responses_df = requests_df.groupBy("bucket").applyInArrow(
            _build_count_responses,
            "block long, bucket long, totals binary, bucket_keys long, bucket_sum long",
        )
        return written(responses_df, **LARGE_VALUE_PARQUET_OPTIONS)

    def map(
        self,
        func: Callable[[pa.Table, list[np.ndarray]], pa.Table],
        count_dfs: list[DataFrame],
        schema: str,
    ) -> DataFrame:
        """Call `func` with each block's rows and its key totals from each of `count_dfs`."""
        tagged_dfs = [
            df.select("block", "bucket", "totals", F.lit(count_idx).alias("number"))
            for count_idx, df in enumerate(count_dfs)
        ]
        count_indices = range(len(count_dfs))

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("bucket")
            totals = [
                _unpack_binary(
                    responses["totals"].filter(
                        pc.equal(responses["number"], count_idx)
                    ),
                    np.int64,
                )
                for count_idx in count_indices
            ]
            return func(_deserialize_table(block["rows"][0]), totals)

        responses_by_block = reduce(DataFrame.union, tagged_dfs).groupBy("block")
        return (
            self.stored.groupBy("block")
            .cogroup(responses_by_block)
            .applyInArrow(process_block, schema)
        )


def corpus_totals(counts_df: DataFrame) -> tuple[int, int]:
    """Return the number of keys with a positive count in the corpus, and the sum of all counts."""
    buckets_df = counts_df.select("bucket", "bucket_keys", "bucket_sum").distinct()
    n_keys, total = buckets_df.agg(F.sum("bucket_keys"), F.sum("bucket_sum")).first()
    return n_keys or 0, total or 0


def _build_count_requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Build one row per bucket, with the block's keys in that bucket's range and their counts."""
    high_bits = (keys >> np.uint64(32)).astype(np.int64)
    bucket_ids, sizes = count_distinct_values((high_bits * n_buckets) >> 32)
    return pa.record_batch(
        {
            "block": np.full(len(bucket_ids), block_id),
            "bucket": bucket_ids,
            "keys": _pack_binary(keys, sizes),
            "own": _pack_binary(counts.astype(np.uint32), sizes),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    _, key_idx = np.unique(
        _unpack_binary(questions["keys"], np.uint64), return_inverse=True
    )
    totals = np.bincount(key_idx, _unpack_binary(questions["own"], np.uint32)).astype(
        np.int64
    )
    return pa.table(
        {
            "block": questions["block"],
            "bucket": questions["bucket"],
            "totals": _pack_binary(
                totals[key_idx], pc.binary_length(questions["keys"]).to_numpy() // 8
            ),
            "bucket_keys": np.full(len(questions), np.count_nonzero(totals)),
            "bucket_sum": np.full(len(questions), totals.sum()),
        }
    )


def _pack_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive slices of `values` with the given `sizes` into one binary value each."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _unpack_binary(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)


def _serialize_table(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_all()
