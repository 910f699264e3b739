"""Tests for shuffling rows into shards and sampling the communication matrix."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from paysieve.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_df,
    preserves_clashing_columns,
    with_clashing_columns,
)


def is_contiguous_and_balanced(
    assignments: list[tuple[int, int]], num_shards: int
) -> bool:
    return sorted(slot * num_shards + shard for shard, slot in assignments) == list(
        range(len(assignments))
    )


def test_matrix_follows_hypergeometric_distribution():
    rng, num_draws = np.random.default_rng(1), 6_000
    source_sizes = np.array([6, 0, 4])
    target_sizes = np.array([3, 5, 2])
    observed = Counter(
        sample_communication_matrix(source_sizes, target_sizes, rng)[0, 1]
        for _ in range(num_draws)
    )
    for rows_sent in range(6):
        probability = (
            math.comb(6, rows_sent) * math.comb(4, 5 - rows_sent) / math.comb(10, 5)
        )
        assert abs(observed[rows_sent] - num_draws * probability) <= 4 * math.sqrt(
            num_draws * probability
        )


def test_matrix_has_exact_marginals_for_100_billion_rows():
    source_sizes = np.array([4 * 10**10, 6 * 10**10 - 1, 1])
    target_sizes = np.full(8, 10**11 // 8)
    matrix = sample_communication_matrix(
        source_sizes, target_sizes, np.random.default_rng(2)
    )
    assert (matrix >= 0).all()
    assert (matrix.sum(1) == source_sizes).all() and (
        matrix.sum(0) == target_sizes
    ).all()


def test_shuffle_is_balanced_unbiased_and_independent_of_partitioning(spark):
    docs = spark.range(20_003).toDF("doc_id")
    assignments = collect_by_doc_id(shuffle_into_shards(docs, 7), "shard", "slot")
    assert is_contiguous_and_balanced(assignments, 7)
    shard_ids, slots = np.array(assignments).T
    assert abs(np.corrcoef(np.arange(len(slots)), slots)[0, 1]) < 0.03
    assert abs(np.mean(shard_ids[1:] == shard_ids[:-1]) - 1 / 7) < 0.01
    assert (
        collect_by_doc_id(shuffle_into_shards(docs.repartition(3), 7), "shard", "slot")
        == assignments
    )
    assert (
        collect_by_doc_id(shuffle_into_shards(docs, 7, seed=1), "shard", "slot")
        != assignments
    )


@pytest.mark.parametrize("shards", [1, 100])
def test_assigns_slots_to_all_edge_case_and_duplicate_rows(spark, shards):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(3, "again"), (None, None)] * 15]
    sharded = shuffle_into_shards(
        with_clashing_columns(make_df(spark, "documents", rows)), shards
    )
    actual = sharded.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert is_contiguous_and_balanced([(row.shard, row.slot) for row in actual], shards)
    assert preserves_clashing_columns(sharded, but=["shard", "slot"])


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded = shuffle_into_shards(spark.range(50).toDF("doc_id"), 2)
    write_shards(sharded, str(tmp_path / "shards"), rows_per_file=10)
    files = sorted((tmp_path / "shards" / "shard=1").glob("chunk=*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [list(range(10)), list(range(10, 20)), list(range(20, 25))]
