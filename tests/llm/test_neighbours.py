"""Tests comparing the vector index with brute-force nearest neighbour search."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from paysieve.llm.centroids import CentroidGraph
from paysieve.llm.neighbours import VectorIndex, build_index
from tests.llm.corpus import make_df, with_clashing_columns


def generate_vectors(kind: str, count: int = 4_000) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, 24))
    if kind == "clustered":
        vectors += 3 * rng.normal(size=(30, 24))[rng.integers(30, size=count)]
    if kind == "mixed norms":
        vectors *= rng.lognormal(size=(count, 1))
    else:
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "a third are copies":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(float)


def group_by_query(results_df) -> dict[int, list]:
    neighbours = defaultdict(list)
    for row in results_df.orderBy("query_id", "rank").collect():
        assert row.rank == len(neighbours[row.query_id]) + 1
        neighbours[row.query_id].append((row.vec_id, row.score))
    return neighbours


@pytest.mark.parametrize(
    "kind", ["uniform", "clustered", "mixed norms", "a third are copies"]
)
def test_recall_against_brute_force(spark, kind):
    vectors = generate_vectors(kind)
    embeddings = make_df(spark, "embeddings", enumerate(vectors.tolist()))
    index = build_index(embeddings)
    assert index.postings.filter("is_first").count() == len(vectors)
    neighbours = group_by_query(
        index.search(embeddings.filter("vec_id % 8 = 0"), k=10, tile_values=24 * 400)
    )

    recalls = []
    for query_id in range(0, len(vectors), 8):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:10]
        ids = [vec_id for vec_id, _ in neighbours[query_id]]
        assert (
            neighbours[query_id] == [(vec_id, scores[vec_id]) for vec_id in ids]
            and len(ids) == 10
        )
        assert ids == sorted(ids, key=lambda vec_id: (-scores[vec_id], vec_id))
        recalls.append(len(set(ids) & set(expected_ids)) / 10)
    assert np.mean(recalls) >= 0.92


def test_graph_search_finds_nearest_centroid_and_posting_lists_are_balanced():
    vectors = generate_vectors("clustered", 8_000)
    graph = CentroidGraph.fit(vectors, 200)
    _, centroid_ids, _, ranks = graph.search(vectors, beam=4)
    distances = (graph.centroids**2).sum(1) - 2 * vectors @ graph.centroids.T
    assert np.mean(centroid_ids[ranks == 0] == distances.argmin(1)) > 0.95
    assert np.bincount(centroid_ids[ranks == 0]).max() < 3 * 40


def test_distance_ratio_prunes_most_posting_lists_for_clustered_vectors():
    vectors = generate_vectors("clustered")
    query_indices, *_ = CentroidGraph.fit(vectors, 100).search(
        vectors[:50], beam=4, ratio=1.3
    )
    assert len(query_indices) < 0.2 * 50 * 100


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [-float("inf"), 1],
        [1, 1, 1],
    ]
    valid_vector_rows = [
        (1, [1, 0]),
        (2, [2, 5]),
        (3, [2, -5]),
        (3, [2, -5]),
        (4, [-1, 0]),
        (None, [9, 9]),
    ]
    embeddings = with_clashing_columns(
        make_df(
            spark, "embeddings", [*valid_vector_rows, *enumerate(invalid_vectors, 10)]
        )
    )
    neighbours = group_by_query(build_index(embeddings).search(embeddings, k=5))
    assert sorted(neighbours) == [1, 2, 3, 4]
    assert neighbours[1] == [(2, 2), (3, 2), (4, -1)]
    assert neighbours[3] == [(1, 2), (4, -2), (2, -21)]


def test_search_returns_no_rows_for_single_vector_or_empty_queries(spark):
    embeddings = make_df(spark, "embeddings", [(0, [1.0])])
    index = build_index(embeddings)
    assert (
        index.search(embeddings, k=3).isEmpty()
        and index.search(embeddings.filter("false"), k=3).isEmpty()
    )


@pytest.mark.parametrize("count", [200, 0])
def test_reloaded_index_returns_same_results(spark, tmp_path, count):
    vectors = generate_vectors("mixed norms", count)
    embeddings = make_df(spark, "embeddings", enumerate(vectors.tolist())).coalesce(1)
    index = build_index(embeddings)
    index.save(str(tmp_path / "index"))
    neighbours = group_by_query(
        VectorIndex.load(spark, str(tmp_path / "index")).search(embeddings, k=3)
    )
    assert (
        neighbours == group_by_query(index.search(embeddings, k=3))
        and len(neighbours) == count
    )
