"""Approximate maximum inner product search (MIPS) over balanced posting lists.

The design follows SPANN (Chen et al., 2021). Each vector is assigned to its nearest centroid and
replicated to others that are almost as close. A query traverses a graph of the centroids and probes
the lists whose distance is within a ratio of the minimum. That ratio is calibrated against an exact
search for a sample of the queries, so that the target recall is reached on the actual data.

An extra coordinate projects all vectors onto a sphere, where maximizing the inner product equals
minimizing the distance. Scores are always double-precision inner products of the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.execution import written
from paysieve.llm.arrays import (
    expand_group_indices,
    sizes_to_offsets,
    run_starts,
    count_distinct_values,
)
from paysieve.llm.centroids import CentroidGraph
from paysieve.llm.frames import bounded_sample, create_literal_table, ship_library

_SCORED_PAIRS_DDL = "query_id long, vec_id long, score double"
_BEAM_WIDTH = 4
_CHUNK_ROWS = 256
_SAMPLE_PER_LIST, _LEAST_SAMPLE_PER_LIST = 64, 8


@dataclass(frozen=True)
class Router:
    """Routes vectors and queries to posting lists. `radius` is the maximum indexed vector norm."""

    graph: CentroidGraph
    radius: float

    def homes(
        self, vectors: np.ndarray, max_replicas: int, ratio: float
    ) -> tuple[np.ndarray, ...]:
        """Assign vectors to their nearest lists; return each posting's vector, list and rank."""
        vector_idx, list_id, distance, rank = self.graph.search(
            _project_to_sphere(vectors, self.radius), max(_BEAM_WIDTH, max_replicas)
        )
        is_assigned = (rank < max_replicas) & (
            distance <= ratio * distance[rank == 0][vector_idx]
        )
        return vector_idx[is_assigned], list_id[is_assigned], rank[is_assigned]

    def probes(self, queries: np.ndarray, ratio: float) -> tuple[np.ndarray, ...]:
        """Return the query index, list id, distance and rank of each posting list to probe."""
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return self.graph.search(
            np.pad(unit_queries, ((0, 0), (0, 1))), _BEAM_WIDTH, ratio
        )


@dataclass(frozen=True)
class VectorIndex:
    """Stored `postings` (`list_id`, `is_first`, `vec_id`, `vector`) and an optional `router`."""

    postings: DataFrame
    dimensions: int
    router: Router | None

    def save(self, location: str) -> None:
        """Write the index as Parquet to a new `location` for reuse across applications.

        The centroids are written last, so an index with incomplete postings cannot be loaded.
        """
        spark = self.postings.sparkSession
        self.postings.sortWithinPartitions("list_id").write.parquet(
            f"{location}/postings"
        )
        centroids = create_literal_table(spark, [], "list_id long")
        if self.router is not None:
            graph = self.router.graph
            columns = {"centroid": list(graph.centroids), "edges": list(graph.edges)}
            nodes = pa.table({"list_id": np.arange(len(graph.edges)), **columns})
            centroids = spark.createDataFrame(nodes).withColumn(
                "radius", F.lit(self.router.radius)
            )
        centroids.write.parquet(f"{location}/centroids")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> VectorIndex:
        """Load an index written by `save`. Only the centroids are collected to the driver."""
        ship_library(spark)
        postings = spark.read.parquet(f"{location}/postings")
        centroids = (
            spark.read.parquet(f"{location}/centroids").toArrow().sort_by("list_id")
        )
        if not len(centroids):
            return cls(postings, 0, None)
        graph = CentroidGraph(
            _to_matrix(centroids["centroid"]), _to_matrix(centroids["edges"])
        )
        router = Router(graph, centroids["radius"][0].as_py())
        return cls(postings, graph.centroids.shape[1] - 1, router)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        calibration_queries: int = 200,
        tile_values: int = 2**21,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, `score`.

        `queries` has the same columns as the indexed table, and invalid rows are dropped by the
        same rules. Vectors with the query's own id are excluded. Ties are broken by the smaller id,
        all candidates are returned if there are fewer than `k`, and duplicate ids keep their best
        score.

        `sample_recall` is the recall measured against brute force on `calibration_queries` sampled
        queries, and is at least `recall`. Postings and queries are cogrouped into tiles of about
        `tile_values` values per side, regardless of list size or query skew.
        """
        spark = queries.sparkSession
        queries = _filter_valid_vectors(queries).filter(
            F.size("vector") == self.dimensions
        )
        sample = _sample_vectors(queries, calibration_queries)
        if self.router is None or not len(sample):
            return _rank_neighbours(
                create_literal_table(spark, [], _SCORED_PAIRS_DDL), k, 1.0
            )
        ratio, sample_recall = self._calibrated(sample, k, recall)
        tile_rows = max(1, tile_values // self.dimensions)
        layout = _PageLayout.of(
            self.postings, len(self.router.graph.centroids), tile_rows
        )
        routing_broadcast = spark.sparkContext.broadcast((self.router, layout))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            router, page_layout = routing_broadcast.value
            for chunk in _iter_chunks(batches):
                query_idx, list_id, _, _ = router.probes(
                    _to_matrix(chunk["vector"]), ratio
                )
                yield page_layout.visits(chunk, query_idx, list_id, k)

        probes = queries.mapInArrow(
            route_queries,
            "vec_id long, vector array<double>, page long, lists array<long>",
        )
        # Hash queries into bands to bound memory, and to add parallelism when there are few pages.
        min_bands = spark.sparkContext.defaultParallelism // layout.pages
        num_bands = max(-(-queries.count() // tile_rows), min_bands)
        probes = probes.withColumn(
            "band", F.pmod(F.xxhash64("vec_id"), F.lit(num_bands)).cast("int")
        )
        all_bands = F.expr(f"explode(sequence(0, {num_bands - 1}))")
        pages = layout.paged(self.postings).withColumn("band", all_bands)
        tiles = probes.groupBy("page", "band").cogroup(pages.groupBy("page", "band"))
        candidates = tiles.applyInArrow(
            lambda page_probes, page: _search_page(page_probes, page, k),
            _SCORED_PAIRS_DDL,
        )
        return _rank_neighbours(candidates, k, sample_recall)

    def _calibrated(
        self, sample: pa.Table, k: int, recall: float
    ) -> tuple[float, float]:
        """Return a distance ratio that reaches `recall` on `sample`, and the measured recall."""
        ids = sample["vec_id"].to_numpy()
        vectors = _to_matrix(sample["vector"])
        ground_truth = _rank_neighbours(
            _brute_force_search(self.postings.filter("is_first"), ids, vectors, k),
            k,
            1.0,
        )
        matches = self.postings.join(F.broadcast(ground_truth), "vec_id")
        matches = matches.select("query_id", "rank", "list_id").toArrow()
        if not len(matches):
            return 1.0, 1.0
        num_lists = len(self.router.graph.centroids)
        query_idx = np.searchsorted(ids, matches["query_id"].to_numpy())
        _, neighbour_idx = np.unique(
            query_idx * (k + 1) + matches["rank"].to_numpy(), return_inverse=True
        )

        def get_required_ratios(ratio: float) -> np.ndarray:
            """Return each true neighbour's minimum distance ratio over its probed lists, or inf."""
            probe_query_idx, list_id, distance, rank = self.router.probes(
                vectors, ratio
            )
            probe_ratios = np.full((len(ids), num_lists), np.inf)
            probe_ratios[probe_query_idx, list_id] = distance / np.maximum(
                distance[rank == 0][probe_query_idx], 1e-12
            )
            min_ratios = np.full(neighbour_idx.max() + 1, np.inf)
            np.minimum.at(
                min_ratios,
                neighbour_idx,
                probe_ratios[query_idx, matches["list_id"].to_numpy()],
            )
            return min_ratios

        candidate_ratios = np.quantile(
            get_required_ratios(np.inf), np.linspace(recall, 1, 6), method="higher"
        )
        for ratio in np.maximum(candidate_ratios * (1 + 1e-12), 1).tolist():
            if (
                sample_recall := float(np.isfinite(get_required_ratios(ratio)).mean())
            ) >= recall:
                return ratio, sample_recall
        return math.inf, 1.0


def build_index(
    df: DataFrame,
    max_replicas: int = 4,
    boundary_ratio: float = 1.03,
    sample_values: int = 2**22,
) -> VectorIndex:
    """Index each `embedding` in `df`, with its `vec_id`, in up to `max_replicas` posting lists.

    A vector is replicated to lists within `boundary_ratio` times its nearest centroid distance. The
    number of lists is about the square root of the row count. Centroids are fitted on a sample of
    at most `sample_values` values, which also bounds the size of the broadcast graph.

    Rows with a null id are dropped, as are vectors that are null or zero, have null or non-finite
    components, or differ from the most common dimension. Other columns are ignored.
    """
    spark = df.sparkSession
    ship_library(spark)
    vectors = _filter_valid_vectors(df)
    norm = F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
    by_size = vectors.groupBy(F.size("vector").alias("size"))
    size_stats = by_size.agg(F.count("*").alias("rows"), F.max(norm))
    most_common = size_stats.orderBy(F.desc("rows"), "size").first()
    if most_common is None:
        return VectorIndex(
            vectors.selectExpr("0L AS list_id", "true AS is_first", "*"), 0, None
        )
    dimensions, count, radius = most_common
    vectors = vectors.filter(F.size("vector") == dimensions)
    sample_size = min(_SAMPLE_PER_LIST * math.isqrt(count), sample_values // dimensions)
    sample = _to_matrix(_sample_vectors(vectors, max(1, sample_size))["vector"])
    num_lists = max(1, min(math.isqrt(count), len(sample) // _LEAST_SAMPLE_PER_LIST))
    router = Router(
        CentroidGraph.fit(_project_to_sphere(sample, radius), num_lists), radius
    )
    router_broadcast = spark.sparkContext.broadcast(router)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            matrix = _to_matrix(chunk["vector"])
            row_idx, list_id, rank = router_broadcast.value.homes(
                matrix, max_replicas, boundary_ratio
            )
            postings = chunk.take(row_idx).append_column("list_id", pa.array(list_id))
            yield postings.append_column("is_first", pa.array(rank == 0))

    schema = "vec_id long, vector array<double>, list_id long, is_first boolean"
    return VectorIndex(
        written(vectors.mapInArrow(build_postings, schema)), dimensions, router
    )


@dataclass(frozen=True)
class _PageLayout:
    """Concatenated posting lists split into pages of `page_rows` rows; a list may span pages."""

    sizes: np.ndarray
    first_postings: np.ndarray
    page_rows: int

    @classmethod
    def of(cls, postings: DataFrame, num_lists: int, page_rows: int) -> _PageLayout:
        sizes = np.zeros((num_lists, 2), np.int64)
        list_counts = postings.groupBy("list_id").agg(
            F.count("*"), F.count_if("is_first")
        )
        for list_id, *counts in list_counts.collect():
            sizes[list_id] = counts
        return cls(sizes[:, 0], sizes[:, 1], page_rows)

    @property
    def pages(self) -> int:
        return -(-int(self.sizes.sum()) // self.page_rows)

    def paged(self, postings: DataFrame) -> DataFrame:
        """Assign each posting to a `page`."""
        list_ranges = enumerate(
            zip(sizes_to_offsets(self.sizes).tolist(), self.sizes.tolist())
        )
        records = [
            {"list_id": i, "start": start, "size": size}
            for i, (start, size) in list_ranges
        ]
        lists = create_literal_table(
            postings.sparkSession, records, "list_id long, start long, size long"
        )
        page_expr = f"(start + pmod(xxhash64(vec_id, list_id), size)) div {self.page_rows} AS page"
        joined = postings.join(F.broadcast(lists), "list_id")
        return joined.selectExpr("list_id", "vec_id", "vector", page_expr)

    def visits(
        self,
        queries: pa.RecordBatch,
        query_idx: np.ndarray,
        list_id: np.ndarray,
        k: int,
    ) -> pa.RecordBatch:
        """Return one row per query and page, with the `lists` to probe in that page.

        A query falls back to probing all lists if its own may hold fewer than `k` other vectors.
        """
        num_lists = len(self.sizes)
        full_scan_idx = np.flatnonzero(
            np.bincount(query_idx, self.first_postings[list_id]) <= k
        )
        query_idx = np.concatenate([query_idx, np.repeat(full_scan_idx, num_lists)])
        list_id = np.concatenate(
            [list_id, np.tile(np.arange(num_lists), len(full_scan_idx))]
        )

        offsets = sizes_to_offsets(self.sizes)
        first_page = offsets[:-1] // self.page_rows
        last_page = (offsets[1:] - 1) // self.page_rows
        probe_idx, page_offset = expand_group_indices(
            np.where(self.sizes > 0, last_page - first_page + 1, 0)[list_id]
        )
        query_page_keys = (
            query_idx[probe_idx] * self.pages
            + first_page[list_id[probe_idx]]
            + page_offset
        )
        probe_keys, _ = count_distinct_values(
            query_page_keys * num_lists + list_id[probe_idx]
        )
        query_page_keys, counts = count_distinct_values(probe_keys // num_lists)
        probe_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(counts).astype(np.int32), probe_keys % num_lists
        )
        rows = queries.take(query_page_keys // self.pages).append_column(
            "page", pa.array(query_page_keys % self.pages)
        )
        return rows.append_column("lists", probe_lists)


class _ScoredPairs(NamedTuple):
    """Query-vector pairs and their scores, as parallel arrays."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @classmethod
    def best(cls, parts: Iterable[_ScoredPairs], k: int) -> _ScoredPairs:
        """Merge `parts`, keeping the top `k` distinct vectors per query."""
        empty = cls(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        query_id, vec_id, score = map(np.concatenate, zip(empty, *parts))
        order = np.lexsort((-score, vec_id, query_id))
        order = order[
            np.union1d(run_starts(query_id[order]), run_starts(vec_id[order]))
        ]
        order = order[np.lexsort((-score[order], query_id[order]))]
        _, rank = expand_group_indices(
            np.diff(run_starts(query_id[order]), append=len(order))
        )
        order = order[rank < k]
        return cls(query_id[order], vec_id[order], score[order])


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, limit: int
) -> np.ndarray:
    """Return row indices of the `limit` smallest ids per distinct vector; larger ids lose ties."""
    _, group_idx = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_idx))
    order = order[np.union1d(run_starts(group_idx[order]), run_starts(ids[order]))]
    _, rank = expand_group_indices(np.bincount(group_idx[order]))
    return order[rank < limit]


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[_ScoredPairs]:
    """Yield the exact `k` nearest `vectors` for each query, in batches of queries.

    Rounding in a matrix product varies by position, which would break ties arbitrarily. The product
    is only used to select candidates, which are then rescored with a fixed summation order.
    """
    candidate_idx = _limit_duplicate_vectors(ids, vectors, k + 1)
    ids = ids[candidate_idx]
    vectors = vectors[candidate_idx]
    error_bound = (
        4
        * vectors.shape[1]
        * np.finfo(float).eps
        * np.linalg.norm(vectors, axis=1).max()
    )
    shortlist_size = min(
        len(ids), k + 1 + len(ids) - len(count_distinct_values(ids)[0])
    )
    batch_size = max(1, 2**19 // len(ids))
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch = queries[start : start + batch_size]
        products = batch @ vectors.T
        tolerance = error_bound * np.linalg.norm(batch, axis=1)
        threshold = (
            np.partition(products, -shortlist_size)[:, -shortlist_size] - tolerance
        )
        query_idx, vector_idx = np.nonzero(products >= threshold[:, None])
        not_self = batch_ids[query_idx] != ids[vector_idx]
        query_idx = query_idx[not_self]
        vector_idx = vector_idx[not_self]
        score = np.zeros(not_self.sum())
        for query_components, vector_components in zip(batch.T, vectors.T):
            score += query_components[query_idx] * vector_components[vector_idx]
        yield _ScoredPairs.best(
            [_ScoredPairs(batch_ids[query_idx], ids[vector_idx], score)], k
        )


def _search_page(probes: pa.Table, page: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest vectors among the lists it probes in `page`."""
    results: list[_ScoredPairs] = []
    if len(probes) and len(page):
        query_ids = probes["vec_id"].to_numpy()
        queries = _to_matrix(probes["vector"])
        ids = page["vec_id"].to_numpy()
        vectors = _to_matrix(page["vector"])
        probe_lists = probes["lists"].combine_chunks()
        posting_list_ids = page["list_id"].to_numpy()
        probe_query_idx = probe_lists.value_parent_indices().to_numpy()
        probe_list_ids = probe_lists.flatten().to_numpy()
        for list_id in np.intersect1d(probe_list_ids, posting_list_ids):
            query_idx = probe_query_idx[probe_list_ids == list_id]
            in_list = posting_list_ids == list_id
            results += _exact_knn(
                query_ids[query_idx],
                queries[query_idx],
                ids[in_list],
                vectors[in_list],
                k,
            )
            if sum(len(part.score) for part in results) > 8 * k * len(probes):
                results = [_ScoredPairs.best(results, k)]
    return pa.table(_ScoredPairs.best(results, k)._asdict())


def _brute_force_search(
    vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Return the exact top `k` in each partition of `vectors` for a small set of `queries`."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _ScoredPairs.best([], k)
        for batch in batches:
            results = _exact_knn(
                query_ids,
                queries,
                batch["vec_id"].to_numpy(),
                _to_matrix(batch["vector"]),
                k,
            )
            top_k = _ScoredPairs.best([top_k, *results], k)
        yield pa.record_batch(top_k._asdict())

    return vectors.select("vec_id", "vector").mapInArrow(
        scan_partition, _SCORED_PAIRS_DDL
    )


def _rank_neighbours(candidates: DataFrame, k: int, sample_recall: float) -> DataFrame:
    by_pair = candidates.repartition("query_id").groupBy("query_id", "vec_id")
    pairs = by_pair.agg(F.max("score").alias("score"))
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    ranked = pairs.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        F.col("rank") <= k
    )
    return ranked.withColumn("sample_recall", F.lit(sample_recall))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr(
        "bigint(vec_id) vec_id", "CAST(embedding AS array<double>) vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    """Sample at most `size` rows with distinct ids, sorted by id."""
    ids = bounded_sample(vectors.select("vec_id"), "vec_id", size)
    sampled_by_id = vectors.join(F.broadcast(ids), "vec_id", "semi").groupBy("vec_id")
    return (
        sampled_by_id.agg(F.min("vector").alias("vector")).toArrow().sort_by("vec_id")
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_ROWS):
            yield batch.slice(start, _CHUNK_ROWS)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))])
