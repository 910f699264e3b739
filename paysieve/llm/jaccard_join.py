"""Exact Jaccard similarity join on word shingles, returning near-duplicate groups.

Shingles are sorted by ascending document frequency. Two similar sets must share a shingle within
short prefixes of that order, so only prefix shingles are used as join keys. The length, positional
and suffix filters of PPJoin+ (Xiao et al., 2008) run in the join condition, and each remaining
candidate pair is verified once.

A large group of near duplicates would still produce quadratically many pairs, so the join runs in
two passes. The first compares every set with one pivot per shingle, which connects most groups. The
second compares all pairs that are not yet connected. No edge that affects a component is lost.
Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.execution import written
from paysieve.llm.arrays import (
    NON_SPACE,
    TokenizedWords,
    expand_group_indices,
    mix64,
    sizes_to_offsets,
    count_distinct_values,
)
from paysieve.llm.counting import BLOCK_BYTES, LARGE_VALUE_PARQUET_OPTIONS, CorpusBlocks
from paysieve.llm.frames import stored_steps
from paysieve.operators.graph import connected_components

# Each suffix has a 256-bit signature: the parity of its shingle count in each of 256 hash buckets.
_SUFFIX_COLUMNS = ("suffix_0", "suffix_1", "suffix_2", "suffix_3")
_LOW_32_BITS_MASK = 2**32 - 1


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    tile_sets: int = 1000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles` and `component_id` for each row of `docs`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its
    distinct sequences of `shingle_words` words, or a single shingle of all its words if it has
    fewer. Two texts match if the Jaccard similarity of their sets is at least `min_percent`.
    `component_id` is the smallest `doc_id` in the connected component of matches, and `text_hash`
    is `xxhash64(text)`.

    A null or blank text has an empty set and no matches. Every row is a separate document, even if
    its `doc_id` is duplicated or null; `component_id` is null if all ids in the group are null.
    Other columns are ignored. `tile_sets` and `block_bytes` affect task size, never the result.
    """
    with stored_steps(docs.sparkSession) as persist_result:
        documents = _build_shingle_sets(docs, shingle_words, min_percent, block_bytes)
        sets = _deduplicate_sets(documents)
        components = _connect(sets, min_percent, tile_sets)
        set_components = written(_with_component(sets.drop("shared"), components))
        return persist_result(_assign_component_ids(documents, set_components))


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `near_duplicate_groups`.

    All columns are preserved. Blank texts belong to no group, so they are all kept. Rows with the
    same id and text are deduplicated, but different texts that share their group's smallest id are
    all kept.
    """
    groups = near_duplicate_groups(docs, **options)

    def join_docs(rows: DataFrame, how: str) -> DataFrame:
        join_keys = rows.select("doc_id", "text_hash").hint("shuffle_hash")
        same_text = F.xxhash64(docs["text"]) == join_keys["text_hash"]
        return docs.join(
            join_keys, docs["doc_id"].eqNullSafe(join_keys["doc_id"]) & same_text, how
        )

    near_duplicates = groups.filter("NOT doc_id <=> component_id")
    canonical = groups.filter("doc_id <=> component_id AND n_shingles > 0")
    exact_duplicates = (
        canonical.groupBy(*groups.columns).count().filter("count > 1").drop("count")
    )
    if exact_duplicates.isEmpty():
        return join_docs(near_duplicates, "anti")
    deduplicated = join_docs(exact_duplicates, "semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return join_docs(near_duplicates.union(exact_duplicates), "anti").union(
        deduplicated
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    tile_sets: int = 1000,
) -> tuple[DataFrame, DataFrame]:
    """Find the individual matching pairs, using the same rules as `near_duplicate_groups`.

    Documents with identical sets are represented by their smallest id. Returns two DataFrames: all
    matching pairs of representatives (`doc_a` < `doc_b`) with their `similarity`, and a mapping
    from `doc_id` to `representative`. A group of near duplicates yields quadratically many pairs.
    """
    with stored_steps(docs.sparkSession) as persist_result:
        documents = _build_shingle_sets(docs, shingle_words, min_percent, BLOCK_BYTES)
        sets = _deduplicate_sets(documents).withColumn("component", F.col("node"))
        postings = _with_pivots(sets, min_percent).withColumn(
            "component", F.col("node")
        )
        candidates = written(
            _find_cross_group_candidates(postings, min_percent, tile_sets)
        )
        pairs = _verify_candidate_pairs(candidates, sets, min_percent).selectExpr(
            "least(id_a, id_b) AS doc_a",
            "greatest(id_a, id_b) AS doc_b",
            "overlap / (size_a + size_b - overlap) AS similarity",
        )
        representatives = _assign_component_ids(documents, sets).selectExpr(
            "doc_id", "component_id representative"
        )
        return persist_result(pairs), persist_result(representatives)


def _prefix_length(size: np.ndarray, min_percent: int) -> np.ndarray:
    """Return the prefix length within which a set must share a shingle with any matching set."""
    return size * (100 - min_percent) // 100 + 1


def _build_shingle_sets(
    docs: DataFrame, length: int, min_percent: int, block_bytes: int
) -> DataFrame:
    """Compute each document's set `size`, plus `fingerprint` and `shared` shingles if it can match.

    Shingles unique to one document sort first and match nothing, so they are excluded from
    `shared`. A document whose prefix contains only unique shingles cannot have a match.
    """
    if length < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    with stored_steps(docs.sparkSession) as persist_result:
        blocks = CorpusBlocks.of(rows, block_bytes)
        sets = blocks.map(
            partial(_build_ordered_sets, length=length, min_percent=min_percent),
            [blocks.count(partial(_document_frequencies, length=length))],
            "doc_id long, text_hash long, size long, fingerprint binary, shared array<long>",
        )
        return persist_result(sets, **LARGE_VALUE_PARQUET_OPTIONS)


def _deduplicate_sets(documents: DataFrame) -> DataFrame:
    """Deduplicate matchable sets, adding a `node` id and the smallest `doc_id` as `first_id`."""
    distinct_sets = (
        documents.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "size")
        .agg(F.any_value("shared").alias("shared"), F.min("doc_id").alias("first_id"))
    )
    return written(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()),
        **LARGE_VALUE_PARQUET_OPTIONS,
    )


def _distinct_shingles(
    rows: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles, and each set member's document and shingle indices."""
    doc_idx, _, hashes = TokenizedWords.of(rows["text"], NON_SPACE).windows(length)
    shingles, shingle_idx = np.unique(hashes, return_inverse=True)
    pairs, _ = count_distinct_values(doc_idx << 32 | shingle_idx)
    return shingles, pairs >> 32, pairs & _LOW_32_BITS_MASK


def _document_frequencies(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_idx = _distinct_shingles(rows, length)
    return shingles, np.bincount(shingle_idx)


def _build_ordered_sets(
    rows: pa.Table, counts: list[np.ndarray], length: int, min_percent: int
) -> pa.Table:
    (doc_freq,) = counts
    shingles, doc_idx, shingle_idx = _distinct_shingles(rows, length)
    size = np.bincount(doc_idx, minlength=len(rows))
    is_shared = doc_freq[shingle_idx] > 1
    n_shared = np.bincount(doc_idx[is_shared], minlength=len(rows))
    n_shared[size - n_shared >= _prefix_length(size, min_percent)] = 0

    keep_mask = is_shared & (n_shared > 0)[doc_idx]
    doc_idx = doc_idx[keep_mask]
    shingle_idx = shingle_idx[keep_mask]
    shared = shingles[shingle_idx[np.lexsort((doc_freq[shingle_idx], doc_idx))]].view(
        np.int64
    )
    offsets = sizes_to_offsets(n_shared)

    # A set with unique shingles cannot equal another, so salt its fingerprint with the text hash.
    salts = map(
        np.int64.tobytes, np.where(size > n_shared, rows["text_hash"].to_numpy(), 0)
    )
    fingerprints = [
        (
            blake2b(shared[start:end], digest_size=16, salt=salt).digest()
            if end > start
            else None
        )
        for start, end, salt in zip(offsets, offsets[1:], salts)
    ]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text_hash": rows["text_hash"],
            "size": size,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shared": pa.ListArray.from_arrays(offsets.astype(np.int32), shared),
        }
    )


def _build_prefix_postings(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Emit one posting per shared shingle in each set's prefix, with its suffix signature."""
    for batch in batches:
        for sets in pa.table(batch).to_batches(max_chunksize=256):
            size = sets["size"].to_numpy()
            n_shared = sets["shared"].value_lengths().to_numpy()
            shingles = sets["shared"].flatten().to_numpy()
            offsets = sizes_to_offsets(n_shared)
            n_unique = size - n_shared
            set_idx, shared_pos = expand_group_indices(
                _prefix_length(size, min_percent) - n_unique
            )
            shingle_idx = offsets[set_idx] + shared_pos
            columns = {
                "shingle": shingles[shingle_idx],
                "n_own": n_unique[set_idx],
                "node": sets["node"].to_numpy()[set_idx],
                "size": size[set_idx],
                "position": n_unique[set_idx] + shared_pos,
            }
            word, bit = np.divmod(
                mix64(shingles.view(np.uint64)) % np.uint64(256), np.uint64(64)
            )
            for word_idx, name in enumerate(_SUFFIX_COLUMNS):
                parity = np.bitwise_xor.accumulate(
                    (word == word_idx).astype(np.uint64) << bit
                )
                columns[name] = (
                    parity[offsets[set_idx + 1] - 1] ^ parity[shingle_idx]
                ).view(np.int64)
            yield pa.record_batch(columns)


def _meets_jaccard_threshold(
    overlap: str, min_percent: int, total_size: str = "a.size + b.size"
) -> Column:
    """Check whether two sets with combined size `total_size` match at the given `overlap`."""
    return F.expr(
        f"{100 + min_percent} * ({overlap}) >= {min_percent} * ({total_size})"
    )


def _is_candidate_pair(min_percent: int) -> Column:
    """Check whether the sets of postings `a` and `b` can match on this first common shingle."""
    length_filter = F.expr(
        f"100 * least(a.size, b.size) >= {min_percent} * greatest(a.size, b.size)"
    )
    positional_filter = _meets_jaccard_threshold(
        "least(a.size - a.position, b.size - b.position)", min_percent
    )
    # Each hash bucket with differing parity contains a shingle found in only one of the suffixes.
    hamming_distance = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in _SUFFIX_COLUMNS
    )
    min_unmatched = f"a.position + b.position + {hamming_distance}"
    return (
        length_filter
        & positional_filter
        & _meets_jaccard_threshold(
            f"(a.size + b.size - ({min_unmatched})) div 2", min_percent
        )
    )


def _connect(sets: DataFrame, min_percent: int, tile_sets: int) -> DataFrame:
    """Return the connected `component` of each `node` in `sets` that has a match."""
    postings = _with_pivots(sets, min_percent)
    pivot_pairs = postings.filter("pivot <> node").selectExpr("node AS a", "pivot AS b")
    pivot_pairs = written(pivot_pairs.distinct())
    components = written(
        connected_components(_verified(pivot_pairs, sets, min_percent))
    )

    checked_pairs = pivot_pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    candidates = _find_cross_group_candidates(
        _with_component(postings.drop("pivot"), components), min_percent, tile_sets
    )
    unchecked_pairs = written(candidates.join(checked_pairs, ["a", "b"], "anti"))
    new_edges = written(_verified(unchecked_pairs, sets, min_percent))
    if new_edges.isEmpty():
        return components
    return written(
        connected_components(new_edges.union(components.select("node", "component")))
    )


def _with_pivots(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return matchable postings, each with its shingle's `pivot` if the two are a candidate pair.

    In the smaller of two matching sets, the first common shingle falls within an even shorter
    prefix, flagged by `early`. The pivot is the set with an early posting and the fewest unique
    shingles. It is central to its near-duplicate group, so most of the group's shingles share it.
    """
    posting_cols = ["n_own", "node", "size", "position", *_SUFFIX_COLUMNS]
    postings = sets.select("node", "size", "shared").mapInArrow(
        partial(_build_prefix_postings, min_percent=min_percent),
        ", ".join(f"{name} long" for name in ["shingle", *posting_cols]),
    )
    is_early = _meets_jaccard_threshold("size - position", min_percent, "2 * size")
    postings = written(postings.withColumn("early", is_early))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("sets"),
        F.min(F.when(F.col("early"), F.struct(*posting_cols))).alias("b"),
    )
    pivots = written(
        shingle_stats.filter("sets > 1 AND b IS NOT NULL").select("shingle", "b.*")
    )
    joined = postings.alias("a").join(
        pivots.alias("b"), F.expr("a.shingle = b.shingle")
    )
    pivot = F.when(_is_candidate_pair(min_percent), F.col("b.node"))
    return written(joined.select("a.*", pivot.alias("pivot")))


def _find_cross_group_candidates(
    postings: DataFrame, min_percent: int, tile_sets: int
) -> DataFrame:
    """Return all distinct node pairs `a` < `b` from different groups that pass the filters.

    Every such pair has a member outside the shingle's largest group, so only those postings are
    used as probes. Each shingle's postings are split into tiles to spread the join across tasks.
    """
    postings = written(postings)
    multi_group_shingles = written(
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.count("*").alias("groups"),
            F.max_by("component", "count").alias("largest"),
            F.ceil(F.sum("count") / tile_sets).alias("tiles"),
        )
        .filter("groups > 1")
    )
    postings = written(postings.join(multi_group_shingles, "shingle"))
    # Early postings get non-negative tile ids; all others get negative ones.
    tiled = postings.withColumn(
        "tile", F.expr("pmod(xxhash64(node), tiles) - if(early, 0, tiles)")
    )
    probes = postings.filter("component <> largest").withColumn(
        "tile", F.explode(F.expr("sequence(if(early, -tiles, 0), tiles - 1)"))
    )
    condition = F.expr(
        "a.shingle = b.shingle AND a.tile = b.tile AND a.component <> b.component"
    )
    pairs = probes.alias("a").join(
        tiled.alias("b"), condition & _is_candidate_pair(min_percent)
    )
    return pairs.selectExpr(
        "least(a.node, b.node) a", "greatest(a.node, b.node) b"
    ).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the `pairs` that meet the threshold, with each side's id and size and their `overlap`.

    `b` is joined last, when a skewed pivot's rows are wide enough for AQE to split the partition.
    """
    for side in ("a", "b"):
        columns = [
            f"node {side}",
            f"first_id id_{side}",
            f"size size_{side}",
            f"shared of_{side}",
        ]
        pairs = pairs.join(sets.selectExpr(*columns), side)
    scored = pairs.withColumn(
        "overlap", F.size(F.array_intersect("of_a", "of_b")).cast("long")
    )
    return scored.filter(
        _meets_jaccard_threshold("overlap", min_percent, "size_a + size_b")
    )


def _verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    return _verify_candidate_pairs(pairs, sets, min_percent).select("a", "b")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node itself if it is isolated."""
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _assign_component_ids(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each document the smallest id among the documents whose `sets` share a `component`."""
    matchable = documents.filter("fingerprint IS NOT NULL")
    min_ids = sets.groupBy("component").agg(F.min("first_id").alias("component_id"))
    id_lookup = sets.join(min_ids.hint("rebalance"), "component").select(
        "fingerprint", "component_id"
    )
    singletons = documents.filter("fingerprint IS NULL").withColumn(
        "component_id", F.col("doc_id")
    )
    return (
        matchable.join(id_lookup, "fingerprint")
        .unionByName(singletons)
        .selectExpr("doc_id", "text_hash", "size AS n_shingles", "component_id")
    )
