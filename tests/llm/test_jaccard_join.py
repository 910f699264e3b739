"""Tests for the Jaccard join against a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import itertools
import random

import pytest

from paysieve.llm import jaccard_join
from paysieve.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    make_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)


def brute_force_groups(
    texts: list[str | None], length: int, min_percent: int
) -> list[tuple[int, int]]:
    shingle_sets = []
    for words in [(text or "").encode().lower().split() for text in texts]:
        starts = range(max(len(words) - length + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + length]) for start in starts})
    group_ids = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            a
            and group_ids[i] != group_ids[j]
            and 100 * len(a & b) >= min_percent * len(a | b)
        ):
            low, high = sorted([group_ids[i], group_ids[j]])
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (len(shingles), group_id) for shingles, group_id in zip(shingle_sets, group_ids)
    ]


@pytest.fixture
def verified_pairs(monkeypatch) -> list[list[frozenset]]:
    """Record the candidate pairs verified in each pass of the join."""
    pairs_by_pass = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs, *args):
        pairs_by_pass.append([frozenset(row) for row in pairs.collect()])
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    return pairs_by_pass


@pytest.mark.parametrize(("min_percent", "vocabulary"), [(55, 40), (75, 20)])
def test_groups_match_brute_force_for_overlapping_sets(
    spark, verified_pairs, min_percent, vocabulary
):
    rng = random.Random(min_percent)
    words = [f"w{n}" for n in range(vocabulary)]
    texts = [" ".join(rng.sample(words, rng.randint(1, 13))) for _ in range(400)]
    groups = near_duplicate_groups(
        documents(spark, texts), 1, min_percent, 7, block_bytes=900
    )
    expected = brute_force_groups(texts, 1, min_percent)
    assert collect_by_doc_id(groups, "n_shingles", "component_id") == expected
    assert 100 < len({group_id for _, group_id in expected}) < 390
    first_pass, second_pass = verified_pairs
    assert second_pass and len({*first_pass, *second_pass}) == len(first_pass) + len(
        second_pass
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    rng = random.Random(3)
    sets = [
        frozenset(rng.sample("abcdefghijkl", rng.randint(0, 10))) for _ in range(300)
    ]
    expected_ids = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    pairs, representatives = find_similar_pairs(
        documents(spark, map(" ".join, sets)), 1, tile_sets=9
    )
    assert collect_by_doc_id(representatives, "representative") == expected_ids
    assert sorted(pairs.collect()) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(set(expected_ids)), 2)
        if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]


def test_groups_match_brute_force_for_edits_chains_and_edge_cases(spark):
    chain = itertools.accumulate(
        range(25),
        lambda text, n: replace_random_words(text, n, 2),
        initial=generate_text(0, 90),
    )
    edits = [
        replace_random_words(generate_text(n % 5, 30 + n % 5 * 40), n, n % 7)
        for n in range(100, 220)
    ]
    # The pair with 3 and 4 shingles is exactly at the threshold; the pair with 2 and 3 is below it.
    boundary_texts = [
        generate_text(7, 7),
        generate_text(7, 8),
        generate_text(8, 6),
        generate_text(8, 7),
    ]
    long_texts = [
        generate_text(9, 40_000),
        replace_random_words(generate_text(9, 40_000), 1, 900),
        generate_text(9, 20_000),
    ]
    texts = [*EDGE_CASE_TEXTS * 2, *chain, *edits, *boundary_texts, *long_texts]
    groups = near_duplicate_groups(documents(spark, texts), block_bytes=20_000)
    assert collect_by_doc_id(
        groups, "n_shingles", "component_id"
    ) == brute_force_groups(texts, 5, 75)


def test_large_near_duplicate_group_needs_few_candidate_pairs(spark, verified_pairs):
    texts = [
        replace_random_words(generate_text(1, 150), n, n % 3) for n in range(3_000)
    ]
    assert set(
        collect_by_doc_id(
            near_duplicate_groups(documents(spark, texts)), "component_id"
        )
    ) == {0}
    assert sum(map(len, verified_pairs)) < 3 * len(texts)


def test_deduplication_keeps_first_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [(None, text), (2, replace_random_words(text, 1, 1)), (3, text), (3, text)]
    rows += [(3, "own"), (4, None), (5, "")]
    extra_rows = [rows[1], (6, ""), (None, "alone"), (None, "alone")]
    docs = with_clashing_columns(make_df(spark, "documents", [*rows, *extra_rows]))
    deduplicated = drop_near_duplicates(docs)
    assert collect_by_doc_id(deduplicated, "doc_id", "text") == [
        (None, "alone"),
        rows[1],
        *rows[4:],
        (6, ""),
    ]
    assert deduplicated.columns == docs.columns and preserves_clashing_columns(
        deduplicated
    )
