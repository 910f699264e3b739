"""Generic operators, checked against plain Python reference implementations."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from paysieve.execution import written
from paysieve.operators import graph
from paysieve.operators.graph import connected_components, find_nearest_sources
from paysieve.operators.keys import with_surrogate_keys
from paysieve.operators.sampling import exact_share
from paysieve.operators.sequences import LastValue, RunningTotal, look_back
from paysieve.schemas import DATE, LONG, TEXT, build_schema
from paysieve.sources.stored import EventLog, KeyedTable
from tests.support import make_df, collect_sorted


def make_numeric_df(spark, column_names: str, rows):
    schema = build_schema(**dict.fromkeys(column_names.split(), LONG))
    return make_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    ("keys", "reverse"), [(["key"], False), (["key"], True), ([], False)]
)
def test_look_back_matches_sequential_scan(spark, keys, reverse):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([1, 1, None, None, rng.randrange(50)]),
            n,
            rng.choice([n] + [None] * 9),
        )
        for n in range(300)
    ]
    expected, states = set(), {}
    for key, position, value in rows[:: -1 if reverse else 1]:
        latest, total, latest_sum = states.get(key if keys else 0, (None, 0, 0))
        expected.add((key, position, value, latest, total, latest_sum))
        next_latest = latest if value is None else value
        states[key if keys else 0] = (
            next_latest,
            total + (value or 0),
            latest_sum + (latest or 0),
        )

    actual = look_back(
        make_numeric_df(spark, "key place value", rows),
        keys,
        ["place"],
        {"latest": LastValue(F.col("value")), "total": RunningTotal(F.col("value"))},
        {"of_latest": RunningTotal(F.col("latest"))},
        reverse=reverse,
    ).collect()
    assert (len(actual), set(map(tuple, actual))) == (len(rows), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(4).sample(range(-5000, 5000), 1002)
    chain = nodes[:700]
    star = nodes[700:1000]
    pair = nodes[1000:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        pair,
        pair[::-1],
    ]
    components = connected_components(make_numeric_df(spark, "a b", edges)).groupBy(
        "component"
    )
    members = [
        sorted(row[1]) for row in components.agg(F.collect_list("node")).collect()
    ]
    assert sorted(members) == sorted(map(sorted, (chain, star, pair)))


def test_nearest_sources_match_bfs_on_long_chains(spark):
    rng = random.Random(6)
    chain = [(node, node + 1) for node in range(800)]
    skip_edges = [
        (node, node + rng.choice([2, 3])) for node in rng.sample(range(100, 790), 30)
    ]
    leaf_edges = [(node, -node) for node in rng.sample(range(1, 800), 100)]
    edges = [*chain, *skip_edges, *leaf_edges, (5000, 5001)]

    frontier = {0: 9, 100: 3, 7000: 7}
    sources_df = make_numeric_df(spark, "node source", frontier.items())
    expected = {}
    for distance in range(len(edges)):
        expected |= {node: (distance, source) for node, source in frontier.items()}
        arcs = [
            arc for edge in edges for arc in (edge, edge[::-1]) if arc[0] in frontier
        ]
        candidates = sorted(
            ((frontier[a], b) for a, b in arcs if b not in expected), reverse=True
        )
        frontier = {node: source for source, node in candidates}

    actual = find_nearest_sources(
        make_numeric_df(spark, "a b", edges), sources_df, plain_steps=2
    ).collect()
    assert {node: (distance, source) for node, distance, source in actual} == expected
    assert len(actual) == len(expected) and expected[50] == (50, 3)


def test_bfs_without_shortcuts_writes_each_visited_node_once(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(
        graph, "written", lambda df: writes.append(written(df)) or writes[-1]
    )
    cycle_df = make_numeric_df(
        spark, "a b", [(node, (node + 1) % 13) for node in range(13)]
    )
    result = find_nearest_sources(
        cycle_df, make_numeric_df(spark, "node source", [(0, 8), (0, 5)])
    )
    assert sorted(map(tuple, result.collect())) == [
        (n, min(n, 13 - n), 5) for n in range(13)
    ]
    assert sum(df.count() for df in writes if "distance" in df.columns) == 13


@pytest.mark.usefixtures("either_plan")
def test_surrogate_keys_are_unused_unique_and_deterministic(spark):
    rows = collect_sorted(
        with_surrogate_keys(spark.range(500), "key", ["id"], 500, highest_used=40)
    )
    keys = {key for _, key in rows}
    assert len(keys) == 500 and 40 < min(keys) and max(keys) < 2000
    assert (
        collect_sorted(
            with_surrogate_keys(spark.range(500).repartition(3), "key", ["id"], 500, 40)
        )
        == rows
    )


@pytest.mark.parametrize(
    ("share", "wanted"), [(0, 0), (0.29, 5800), (0.00009, 1), (1, 20_000)]
)
def test_sample_is_exact_regardless_of_partitioning_and_candidate_limit(
    spark, share, wanted
):
    df = spark.range(20_000)
    sampled_rows = collect_sorted(df.filter(exact_share(df, ["id"], share, "seed")))
    assert len(sampled_rows) == wanted
    predicate = exact_share(df.repartition(5), ["id"], share, "seed", finalists=1)
    assert collect_sorted(df.filter(predicate)) == sampled_rows


def test_keyed_table_handles_upserts_deletes_and_retries_across_compactions(
    spark, tmp_path
):
    schema = build_schema(key=TEXT, value=LONG)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], fold_parts=2)

    def to_df(entries):
        return make_df(
            spark, schema, [{"key": key, "value": entries[key]} for key in entries]
        )

    expected = {}
    steps = [
        ({"a": 1, None: 1}, ""),
        ({"b": 2, None: 2}, "a"),
        ({"b": 3}, "b"),
        ({"a": 4}, "b"),
    ]
    for part, (upserts, deletes) in enumerate(steps):
        for _ in range(2):
            assert dict(collect_sorted(table.read(before=part))) == expected
            table.upsert(to_df(upserts), part, remove=to_df(dict.fromkeys(deletes)))
        expected = {
            k: v for k, v in expected.items() if k not in set(deletes)
        } | upserts
    assert dict(collect_sorted(table.read())) == expected
    assert not any("recent/fold=0" in file for file in table.read().inputFiles())


def test_event_log_stores_rows_exactly_once_across_compactions_and_retries(
    spark, tmp_path
):
    log = EventLog(
        spark, str(tmp_path), build_schema(time=LONG), time=None, fold_parts=2
    )
    for epoch in range(5):
        for _ in range(2):
            assert collect_sorted(
                log.append(make_numeric_df(spark, "time", [(epoch,)]), epoch)
            ) == [(epoch,)]
            assert collect_sorted(log.read(before=epoch)) == [
                (time,) for time in range(epoch)
            ]
    assert log.read().count() == 5
    assert sorted(folder.name for folder in (tmp_path / "recent").iterdir()) == [
        "fold=1",
        "fold=2",
    ]


def test_files_scanned_for_one_day_stay_bounded_as_table_grows(spark, tmp_path):
    schema = build_schema(day=DATE, value=LONG)
    table = KeyedTable(spark, str(tmp_path), schema, ["day"], "day", fold_parts=2)
    file_counts = []
    for epoch in range(10):
        today_row = {"day": date(2026, 1, 2 + epoch), "value": epoch}
        table.upsert(make_df(spark, schema, [today_row]), epoch)
        yesterday_df = make_df(
            spark, schema, [{"day": date(2026, 1, 1 + epoch)}]
        ).select("day")
        file_counts.append(len(table.read(only=yesterday_df).inputFiles()))
    assert collect_sorted(table.read(only=yesterday_df), "value") == [(8,)]
    assert file_counts[2:4] == file_counts[8:] and table.read().count() == 10
