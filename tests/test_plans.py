"""Physical plan properties that determine how jobs scale to large inputs."""

from __future__ import annotations

import re

import pytest

from paysieve.catalog import get_area_queries
from paysieve.operators.joins import broadcast_if_small
from paysieve.screening import frequency
from paysieve.screening import queries as screening
from paysieve.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, temporary_settings
from paysieve.sources.tables import read_table
from paysieve.warehouse.model import DIM_MERCHANTS
from tests.support import column, make_raw_df, sample_dir

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_screening_shuffles_once_and_prunes_unused_columns(spark, plan_of):
    plan = plan_of(screening.detect_suspicious(spark, sample_dir("sf0.001")))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "user_agent" not in plan


def test_partial_deduplication_runs_before_shuffle(spark, plan_of):
    plan = plan_of(screening.clean_transactions(spark, sample_dir("sf0.001")))
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    ("rows", "text_length", "is_broadcast"),
    [(10, 1, True), (100, 1, False), (1, 1000, False)],
)
def test_lookup_is_broadcast_only_if_small(
    spark, plan_of, rows, text_length, is_broadcast
):
    lookup_df = spark.range(rows).selectExpr(
        "id", f"struct(repeat('x', {text_length})) AS note"
    )
    with temporary_settings(
        spark, {**NO_AUTOMATIC_BROADCAST, MAX_BROADCAST_BYTES: 1000}
    ):
        joined_df = spark.range(1000).join(broadcast_if_small(lookup_df), "id")
        assert ("BroadcastExchange" in plan_of(joined_df)) == is_broadcast


def test_small_file_backed_table_is_broadcast_without_materialization(spark, plan_of):
    catalog_df = read_table(spark, sample_dir("sf0.001"), "provider_catalog")
    with temporary_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = plan_of(
            catalog_df.join(broadcast_if_small(catalog_df), "payment_provider")
        )
    assert "BroadcastExchange" in plan and "ExistingRDD" not in plan


def test_all_batches_are_split_when_large_batch_count_exceeds_limit(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(frequency, "_MOST_LISTED_BATCHES", 1)
    raw_df = make_raw_df(
        spark, *[{"batch_id": name, "user_id": 1} for name in "aababab"]
    )
    with temporary_settings(spark, {MAX_GROUP_ROWS: 2}):
        frequency_df = frequency.with_user_frequency(raw_df)
    assert "Union" not in plan_of(frequency_df)
    assert column(frequency_df, frequency.USER_FREQUENCY) == [4, 4, 3, 4, 3, 4, 3]


@pytest.mark.parametrize(
    "area", ["screening", "quality", "registers", "finance", "traffic"]
)
def test_reports_avoid_python_udfs_cross_joins_and_low_cardinality_shuffles(
    spark, plan_of, area
):
    with temporary_settings(spark, NO_AUTOMATIC_BROADCAST):
        for name, query in get_area_queries(area).items():
            plan = plan_of(query(spark, sample_dir("sf0.001")))
            assert not re.search(
                "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan
            ), name
            assert not re.search(r"hashpartitioning\((status|currency)#", plan), name
