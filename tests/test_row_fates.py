"""Tracing the outcome of each ingested row across the zones."""

from __future__ import annotations

from paysieve.plans.pipeline import get_row_outcomes
from tests.support import column, physical_plan, make_raw_df


def test_row_outcomes_are_merged_without_sort_aggregate(spark, lake):
    rows_by_outcome = {
        "loaded": {"transaction_id": "x", "batch_id": "a"},
        "duplicate": {"transaction_id": "x", "batch_id": "a"},
        "already_loaded": {"transaction_id": "x", "batch_id": "b"},
        "bad_timestamp": {"timestamp": "never"},
        "suspicious": {"amount": 1500},
        "rejected": {"merchant_id": None},
    }
    raw_df = make_raw_df(spark, *rows_by_outcome.values())
    lake.screen(raw_df)
    outcomes_df = get_row_outcomes(raw_df, lake)
    assert column(outcomes_df, "fate") == list(rows_by_outcome)
    assert "SortAggregate" not in physical_plan(outcomes_df)
