"""Handling of previously loaded data when the whole processed zone is reloaded."""

from __future__ import annotations

from paysieve.warehouse.load import load_processed_zone
from paysieve.warehouse.model import DIM_USERS, FACTS
from tests.support import column, make_raw_df


def test_fact_load_skips_batches_without_new_transaction_ids(
    spark, lake, warehouse, calls_of
):
    def screen(*specs: str) -> None:
        overrides = [
            {"batch_id": b, "transaction_id": t, "user_id": int(u)} for b, t, u in specs
        ]
        lake.screen(make_raw_df(spark, *overrides))

    screen("ax1")
    load_processed_zone(lake, warehouse)
    screen("bx2", "cy3")
    dedup_calls = calls_of(
        warehouse, "first_absent", lambda _, df, *__: column(df, "batch_id")
    )
    insert_counts = load_processed_zone(lake, warehouse).inserted
    assert (insert_counts[FACTS.name], insert_counts[DIM_USERS.name]) == (1, 2)
    assert dedup_calls == [["c"]]
