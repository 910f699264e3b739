"""Column pruning in warehouse loads."""

from __future__ import annotations

from paysieve.screening.cleaning import clean
from paysieve.warehouse.load import load_rows
from paysieve.warehouse.model import DIM_USERS, REJECTS
from tests.support import column, make_raw_df


def test_dimension_load_rechecks_only_violated_constraints(
    spark, warehouse, calls_of, capsys
):
    insert_calls = calls_of(warehouse, "insert_absent")
    rows = [{}, {"response_code": "é" * 11}, {"response_code": "é" * 10}]
    load_rows(clean(make_raw_df(spark, *rows)), warehouse)
    assert column(warehouse.read(DIM_USERS), "user_id", "user_id") == [1, 3]
    assert column(warehouse.read(REJECTS), "column_name") == ["response_code"]
    next(df for table, df, *_ in insert_calls if table is DIM_USERS).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "response_code" in plan and "response_message" not in plan
