"""Checksums used to verify compaction."""

from __future__ import annotations

from paysieve.plans.maintenance import build_storage_inventory
from paysieve.warehouse.model import DIM_USERS
from tests.support import make_df


def test_checksums_detect_null_position_without_json_serialization(
    spark, lake, warehouse, capsys
):
    checksums = []
    for non_null_col in ("country", "device_type", "country"):
        user = {"user_key": 1, "user_id": 1, non_null_col: "x"}
        warehouse.replace(DIM_USERS, make_df(spark, DIM_USERS.schema, [user]))
        inventory_df = build_storage_inventory(lake, warehouse)
        checksums.append(
            inventory_df.filter("storage = 'dim_users'").first()["checksum"]
        )
    assert checksums[0] == checksums[2] != checksums[1]
    inventory_df.explain("extended")
    assert "to_json" not in capsys.readouterr().out
