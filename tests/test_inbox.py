"""Completing multiple inbox deliveries concurrently."""

from __future__ import annotations

import threading

from pyspark.sql import functions as F

from paysieve.streaming.inbox import Inbox
from tests.support import column, make_raw_df


def test_requested_deliveries_are_completed_concurrently(spark, tmp_path, monkeypatch):
    raw_df = make_raw_df(spark, *[{"batch_id": name} for name in "abca"])
    inbox = Inbox(spark, str(tmp_path), raw_df.schema)
    inbox.upload(raw_df, F.col("batch_id"))
    barrier = threading.Barrier(2, timeout=30)
    original_complete = inbox.complete

    def complete_after_barrier(name: str) -> None:
        barrier.wait()
        original_complete(name)

    monkeypatch.setattr(inbox, "complete", complete_after_barrier)
    inbox.complete_all(["a", "b", "a"])
    assert column(inbox.read(), "batch_id") == ["a", "b", "a"]
