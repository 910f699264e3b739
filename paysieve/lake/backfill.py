"""Backfills that rescreen stored batches after the fraud rules change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paysieve.execution import written
from paysieve.lake.zones import SUSPICIOUS, Lake
from paysieve.schemas import ARRIVAL_ORDER
from paysieve.screening.rules import FraudRules


def find_reclassified_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find rows whose suspicion reason differs between two snapshots of the suspicious zone.

    A null reason means the row is normal. A reclassified row is suspicious in at least one
    snapshot, so the much larger processed zone does not need to be read.
    """
    old, new = before.alias("old"), after.alias("new")
    return (
        old.join(new, list(ARRIVAL_ORDER), "full")
        .filter("old.suspicion_reason IS DISTINCT FROM new.suspicion_reason")
        .selectExpr(
            *ARRIVAL_ORDER,
            "coalesce(new.transaction_id, old.transaction_id) AS transaction_id",
            "coalesce(new.amount, old.amount) AS amount",
            "old.suspicion_reason AS old_reason",
            "new.suspicion_reason AS new_reason",
        )
    )


def rescreen(lake: Lake, raw: DataFrame, rules: FraudRules) -> DataFrame:
    """Rescreen the batches in `raw` with `rules`, overwrite their output and return reclassified rows."""
    verdict_columns = [*ARRIVAL_ORDER, "transaction_id", "amount", "suspicion_reason"]
    before = written(lake.snapshot().read(SUSPICIOUS).select(*verdict_columns))
    lake.screen(raw, rules)
    return find_reclassified_rows(before, lake.snapshot().read(SUSPICIOUS))
