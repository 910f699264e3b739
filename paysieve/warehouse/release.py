"""Load suspicious payments that analysts have cleared, so reports include them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paysieve.execution import scratch_scope, written
from paysieve.fraud.reviews import verdicts
from paysieve.lake.zones import SUSPICIOUS, Lake
from paysieve.operators.dedup import first_per_key
from paysieve.operators.joins import broadcast_if_small
from paysieve.schemas import ARRIVAL_ORDER
from paysieve.warehouse.constraints import IS_LOADABLE, loadable
from paysieve.warehouse.load import load_rows
from paysieve.warehouse.model import FACTS
from paysieve.warehouse.store import Warehouse

_OUTCOME_SQL = f"""CASE
    WHEN is_fraud IS NULL THEN 'undecided'
    WHEN is_fraud THEN 'fraud'
    WHEN NOT ({IS_LOADABLE}) THEN 'rejected'
    WHEN is_new THEN 'released'
    ELSE 'already_loaded'
END AS outcome"""


def release_cleared(
    lake: Lake, warehouse: Warehouse, reviews_df: DataFrame
) -> DataFrame:
    """Load the suspicious rows cleared by their latest verdict and return each row's `outcome`.

    The outcome is undecided, fraud, rejected (constraint violation), already_loaded or released.
    The operation is idempotent and does not modify the lake zones.
    """
    with scratch_scope(lake.spark) as retain_result:
        suspicious_df = lake.snapshot().read(SUSPICIOUS)
        labeled_df = written(
            suspicious_df.join(
                broadcast_if_small(verdicts(reviews_df)), "transaction_id", "left"
            )
        )
        cleared_df = labeled_df.filter("NOT is_fraud")
        deduped_df = first_per_key(
            loadable(cleared_df), FACTS.natural_key, ARRIVAL_ORDER
        )
        # This reads the pre-load snapshot of the facts, even though it is evaluated after the load.
        new_df = warehouse.absent(FACTS, deduped_df).selectExpr(
            *ARRIVAL_ORDER, "true AS is_new"
        )
        load_rows(cleared_df, warehouse, verified=True)
        output_cols = [
            *ARRIVAL_ORDER,
            "transaction_id",
            "amount",
            "suspicion_reason",
            _OUTCOME_SQL,
        ]
        return retain_result(
            labeled_df.join(new_df, list(ARRIVAL_ORDER), "left").selectExpr(
                *output_cols
            )
        )
