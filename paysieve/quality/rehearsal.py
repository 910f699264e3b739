"""Fault injection for testing data cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.execution import run_concurrently
from paysieve.operators.sampling import exact_share
from paysieve.schemas import ARRIVAL_ORDER


def inject_nulls(
    df: DataFrame,
    fractions: Mapping[str, float],
    seed: int,
    key_cols: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Set each column to null in an exact fraction of rows, flagged in `<column>_picked`.

    Rows are sampled independently for each column. Sampling is deterministic given `seed` and the
    values of `key_cols`.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError(f"shares must lie between 0 and 1: {fractions}")
    sampling_tasks = [
        partial(exact_share, df, key_cols, fraction, f"{seed}/{name}")
        for name, fraction in fractions.items()
    ]
    masks = run_concurrently(df.sparkSession, *sampling_tasks)
    flagged_df = df.withColumns(
        {f"{name}_picked": mask for name, mask in zip(fractions, masks)}
    )
    return flagged_df.withColumns(
        {c: F.when(~F.col(f"{c}_picked"), F.col(c)) for c in fractions}
    )
