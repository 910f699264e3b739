"""Amount and volume outlier detection based on comparable payments rather than fixed thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.execution import checkpoint, written
from paysieve.functions.moments import to_exact_integer, scaled_variance
from paysieve.functions.money import MONEY_TOTAL_TYPE, to_cents
from paysieve.operators.joins import join_on, broadcast_if_small
from paysieve.operators.sequences import RunningTotal, look_back
from paysieve.session import max_group_rows


def compute_quartiles(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact `q1` and `q3` of each group's n amounts, at ranks ceil(n/4) and ceil(3n/4).

    Uses a cumulative histogram, so only one row is needed per distinct amount.
    """
    histogram = rows.groupBy(*keys, "amount").count()
    cumulative_counts = look_back(
        histogram, keys, ["amount"], {"below": RunningTotal(F.col("count"))}
    )
    group_sizes = broadcast_if_small(
        rows.groupBy(*keys).agg(F.count("*").alias("size"))
    )
    return (
        join_on(cumulative_counts, group_sizes, keys)
        .groupBy(*keys)
        .agg(
            F.expr("max(amount) FILTER (WHERE 4 * below < size) AS q1"),
            F.expr("max(amount) FILTER (WHERE 4 * below < 3 * size) AS q3"),
        )
    )


def find_iqr_outliers(
    payments: DataFrame,
    keys: Sequence[str] = ("currency", "category"),
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Return payments above their group's upper Tukey fence, Q3 + `iqr_multiplier` * IQR."""
    amounts = checkpoint(payments.select("transaction_id", *keys, "amount"))
    upper_fence = F.expr(f"q3 + {iqr_multiplier:d} * (q3 - q1)").cast(MONEY_TOTAL_TYPE)
    fences = broadcast_if_small(
        compute_quartiles(amounts, keys).withColumn("fence", upper_fence)
    )
    return join_on(amounts, fences, keys).filter("amount > fence")


def _scaled_variance_expr() -> Column:
    return scaled_variance(F.col("n"), F.col("total"), F.col("squares"))


def find_user_anomalies(
    payments: DataFrame, min_history: int = 5, min_z: int = 4
) -> DataFrame:
    """Return payments with a z-score above `min_z` relative to the user's history in that currency.

    The history includes only strictly earlier payments, so it is accumulated per timestamp.
    """
    keys = ["user_id", "currency"]
    timestamp_keys = ["user_id", "currency", "timestamp"]
    user_payments = checkpoint(
        payments.filter("user_id IS NOT NULL").select(
            "transaction_id",
            *timestamp_keys,
            "amount",
            to_cents("amount").alias("cents"),
        )
    )
    cents = to_exact_integer(F.col("cents"))
    aggs = {"n": F.count("*"), "total": F.sum(cents), "squares": F.sum(cents * cents)}
    timestamp_stats = user_payments.groupBy(*timestamp_keys).agg(
        *[expr.alias(f"own_{name}") for name, expr in aggs.items()],
        F.max("cents").alias("cents"),
    )
    prior_totals = {name: RunningTotal(F.col(f"own_{name}")) for name in aggs}
    history_stats = look_back(
        timestamp_stats, keys, ["timestamp"], prior_totals
    ).withColumn("spread", _scaled_variance_expr())

    n, scaled_var = F.col("n"), F.col("spread")
    scaled_diff = (n * cents - F.col("total")).cast("double")
    # Test z > min_z in squared form, since a square root could round a tie above the threshold.
    is_outlier = (scaled_diff > 0) & (
        scaled_diff * scaled_diff * (n - 1) > scaled_var * n * min_z**2
    )
    candidates = history_stats.filter(
        (n >= min_history) & (scaled_var > 0) & is_outlier
    )
    candidates = broadcast_if_small(
        candidates.select(*timestamp_keys, "n", "total", "spread")
    )
    return (
        join_on(user_payments, candidates, timestamp_keys, nullable=["currency"])
        .filter(is_outlier)
        .select(
            "transaction_id",
            "user_id",
            "amount",
            n.alias("history_payments"),
            (F.col("total").cast("double") / (n * 100)).alias("history_mean"),
            (scaled_diff * F.sqrt((n - 1) / (scaled_var * n))).alias("z_score"),
        )
    )


def _build_clipping_levels(payments: DataFrame, num_stddevs: int) -> DataFrame:
    """Split each currency's distinct amounts into task-sized buckets in ascending order.

    Each `level` holds cumulative statistics for payments up to and including that amount: the
    count `n`, the sum `total`, and the clipping `bound` if only those payments were retained.
    """
    histogram = payments.groupBy("currency", to_cents("amount").alias("cents")).count()
    cents = to_exact_integer(F.col("cents"))
    count = F.col("count")
    terms = {"n": count, "total": count * cents, "squares": count * cents * cents}
    prior_totals = {
        name: RunningTotal(term) for name, term in {**terms, "place": F.lit(1)}.items()
    }
    bound = (
        F.col("total").cast("double") + num_stddevs * F.sqrt(_scaled_variance_expr())
    ) / F.col("n")
    # Use the minimum amount as its own bound so clipping terminates despite rounding errors.
    bound = F.when(F.col("place") == 0, F.col("cents")).otherwise(bound)
    return (
        look_back(histogram, ["currency"], ["cents"], prior_totals)
        .withColumns({name: F.col(name) + term for name, term in terms.items()})
        .select(
            "currency",
            F.expr(f"place div {max_group_rows(payments.sparkSession)} AS stretch"),
            F.struct("cents", "n", "total", bound.alias("bound")).alias("level"),
        )
    )


# Scan levels in descending order. Each clipping pass ends at the first level within `top.bound`.
_SIGMA_CLIP_SQL = """aggregate(
    sort_array(collect_list(level), false),
    struct(top, rounds),
    (state, next) -> IF(
        state.top.cents > state.top.bound AND next.cents <= state.top.bound,
        struct(next AS top, state.rounds + 1 AS rounds),
        state
    )
)"""


def compute_clipped_thresholds(payments: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute a high-amount threshold per currency using iterative sigma clipping.

    Amounts over `num_stddevs` standard deviations above the mean are removed until convergence.
    `rounds` counts the passes that removed any. Each pass retains a prefix of the sorted amounts,
    so all candidate thresholds are precomputed from running sums and scanned in descending order.
    """
    levels = written(_build_clipping_levels(payments, num_stddevs))
    buckets = broadcast_if_small(
        levels.groupBy("currency", "stretch").agg(F.min("level.cents").alias("lowest"))
    )
    states = checkpoint(
        levels.groupBy("currency").agg(
            F.max("level.n").alias("payments"),
            F.max("level").alias("top"),
            F.expr("0 AS rounds"),
        )
    )
    converged_states = [states.filter("top.cents <= top.bound")]
    while not (pending_states := states.filter("top.cents > top.bound")).isEmpty():
        # Skip to the bucket containing each currency's bound, so every iteration completes a pass.
        candidate_buckets = join_on(pending_states, buckets, ["currency"]).filter(
            "lowest <= top.bound"
        )
        target_buckets = checkpoint(
            candidate_buckets.groupBy(*states.columns).agg(
                F.max("stretch").alias("stretch")
            )
        )
        target_levels = levels.filter(
            F.col("stretch").isin(
                target_buckets.agg(F.collect_set("stretch")).first()[0]
            )
        )
        states = checkpoint(
            join_on(target_buckets, target_levels, ["currency", "stretch"])
            .groupBy(*target_buckets.columns)
            .agg(F.expr(_SIGMA_CLIP_SQL).alias("walk"))
            .select("currency", "payments", "walk.*")
        )
        converged_states.append(states.filter("top.cents <= top.bound"))
    return reduce(DataFrame.unionByName, converged_states).selectExpr(
        "currency",
        "top.n AS kept",
        "payments - top.n AS removed",
        "rounds",
        "double(top.total) / (100 * top.n) AS mean_amount",
        "top.bound / 100 AS threshold",
    )


def find_volume_spikes(
    payments: DataFrame, days: int = 7, factor: int = 3, min_payments: int = 10
) -> DataFrame:
    """Return dates when a merchant's payment count exceeds `factor` times its trailing average.

    The average covers the preceding `days` days, counting days without payments as 0. A merchant's
    first `days` days are excluded because they have no baseline yet.
    """
    daily_counts = (
        payments.filter("merchant_id IS NOT NULL")
        .groupBy("merchant_id", F.col("timestamp").cast("date").alias("day"))
        .agg(F.count("*").alias("payments"))
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy(F.unix_date("day"))
    history_cols = {
        "before": F.zeroifnull(
            F.sum("payments").over(merchant_window.rangeBetween(-days, -1))
        ),
        "age": F.datediff("day", F.min("day").over(merchant_window)),
    }
    return (
        daily_counts.withColumns(history_cols)
        .filter(f"age >= {days:d} AND payments >= {min_payments:d}")
        .filter(F.col("payments") * days > F.col("before") * factor)
        .selectExpr("merchant_id", "day", "payments", f"before / {days:d} AS baseline")
    )
