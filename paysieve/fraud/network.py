"""Graph-based fraud detection over shared IP addresses and user-merchant payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.execution import checkpoint
from paysieve.fraud.reviews import get_confirmed_fraud_users
from paysieve.operators.dedup import top_n_per_key
from paysieve.operators.graph import connected_components, find_nearest_sources
from paysieve.operators.joins import broadcast_if_small
from paysieve.screening.cleaning import DEFAULTS
from paysieve.session import max_group_rows

# An IP address shared by more users is treated as a public gateway, not as evidence of a link.
MAX_USERS_PER_ADDRESS = 20

_STEPS_PER_CHECKPOINT = 10
_OPPOSITE_SIDE = {"user": "merchant", "merchant": "user"}


def find_shared_ip_addresses(
    raw: DataFrame, max_users: int = MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Return `ip_address`, `user_id` and `first_user` for IPs shared by 2 to `max_users` users.

    `first_user` is the address's lowest user id. Each address is capped at `max_users + 1` users
    before counting, which is enough to identify a gateway and limits skew.
    """
    has_known_ip = ~F.col("ip_address").isin("", DEFAULTS["ip_address"])
    ip_users = (
        raw.filter(has_known_ip & F.isnotnull("user_id"))
        .select("ip_address", "user_id")
        .distinct()
    )
    ip_window = Window.partitionBy("ip_address")
    return (
        top_n_per_key(ip_users, ["ip_address"], ["user_id"], max_users + 1)
        .withColumn("users", F.count("*").over(ip_window))
        .withColumn("first_user", F.min("user_id").over(ip_window))
        .filter(F.col("users").between(2, max_users))
        .select("ip_address", "user_id", "first_user")
    )


def find_fraud_rings(
    raw: DataFrame, max_users: int = MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Assign each linked user to a ring: its connected component in the shared-IP graph."""
    edges = find_shared_ip_addresses(raw, max_users).selectExpr(
        "first_user AS a", "user_id AS b"
    )
    members = checkpoint(connected_components(edges.filter("a <> b")))
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), F.count("*").alias("ring_size")
    )
    return members.join(broadcast_if_small(rings), "component").selectExpr(
        "node AS user_id", "ring_id", "ring_size"
    )


def compute_hops_to_fraud(
    raw: DataFrame, reviews: DataFrame, max_users: int = MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Count the shared-IP hops from each user to the nearest user with confirmed fraud.

    IP addresses are also nodes, which avoids pairing up their users, so one hop is two edges.
    """
    user_node = "struct(user_id, '' AS ip_address)"
    ip_node = "struct(0L AS user_id, ip_address)"
    edges = find_shared_ip_addresses(raw, max_users).selectExpr(
        f"{user_node} AS a", f"{ip_node} AS b"
    )
    sources = get_confirmed_fraud_users(raw, reviews).selectExpr(
        f"{user_node} AS node", "user_id AS source"
    )
    users = find_nearest_sources(edges, sources).filter("node.ip_address = ''")
    return users.selectExpr(
        "node.user_id", "int(distance / 2) AS hops", "source AS source_user_id"
    )


def _build_payment_edges(raw: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build distinct user-merchant edges with an initial score and a shard for each endpoint.

    The shard salts the join key: edges of a high-degree node are hashed across several shards,
    so joining on node and shard spreads them over multiple tasks.
    """
    payments = raw.filter("user_id IS NOT NULL AND merchant_id IS NOT NULL")
    pairs = checkpoint(payments.select("user_id", "merchant_id").distinct())
    fraud_users = get_confirmed_fraud_users(payments, reviews).withColumn(
        "user_start", F.lit(1.0)
    )
    edges = pairs.join(broadcast_if_small(fraud_users), "user_id", "left").fillna(
        {"user_start": 0.0}
    )
    max_rows = max_group_rows(raw.sparkSession)
    for side, other_side in _OPPOSITE_SIDE.items():
        nodes = pairs.groupBy(f"{side}_id").agg(
            F.expr(f"int(count(*) div {max_rows}) + 1 AS shards")
        )
        edges = edges.join(
            broadcast_if_small(nodes.filter("shards > 1")), f"{side}_id", "left"
        ).selectExpr(
            "* EXCEPT (shards)",
            f"coalesce(shards, 1) AS {side}_shards",
            f"pmod(hash({other_side}_id), coalesce(shards, 1)) AS {side}_shard",
        )
    return checkpoint(edges).withColumn("merchant_start", F.lit(0.0))


def _aggregate_by_node(edges: DataFrame, side: str, **scores: Column) -> DataFrame:
    return edges.groupBy(f"{side}_id", f"{side}_shards", f"{side}_start").agg(
        F.count("*").alias("neighbours"),
        *[score.alias(name) for name, score in scores.items()],
    )


def _propagate_scores(
    edges: DataFrame, scores: DataFrame, side: str, restart_prob: float
) -> DataFrame:
    """Propagate `score` and `next_score` from `side` to the other side, advancing one iteration."""
    other_side = _OPPOSITE_SIDE[side]
    shard_expr = f"explode(sequence(0, {side}_shards - 1)) AS {side}_shard"
    salted_scores = scores.selectExpr(f"{side}_id", shard_expr, "score", "next_score")
    score_exprs = {
        name: restart_prob * F.col(f"{other_side}_start")
        + (1 - restart_prob) * F.avg(name)
        for name in ("score", "next_score")
    }
    return _aggregate_by_node(
        edges.join(salted_scores, [f"{side}_id", f"{side}_shard"]),
        other_side,
        **score_exprs,
    )


def propagate_risk(
    raw: DataFrame, reviews: DataFrame, iterations: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Propagate risk scores from confirmed fraud across the user-merchant payment graph.

    Users with confirmed fraud start at 1 and all other nodes at 0. Each iteration weights a node's
    initial score by `restart_prob` and its neighbours' mean score by `1 - restart_prob`.

    The graph is bipartite, so each step traverses the edges in only one direction and carries
    the scores of two successive iterations, which halves the work.
    """
    if iterations < 1:
        raise ValueError("risk propagation needs at least one iteration")
    edges = _build_payment_edges(raw, reviews)
    side, initial_score = "user", F.col("user_start")
    scores = {
        side: _aggregate_by_node(
            edges, side, score=initial_score, next_score=restart_prob * initial_score
        )
    }
    for steps_left in reversed(range(iterations)):
        # The last step is always checkpointed, as its input is reused for one side of the result.
        if steps_left % _STEPS_PER_CHECKPOINT == 0:
            scores[side] = checkpoint(scores[side])
        scores[_OPPOSITE_SIDE[side]] = _propagate_scores(
            edges, scores[side], side, restart_prob
        )
        side = _OPPOSITE_SIDE[side]

    def select_scores(side: str, score_column: str) -> DataFrame:
        node_exprs = [f"'{side}' AS node_type", f"{side}_id AS node_id"]
        return scores[side].selectExpr(
            *node_exprs, "neighbours", f"{score_column} AS score"
        )

    return select_scores(side, "score").union(
        select_scores(_OPPOSITE_SIDE[side], "next_score")
    )
