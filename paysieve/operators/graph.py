"""Graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared storage to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.execution import checkpoint, written

# Each level shortens chains by a third, so this is enough for chains of billions of nodes.
_MAX_SHORTCUT_LEVELS = 55


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace `column` with its `leader` in `mapping` (`node`, `leader`), if there is a match."""
    lookup = mapping.selectExpr(f"node AS {column}", "leader AS _leader")
    joined = rows.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(
        *rows.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every endpoint of the undirected `edges` (`a`, `b`).

    Each iteration rehashes the nodes and contracts each one into its leader, the node with the
    lowest hash within two hops. A star of any size takes one iteration and a chain takes O(log n),
    on a shrinking edge set. The component ID is an arbitrary member node.
    """
    edges = written(edges)
    contractions = []
    while not contractions or not edges.isEmpty():
        leader = F.min_by(
            "leader", F.xxhash64(F.lit(len(contractions)), "leader")
        ).alias("leader")
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, leader)"
        )
        # AQE needs a shuffle after the aggregate to split joins skewed by high-degree nodes.
        one_hop = candidates.groupBy("node").agg(leader).hint("rebalance")
        neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, leader)")
        leaders = written(
            _relabel_nodes(neighbours, "leader", one_hop).groupBy("node").agg(leader)
        )
        contractions.append(leaders)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", leaders), "b", leaders
        ).filter("a <> b")
        undirected = contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        edges = written(undirected.distinct())
    components = contractions.pop()
    while contractions:
        components = _relabel_nodes(contractions.pop(), "leader", components)
    return components.withColumnRenamed("leader", "component")


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, plain_steps: int = 15
) -> DataFrame:
    """Return `node`, `distance` and nearest `source` for each node reachable from a source.

    Runs a multi-source BFS from `sources` (`node`, `source`) over undirected `edges` (`a`, `b`).
    Ties go to the smallest source. Each iteration expands the frontier by two hops, which can only
    reach back to the previous layer, so older layers are not reread. After `plain_steps`
    iterations, the search is assumed to be on long chains and continues with shortcut edges.
    """
    arcs = written(_to_bidirectional_arcs(edges.withColumn("length", F.lit(1))))
    initial_paths = sources.selectExpr(
        "node", "0 AS distance", "source", "true AS improved"
    )
    layers = [written(_select_shortest_paths(initial_paths))]
    while not layers[-1].isEmpty():
        if len(layers) > plain_steps:
            settled = reduce(DataFrame.union, layers[:-1], initial_paths.limit(0))
            layers[-1] = _relax_with_shortcuts(
                layers[-1], written(_remove_nodes(arcs, settled))
            )
            break
        recent_paths = reduce(DataFrame.union, layers[-2:])
        layers.append(
            written(_expand_frontier(recent_paths, layers[-1], arcs).filter("improved"))
        )
    return reduce(DataFrame.union, layers).drop("improved")


def _expand_frontier(
    known: DataFrame, frontier: DataFrame, arcs: DataFrame
) -> DataFrame:
    """Merge paths up to two hops from `frontier` into `known`, marking better ones `improved`."""
    # AQE needs a shuffle after the aggregate to split joins skewed by high-degree nodes.
    one_hop = _select_shortest_paths(_extend_paths(frontier, arcs)).hint("rebalance")
    known = known.withColumn("improved", F.lit(False))
    return _select_shortest_paths(
        known.union(one_hop).union(_extend_paths(one_hop, arcs))
    )


def _relax_with_shortcuts(paths: DataFrame, arcs: DataFrame) -> DataFrame:
    """Relax `paths` until convergence; with shortcuts, the first path found may not be the best."""
    arcs = written(_with_shortcuts(arcs))
    while not (frontier := paths.filter("improved")).isEmpty():
        paths = checkpoint(_expand_frontier(paths, frontier, arcs))
    return paths


def _remove_nodes(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    remaining = arcs.join(nodes, "node", "left_anti")
    remaining = remaining.join(
        nodes.selectExpr("node AS neighbour"), "neighbour", "left_anti"
    )
    return remaining.select(*arcs.columns)


def _to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    arcs_sql = (
        "array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour))"
    )
    return edges.selectExpr(f"inline({arcs_sql})", "length")


def _extend_paths(paths: DataFrame, arcs: DataFrame) -> DataFrame:
    next_hop_exprs = ["neighbour AS node", "distance + length AS distance"]
    return paths.join(arcs, "node").selectExpr(*next_hop_exprs, "source", "improved")


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    """Select the shortest path to each node, preferring an existing path to an equal new one."""
    shortest = F.min(F.struct("distance", "source", "improved"))
    return paths.groupBy("node").agg(shortest.alias("path")).select("node", "path.*")


def _with_shortcuts(arcs: DataFrame) -> DataFrame:
    """Add shortcut arcs over increasingly long chain segments, like the levels of a skip list.

    Each level removes leaf nodes and an independent set of degree-2 nodes, linking their neighbours
    directly. A shortcut has the length of the path it replaces, so distances are preserved.
    """
    levels = [arcs]
    for level in range(_MAX_SHORTCUT_LEVELS):
        removed_nodes = written(
            arcs.groupBy("node")
            .agg(
                F.count("*").alias("degree"),
                F.min(F.struct("neighbour", "length")).alias("one"),
                F.max(F.struct("neighbour", "length")).alias("other"),
                F.expr(
                    f"xxhash64({level}, node) < min(xxhash64({level}, neighbour)) AS drawn"
                ),
            )
            .filter("degree = 1 OR degree = 2 AND drawn")
        )
        if removed_nodes.isEmpty():
            break
        shortcuts = removed_nodes.filter("degree = 2").selectExpr(
            "one.neighbour AS a",
            "other.neighbour AS b",
            "one.length + other.length AS length",
        )
        levels.append(_to_bidirectional_arcs(shortcuts))
        arcs = checkpoint(
            _remove_nodes(arcs.union(levels[-1]), removed_nodes)
            .groupBy("node", "neighbour")
            .agg(F.min("length").alias("length"))
        )
    return reduce(DataFrame.union, levels)
