"""Connected components by randomised graph contraction, based on Boruvka's algorithm.

In each iteration every node points to its neighbour with the smallest hash. Each pointer chain soon ends in two
nodes that point to each other, and the nodes that reach such a pair are merged. A star collapses in one iteration
and a path shrinks to about a quarter of its length, so the number of iterations is logarithmic, whereas label
propagation would need one iteration per hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from quayledger.operators.lineage import materialize, materialize_as_parquet
from quayledger.operators.lookup import broadcast_join, fits_broadcast, salted_join

EDGE_COLUMNS = ("source", "target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` assignments for the undirected edges ``(source, target)``.

    Each component is identified by one of its nodes. Nodes that have only self-loops are excluded.
    """
    remaining_edges = _normalize_edges(edges)
    labels, use_broadcast, seed = None, False, 0
    while not remaining_edges.isEmpty():
        # There are at most two nodes per edge and the graph only shrinks, so once it fits a broadcast it always will.
        use_broadcast = use_broadcast or fits_broadcast(
            remaining_edges.union(remaining_edges)
        )
        leaders = _choose_leaders(remaining_edges, seed, use_broadcast)
        labels = (
            leaders
            if labels is None
            else _relabel_nodes(labels, "leader", leaders, use_broadcast)
        )
        for endpoint in EDGE_COLUMNS:
            remaining_edges = _relabel_nodes(
                remaining_edges, endpoint, leaders, use_broadcast
            )
        remaining_edges = _normalize_edges(remaining_edges)
        seed = seed + 1
    return (remaining_edges if labels is None else labels).toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least(*EDGE_COLUMNS).alias("source"), greatest(*EDGE_COLUMNS).alias("target")
    )
    return materialize_as_parquet(ordered.filter("source != target").distinct())


def _choose_leaders(edges: DataFrame, seed: int, use_broadcast: bool) -> DataFrame:
    """Return ``(node, leader)``, where the leader is the smaller of the nodes two and three pointer hops away.

    This gives the same leader to two nodes that point to each other.
    """
    neighbours = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    pointers = neighbours.groupBy("node").agg(
        min_by(
            "neighbour", struct(xxhash64(lit(seed), "neighbour"), "neighbour")
        ).alias("leader")
    )
    two_hops = _relabel_nodes(pointers, "leader", pointers, use_broadcast).withColumn(
        "next", col("leader")
    )
    three_hops = _relabel_nodes(two_hops, "next", pointers, use_broadcast)
    return materialize(
        three_hops.select("node", least("leader", "next").alias("leader"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, leaders: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders. Shuffle joins are salted, as hub nodes cause skew."""
    mapping = leaders.select(col("node").alias(column), col("leader").alias("_new"))
    joined = (broadcast_join if use_broadcast else salted_join)(
        df, mapping, [column], "left"
    )
    return joined.withColumn(column, coalesce("_new", column)).select(df.columns)
