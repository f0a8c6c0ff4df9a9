"""Compute the connected components of a graph from a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.operators.keyed import look_up
from settlebook.sources.scratch import ScratchSpace, materialize


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under this iteration's ordering.

    The first iteration uses natural ordering, which immediately contracts any star centred on its
    smallest node. Later orderings are pseudorandom and each is used twice: a hub takes its minimum
    neighbour's label in one iteration, and its other neighbours merge into that label in the next.
    """

    def sort_key(node_col: str) -> Column:
        priority = (
            F.xxhash64(F.lit((iteration + 1) // 2), node_col) if iteration else F.lit(0)
        )
        return F.struct(priority.alias("lot"), F.col(node_col).alias("node"))

    min_key = F.least(F.min(sort_key("neighbour")), sort_key("node"))
    return edges.groupBy("node").agg(min_key["node"].alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    lookup = leaders.select(
        F.col("node").alias(node_col), F.col("component").alias("leader")
    )
    joined = look_up(df, lookup, [node_col])
    return joined.withColumn(node_col, F.coalesce("leader", node_col)).drop("leader")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected node to a representative node of its component.

    ``input_edges`` must have node and neighbour columns. Each iteration contracts every node into
    a randomly chosen leader, removing a constant fraction of the nodes regardless of topology, so
    even a long chain converges in O(log n) iterations (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). The result is materialized and intermediate tables are
    released.
    """
    is_self_loop = F.col("node") == F.col("neighbour")
    symmetric_edges = (
        input_edges.where(~is_self_loop)
        .distinct()
        .selectExpr("stack(2, node, neighbour, neighbour, node) AS (node, neighbour)")
    )
    with ScratchSpace() as scratch:
        edges = scratch.materialize(symmetric_edges, "edges")
        leader_maps: list[DataFrame] = []
        while not leader_maps or not edges.isEmpty():
            leaders = scratch.materialize(
                _choose_leaders(edges, len(leader_maps)), "leaders"
            )
            merged = _relabel_nodes(
                _relabel_nodes(edges, "node", leaders), "neighbour", leaders
            )
            edges = scratch.advance(
                edges, merged.where(~is_self_loop).distinct(), "edges"
            )
            leader_maps.append(leaders)

        components = leader_maps.pop()
        for leader_map in reversed(leader_maps):
            components = _relabel_nodes(leader_map, "component", components)
        return materialize(components.select("node", "component"), "components")
