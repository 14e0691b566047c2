"""Connected components using iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.columns import named_columns
from tidemark.plans.joins import Lookup
from tidemark.plans.lineage import checkpoint_and_measure

EDGES_PER_TASK = 200_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``root``, the smallest node in its component.

    Every node takes its smallest neighbour as parent, and every edge then moves to the parents of its endpoints (Liu
    and Tarjan, 2019). Path lengths halve in each iteration. A node's edges are never collected into one task, so
    high-degree nodes do not cause skew.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges, metrics = checkpoint_and_measure(edges.distinct(), links="count(*)")
    # The edge count never grows, so the initial count sets the number of partitions for every iteration.
    num_partitions = metrics["links"] // EDGES_PER_TASK + 1
    has_changes = metrics["links"] > 0
    edges = edges.coalesce(num_partitions)
    while has_changes:
        min_neighbours = edges.groupBy(*named_columns(node="high")).agg(
            *named_columns(parent="min(low)")
        )
        parents = Lookup(min_neighbours.coalesce(num_partitions), ["node"])
        endpoints = parents.join(edges.selectExpr("high AS node", "low"))
        endpoints = parents.join(
            endpoints.selectExpr(
                "node AS high", "parent AS high_parent", "low AS node"
            ),
            "left",
        )
        # An edge from a node to its own parent keeps that node as an endpoint, so it ends up attached to the root.
        rewired_edges = endpoints.selectExpr(
            "IF(node = high_parent, high, high_parent) AS a",
            "coalesce(parent, node) AS b",
            "node != high_parent OR parent IS NOT NULL AS moved",
        )
        edges = rewired_edges.filter("a != b").groupBy(
            *named_columns(high="greatest(a, b)", low="least(a, b)")
        )
        edges = edges.agg(*named_columns(moved="any(moved)")).coalesce(num_partitions)
        edges, iteration_metrics = checkpoint_and_measure(
            edges, moved="count_if(moved)"
        )
        has_changes = iteration_metrics["moved"] > 0
    roots = edges.selectExpr("low AS node", "low AS root").distinct()
    return edges.selectExpr("high AS node", "low AS root").unionByName(roots)
