"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import estimate_task_count
from quayside.operators.lookup import Lookup
from quayside.workspace import store_with_count, store_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest reachable node. These root nodes have no output row.

    `input_edges` has two columns of the same sortable type. Edges are directed from a node to a smaller one, its
    parent. In each iteration a node keeps only its smallest parent, reattaches its other parents to that one, and
    moves to its grandparent (pointer jumping). Path lengths halve, the edge count never grows, and the edges of a
    high-degree node are never collected in a single task.
    """
    directed = (
        input_edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    edges, n_edges = store_with_count(directed)
    n_moved = n_edges
    while n_moved:
        shortened = _shorten_paths(
            edges, estimate_task_count(input_edges.sparkSession, n_edges)
        )
        edges, [n_edges, n_moved] = store_with_metrics(
            shortened, F.count("*"), F.count_if("moved")
        )
    return edges.selectExpr("node", "parent AS component")


def _shorten_paths(edges: DataFrame, n_tasks: int) -> DataFrame:
    edges = edges.coalesce(n_tasks)
    min_parents = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("parent").alias("target")
    )
    parent_lookup = Lookup.measured(min_parents.coalesce(n_tasks), "via")
    reparent_edges = edges.selectExpr("node AS via", "parent AS node")
    shortcut_edges = parent_lookup.table.selectExpr("target AS via", "via AS node")
    return (
        parent_lookup.join(
            reparent_edges.unionByName(shortcut_edges), "left", spread_by="node"
        )
        .filter("NOT node <=> target")
        .groupBy("node", F.coalesce("target", "via").alias("parent"))
        .agg(F.bool_or(F.isnotnull("target")).alias("moved"))
        .coalesce(n_tasks)
    )
