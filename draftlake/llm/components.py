"""Distributed connected components for graphs that need not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from draftlake.llm.staging import materialize_coalesced
from draftlake.plans.joins import lookup_join


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node in `edges` (node, root), with root < node, to its component's minimum node.

    The minimum node itself has no output row. Each iteration hooks a node's roots to the smallest
    one, then shortcuts every edge to its root's root (Liu and Tarjan, 2019), so even long chains
    converge quickly. Only unresolved nodes are joined, and adjacency lists are never collected.
    """
    while True:
        edges = materialize_coalesced(edges.distinct())
        endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (node, root)")
        unresolved_nodes = materialize_coalesced(
            endpoints.groupBy("node")
            .agg(
                F.min("root").alias("least"),
                (count("root") + F.max(isnull("root").cast("int"))).alias("roles"),
            )
            .filter("roles > 1")
            .drop("roles")
        )
        if unresolved_nodes.isEmpty():
            return edges
        hooked_edges = lookup_join(
            edges, unresolved_nodes, ["node"], "root", "left"
        ).selectExpr(
            "if(least < root, root, node) AS node", "coalesce(least, root) AS root"
        )
        shortcuts = unresolved_nodes.withColumnRenamed("node", "root")
        edges = lookup_join(
            hooked_edges, shortcuts, ["root"], "node", "left"
        ).selectExpr("node", "coalesce(least, root) AS root")
