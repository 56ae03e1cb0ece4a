"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """The component of every node, named by its smallest node, from edges (a, b).

    Returns one row (node, component) for each node of an edge. In every round
    all nodes point to the smallest of themselves and their neighbours, and the
    edges are drawn anew between the nodes pointed to, until none is left. A
    star of any size is settled in one round, a chain in a logarithmic number.
    """
    edges = materialize(_between(edges))
    members = None
    while True:
        both = edges.union(edges.select("b", "a"))
        parents = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")).withColumnRenamed("a", "node"))
        if members is None:
            members = parents.withColumnRenamed("parent", "component")
        else:
            moved = members.join(parents.withColumnRenamed("node", "component"), "component", "left")
            members = moved.select("node", F.coalesce("parent", "component").alias("component"))
        members = materialize(members)
        for end in ("a", "b"):
            edges = edges.join(parents.select(F.col("node").alias(end), F.col("parent").alias(f"_{end}")), end)
        edges = materialize(_between(edges.select(F.col("_a").alias("a"), F.col("_b").alias("b"))))
        if edges.isEmpty():
            return members


def _between(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, the larger node first."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return edges.distinct()
