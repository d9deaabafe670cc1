"""Connected components of a graph that no machine holds whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from learnpulse.llm.staging import Workspace


def _nearest(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """The least neighbour of every ``u``."""
    return workspace.save(edges.groupBy("u").agg(F.min("v").alias("least")), "least")


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, any ordered type).

    A component is named by its least node.  Alternates large-star and
    small-star steps: each hangs a node's neighbours on the least of them,
    until every component is one star.  The number of steps grows with the
    logarithm of the graph; each is written to shared storage.  Nulls and
    links from a node to itself are ignored.
    """
    u, v = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges = workspace.save(links.where("a <> b").select(u, v).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = _nearest(both, workspace)
        hung = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        hung = workspace.save(hung.distinct(), "large-star")
        least = _nearest(hung, workspace)
        moved = hung.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = workspace.save(moved.union(least).distinct(), "small-star")
        now = edges.select(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = edges.select("v").distinct().select("v", "v")
    return edges.union(tops).toDF("node", "component")
