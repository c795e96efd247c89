"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcheck.llm.storage import stored


def _to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Link a node's neighbours to the smallest among the node and its neighbours.

    ``upward`` does so with the neighbours above each node, else with the node and those below it.
    The smallest comes from an aggregate and a join, so a node with very many neighbours is never
    gathered in one place.
    """
    ends = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if upward:
        ends = ends.unionByName(ends.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = ends.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    linked = ends.join(least, "node")
    if upward:
        linked = linked.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        linked = linked.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(own)
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long), the component being its smallest node.

    Alternates two steps that keep the components and shorten the paths until each node but the
    smallest is linked to just the smallest. Each round starts from stored rows. Loops, repeated
    edges and either direction are fine; rows with a null end link nothing.
    """
    now = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        now = stored(_to_smallest(_to_smallest(now, upward=True), upward=False), "links")
    smallest = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(smallest)
