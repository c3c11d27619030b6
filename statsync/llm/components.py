"""Connected components of an edge table, as joins and aggregates that never leave Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsync.session import work_root


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them.

    With ``both_ways`` only neighbours larger than the node move, otherwise those that are
    smaller. Both keep the components and lower the height of the trees they form.
    """
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    near = edges.join(lowest, "a")
    if both_ways:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that an edge of ``(a, b)`` touches, as ``(node, component)``.

    A component is named by its smallest node. Edges from a node to itself and null ends
    are left out. Each round writes its edges to the shared checkpoint folder.
    """
    work_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = _star(_star(edges, True), False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
