"""Connected components of a graph whose edges are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulo.llm.common import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one."""
    both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "neighbour")
    least = both.groupBy("node").agg(F.min("neighbour").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").filter("neighbour > node").select(F.col("neighbour").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest one."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least.toDF("high", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of `edges`
    (two columns of node ids) except the smallest ones themselves.

    Alternates two steps that pull each node towards its component's smallest one, until nothing
    changes. The number of turns grows with the logarithm of the graph's size."""
    edges = edges.toDF("a", "b").filter("a != b")
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.toDF("node", "component")
        before = state
        edges = checkpointed(_small_star(_large_star(edges).distinct()).distinct())
