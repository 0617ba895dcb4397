"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the smallest node reached.

    Alternates two steps until nothing changes: larger neighbours of a node are linked to its
    smallest neighbour, then smaller ones are.  Each step only takes minima per node and joins them
    back, so a node with very many links is spread over tasks, and a chain of any length takes a
    number of rounds that grows with its logarithm.
    """
    links = (links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a > b").distinct()
             .checkpoint())
    state = None
    while True:
        both = links.union(links.selectExpr("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a AS node", "least(a, low) AS low")
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"),
                                                                                   F.col("low").alias("b"))
        # Smallest nodes keep their own links through the larger side, so nothing is cut off.
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        small = large.join(least, F.col("a") == F.col("node"))
        links = (small.select("a", F.col("low").alias("b")).union(small.select(F.col("b"), "low"))
                 .where("a > b").distinct().checkpoint())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.selectExpr("a AS node", "b AS root")
    return roots.union(links.selectExpr("b AS node", "b AS root").distinct())
