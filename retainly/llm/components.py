"""Connected components of a graph that Spark holds as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainly.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of ``links``.

    ``links`` has columns ``a`` and ``b``. Each round first ties all larger neighbours of a node to
    its smallest neighbour, then all smaller ones, until every tree is a star. The number of rounds
    grows with the logarithm of the longest path. Minima are combined before the shuffle, and a hot
    node's rows are joined to a single row, which adaptive execution may split.
    """
    checkpoint_dir(links.sparkSession)
    edges = _downward(links).checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                             F.col("m").alias("b"))
        larger = _downward(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = _downward(smaller.select("b", "m").toDF("a", "b").unionByName(
            least.toDF("a", "b"))).checkpoint()
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end, without loops."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a > b").distinct()
