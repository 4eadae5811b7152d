"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from qcgrade.llm.work import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: rows (`node`, `component`).

    `links` has two columns of one orderable type; direction, repeats and links of
    a node to itself don't matter, and nodes without links to others are left out.
    Links are rewired to the smallest neighbour, first towards larger and then
    towards smaller nodes, until every component is a star around its smallest
    node. That takes about as many rounds as the logarithm of the longest path.
    Each round is written out, and neighbourhood minima are tables of their own,
    so that Spark can split the rows of a node with very many links.
    """
    a, b = links.columns
    links = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "neighbour-minima")
        larger = stored(
            both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
            "links")
        lowest = stored(larger.groupBy("a").agg(F.min("b").alias("low")), "neighbour-minima")
        links = stored(
            larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
            .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
