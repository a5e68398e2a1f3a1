"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.session import scratch_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in the links ``a, b``.

    Each round links every node's neighbours to the smallest of them, first the
    larger neighbours and then the smaller ones, until all links point at their
    component's smallest id.  The number of rounds grows with the logarithm of the
    longest chain.  Links are stored after each round; only their count and a
    checksum reach the driver.  Nulls and links from an id to itself are ignored.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> DataFrame:
        path = scratch_dir(spark, "links")
        edges.write.parquet(path)
        return spark.read.parquet(path)

    def star(edges: DataFrame, to_smaller: bool) -> DataFrame:
        # rows are (node, neighbour); a node's smallest neighbour may be itself
        rows = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
        if not to_smaller:
            rows = rows.union(edges.select(F.col("b"), F.col("a")))
        least = rows.groupBy("node").agg(F.min("near").alias("least")) \
            .select("node", F.least("node", "least").alias("least"))
        moved = rows.join(least, "node")
        if to_smaller:
            kept = moved.select(F.col("near").alias("a"), F.col("least").alias("b")) \
                .union(least.select("node", "least"))
        else:
            kept = moved.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
        return kept.where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct())
    before = state(edges)
    while before[0]:
        edges = stored(star(star(edges, to_smaller=False), to_smaller=True))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
