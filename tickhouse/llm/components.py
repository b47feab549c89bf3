"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickhouse.session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", name: str = "components") -> DataFrame:
    """``(node, component)``: the smallest node reachable from each node that
    has an edge.

    Each pass links every node's larger neighbours, then its smaller ones, to
    the smallest node near it, so trees become stars in a number of passes that
    grows with the logarithm of the longest path. Edges stay distributed; every
    pass is written to the shared folder, so a lost executor repeats one pass
    at most. Loops and repeated edges do not matter; rows with a null end are
    ignored."""
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    links = materialize(links, name)
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(nearest.where("m < u").select("u", F.col("m").alias("v"))).distinct())
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(nearest.select("u", F.col("m").alias("v"))).distinct())
        links = materialize(small, name)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
