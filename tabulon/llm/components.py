"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)`` that has a link to another id.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node
    it can see, until the graph is a set of stars around each component's smallest id. The
    number of rounds grows with the logarithm of the longest path. Only aggregates and joins
    touch the links, so a node with very many of them needs no task of its own.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    edges = materialize(links.where("a != b").select(a.alias("u"), b.alias("v")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
                edges.select("v", "v").distinct())
        state = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.union(least.select("u", "m")).distinct(), "links")
