"""Groups of nodes that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``label``.

    ``links`` has columns ``a`` and ``b``. Every round hangs the neighbours of
    a node on the smallest of them, first the larger then the smaller ones,
    until only stars are left; the number of rounds grows with the logarithm
    of the longest path. Nulls and links to itself count for nothing. The
    smallest neighbours are written before they are joined, so that Spark can
    split the neighbours of a node that most others are linked with.
    """
    edges = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least")
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(edges.distinct(), "links")
        least = written(edges.groupBy("a").agg(F.min("b").alias("m")), "least")
        hung = edges.join(least, "a")
        edges = written(hung.where("b <> m").select("b", "m").union(least).toDF("a", "b").distinct(), "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
                edges.select("b", "b").distinct())
        before = now
