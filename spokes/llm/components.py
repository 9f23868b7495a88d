"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.session import staged


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (``u``, ``v``) with ``m``, the smallest of ``u`` and its neighbours.

    The minima are keyed by the complement of ``u``, so Spark shuffles them once
    more for the join. Only between two shuffled sides does it split the edges of
    a node that has very many of them over several tasks.
    """
    minima = edges.groupBy("u").agg(F.min("v").alias("least")).select(F.bitwise_not("u").alias("key"), "least")
    return edges.join(minima, F.col("u") == F.bitwise_not("key")).select("u", "v", F.least("u", "least").alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Alternately hangs each node's larger and its smaller neighbours on the
    smallest node around, until all edges point at a component's smallest node.
    The number of steps grows with the logarithm of the graph; every step is
    written to the shared folder.
    """
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smaller = _to_smallest(larger).select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        stars = staged(smaller.select("e.*").where("u <> v").distinct(), "stars")
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).head()
        if now == before:
            break
        before = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
