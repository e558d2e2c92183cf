"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = edges.join(least, "b").where("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("m").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every linked node.

    ``links`` has two columns of one ordered type; their order, repeats, nulls and
    self-links do not matter.  Each round is written to the checkpoint folder, and
    the number of rounds grows with the logarithm of the longest chain.
    """
    x, y = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    edges = edges.where(x.isNotNull() & y.isNotNull() & (x != y)).distinct().checkpoint()
    state = F.struct(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a))"))
    before, now = None, edges.agg(state).first()[0]
    while now != before:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, now = now, edges.agg(state).first()[0]
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(roots)
