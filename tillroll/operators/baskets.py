"""Products that are bought together."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of an invoice that are paired in one go; longer invoices are split into blocks of pairs.
BLOCK = 64


def _pairs(baskets: DataFrame) -> DataFrame:
    """All pairs within the baskets that fit a block, and the pairs of blocks of the longer ones.

    The pairs of blocks are dealt anew over the cluster, so that a very long invoice is the
    work of many tasks.
    """
    products = F.col("products")
    short = baskets.where(F.size(products) <= BLOCK).select(products.alias("left"), products.alias("right"))
    starts = F.sequence(F.lit(1), F.size(products), F.lit(BLOCK))
    blocks = baskets.where(F.size(products) > BLOCK).withColumn("from", F.explode(starts))
    blocks = blocks.withColumn("to", F.explode(F.sequence(F.col("from"), F.size(products), F.lit(BLOCK))))
    long = blocks.select(
        F.slice(products, F.col("from"), BLOCK).alias("left"), F.slice(products, F.col("to"), BLOCK).alias("right")
    ).repartition("left", "right")
    paired = short.unionByName(long).select(F.explode("left").alias("product_a"), "right")
    return paired.select("product_a", F.explode("right").alias("product_b")).where("product_a < product_b")


def product_affinity(clean: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Support, confidence and lift of the pairs that enough invoices share.

    A pair needs ``min_support`` of all invoices, compared exactly.  No pair is more frequent
    than its products, so products below that are left out before any pair is made.  What is
    left of an invoice is short: at most the average basket divided by ``min_support``.
    Without lines there are no pairs.
    """
    share = Fraction(str(min_support))
    bought = clean.select("InvoiceNo", "StockCode").distinct().checkpoint()
    invoices = bought.select("InvoiceNo").distinct().count()
    enough = F.col("invoices") * share.denominator >= F.lit(share.numerator * invoices)
    products = bought.groupBy("StockCode").agg(F.count("*").alias("invoices")).where(enough).checkpoint()
    baskets = bought.join(products, "StockCode").groupBy("InvoiceNo")
    baskets = baskets.agg(F.array_sort(F.collect_list("StockCode")).alias("products"))
    pairs = _pairs(baskets).groupBy("product_a", "product_b").agg(F.count("*").alias("invoices")).where(enough)
    both, total = F.col("invoices"), F.lit(float(invoices))
    sold = {s: products.select(F.col("StockCode").alias(f"product_{s}"), F.col("invoices").alias(s)) for s in "ab"}
    return pairs.join(sold["a"], "product_a").join(sold["b"], "product_b").select(
        "product_a",
        "product_b",
        "invoices",
        (both / total).alias("support"),
        (both / F.col("a")).alias("confidence_ab"),
        (both / F.col("b")).alias("confidence_ba"),
        ((both / total) / ((F.col("a") / total) * (F.col("b") / total))).alias("lift"),
    )
