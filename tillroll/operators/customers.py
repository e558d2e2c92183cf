"""Per-customer aggregates over clean lines: behaviour profile and RFM features.

Every function here groups by ``CustomerID`` with partial (map-side)
aggregation, so a wholesale account holding a large share of the lines is
combined inside each map task before the shuffle.  Distinct counts are planned
by Spark as a two-level aggregate on (customer, value), which is skew-safe for
the same reason.  Favourite weekday, hour and country are a (customer, value)
count followed by a ``min_by`` pick, with ties going to the smallest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import exact_quotient
from tillroll.operators.ordering import in_order
from tillroll.schemas import AMOUNT, require_columns

_DAY_US = 86_400_000_000


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded toward minus infinity."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(_DAY_US)).cast("bigint")


def _money_sum(c: str) -> Column:
    return F.sum(F.col(c).cast(AMOUNT))


# ---------------------------------------------------------------------------
# Behaviour profile


def customer_totals(clean: DataFrame) -> DataFrame:
    """Lines, spend, last purchase date and distinct products per customer."""
    require_columns(clean, ["CustomerID", "TotalAmount", "InvoiceDate", "StockCode"], "clean lines")
    return clean.groupBy("CustomerID").agg(
        F.count("*").alias("Total_Transactions"),
        _money_sum("TotalAmount").cast("double").alias("TotalAmount"),
        F.to_date(F.max("InvoiceDate")).alias("LastPurchaseDate"),
        F.count_distinct("StockCode").alias("Unique_Products_Purchased"),
    )


def most_frequent(clean: DataFrame, col: str) -> DataFrame:
    """Per customer, the value of ``col`` on the most lines; ties go to the smallest value.

    (customer, value) line counts combine map-side; the pick is a ``min_by``
    over the few values of each customer, so a hot customer stays cheap.
    """
    counts = clean.groupBy("CustomerID", col).agg(F.count("*").alias("n"))
    return counts.groupBy("CustomerID").agg(
        F.min_by(col, F.struct((-F.col("n")).alias("neg_n"), F.col(col))).alias(col)
    )


def favorite_weekday(clean: DataFrame) -> DataFrame:
    """The weekday with the most lines of each customer; ties go to the smaller day."""
    return most_frequent(clean, "DayOfWeek")


def favorite_hour(clean: DataFrame) -> DataFrame:
    """The hour with the most lines of each customer; ties go to the earlier hour."""
    return most_frequent(clean, "Hour")


def customer_profile(clean: DataFrame) -> DataFrame:
    """Totals, last purchase, distinct products, favourite weekday and hour.

    Every customer of the clean lines has all five parts, so the one-to-one
    joins on CustomerID neither drop nor fill rows.
    """
    totals = customer_totals(clean)
    return (
        totals.join(favorite_weekday(clean), "CustomerID")
        .join(favorite_hour(clean), "CustomerID")
        .select(
            "CustomerID",
            "Total_Transactions",
            "TotalAmount",
            "LastPurchaseDate",
            "Unique_Products_Purchased",
            "DayOfWeek",
            "Hour",
        )
    )


# ---------------------------------------------------------------------------
# RFM features


def customer_aggregates(clean: DataFrame) -> DataFrame:
    """Distinct invoices, spend, units and distinct products per customer."""
    return clean.groupBy("CustomerID").agg(
        F.count_distinct("InvoiceNo").alias("Total_Transactions"),
        _money_sum("TotalAmount").cast("double").alias("Total_Amount"),
        F.sum("Quantity").alias("Total_Items"),
        F.count_distinct("StockCode").alias("Unique_Products"),
    )


def spend_ranking(clean: DataFrame) -> DataFrame:
    """Place of every customer by spend, and the sales of all customers up to it.

    Equal amounts go by CustomerID.  Amounts are exact decimals until the end, so the last
    share is exactly 1.
    """
    spent = clean.groupBy("CustomerID").agg(_money_sum("TotalAmount").alias("spent"))
    ranked = in_order(spent, F.desc("spent"), "CustomerID", value="spent")
    total = float(ranked.agg(F.max("running")).first()[0] or 0)
    return ranked.select(
        "CustomerID",
        F.col("spent").cast("double").alias("Monetary"),
        (F.col("place") + 1).alias("spend_rank"),
        F.col("running").cast("double").alias("cumulative_sales"),
        (F.col("running").cast("double") / F.lit(total)).alias("cumulative_share"),
    )


def customer_main_country(clean: DataFrame) -> DataFrame:
    """Most frequent (clean) country of each customer; ties to the smallest text."""
    return main_country(clean)


def avg_transaction_value(clean: DataFrame) -> DataFrame:
    """Total spend divided by the number of distinct invoices, not rounded."""
    return clean.groupBy("CustomerID").agg(
        (_money_sum("TotalAmount").cast("double") / F.count_distinct("InvoiceNo")).alias("Avg_Transaction_Value")
    )


def purchase_span(clean: DataFrame) -> DataFrame:
    """First and last purchase time and the whole days between them."""
    return (
        clean.groupBy("CustomerID")
        .agg(
            F.min("InvoiceDate").alias("FirstPurchaseDate"),
            F.max("InvoiceDate").alias("LastPurchaseDate"),
        )
        .withColumn("Customer_Lifetime_Days", whole_days(F.col("FirstPurchaseDate"), F.col("LastPurchaseDate")))
    )


FEATURE_COLUMNS = [
    "CustomerID",
    "Total_Transactions",
    "Total_Amount",
    "Total_Items",
    "Unique_Products",
    "Country",
    "Avg_Transaction_Value",
    "LastPurchaseDate",
    "FirstPurchaseDate",
    "Customer_Lifetime_Days",
]


def main_country(clean: DataFrame) -> DataFrame:
    """Most frequent country per customer (ties to the smallest text in code-point order)."""
    return most_frequent(clean, "Country")


def customer_features_exact(clean: DataFrame) -> DataFrame:
    """The ten feature columns, with spend kept as an exact decimal.

    Built from three small pre-aggregates joined one-to-one on CustomerID:
    per (customer, invoice) totals, per (customer, product) pairs and per
    (customer, country) counts.  Each pre-aggregate combines map-side, so a hot
    customer never reaches one task as raw lines, and no aggregate needs
    Spark's row expansion for several distinct counts.  ``Total_Amount`` and
    ``Avg_Transaction_Value`` stay decimals so downstream edges and rounding are
    exact; ``customer_features`` publishes doubles.
    """
    require_columns(
        clean,
        ["CustomerID", "InvoiceNo", "StockCode", "Quantity", "TotalAmount", "InvoiceDate", "Country"],
        "clean lines",
    )
    per_invoice = clean.groupBy("CustomerID", "InvoiceNo").agg(
        _money_sum("TotalAmount").alias("amount"),
        F.sum("Quantity").alias("items"),
        F.max("InvoiceDate").alias("last"),
        F.min("InvoiceDate").alias("first"),
    )
    totals = per_invoice.groupBy("CustomerID").agg(
        F.count("*").alias("Total_Transactions"),
        F.sum("amount").alias("Total_Amount"),
        F.sum("items").alias("Total_Items"),
        F.max("last").alias("LastPurchaseDate"),
        F.min("first").alias("FirstPurchaseDate"),
    )
    products = (
        clean.select("CustomerID", "StockCode")
        .distinct()
        .groupBy("CustomerID")
        .agg(F.count("*").alias("Unique_Products"))
    )
    joined = totals.join(products, "CustomerID").join(main_country(clean), "CustomerID")
    return joined.select(
        "CustomerID",
        "Total_Transactions",
        F.col("Total_Amount").cast(AMOUNT).alias("Total_Amount"),
        "Total_Items",
        "Unique_Products",
        "Country",
        exact_quotient(F.col("Total_Amount"), F.col("Total_Transactions")).alias("Avg_Transaction_Value"),
        "LastPurchaseDate",
        "FirstPurchaseDate",
        whole_days(F.col("FirstPurchaseDate"), F.col("LastPurchaseDate")).alias("Customer_Lifetime_Days"),
    )


def customer_features(clean: DataFrame) -> DataFrame:
    """Ten-column customer feature table (aggregates, main country, value, span)."""
    return customer_features_exact(clean).withColumns(
        {
            "Total_Amount": F.col("Total_Amount").cast("double"),
            "Avg_Transaction_Value": F.col("Total_Amount").cast("double") / F.col("Total_Transactions"),
        }
    )
