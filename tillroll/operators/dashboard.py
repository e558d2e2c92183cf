"""Sales roll-ups over clean lines: headline totals, country, month, weekday,
hour and category tables, a country/month roll-up, top customers and the
nested dashboard record.

All roll-ups are hash aggregates with map-side combining; distinct counts are
planned by Spark as two-level aggregates, so a hot customer or country is
combined before it is shuffled.  Section lists in the dashboard record are
bounded by the number of countries, months, weekdays and hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import DAY_NAMES, exact_quotient
from tillroll.schemas import AMOUNT


def _sales() -> Column:
    return F.sum(F.col("amount")).cast("double")


_FACT_KEYS = ["Country", "CustomerID", "InvoiceNo", "InvoiceDate"]


def line_facts(clean: DataFrame) -> DataFrame:
    """Clean lines as sales facts: one row per line (``lines`` = 1) with its exact amount."""
    return clean.select(
        *_FACT_KEYS,
        F.lit(1).cast("bigint").alias("lines"),
        F.col("TotalAmount").cast(AMOUNT).alias("amount"),
    )


def invoice_facts(clean: DataFrame) -> DataFrame:
    """Sales facts pre-aggregated to (country, customer, invoice, time).

    Every dashboard section can be computed from this grain (the calendar
    columns derive from the invoice time), and it is several times smaller
    than the lines, so the bundle's distinct counts run over far fewer rows.
    """
    return clean.groupBy(*_FACT_KEYS).agg(
        F.count("*").alias("lines"), F.sum(F.col("TotalAmount").cast(AMOUNT)).alias("amount")
    )


def _summary_from_facts(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Headline totals from sales facts plus the distinct product count.

    The one-row parts are combined by a union and a final aggregate rather
    than a join.
    """
    per_invoice = facts.groupBy("InvoiceNo").agg(
        F.sum("amount").alias("amount"), F.sum("lines").alias("lines")
    )
    invoices = per_invoice.agg(
        F.count("*").alias("total_transactions"),
        F.sum("amount").cast(AMOUNT).alias("total_sales"),
        F.avg(exact_quotient(F.col("amount"), F.col("lines"))).alias("average_order_value"),
    )
    customers = facts.agg(F.count_distinct("CustomerID").alias("total_customers"))
    parts = [customers, products, invoices]
    names = ["total_customers", "total_products", "total_transactions", "total_sales", "average_order_value"]
    types = {}
    for part in parts:
        for f in part.schema.fields:
            types[f.name] = f.dataType
    aligned = [
        part.select(*[F.col(n) if n in part.columns else F.lit(None).cast(types[n]).alias(n) for n in names])
        for part in parts
    ]
    union = aligned[0].unionByName(aligned[1]).unionByName(aligned[2])
    both = union.agg(*[F.max(c).alias(c) for c in names])
    return both.select(
        F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce("total_products", F.lit(0)).cast("bigint").alias("total_products"),
        F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("total_transactions"),
        F.coalesce(F.col("total_sales"), F.lit(0)).cast("double").alias("total_sales"),
        F.col("average_order_value").cast("double").alias("average_order_value"),
        F.try_divide(F.col("total_sales").cast("double"), F.col("total_transactions")).alias("mean_invoice_total"),
    )


def _products(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count_distinct("StockCode").alias("total_products"))


def sales_summary(clean: DataFrame) -> DataFrame:
    """Distinct customers, products and invoices, sales and two per-invoice averages.

    ``average_order_value`` keeps its historical meaning, the mean over invoices
    of each invoice's mean line amount; ``mean_invoice_total`` is sales divided
    by invoices.
    """
    return _summary_from_facts(invoice_facts(clean), _products(clean))


def _by_country(facts: DataFrame) -> DataFrame:
    return facts.groupBy(F.col("Country").alias("country")).agg(
        F.sum("lines").alias("transaction_count"),
        F.count_distinct("CustomerID").alias("customer_count"),
        _sales().alias("total_sales"),
        F.count_distinct("InvoiceNo").alias("invoice_count"),
    )


def sales_by_country(clean: DataFrame) -> DataFrame:
    """Per country: lines (``transaction_count``), distinct customers, sales, distinct invoices."""
    return _by_country(invoice_facts(clean))


def sales_by_country_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``sales_by_country`` with HyperLogLog++ distinct counts (one pass, no distinct shuffle)."""
    facts = line_facts(clean)
    return facts.groupBy(F.col("Country").alias("country")).agg(
        F.sum("lines").alias("transaction_count"),
        F.approx_count_distinct("CustomerID", rsd).alias("customer_count"),
        _sales().alias("total_sales"),
        F.approx_count_distinct("InvoiceNo", rsd).alias("invoice_count"),
    )


def _by_month(facts: DataFrame) -> DataFrame:
    ts = F.col("InvoiceDate")
    return facts.groupBy(F.year(ts).alias("Year"), F.month(ts).alias("Month")).agg(
        F.sum("lines").alias("Number_of_Records"),
        _sales().alias("Sales"),
        F.count_distinct("InvoiceDate", "CustomerID").alias("Unique_Customers"),
        F.count_distinct("CustomerID").alias("Distinct_Customers"),
    )


def sales_by_month(clean: DataFrame) -> DataFrame:
    """Per (Year, Month): lines, sales, visit-based and true distinct customers.

    ``Unique_Customers`` counts distinct (InvoiceDate, CustomerID) pairs, the
    figure the dashboard has always shown; ``Distinct_Customers`` is the true
    number of customers of the month.
    """
    return _by_month(invoice_facts(clean))


def _by_weekday(facts: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return facts.groupBy(F.weekday("InvoiceDate").alias("DayOfWeek")).agg(
        F.sum("lines").alias("Number_of_Records"),
        _sales().alias("Sales"),
        F.count_distinct("CustomerID").alias("Unique_Customers"),
    ).withColumn("DayName", F.element_at(names, F.col("DayOfWeek") + 1))


def sales_by_weekday(clean: DataFrame) -> DataFrame:
    """Per weekday with sales: lines, sales, distinct customers and the short day name."""
    return _by_weekday(invoice_facts(clean))


def _by_hour(facts: DataFrame) -> DataFrame:
    return facts.groupBy(F.hour("InvoiceDate").alias("Hour")).agg(
        F.sum("lines").alias("Number_of_Records"),
        _sales().alias("Sales"),
        F.count_distinct("CustomerID").alias("Unique_Customers"),
    )


def sales_by_hour(clean: DataFrame) -> DataFrame:
    """Per hour of day with sales: lines, sales and distinct customers."""
    return _by_hour(invoice_facts(clean))


def sales_by_category(clean: DataFrame) -> DataFrame:
    """Per product category: lines, units, sales, distinct invoices and customers."""
    return clean.groupBy("ProductCategory").agg(
        F.count("*").alias("lines"),
        F.sum("Quantity").alias("units"),
        F.sum(F.col("TotalAmount").cast(AMOUNT)).cast("double").alias("sales"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def country_month_rollup(clean: DataFrame) -> DataFrame:
    """(country, Year, Month), country subtotals and the grand total in one table.

    ``customers`` is a distinct count within each grouping, not a sum of finer rows.
    """
    facts = line_facts(clean).withColumns(
        {"Year": F.year("InvoiceDate"), "Month": F.month("InvoiceDate")}
    )
    return facts.groupingSets(
        [[F.col("Country"), F.col("Year"), F.col("Month")], [F.col("Country")], []],
        "Country", "Year", "Month",
    ).agg(
        F.sum("lines").alias("lines"),
        _sales().alias("sales"),
        F.count_distinct("CustomerID").alias("customers"),
    ).select(F.col("Country").alias("country"), "Year", "Month", "lines", "sales", "customers")


def top_customers_by_country(features: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` highest-spending customers of each main country.

    A country can hold a large share of all customers, so the ranking runs in
    two stages: the top ``k`` within (country, hash bucket of the customer),
    then the top ``k`` of those few candidates per country.  No task ever holds
    more than one bucket of one country.
    """
    order = [F.col("Total_Amount").desc(), F.col("CustomerID").asc()]
    bucket = F.pmod(F.xxhash64("CustomerID"), F.lit(salt_buckets))
    local = Window.partitionBy("Country", "_bucket").orderBy(*order)
    candidates = (
        features.select("Country", "CustomerID", "Total_Amount", "Total_Transactions")
        .withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= k)
    )
    final = Window.partitionBy("Country").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select(
            "Country",
            F.col("rank").cast("int").alias("rank"),
            "CustomerID",
            F.col("Total_Amount").cast("double").alias("Monetary"),
            F.col("Total_Transactions").alias("Frequency"),
        )
    )


def _section(df: DataFrame, name: str) -> DataFrame:
    """One row holding the table as a key-ordered list of records (key first in each record)."""
    return df.agg(F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in df.columns]))).alias(name))


def dashboard_bundle(clean: DataFrame) -> DataFrame:
    """The nested dashboard record: summary, countries and the three time tables.

    Sections are computed from the invoice-grain facts (written once) and
    each list is bounded (countries, months, 7 weekdays, 24 hours), so it is
    collected into one record; the per-customer section is published
    separately because it grows with the customers.  The one-row sections are
    combined by a union and a final aggregate rather than joins.
    """
    facts = invoice_facts(clean).checkpoint()
    parts = {
        "sales_summary": _summary_from_facts(facts, _products(clean)).select(F.struct("*").alias("sales_summary")),
        "country_data": _section(_by_country(facts), "country_data"),
        "monthly": _section(_by_month(facts), "monthly"),
        "daily": _section(_by_weekday(facts), "daily"),
        "hourly": _section(_by_hour(facts), "hourly"),
    }
    names = list(parts)
    typed = []
    for name, part in parts.items():
        cols = [
            F.col(n) if n == name else F.lit(None).cast(parts[n].schema[n].dataType).alias(n) for n in names
        ]
        typed.append(part.select(*cols))
    union = typed[0]
    for t in typed[1:]:
        union = union.unionByName(t)
    one = union.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    return one.select(
        "sales_summary",
        "country_data",
        F.struct("monthly", "daily", "hourly").alias("time_analysis"),
    )
