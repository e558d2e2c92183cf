"""When customers are active: churn by month, and distinct customers of moving periods.

A customer counts as active for a number of days after each purchase.  Purchases that
follow one another within that time form one span, so a span is two events, its begin and its
end.  Counts at any time are running sums of events; no purchase is copied to all the
days or months that it bears on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import AMOUNT

#: Customers of a day or month are summarised by a sketch of at most 2 ** 14 hashes (128 KB).
SKETCH_SIZE = 14


def active_spans(purchases: DataFrame, keys: list[str], days: int = 90) -> DataFrame:
    """One row per span: the ``keys``, its ``begins`` and ``ends``, and ``previous_end`` of the same keys.

    A purchase before the current end moves the end to ``days`` after it; one at or after it begins a new span.
    A busy customer is first reduced to one row a day.
    """
    at, length = F.col("InvoiceDate"), F.make_dt_interval(F.lit(days))
    daily = purchases.groupBy(*keys, F.to_date(at).alias("day")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    in_order = Window.partitionBy(*keys).orderBy("day")
    end_before = F.lag("last").over(in_order) + length
    begins = end_before.isNull() | (F.col("first") >= end_before)
    marked = daily.withColumn("previous_end", F.when(begins, end_before))
    marked = marked.withColumn("span", F.sum(begins.cast("int")).over(in_order))
    return marked.groupBy(*keys, "span").agg(
        F.min("first").alias("begins"), (F.max("last") + length).alias("ends"), F.max("previous_end").alias("previous_end")
    )


def _month(at: Column) -> Column:
    return F.year(at) * 12 + F.month(at) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def customer_churn(clean: DataFrame, days: int = 90) -> DataFrame:
    """Customers gained, won back and lost in every month from the first line to the last.

    ``opening`` spans began before the month and had not ended by then.  ``active`` counts a customer once who lapses
    and returns within a month; a span is longer than a month, so nobody does that twice.
    """
    spans = active_spans(clean, ["CustomerID"], days)
    started = spans.select(
        _month(F.col("begins")).alias("month"),
        F.col("previous_end").isNull().cast("bigint").alias("new_customers"),
        F.col("previous_end").isNotNull().cast("bigint").alias("returned"),
        (_month(F.col("previous_end")) == _month(F.col("begins"))).cast("bigint").alias("twice"),
    )
    ended = spans.select(_month(F.col("ends")).alias("month"), F.lit(1).cast("bigint").alias("lapsed"))
    limits = clean.agg(_month(F.min("InvoiceDate")).alias("a"), _month(F.max("InvoiceDate")).alias("b")).where("a IS NOT NULL")
    months = limits.select(F.explode(F.sequence("a", "b")).alias("month"))
    counts = ["new_customers", "returned", "lapsed", "twice"]
    events = started.unionByName(ended, allowMissingColumns=True).groupBy("month").agg(*[F.sum(c).alias(c) for c in counts])
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # a row for each month
    known = months.join(events, "month", "left").na.fill(0, counts)
    opening = F.coalesce(F.sum(F.col("new_customers") + F.col("returned") - F.col("lapsed")).over(earlier), F.lit(0))
    return known.withColumn("opening", opening).select(
        _first_day(F.col("month")).alias("month"),
        "opening",
        "new_customers",
        "returned",
        "lapsed",
        (F.col("opening") + F.col("new_customers") + F.col("returned") - F.col("twice")).alias("active"),
        F.when(F.col("opening") > 0, F.col("lapsed") / F.col("opening")).alias("churn_rate"),
    )


def rolling_active_customers(clean: DataFrame, days: int = 90) -> DataFrame:
    """Distinct customers of the last ``days`` days, this one included, for every day and country.

    Rows without a country count all countries together.
    """
    visits = clean.select("CustomerID", "Country", F.to_date("InvoiceDate").alias("day")).distinct()
    everywhere = visits.select("CustomerID", F.lit(None).cast("string").alias("Country"), "day").distinct()
    in_order = Window.partitionBy("CustomerID", "Country").orderBy("day")
    # A visit adds a customer unless the visit before still counts, and takes them away unless the next comes in time.
    gone = F.date_add("day", days)
    entry = F.when(F.coalesce(F.date_add(F.lag("day").over(in_order), days) < F.col("day"), F.lit(True)), F.col("day"))
    leave = F.when(F.coalesce(F.lead("day").over(in_order) > gone, F.lit(True)), gone)
    change = [F.struct(at.alias("day"), F.lit(n).alias("change")) for at, n in ((entry, 1), (leave, -1))]
    events = visits.unionByName(everywhere).select("Country", F.array(*change).alias("changes"))
    events = events.select("Country", F.inline("changes")).where("day IS NOT NULL")
    events = events.groupBy("Country", "day").agg(F.sum("change").alias("change"))
    limits = visits.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL")
    countries = visits.select("Country").distinct().unionByName(limits.select(F.lit(None).cast("string").alias("Country")))
    # Days without a change count as much as the day before.
    grid = countries.join(F.broadcast(limits)).select("Country", F.explode(F.sequence("a", "b")).alias("day"))
    days_known = grid.withColumn("change", F.lit(0)).unionByName(events).groupBy("Country", "day").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("Country").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a row for each day
    return (
        days_known.withColumn("customers", F.sum("change").over(so_far))
        .join(F.broadcast(limits), F.col("day") <= F.col("b"))
        .select("day", "Country", "customers")
    )


def daily_summaries(clean: DataFrame) -> DataFrame:
    """Lines, sales and a sketch of the customers of every day with sales, to be kept as a table."""
    return clean.groupBy(F.to_date("InvoiceDate").alias("day")).agg(
        F.count("*").alias("lines"),
        F.sum(F.col("TotalAmount").cast(AMOUNT)).alias("sales"),
        F.theta_sketch_agg("CustomerID", SKETCH_SIZE).alias("customers"),
    )


def date_range_customers(summaries: DataFrame) -> DataFrame:
    """Distinct and returning customers of every range of whole months, from daily summaries alone.

    Returning customers also bought before the range.  Up to 16,384 customers are counted exactly; beyond, the
    error is about 1% of the customers up to the range's end.
    """
    size = F.lit(SKETCH_SIZE)
    months = summaries.groupBy(_month(F.col("day")).alias("month")).agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales"), F.theta_union_agg("customers", size).alias("customers")
    )
    limits = months.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL")
    months = limits.select(F.explode(F.sequence("a", "b")).alias("month")).join(months, "month", "left")
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # a row for each month
    months = months.withColumn("known", F.theta_union_agg("customers", size).over(earlier))
    last = F.max("month").over(Window.partitionBy())
    starts = months.select(F.col("month").alias("start"), "known", last.alias("last"))
    ranges = starts.select("start", "known", F.explode(F.sequence("start", "last")).alias("month")).join(months.drop("known"), "month")
    within = Window.partitionBy("start").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    found = ranges.select(
        _first_day(F.col("start")).alias("range_start"),
        F.last_day(_first_day(F.col("month"))).alias("range_end"),
        F.coalesce(F.sum("lines").over(within), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("sales").over(within).cast("double"), F.lit(0.0)).alias("sales"),
        F.theta_union_agg("customers", size).over(within).alias("bought"),
        "known",
    )
    both = F.theta_sketch_estimate(F.theta_intersection("bought", "known"))
    return found.select(
        "range_start", "range_end", "lines", "sales",
        F.coalesce(F.theta_sketch_estimate("bought"), F.lit(0)).alias("customers"),
        F.coalesce(both, F.lit(0)).alias("returning_customers"),
    )
