"""Forecasts learned from what happened after earlier points in time.

A model for a cutoff is fitted to examples as of earlier times: each describes a customer
or product by what was known then, together with what followed within the horizon.  All of
that lies before the cutoff, so later sales cannot influence a forecast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.customers import whole_days
from tillroll.schemas import AMOUNT

CUTOFF, HORIZON = dt.datetime(2023, 10, 1), dt.timedelta(days=90)
#: Earlier points in time that examples are taken at, one horizon apart.
EXAMPLE_TIMES = 4


def fit_probability(examples: DataFrame, features: Sequence[str], happened: str, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant, by Newton's method.

    Every step is one pass over the examples, in which each task adds up its share of the gradient and
    the curvature.  ``ridge`` keeps the weights finite when the examples tell little; without any
    examples all weights are 0.
    """
    size = len(features) + 1
    weights = np.zeros(size)
    columns = examples.select(*features, F.col(happened).cast("double").alias("happened"))

    def sums(batches):
        total = np.zeros((size, size + 1))
        for batch in batches:
            table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            x, y = np.column_stack([table[:, :-1], np.ones(len(table))]), table[:, -1]
            p = 1 / (1 + np.exp(-x @ weights))
            total[:, :size] += (x * (p * (1 - p))[:, None]).T @ x
            total[:, size] += x.T @ (y - p)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["place", "value"])

    for _ in range(25):
        parts = columns.mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
        total = np.zeros(size * (size + 1))
        for place, value in parts:
            total[place] = value
        total = total.reshape(size, size + 1)
        step = np.linalg.solve(total[:, :size] + ridge * np.eye(size), total[:, size] - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def probability(features: Sequence[str], weights: np.ndarray) -> Column:
    """The fitted probability of a row."""
    score = F.lit(float(weights[-1]))
    for name, weight in zip(features, weights):
        score += F.col(name) * float(weight)
    return 1 / (1 + F.exp(-score))


def _as_of_times(cutoff: dt.datetime, horizon: dt.timedelta) -> Column:
    return F.array(*[F.lit(cutoff - k * horizon).cast("timestamp_ntz") for k in range(EXAMPLE_TIMES + 1)])


def repurchase_forecast(clean: DataFrame, cutoff: dt.datetime = CUTOFF, horizon: dt.timedelta = HORIZON) -> DataFrame:
    """Each earlier customer's probability of buying within ``horizon`` of ``cutoff``.

    ``bought`` tells whether it happened.  Customers are described by their recency, frequency and
    spend, the time since their first purchase, how much of it has passed since the last one compared
    with their usual gap, and their purchases in the last ``horizon``.
    """
    at, as_of, span = F.col("InvoiceDate"), F.col("as_of"), F.lit(horizon)
    amount = F.sum(F.col("TotalAmount").cast(AMOUNT)).alias("amount")
    purchases = clean.groupBy("CustomerID", "InvoiceNo", "InvoiceDate").agg(amount)
    seen = purchases.withColumn("as_of", F.explode(_as_of_times(cutoff, horizon))).where(at < as_of + span)
    before = at < as_of
    known = (
        seen.groupBy("CustomerID", "as_of")
        .agg(
            whole_days(F.max(F.when(before, at)), as_of).alias("Recency"),
            F.count_distinct(F.when(before, F.col("InvoiceNo"))).alias("Frequency"),
            F.sum(F.when(before, F.col("amount"))).cast("double").alias("Monetary"),
            whole_days(F.min(F.when(before, at)), as_of).alias("known_days"),
            F.count_if(before & (at >= as_of - span)).alias("recent"),
            F.max(~before).alias("bought"),
        )
        .where("Recency IS NOT NULL")
    )
    gap = (F.col("known_days") - F.col("Recency")) / F.col("Frequency")
    features = {
        "x_recency": F.log1p("Recency"),
        "x_frequency": F.log1p("Frequency"),
        "x_spend": F.log1p(F.greatest("Monetary", F.lit(0.0))),
        "x_known": F.log1p("known_days"),
        "x_gaps": F.log1p("Recency") - F.log1p(gap),
        "x_recent": F.log1p("recent"),
    }
    known = known.withColumns(features).checkpoint()
    now = as_of == F.lit(cutoff).cast("timestamp_ntz")
    weights = fit_probability(known.where(~now), list(features), "bought")
    return known.where(now).select(
        "CustomerID", "Recency", "Frequency", "Monetary", "bought", probability(list(features), weights).alias("probability")
    )


def fit_amount(examples: DataFrame, features: Sequence[str], amount: str, ridge: float = 1e-3) -> np.ndarray:
    """Weights of the features, none below 0, for small absolute errors of the amount.

    Least squares are repeated with each example weighted by the inverse of its last error.  Every step is one
    pass, in which each task adds up its share.
    """
    size = len(features)
    weights = np.full(size, 1 / size)
    columns = examples.select(*[F.col(c).cast("double") for c in (*features, amount)])

    def sums(batches):
        total = np.zeros((size, size + 1))
        for batch in batches:
            table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            x, y = table[:, :-1], table[:, -1]
            w = 1 / np.maximum(np.abs(y - x @ weights), 1)
            total += (x * w[:, None]).T @ table
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["place", "value"])

    for _ in range(12):
        total = np.zeros(size * (size + 1))
        for place, value in columns.mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
            total[place] = value
        total = total.reshape(size, size + 1)
        used, found = list(range(size)), np.zeros(size)
        while used:  # leave out features with weights below 0
            square = total[np.ix_(used, used)]
            part = np.linalg.solve(square + ridge * (1 + np.trace(square)) * np.eye(len(used)), total[used, size])
            if part.min() >= 0:
                found[used] = part
                break
            used.pop(int(part.argmin()))
        if np.abs(found - weights).max() < 1e-4:
            break
        weights = found
    return weights


def product_demand_forecast(clean: DataFrame, cutoff: dt.datetime = CUTOFF, horizon: dt.timedelta = HORIZON) -> DataFrame:
    """Units of every earlier product in the ``horizon`` from ``cutoff`` on, and a forecast of them.

    The forecast weighs what was sold in the same days a year earlier with what the last ``horizon`` and the last
    year let expect.  Those two are brought to the season: they grow by as much as the sales of all
    products did a year earlier.
    """
    at, as_of, span, year = F.col("InvoiceDate"), F.col("as_of"), F.lit(horizon), F.lit(dt.timedelta(days=365))
    daily = clean.groupBy("StockCode", F.date_trunc("day", at).cast("timestamp_ntz").alias("InvoiceDate"))
    daily = daily.agg(F.sum("Quantity").alias("units"))

    def sold(start: Column, end: Column) -> Column:
        return F.sum(F.when((at >= start) & (at < end), F.col("units")).otherwise(0))

    known = (
        daily.withColumn("as_of", F.explode(F.slice(_as_of_times(cutoff, horizon), 1, 3)))
        .groupBy("StockCode", "as_of")
        .agg(
            sold(as_of, as_of + span).alias("units_sold"),
            sold(as_of - year, as_of - year + span).alias("last_year"),
            sold(as_of - span, as_of).alias("lately"),
            sold(as_of - year - span, as_of - year).alias("lately_then"),
            sold(as_of - year, as_of).alias("usual"),
            F.min(at).alias("first"),
        )
        .where(F.col("first") < as_of)
    )
    totals = known.groupBy("as_of").agg(*[F.sum(c).alias(f"all_{c}") for c in ("last_year", "lately_then", "usual")])
    season = F.col("all_last_year")
    known = known.join(F.broadcast(totals), "as_of")  # a row for each time
    known = known.withColumns(
        {
            "lately": F.col("lately") * F.coalesce(F.try_divide(season, "all_lately_then"), F.lit(1.0)),
            "usual": F.col("usual") * F.coalesce(F.try_divide(season, "all_usual"), F.lit(1.0)),
        }
    ).checkpoint()
    features, now = ["last_year", "lately", "usual"], as_of == F.lit(cutoff).cast("timestamp_ntz")
    weights = fit_amount(known.where(~now), features, "units_sold")
    forecast = sum(F.col(name) * float(weight) for name, weight in zip(features, weights))
    return known.where(now).select("StockCode", "units_sold", forecast.alias("units_forecast"))
