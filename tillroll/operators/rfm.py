"""Recency, frequency and monetary (RFM) metrics, 1-to-4 scores and summaries.

Scores follow the retail convention of this product: **1 is best** on every
axis, so 111 is the best customer.  A metric's bin comes from five edges (min,
Q1, median, Q3, max): ``bin = 1 + [x > e1] + [x > e2] + [x > e3]``.  When any two
edges coincide, the whole column switches to four equal-width bins over
min..max; a constant column sits in bin 2.  Recency scores its bin; frequency
and monetary score ``5 - bin``.

The customer table is persisted because its quartiles take two small jobs
before the scores are attached; the edges are literals in the final plan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.config import AS_OF
from tillroll.functions import round_half_away
from tillroll.operators.customers import customer_features_exact, whole_days
from tillroll.operators.quantiles import (
    ColumnQuantiles,
    approx_quantiles,
    bin_of,
    exact_quantiles,
    grouped_exact_quantiles,
    score_edges,
)
from tillroll.schemas import METRICS, RFM_COLUMNS, SAVED_RFM_COLUMNS


def as_of_literal(as_of: _dt.datetime | str = AS_OF) -> Column:
    """A zone-less timestamp literal (never the wall clock)."""
    text = as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def recency(clean: DataFrame, as_of: _dt.datetime | str = AS_OF) -> DataFrame:
    """Whole days from each customer's last purchase to ``as_of``, rounded down."""
    return clean.groupBy("CustomerID").agg(
        whole_days(F.max("InvoiceDate"), as_of_literal(as_of)).alias("Recency")
    )


def score_columns(edges: dict[str, tuple | None]) -> dict[str, Column]:
    """R/F/M scores and the three-digit code from per-metric inner edges."""
    r = bin_of(F.col("Recency"), edges["Recency"]).cast("bigint")
    f = (F.lit(5) - bin_of(F.col("Frequency"), edges["Frequency"])).cast("bigint")
    m = (F.lit(5) - bin_of(F.col("Monetary"), edges["Monetary"])).cast("bigint")
    return {
        "R_score": r,
        "F_score": f,
        "M_score": m,
        "RFM_Score": (r * 100 + f * 10 + m).cast("bigint"),
    }


def metric_quantiles(
    metrics: DataFrame, *, approximate: bool = False, accuracy: int | None = None
) -> dict[str, ColumnQuantiles]:
    if approximate:
        return approx_quantiles(metrics, METRICS, accuracy=accuracy or 10_000)
    return exact_quantiles(metrics, METRICS)


def score_metrics(
    metrics: DataFrame, *, approximate: bool = False, accuracy: int | None = None
) -> DataFrame:
    """Attach R/F/M scores to a table holding Recency, Frequency and Monetary."""
    qs = metric_quantiles(metrics, approximate=approximate, accuracy=accuracy)
    edges = {m: score_edges(qs[m]) for m in METRICS}
    return metrics.withColumns(score_columns(edges))


def rfm_metrics_exact(clean: DataFrame, as_of: _dt.datetime | str = AS_OF) -> DataFrame:
    """Customer features plus Recency/Frequency/Monetary, spend as exact decimals."""
    features = customer_features_exact(clean)
    return features.select(
        "CustomerID",
        whole_days(F.col("LastPurchaseDate"), as_of_literal(as_of)).alias("Recency"),
        F.col("Total_Transactions").alias("Frequency"),
        F.col("Total_Amount").alias("Monetary"),
        "Total_Items",
        "Unique_Products",
        "Country",
        "Avg_Transaction_Value",
        "LastPurchaseDate",
        "FirstPurchaseDate",
        "Customer_Lifetime_Days",
    )


def rfm_table(
    clean: DataFrame,
    as_of: _dt.datetime | str = AS_OF,
    *,
    approximate: bool = False,
) -> DataFrame:
    """Scored customers with every feature column (spend still exact decimals)."""
    metrics = rfm_metrics_exact(clean, as_of).checkpoint()
    return score_metrics(metrics, approximate=approximate)


def publish_rfm(scored: DataFrame) -> DataFrame:
    """The 13-column RFM table: doubles for money, dates as yyyy-MM-dd text."""
    return scored.select(
        "CustomerID",
        "Recency",
        "Frequency",
        F.col("Monetary").cast("double").alias("Monetary"),
        "R_score",
        "F_score",
        "M_score",
        "RFM_Score",
        F.date_format("LastPurchaseDate", "yyyy-MM-dd").alias("LastPurchaseDate"),
        F.date_format("FirstPurchaseDate", "yyyy-MM-dd").alias("FirstPurchaseDate"),
        "Customer_Lifetime_Days",
        (F.col("Monetary").cast("double") / F.col("Frequency")).alias("Avg_Transaction_Value"),
        "Country",
    )


def rfm_scores(clean: DataFrame, as_of: _dt.datetime | str = AS_OF) -> DataFrame:
    """Per-customer RFM metrics, 1-to-4 scores (1 best) and the RFM code."""
    return publish_rfm(rfm_table(clean, as_of))


def rfm_scores_approx(clean: DataFrame, as_of: _dt.datetime | str = AS_OF, accuracy: int = 10_000) -> DataFrame:
    """As ``rfm_scores`` with one-pass approximate quartile edges (rank error <= n/accuracy)."""
    metrics = rfm_metrics_exact(clean, as_of).checkpoint()
    scored = score_metrics(metrics, approximate=True, accuracy=accuracy)
    return scored.select(
        "CustomerID", "Recency", "Frequency", F.col("Monetary").cast("double").alias("Monetary"),
        "R_score", "F_score", "M_score", "RFM_Score",
    )


def rfm_metrics(rfm: DataFrame) -> DataFrame:
    """The three metrics per customer, without scores (input to custom segmentations)."""
    return rfm.select("CustomerID", *METRICS)


def rfm_records(rfm: DataFrame) -> DataFrame:
    """Customer section of the dashboard: metrics and the three scores."""
    return rfm.select("CustomerID", *METRICS, "R_score", "F_score", "M_score")


def rfm_summary(rfm: DataFrame) -> DataFrame:
    """Mean, min and max of each metric (2 places, half away from zero) and the customer count."""
    dec = T.DecimalType(38, 6)
    aggs = [F.count("*").alias("customers")]
    for m in METRICS:
        x = F.col(m).cast(dec)
        aggs += [
            F.avg(x).alias(f"{m}_mean"),
            F.min(x).alias(f"{m}_min"),
            F.max(x).alias(f"{m}_max"),
        ]
    one = rfm.agg(*aggs)
    rows = [
        F.struct(
            F.lit(m).alias("metric"),
            round_half_away(F.col(f"{m}_mean"), 2).alias("mean"),
            round_half_away(F.col(f"{m}_min"), 2).alias("min"),
            round_half_away(F.col(f"{m}_max"), 2).alias("max"),
            F.col("customers").alias("customers"),
        )
        for m in METRICS
    ]
    return one.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------------------
# Segments from score combinations

_STAT_COLUMNS = [
    (m, stat) for m in METRICS for stat in ("mean", "min", "max")
]


def _metric_stats() -> list[Column]:
    out = []
    for m, stat in _STAT_COLUMNS:
        x = F.col(m).cast("double")
        fn = {"mean": F.avg, "min": F.min, "max": F.max}[stat]
        out.append(fn(x).alias(f"{m.lower()}_{stat}"))
    return out


SCORE_PAIRS = [("FM", "F_score", "M_score"), ("RM", "R_score", "M_score"), ("RF", "R_score", "F_score")]


def score_pair_groups(rfm: DataFrame) -> DataFrame:
    """Customers and metric statistics per score pair (FM, RM, RF), as grouping sets."""
    sets = [[F.col(a), F.col(b)] for _, a, b in SCORE_PAIRS]
    grouped = rfm.groupingSets(sets, "R_score", "F_score", "M_score").agg(
        F.grouping_id("R_score", "F_score", "M_score").alias("_gid"),
        F.count("*").alias("customers"),
        *_metric_stats(),
    )
    # grouping_id bits are (R, F, M), 1 where the column is rolled up.
    pair = (
        F.when(F.col("_gid") == 4, "FM").when(F.col("_gid") == 2, "RM").when(F.col("_gid") == 1, "RF")
    )
    first = F.when(F.col("_gid") == 4, F.col("F_score")).otherwise(F.col("R_score"))
    second = F.when(F.col("_gid") == 1, F.col("F_score")).otherwise(F.col("M_score"))
    return grouped.select(
        pair.alias("pair"),
        F.concat_ws("_", F.lit("Group"), first.cast("string"), second.cast("string")).alias("grp"),
        "customers",
        *[f"{m.lower()}_{s}" for m, s in _STAT_COLUMNS],
    )


# Named segments from recency and monetary scores, first match wins.  These are
# the names the product has always reported; with 1 as the best score they read
# backwards, which is why the rules are a parameter.
DEFAULT_SEGMENT_RULES: list[tuple[str, str]] = [
    ("Lost", "R_score <= 2"),
    ("At Risk", "R_score = 3 AND M_score = 4"),
    ("Cannot Lose Them", "R_score = 3"),
    ("Champions", "R_score = 4 AND M_score = 4"),
    ("Loyal", "R_score = 4"),
]


def segment_of(rules: Sequence[tuple[str, str]] = DEFAULT_SEGMENT_RULES) -> Column:
    expr = None
    for name, cond in rules:
        expr = F.when(F.expr(cond), name) if expr is None else expr.when(F.expr(cond), name)
    return expr


def named_score_segments(rfm: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_SEGMENT_RULES) -> DataFrame:
    """Customers and metric statistics per named segment (rules are SQL conditions)."""
    return (
        rfm.withColumn("segment", segment_of(rules))
        .where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count("*").alias("customers"), *_metric_stats())
    )


# ---------------------------------------------------------------------------
# Rescoring a saved table


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become null; other values unchanged."""
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), c)


def quartile_score(snapshot: DataFrame) -> DataFrame:
    """Rescore a saved table's Recency, Frequency and Monetary into 1-to-4 scores.

    Missing, NaN and infinite values get a null score and take no part in the
    edges.  Doubles are compared as the exact decimals they print as (six
    places; magnitudes beyond 1e32 count as missing).
    """
    dec = T.DecimalType(38, 6)
    metrics = snapshot.select(
        "CustomerID", *[finite_or_null(F.col(m)).try_cast(dec).alias(m) for m in METRICS]
    ).checkpoint()
    return score_metrics(metrics).select("CustomerID", "R_score", "F_score", "M_score", "RFM_Score")


# ---------------------------------------------------------------------------
# Month-start history


def month_starts(first: _dt.date, last: _dt.date) -> list[_dt.datetime]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(_dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


DEFAULT_HISTORY = month_starts(_dt.date(2022, 2, 1), _dt.date(2024, 1, 1))


def rfm_monthly_history(clean: DataFrame, as_of_values: Sequence[_dt.datetime] = DEFAULT_HISTORY) -> DataFrame:
    """RFM metrics and scores of every customer as of each month start.

    Lines are first reduced to one row per (customer, invoice, month) partial;
    each partial is then copied to every later ``as_of`` (at most one per
    month start, so the copies are bounded by the history length, not by line
    counts) and re-aggregated per (as_of, customer).  Quartiles are taken per
    ``as_of`` over that date's customers.
    """
    cutoffs = F.array(*[as_of_literal(a) for a in sorted(as_of_values)])
    partial = clean.groupBy("CustomerID", "InvoiceNo").agg(
        F.min("InvoiceDate").alias("first_seen"),
        F.max("InvoiceDate").alias("last_seen"),
    )
    per_month = clean.groupBy(
        "CustomerID", F.date_trunc("month", "InvoiceDate").alias("month")
    ).agg(
        F.sum(F.col("TotalAmount").cast("decimal(38,4)")).alias("amount"),
        F.max("InvoiceDate").alias("last_line"),
    )
    # Every cutoff strictly after the line month holds that month's lines
    # (cutoffs are month starts, so "InvoiceDate < as_of" is "month < as_of").
    spend = per_month.select(
        "CustomerID", "amount", "last_line",
        F.explode(F.filter(cutoffs, lambda a: a > F.col("month"))).alias("as_of"),
    ).groupBy("as_of", "CustomerID").agg(
        F.sum("amount").alias("Monetary"), F.max("last_line").alias("last_purchase")
    )
    invoices = partial.select(
        "CustomerID", F.explode(F.filter(cutoffs, lambda a: a > F.col("first_seen"))).alias("as_of")
    ).groupBy("as_of", "CustomerID").agg(F.count("*").alias("Frequency"))
    metrics = (
        spend.join(invoices, ["as_of", "CustomerID"])
        .select(
            "as_of",
            "CustomerID",
            whole_days(F.col("last_purchase"), F.col("as_of")).alias("Recency"),
            "Frequency",
            "Monetary",
        )
        .checkpoint()
    )
    qs = grouped_exact_quantiles(metrics, "as_of", METRICS)
    # Edges per as_of become one CASE per score: a bounded number of literals.
    scores = {"R_score": None, "F_score": None, "M_score": None}
    for a, per_metric in qs.items():
        edges = {m: score_edges(per_metric[m]) for m in METRICS}
        cols = score_columns(edges)
        is_a = F.col("as_of") == as_of_literal(a)
        for k in scores:
            scores[k] = F.when(is_a, cols[k]) if scores[k] is None else scores[k].when(is_a, cols[k])
    if scores["R_score"] is None:
        scores = {k: F.lit(None).cast("bigint") for k in scores}
    r, f, m = (scores[k].cast("bigint") for k in ("R_score", "F_score", "M_score"))
    return metrics.select(
        "as_of",
        "CustomerID",
        "Recency",
        "Frequency",
        F.col("Monetary").cast("double").alias("Monetary"),
        r.alias("R_score"),
        f.alias("F_score"),
        m.alias("M_score"),
        (r * 100 + f * 10 + m).alias("RFM_Score"),
    )


# ---------------------------------------------------------------------------
# Saved table


def saved_rfm_table(scored: DataFrame) -> DataFrame:
    """The fifteen saved columns, all text: plain integers, money to 2 places, dates."""
    from tillroll.functions import fixed_decimal_text, whole_number_text

    ints = ["Frequency", "Total_Items", "Unique_Products", "Customer_Lifetime_Days", "Recency",
            "R_score", "F_score", "M_score", "RFM_Score"]
    cols = {}
    for c in SAVED_RFM_COLUMNS:
        if c in ints:
            cols[c] = whole_number_text(F.col(c))
        elif c in ("Monetary", "Avg_Transaction_Value"):
            cols[c] = fixed_decimal_text(F.col(c), 2)
        elif c in ("LastPurchaseDate", "FirstPurchaseDate"):
            cols[c] = F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))
        else:
            cols[c] = F.col(c).cast("string")
    return scored.select(*[cols[c].alias(c) for c in SAVED_RFM_COLUMNS])


__all__ = [
    "RFM_COLUMNS",
    "as_of_literal",
    "named_score_segments",
    "publish_rfm",
    "quartile_score",
    "recency",
    "rfm_monthly_history",
    "rfm_records",
    "rfm_scores",
    "rfm_scores_approx",
    "rfm_summary",
    "rfm_table",
    "saved_rfm_table",
    "score_pair_groups",
]
