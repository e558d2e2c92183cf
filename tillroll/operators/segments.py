"""Segment labels for cluster centres and per-customer segment reports.

Cluster centres are compared with the plain (unweighted) mean of their model's
centres.  Two labelings exist side by side, as the product has always reported
them: a six-way *type* from comparisons with the mean centre, and a six-way
*persona* from z-scores, which has no default.

Centre tables hold k rows per model, so per-model statistics use windows over
those few rows; customer tables are only ever labelled with literal
expressions built from the (bounded) centre rows, never joined to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import METRICS

# Six-way centre type, first match wins; comparisons are strict against the
# mean of the model's centres (R, F, M).
TYPE_RULES: list[tuple[str, str]] = [
    ("Best Customers", "R < mR AND F > mF AND M > mM"),
    ("Lost Customers", "R > mR AND F < mF"),
    ("Big Spenders", "R < mR AND M > mM"),
    ("Loyal Customers", "F > mF"),
    ("New Customers", "R < mR"),
]
DEFAULT_TYPE = "Average Customers"

# Persona from z-scores, first match wins, no default (null when none holds).
PERSONA_RULES: list[tuple[str, str]] = [
    ("Best Customers", "zR < -0.5 AND zF > 0.5 AND zM > 0.5"),
    ("Loyal Customers", "zR < 0 AND zF > 0 AND zM > 0"),
    ("Big Spenders", "zR < -0.5 AND zF < 0 AND zM > 0"),
    ("Lost Valuable Customers", "zR > 0.5 AND zF > 0 AND zM > 0"),
    ("Lost Customers", "zR > 0.5 AND zF < 0 AND zM < 0"),
    ("New/Low-Value Customers", "zR < 0 AND zF < 0 AND zM < 0"),
]

# Marketing action of each persona.
PERSONA_ACTIONS: dict[str, str] = {
    "Best Customers": "Reward and engage with loyalty programs",
    "Loyal Customers": "Reward and engage with loyalty programs",
    "Big Spenders": "Encourage more frequent visits with personalized offers",
    "Lost Valuable Customers": "Re-engagement campaign with special incentives",
    "Lost Customers": "Survey to understand churn reasons",
    "New/Low-Value Customers": "Nurture with entry-level promotions",
}

# Trait names by z-score (below -0.5, above +0.5); nothing in between.
TRAITS = {
    "recency_trait": ("z_recency", "Recent customers", "Less recent customers"),
    "frequency_trait": ("z_frequency", "Low frequency shoppers", "High frequency shoppers"),
    "monetary_trait": ("z_monetary", "Low spenders", "High spenders"),
}


def _chain(rules: Sequence[tuple[str, str]], default: str | None = None) -> Column:
    expr = None
    for label, cond in rules:
        expr = F.when(F.expr(cond), label) if expr is None else expr.when(F.expr(cond), label)
    return expr.otherwise(default) if default is not None else expr


def _model_window(model_col: str) -> Window:
    return Window.partitionBy(model_col)


def cluster_type(centres: DataFrame, model_col: str = "model_id") -> DataFrame:
    """Type of each centre against the unweighted mean of its model's centres.

    Centres are compared as decimals, so that the mean of equal values is that value.
    """
    w = _model_window(model_col)
    exact = {m: F.col(m).cast("decimal(30,10)") for m in METRICS}
    typed = centres.select(
        model_col,
        "Cluster",
        *[value.alias(m[0]) for m, value in exact.items()],
        *[F.avg(value).over(w).alias(f"m{m[0]}") for m, value in exact.items()],
    )
    return typed.select(model_col, "Cluster", _chain(TYPE_RULES, DEFAULT_TYPE).alias("Cluster_Type"))


def centre_zscores(centres: DataFrame, model_col: str = "model_id") -> DataFrame:
    """(centre - mean) / sample standard deviation over the model's centres; null if undefined."""
    w = _model_window(model_col)
    cols = []
    for m, z in zip(METRICS, ("z_recency", "z_frequency", "z_monetary")):
        sd = F.stddev_samp(m).over(w)
        cols.append(
            F.when(sd.isNotNull() & (sd != 0), (F.col(m) - F.avg(m).over(w)) / sd).alias(z)
        )
    return centres.select(model_col, "Cluster", *cols)


def cluster_traits(z: DataFrame, model_col: str = "model_id") -> DataFrame:
    """Recency, frequency and spend traits from the z-scores (null between -0.5 and 0.5)."""
    cols = []
    for name, (zc, low, high) in TRAITS.items():
        cols.append(
            F.when(F.col(zc) < -0.5, low).when(F.col(zc) > 0.5, high).alias(name)
        )
    return z.select(model_col, "Cluster", *cols)


def cluster_persona(z: DataFrame, model_col: str = "model_id") -> DataFrame:
    """Persona by the six ordered z-score rules; null when no rule (or a null z) matches."""
    zs = z.select(
        model_col,
        "Cluster",
        F.col("z_recency").alias("zR"),
        F.col("z_frequency").alias("zF"),
        F.col("z_monetary").alias("zM"),
    )
    return zs.select(model_col, "Cluster", _chain(PERSONA_RULES).alias("persona"))


def action_of(persona: Column) -> Column:
    expr = None
    for p, action in PERSONA_ACTIONS.items():
        expr = F.when(persona == p, action) if expr is None else expr.when(persona == p, action)
    return expr


def lookup(key: Column, mapping: dict, default=None) -> Column:
    """A CASE expression for a small, fixed mapping (cluster id -> value)."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Customers per cluster and their share of all customers (1 place)."""
    counts = labelled.groupBy("Cluster").agg(F.count("*").alias("size"))
    total = F.sum("size").over(Window.partitionBy())
    return counts.select(
        "Cluster", "size", F.round(F.col("size") * 100.0 / total, 1).alias("pct")
    )


def cluster_interpretation(centres: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per cluster of a model: size, share, centre, type, traits, persona and action.

    ``sizes`` comes from ``cluster_sizes``; a cluster without customers has size 0.
    """
    keys = ["model_id", "Cluster"]
    z = centre_zscores(centres)
    described = centres.select(*keys, *METRICS)
    for part in (cluster_type(centres), cluster_traits(z), cluster_persona(z)):
        described = described.join(part, keys)
    return described.join(sizes, "Cluster", "left").select(
        "Cluster",
        F.coalesce("size", F.lit(0)).alias("size"),
        F.coalesce(F.col("pct").cast("double"), F.lit(0.0)).alias("pct"),
        *[F.round(F.col(m).cast("decimal(38,10)"), 2).cast("double").alias(m) for m in METRICS],
        "Cluster_Type",
        *TRAITS,
        "persona",
        action_of(F.col("persona")).alias("action"),
    )


def segment_distribution(labelled: DataFrame) -> DataFrame:
    """Customers and share per cluster type; several clusters may share a type."""
    counts = labelled.groupBy("Cluster_Type").agg(F.count("*").alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select(
        "Cluster_Type", "customers", F.round(F.col("customers") * 100.0 / total, 1).alias("pct")
    )


def _mean_ignoring_nan(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.round(F.avg(F.when(~F.isnan(x), x)), 2)


def cluster_summary(labelled: DataFrame) -> DataFrame:
    """Per (Cluster, Cluster_Type): customer count and mean stored metrics (2 places).

    Means ignore null and NaN; an infinite value makes the mean infinite.
    """
    return labelled.groupBy("Cluster", "Cluster_Type").agg(
        F.count("*").alias("CustomerID"),
        *[_mean_ignoring_nan(m).alias(m) for m in METRICS],
    )
