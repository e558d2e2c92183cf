"""Batch jobs from the saved RFM table to customer segments.

``segmentation_job`` imputes and scales the metrics, chooses k by the elbow
rule unless one is given, fits k-means (best of several starts) and labels
every snapshot row with its cluster, cluster type and centre.

``score_with_saved_model`` labels customers with a previously fitted model
(centres and scaling stored in the segment models table) instead of fitting.

Centre tables have k rows, so their values are turned into literal
expressions; customer rows are never joined to them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import clustering, segments
from tillroll.schemas import METRICS, SAVED_RFM_COLUMNS, require_columns
from tillroll.sources import sinks

MODEL_COLUMNS = [
    "model_id", "Cluster", "Recency", "Frequency", "Monetary",
    "median_recency", "iqr_recency", "median_frequency", "iqr_frequency",
    "median_monetary", "iqr_monetary",
]
MAX_CENTRES = 1000


@dataclass
class SavedModel:
    model_id: int
    clusters: list[int]
    centres: list[list[float]]
    scaling: clustering.Scaling


def load_model(models: DataFrame, model_id: int) -> SavedModel:
    """Centres and scaling of one saved model (its k rows; copies of a row collapse)."""
    require_columns(models, MODEL_COLUMNS, "segment models")
    rows = (
        models.where(F.col("model_id") == F.lit(model_id))
        .select(*MODEL_COLUMNS)
        .dropDuplicates(["model_id", "Cluster"])
        .orderBy("Cluster")
        .take(MAX_CENTRES + 1)
    )
    if not rows:
        raise ValueError(f"no segment model {model_id}")
    if len(rows) > MAX_CENTRES:
        raise ValueError(f"model {model_id} has more than {MAX_CENTRES} centres")
    first = rows[0]
    scaling = clustering.Scaling(
        (first["median_recency"], first["median_frequency"], first["median_monetary"]),
        tuple(v if v else 1.0 for v in (first["iqr_recency"], first["iqr_frequency"], first["iqr_monetary"])),
    )
    return SavedModel(
        model_id,
        [int(r["Cluster"]) for r in rows],
        [[float(r[m]) for m in METRICS] for r in rows],
        scaling,
    )


def centre_types(spark: SparkSession, clusters: list[int], centres: list[list[float]]) -> dict[int, str]:
    """Cluster_Type of each centre of one model (k rows)."""
    table = spark.createDataFrame(
        [(0, c, *v) for c, v in zip(clusters, centres)],
        "model_id bigint, Cluster bigint, Recency double, Frequency double, Monetary double",
    )
    return {r["Cluster"]: r["Cluster_Type"] for r in segments.cluster_type(table).collect()}


def _attach(rows: DataFrame, clusters: list[int], centres: list[list[float]], types: dict[int, str]) -> DataFrame:
    key = F.col("Cluster")
    return rows.withColumns(
        {
            "Cluster_Type": segments.lookup(key, types),
            "Cluster_Avg_Recency": segments.lookup(key, {c: v[0] for c, v in zip(clusters, centres)}),
            "Cluster_Avg_Frequency": segments.lookup(key, {c: v[1] for c, v in zip(clusters, centres)}),
            "Cluster_Avg_Monetary": segments.lookup(key, {c: v[2] for c, v in zip(clusters, centres)}),
        }
    )


def score_with_saved_model(snapshot: DataFrame, models: DataFrame, model_id: int = 2) -> DataFrame:
    """Every snapshot row with its nearest centre of a saved model, type and centre values."""
    require_columns(snapshot, SAVED_RFM_COLUMNS, "snapshot")
    model = load_model(models, model_id)
    point = clustering.scaled_point(clustering.metric_medians(snapshot), model.scaling)
    scaled_centres = [
        [(v - c) / s for v, c, s in zip(cen, model.scaling.center, model.scaling.scale)]
        for cen in model.centres
    ]
    best = clustering.nearest(point, scaled_centres)
    ids = F.array(*[F.lit(i) for i in model.clusters])
    labelled = snapshot.select(*SAVED_RFM_COLUMNS).withColumns(
        {
            "model_id": F.lit(model_id).cast("bigint"),
            "Cluster": F.element_at(ids, best["cluster"] + 1).cast("bigint"),
            "distance": F.sqrt(best["d2"]),
        }
    )
    types = centre_types(snapshot.sparkSession, model.clusters, model.centres)
    return _attach(labelled, model.clusters, model.centres, types)


def persona_actions(scored: DataFrame, models: DataFrame, model_id: int = 2) -> DataFrame:
    """Per customer: cluster, persona of its cluster and the matching marketing action."""
    model = load_model(models, model_id)
    spark = scored.sparkSession
    table = spark.createDataFrame(
        [(model_id, c, *v) for c, v in zip(model.clusters, model.centres)],
        "model_id bigint, Cluster bigint, Recency double, Frequency double, Monetary double",
    )
    personas = {
        r["Cluster"]: r["persona"] for r in segments.cluster_persona(segments.centre_zscores(table)).collect()
    }
    persona = segments.lookup(F.col("Cluster"), {k: v for k, v in personas.items() if v is not None})
    return scored.select(
        "CustomerID", "Cluster", persona.alias("persona")
    ).withColumn("action", segments.action_of(F.col("persona")))


@dataclass
class SegmentationResult:
    clustered: DataFrame
    summary: DataFrame
    k: int
    inertias: dict[int, float] | None
    outputs: dict[str, str]


def segmentation_job(
    snapshot: DataFrame,
    output_dir: str | None = None,
    *,
    k: int | None = None,
    max_k: int = 10,
    n_init: int = 10,
    seed: int = 42,
    rule: str = "min",
) -> SegmentationResult:
    """Saved RFM table to k-means clusters with type labels; writes both CSV outputs."""
    require_columns(snapshot, ["CustomerID", *METRICS], "RFM table")
    medians = clustering.metric_medians(snapshot)
    imputed = clustering.impute_median(snapshot, medians=medians)
    scaling = clustering.fit_scaling(imputed)
    points = clustering.spread_points(clustering.robust_scale(imputed, scaling))
    points = points.checkpoint()
    inertias = None
    if k is None:
        inertias, best = clustering.elbow_inertias(points, max_k, n_init, seed)
        k = clustering.choose_k(inertias, rule)
        run = best[k]
        order = sorted(range(run.k), key=lambda i: tuple(run.centres[i]))
        run.centres = run.centres[order]
    else:
        run = clustering.fit_kmeans(points, k, n_init, seed)
    centres_scaled = [list(map(float, c)) for c in run.centres]
    centres = [scaling.invert(c) for c in centres_scaled]
    clusters = list(range(len(centres)))
    # Each row is labelled from its own (imputed, scaled) metrics: no join back.
    best = clustering.nearest(clustering.scaled_point(medians, scaling), centres_scaled)
    keep = [c for c in SAVED_RFM_COLUMNS if c in snapshot.columns]
    extra = [c for c in snapshot.columns if c not in keep]
    clustered = snapshot.select(*keep, *extra).withColumn("Cluster", best["cluster"].cast("bigint"))
    types = centre_types(snapshot.sparkSession, clusters, centres)
    clustered = _attach(clustered, clusters, centres, types).checkpoint()
    summary = segments.cluster_summary(clustered)
    outputs: dict[str, str] = {}
    if output_dir:
        base = output_dir.rstrip("/")
        outputs["customer_clusters"] = sinks.write_csv(clustered, f"{base}/customer_clusters")
        outputs["cluster_summary"] = sinks.write_csv(summary, f"{base}/cluster_summary")
    return SegmentationResult(clustered, summary, k, inertias, outputs)
