"""End-to-end jobs, k-means properties and laws that tie the queries together."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, clustering, rfm
from tillroll.plans import from_tables
from tillroll.plans import rfm_job as jobs
from tillroll.plans import segmentation_job as seg
from tillroll.schemas import MissingColumnsError
from tillroll.sources import tables


def test_rfm_job_writes_and_replaces_outputs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="rfm-job-")
    lines = tables.invoice_lines(spark, sf0001)
    first = jobs.rfm_job(lines, out)
    n = first.rfm.count()
    again = jobs.rfm_job(lines, out)
    assert again.rfm.count() == n
    saved = spark.read.option("header", True).csv(first.outputs["customer_segments"])
    assert saved.count() == n and saved.columns[0] == "CustomerID" and len(saved.columns) == 15
    assert spark.read.json(first.outputs["rfm_records"]).count() == n
    report = spark.read.json(first.outputs["data_quality_report"]).first()
    assert report.validation_results.missing_columns == []
    dash = spark.read.json(first.outputs["dashboard"]).first()
    assert dash.sales_summary.total_customers == n


def test_rfm_job_checks_columns_before_writing(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="rfm-bad-"), "outputs")
    lines = tables.invoice_lines(spark, sf0001).drop("Country", "Quantity")
    with pytest.raises(MissingColumnsError, match="Quantity, Country"):
        jobs.rfm_job(lines, out)
    assert not os.path.exists(out)


def test_rejects_and_clean_rows_add_up(spark, odd):
    audit = {r.step: r for r in from_tables.cleaning_audit(spark, odd).collect()}
    rejects = from_tables.cleaning_rejects(spark, odd)
    per_reason = {r.reason: r["count"] for r in rejects.groupBy("reason").count().collect()}
    for step, row in audit.items():
        if step != "final":
            assert per_reason.get(step, 0) == row.rows_removed, step
    raw = tables.invoice_lines(spark, odd).count()
    assert rejects.count() + audit["final"].rows_after == raw


def test_last_month_of_history_equals_the_scores(spark, sf0001):
    clean = cleaning.clean_lines(tables.invoice_lines(spark, sf0001)).persist()
    as_of = dt.datetime(2024, 1, 1)
    hist = rfm.rfm_monthly_history(clean, [dt.datetime(2023, 7, 1), as_of]).where(
        F.col("as_of") == F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    )
    scores = rfm.rfm_scores(clean, as_of).select("CustomerID", "Recency", "Frequency", "Monetary", "RFM_Score")
    got = hist.select("CustomerID", "Recency", "Frequency", "Monetary", "RFM_Score")
    assert got.exceptAll(scores).count() == 0 and scores.exceptAll(got).count() == 0
    mid = rfm.rfm_monthly_history(clean, [dt.datetime(2023, 7, 1)])
    cut = clean.where(F.col("InvoiceDate") < F.lit("2023-07-01 00:00:00").cast("timestamp_ntz"))
    want = rfm.rfm_scores(cut, dt.datetime(2023, 7, 1)).select("CustomerID", "Recency", "Frequency", "RFM_Score")
    assert mid.select("CustomerID", "Recency", "Frequency", "RFM_Score").exceptAll(want).count() == 0


def test_snapshot_upsert_is_idempotent(spark, sf0001):
    snapshot = tables.rfm_snapshot(spark, sf0001)
    fresh = jobs.fresh_snapshot_rows(tables.invoice_lines(spark, sf0001))
    once = jobs.upsert_snapshot(snapshot, fresh)
    twice = jobs.upsert_snapshot(once, fresh)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    ids = snapshot.select("CustomerID").union(fresh.select("CustomerID")).distinct().count()
    assert once.count() == ids
    kept = once.join(fresh.select("CustomerID"), "CustomerID", "left_anti")
    assert kept.exceptAll(snapshot).count() == 0


def test_migration_counts_every_customer_once(spark, sf0001):
    mig = from_tables.rfm_migration(spark, sf0001)
    snapshot = tables.rfm_snapshot(spark, sf0001).select("CustomerID")
    fresh = from_tables.rfm_scores(spark, sf0001).select("CustomerID")
    total = snapshot.union(fresh).distinct().count()
    assert mig.agg(F.sum("customers")).first()[0] == total


def _blobs(spark, n=300, seed=5):
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0, 0.0], [10.0, 0.0, 0.0], [0.0, 10.0, 5.0]])
    rows = []
    for i in range(n):
        c = centres[i % 3]
        p = c + rng.normal(0, 0.5, 3)
        rows.append((f"c{i}", *map(float, p)))
    return spark.createDataFrame(rows, "CustomerID string, Recency_scaled double, Frequency_scaled double, Monetary_scaled double")


def test_kmeans_recovers_blobs_and_reaches_a_fixed_point(spark):
    points = _blobs(spark).persist()
    best = clustering.fit_kmeans(points, k=3, n_init=5)
    got = sorted(tuple(np.round(c)) for c in best.centres)
    assert got == [(0.0, 0.0, 0.0), (0.0, 10.0, 5.0), (10.0, 0.0, 0.0)]
    labelled = clustering.label_points(points, [list(c) for c in best.centres]).toPandas()
    for i, c in enumerate(best.centres):
        members = labelled[labelled["Cluster"] == i][clustering.SCALED].to_numpy()
        assert np.allclose(members.mean(axis=0), c, atol=1e-6)
    assert int(best.sizes.sum()) == 300 and (best.sizes > 0).all()


def test_elbow_curve_k1_is_exact_and_falls(spark):
    points = _blobs(spark).persist()
    curve = {r.k: r.inertia for r in clustering.elbow_curve(points, max_k=5, n_init=3).collect()}
    x = points.toPandas()[clustering.SCALED].to_numpy()
    assert curve[1] == pytest.approx(((x - x.mean(axis=0)) ** 2).sum())
    assert curve[3] < curve[2] < curve[1]


def test_segmentation_job_labels_every_row(spark, sf0001):
    snapshot = tables.rfm_snapshot(spark, sf0001)
    out = tempfile.mkdtemp(prefix="segments-")
    result = seg.segmentation_job(snapshot, out, k=3, n_init=3)
    rows = result.clustered.toPandas()
    assert len(rows) == snapshot.count() and rows["Cluster"].notna().all()
    assert set(rows["Cluster"]) == {0, 1, 2}
    summary = spark.read.option("header", True).csv(result.outputs["cluster_summary"])
    assert summary.count() == result.summary.count()


def test_saved_model_distances_are_nearest(spark, sf0001):
    scored = from_tables.score_with_saved_model(spark, sf0001).toPandas()
    model = seg.load_model(tables.segment_models(spark, sf0001), 2)
    med = clustering.metric_medians(tables.rfm_snapshot(spark, sf0001))
    centres = np.array([
        [(v - c) / s for v, c, s in zip(cen, model.scaling.center, model.scaling.scale)] for cen in model.centres
    ])
    for _, row in scored.head(200).iterrows():
        p = []
        for m, c, s in zip(("Recency", "Frequency", "Monetary"), model.scaling.center, model.scaling.scale):
            v = row[m]
            v = med[m] if v is None or not np.isfinite(v) else v
            p.append((v - c) / s)
        d = np.sqrt(((centres - np.array(p)) ** 2).sum(axis=1))
        assert row["Cluster"] == model.clusters[int(d.argmin())]
        assert row["distance"] == pytest.approx(d.min())
