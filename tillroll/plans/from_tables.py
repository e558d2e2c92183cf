"""Every report and job of the package, run over a folder of the retail tables.

Each function takes a Spark session and a folder holding ``invoice_lines``,
``line_feed``, ``export_files``, ``rfm_snapshot`` and ``segment_models`` (one
Parquet dataset each) and returns a DataFrame over the whole tables.  Jobs
that write outputs keep them below the shared checkpoint folder, in a place
named for the job and the input folder, so reruns replace their own outputs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import AS_OF, scratch_path
from tillroll.operators import activity, baskets, cleaning, clustering, customers, dashboard, forecasts, journeys, quality, rfm, segments
from tillroll.plans import feed as feed_plan
from tillroll.plans import rfm_job as jobs
from tillroll.plans import segmentation_job as seg
from tillroll.schemas import FEED_COLUMNS, RAW_COLUMNS
from tillroll.sources import sinks, tables
from tillroll.sources.csv_exports import read_transactions_csv as parse_csv
from tillroll.streaming import csv_stream, feed_stream, rfm_refresh, sessions


# Version of the output and checkpoint layout; a change that makes old stream
# checkpoints or job tables unreadable moves to a new version folder.
LAYOUT = "v2"


def _out(spark: SparkSession, job: str, folder: str) -> str:
    """Output folder of ``job`` for one input folder, below the shared checkpoint folder."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return scratch_path(spark, LAYOUT, job, tag)


def _kept(spark: SparkSession, job: str, folder: str, table: str) -> str:
    """Folder of what ``job`` keeps between runs over a table; a replaced table starts anew."""
    first = tables.first_file(spark, f"{folder.rstrip('/')}/{table}.parquet")
    return f"{_out(spark, job, folder)}/{hashlib.sha1(first.encode()).hexdigest()[:12]}"


def _raw(spark, folder) -> DataFrame:
    return tables.invoice_lines(spark, folder).select(*RAW_COLUMNS)


def _run(spark, folder) -> cleaning.CleaningRun:
    return cleaning.run_cleaning(_raw(spark, folder))


def _clean(spark, folder) -> DataFrame:
    return _run(spark, folder).clean


# ---------------------------------------------------------------------------
# Cleaning steps, each on the previous step's rows


def drop_incomplete(spark, folder):
    return cleaning.drop_incomplete(_raw(spark, folder))


def drop_duplicates(spark, folder):
    return cleaning.drop_duplicates(drop_incomplete(spark, folder))


def normalize_ids(spark, folder):
    return cleaning.normalize_ids(drop_duplicates(spark, folder))


def drop_cancellations(spark, folder):
    return cleaning.drop_cancellations(normalize_ids(spark, folder))


def parse_invoice_date(spark, folder):
    return cleaning.parse_invoice_date(drop_cancellations(spark, folder))


def calendar_features(spark, folder):
    return cleaning.calendar_features(parse_invoice_date(spark, folder))


def drop_nonpositive(spark, folder):
    return cleaning.drop_nonpositive(calendar_features(spark, folder))


def line_amount(spark, folder):
    steps = cleaning.exact_price(drop_nonpositive(spark, folder))
    return cleaning.as_reported(cleaning.line_amount(steps))


def _filtered(spark, folder, approximate=False) -> DataFrame:
    run = cleaning.run_cleaning(_raw(spark, folder), approximate=approximate)
    return cleaning.apply_fences(run.prepared, run.fences)


def iqr_outlier_filter(spark, folder):
    return cleaning.as_reported(_filtered(spark, folder))


def iqr_outlier_filter_approx(spark, folder):
    return cleaning.as_reported(_filtered(spark, folder, approximate=True))


def normalize_country(spark, folder):
    return cleaning.as_reported(cleaning.normalize_country(_filtered(spark, folder)))


def product_category(spark, folder):
    df = cleaning.product_category(cleaning.normalize_country(_filtered(spark, folder)))
    return cleaning.as_reported(df)


def items_per_invoice(spark, folder):
    df = cleaning.product_category(cleaning.normalize_country(_filtered(spark, folder)))
    return cleaning.as_reported(cleaning.items_per_invoice(df))


def unique_items_per_invoice(spark, folder):
    return clean_transactions(spark, folder)


def clean_transactions(spark, folder):
    return cleaning.as_reported(_clean(spark, folder))


def cleaning_audit(spark, folder):
    raw = _raw(spark, folder)
    return cleaning.cleaning_audit(raw, cleaning.run_cleaning(raw))


def cleaning_rejects(spark, folder):
    raw = _raw(spark, folder)
    rejects = cleaning.cleaning_rejects(raw, cleaning.run_cleaning(raw))
    path = sinks.write_parquet(rejects, _out(spark, "cleaning_rejects", folder))
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Customers


def customer_totals(spark, folder):
    return customers.customer_totals(_clean(spark, folder))


def favorite_weekday(spark, folder):
    return customers.favorite_weekday(_clean(spark, folder))


def favorite_hour(spark, folder):
    return customers.favorite_hour(_clean(spark, folder))


def customer_profile(spark, folder):
    return customers.customer_profile(_clean(spark, folder))


def customer_aggregates(spark, folder):
    return customers.customer_aggregates(_clean(spark, folder))


def customer_main_country(spark, folder):
    return customers.customer_main_country(_clean(spark, folder))


def avg_transaction_value(spark, folder):
    return customers.avg_transaction_value(_clean(spark, folder))


def purchase_span(spark, folder):
    return customers.purchase_span(_clean(spark, folder))


def customer_features(spark, folder):
    return customers.customer_features(_clean(spark, folder))


def top_customers_by_country(spark, folder):
    return dashboard.top_customers_by_country(customers.customer_features_exact(_clean(spark, folder)))


# ---------------------------------------------------------------------------
# RFM


def recency(spark, folder):
    return rfm.recency(_clean(spark, folder), AS_OF)


def _scored(spark, folder) -> DataFrame:
    return rfm.rfm_table(_clean(spark, folder), AS_OF)


def rfm_scores(spark, folder):
    return rfm.publish_rfm(_scored(spark, folder))


def rfm_scores_approx(spark, folder):
    return rfm.rfm_scores_approx(_clean(spark, folder), AS_OF)


def rfm_records(spark, folder):
    records = rfm.rfm_records(rfm_scores(spark, folder))
    path = sinks.write_json(records, _out(spark, "rfm_records", folder))
    return spark.read.schema(records.schema).json(path)


def rfm_summary(spark, folder):
    return rfm.rfm_summary(rfm_scores(spark, folder))


def saved_rfm_table(spark, folder):
    table = rfm.saved_rfm_table(_scored(spark, folder))
    path = sinks.write_csv(table, _out(spark, "saved_rfm_table", folder))
    return (
        spark.read.schema(table.schema)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
        .na.fill("")
    )


def read_rfm_csv(spark, folder):
    """The saved RFM table of this folder's lines, written as CSV and read back typed."""
    saved_rfm_table(spark, folder)
    return tables.read_rfm_csv(spark, _out(spark, "saved_rfm_table", folder))


def rfm_metrics(spark, folder):
    return rfm.rfm_metrics(rfm_scores(spark, folder))


def quartile_score(spark, folder):
    return rfm.quartile_score(tables.rfm_snapshot(spark, folder))


def score_pair_groups(spark, folder):
    return rfm.score_pair_groups(rfm_scores(spark, folder))


def named_score_segments(spark, folder):
    return rfm.named_score_segments(rfm_scores(spark, folder))


def rfm_monthly_history(spark, folder):
    return rfm.rfm_monthly_history(_clean(spark, folder))


def customer_segment_history(spark, folder):
    """When each customer's RFM code changed, over the monthly history."""
    return journeys.customer_segment_history(rfm_monthly_history(spark, folder))


def cohort_retention(spark, folder):
    """Returning customers and their sales by month of first purchase."""
    return journeys.cohort_retention(_clean(spark, folder))


def match_cancellations(spark, folder):
    """Cancelled lines with the purchase that they take back."""
    return journeys.match_cancellations(normalize_ids(spark, folder))


def repurchase_forecast(spark, folder):
    """Each customer's probability of buying again within 90 days of October 2023."""
    return forecasts.repurchase_forecast(_clean(spark, folder))


def customer_churn(spark, folder):
    """Customers gained, won back and lost in each month."""
    return activity.customer_churn(_clean(spark, folder))


def rolling_active_customers(spark, folder):
    """Distinct customers of the last 90 days, for every day and country."""
    return activity.rolling_active_customers(_clean(spark, folder))


def date_range_customers(spark, folder):
    """Distinct and returning customers of any months, answered from a table of daily summaries."""
    summaries = activity.daily_summaries(_clean(spark, folder))
    path = sinks.write_parquet(summaries, _out(spark, "date_range_customers", folder))
    return activity.date_range_customers(spark.read.parquet(path))


def product_affinity(spark, folder):
    """Products that at least one in a hundred invoices holds together."""
    return baskets.product_affinity(_clean(spark, folder))


def spend_ranking(spark, folder):
    """All customers by spend, with the share of sales up to each rank."""
    return customers.spend_ranking(_clean(spark, folder))


def net_sales(spark, folder):
    """Every purchase net of the units that were returned later."""
    return journeys.net_sales(normalize_ids(spark, folder))


def segment_backtest(spark, folder):
    """How much the customers of each RFM code bought in the month after."""
    clean = _clean(spark, folder)
    history = rfm.rfm_monthly_history(clean)
    return journeys.segment_backtest(history.where(F.col("as_of") < rfm.as_of_literal(AS_OF)), clean)


def product_demand_forecast(spark, folder):
    """Units of each product in the 90 days from October 2023 on, and their forecast."""
    return forecasts.product_demand_forecast(_clean(spark, folder))


# ---------------------------------------------------------------------------
# Dashboard


def sales_summary(spark, folder):
    return dashboard.sales_summary(_clean(spark, folder))


def sales_by_country(spark, folder):
    return dashboard.sales_by_country(_clean(spark, folder))


def sales_by_country_approx(spark, folder):
    return dashboard.sales_by_country_approx(_clean(spark, folder))


def sales_by_month(spark, folder):
    return dashboard.sales_by_month(_clean(spark, folder))


def sales_by_weekday(spark, folder):
    return dashboard.sales_by_weekday(_clean(spark, folder))


def sales_by_hour(spark, folder):
    return dashboard.sales_by_hour(_clean(spark, folder))


def sales_by_category(spark, folder):
    return dashboard.sales_by_category(_clean(spark, folder))


def dashboard_bundle(spark, folder):
    """The nested dashboard record, written as JSON and read back."""
    bundle = dashboard.dashboard_bundle(_clean(spark, folder))
    path = sinks.write_json(bundle.coalesce(1), _out(spark, "dashboard_bundle", folder))
    return spark.read.schema(bundle.schema).json(path)


def country_month_rollup(spark, folder):
    return dashboard.country_month_rollup(_clean(spark, folder))


# ---------------------------------------------------------------------------
# Quality


def schema_conformance(spark, folder):
    return quality.schema_conformance(rfm_scores(spark, folder))


def null_counts(spark, folder):
    return quality.null_counts(tables.rfm_snapshot(spark, folder))


def quality_report(spark, folder):
    report = quality.quality_report(rfm_scores(spark, folder))
    path = sinks.write_json(report.coalesce(1), _out(spark, "quality_report", folder))
    return spark.read.schema(report.schema).json(path)


# ---------------------------------------------------------------------------
# Clustering and segments


def _points(spark, folder):
    return clustering.scaled_points(tables.rfm_snapshot(spark, folder))


def impute_median(spark, folder):
    return clustering.impute_median(tables.rfm_snapshot(spark, folder))


def robust_scale(spark, folder):
    return _points(spark, folder)[0]


def elbow_curve(spark, folder):
    return clustering.elbow_curve(_points(spark, folder)[0])


def elbow_choice(spark, folder):
    return clustering.elbow_choice(elbow_curve(spark, folder))


def kmeans_fit(spark, folder):
    points, scaling = _points(spark, folder)
    return clustering.kmeans_fit(points, scaling, k=4)


def assign_clusters(spark, folder, model_id: int = 1):
    points, scaling = _points(spark, folder)
    model = seg.load_model(tables.segment_models(spark, folder), model_id)
    return clustering.assign_clusters(points, scaling, list(zip(model.clusters, model.centres)))


def _models(spark, folder):
    return tables.segment_models(spark, folder).dropDuplicates(["model_id", "Cluster"])


def cluster_type(spark, folder):
    return segments.cluster_type(_models(spark, folder))


def centre_zscores(spark, folder):
    return segments.centre_zscores(_models(spark, folder))


def cluster_traits(spark, folder):
    return segments.cluster_traits(centre_zscores(spark, folder))


def cluster_persona(spark, folder):
    return segments.cluster_persona(centre_zscores(spark, folder))


def _saved_model_scores(spark, folder, model_id: int = 2):
    return seg.score_with_saved_model(
        tables.rfm_snapshot(spark, folder), tables.segment_models(spark, folder), model_id
    ).checkpoint()


def score_with_saved_model(spark, folder):
    scored = _saved_model_scores(spark, folder)
    sinks.write_csv(scored, _out(spark, "score_with_saved_model", folder))
    return scored


def persona_actions(spark, folder):
    return seg.persona_actions(_saved_model_scores(spark, folder), tables.segment_models(spark, folder), 2)


def cluster_sizes(spark, folder):
    return segments.cluster_sizes(_saved_model_scores(spark, folder))


def cluster_summary(spark, folder):
    summary = segments.cluster_summary(_saved_model_scores(spark, folder))
    sinks.write_csv(summary, _out(spark, "cluster_summary", folder))
    return summary


def segment_distribution(spark, folder):
    return segments.segment_distribution(_saved_model_scores(spark, folder))


def cluster_interpretation(spark, folder):
    """Size, share, centre, traits, persona and action of every cluster of the default model."""
    sizes = segments.cluster_sizes(_saved_model_scores(spark, folder))
    return segments.cluster_interpretation(_models(spark, folder).where("model_id = 2"), sizes)


def segmentation_job(spark, folder):
    result = seg.segmentation_job(tables.rfm_snapshot(spark, folder), _out(spark, "segmentation_job", folder))
    return result.clustered


# ---------------------------------------------------------------------------
# Jobs, feeds and exports


def rfm_job(spark, folder):
    return jobs.rfm_job(tables.invoice_lines(spark, folder), _out(spark, "rfm_job", folder)).rfm


def read_transactions_csv(spark, folder):
    return parse_csv(tables.export_files(spark, folder))


def csv_to_rfm_job(spark, folder):
    return jobs.csv_to_rfm_job(tables.export_files(spark, folder), _out(spark, "csv_to_rfm_job", folder)).rfm


def merge_line_feed(spark, folder):
    return feed_plan.merge_line_feed(spark, tables.line_feed(spark, folder), _kept(spark, "merge_line_feed", folder, "line_feed"))


def feed_rfm_refresh(spark, folder):
    current = merge_line_feed(spark, folder)
    return jobs.feed_rfm_refresh(
        tables.invoice_lines(spark, folder), current, _out(spark, "feed_rfm_refresh", folder)
    ).rfm


def rfm_snapshot_upsert(spark, folder):
    return jobs.rfm_snapshot_upsert(
        spark,
        tables.rfm_snapshot(spark, folder),
        _raw(spark, folder),
        _out(spark, "rfm_snapshot_upsert", folder),
    )


def rfm_migration(spark, folder):
    return jobs.rfm_migration(tables.rfm_snapshot(spark, folder), rfm_scores(spark, folder))


def _feed_source(folder: str) -> str:
    return f"{folder.rstrip('/')}/line_feed.parquet"


def _first_deliveries_table(spark, folder) -> str:
    base = _kept(spark, "feed_stream", folder, "line_feed")
    sink = f"{base}/first_deliveries"
    feed_stream.ingest_first_deliveries(spark, _feed_source(folder), sink, f"{base}/_checkpoints/first")
    return sink


def stream_ingest_feed(spark, folder):
    return spark.read.parquet(_first_deliveries_table(spark, folder)).select(*FEED_COLUMNS)


def stream_hourly_sales(spark, folder):
    first = _first_deliveries_table(spark, folder)
    base = _kept(spark, "feed_stream", folder, "line_feed")
    changelog = f"{base}/hourly_changes"
    feed_stream.hourly_sales(spark, first, changelog, f"{base}/_checkpoints/hourly")
    return feed_stream.current_hourly_sales(spark, changelog)


def late_feed_quarantine(spark, folder):
    first = _first_deliveries_table(spark, folder)
    base = _kept(spark, "feed_stream", folder, "line_feed")
    sink = f"{base}/late_quarantine"
    feed_stream.late_quarantine(spark, first, sink, f"{base}/_checkpoints/late")
    return spark.read.parquet(sink)


def stream_csv_ingest(spark, folder):
    base = _kept(spark, "csv_stream", folder, "export_files")
    sink = f"{base}/lines"
    source = f"{folder.rstrip('/')}/export_files.parquet"
    csv_stream.ingest_exports(spark, source, sink, f"{base}/_checkpoints/lines")
    return spark.read.parquet(sink)


def stream_feed_rfm_refresh(spark, folder):
    """The RFM table of all invoice lines and the feed, brought up to date by every trigger."""
    target = _kept(spark, "stream_feed_rfm_refresh", folder, "line_feed")
    target += "/" + hashlib.sha1(tables.first_file(spark, f"{folder.rstrip('/')}/invoice_lines.parquet").encode()).hexdigest()[:12]
    return rfm_refresh.refresh_from_feed(spark, _raw(spark, folder), _feed_source(folder), target)


def stream_customer_sessions(spark, folder):
    """Customers' purchases from the feed, joined into sessions as they arrive."""
    return sessions.customer_sessions(
        spark, _feed_source(folder), _kept(spark, "stream_customer_sessions", folder, "line_feed")
    )
