"""Physical-plan checks: built-in expressions only, and no single-partition steps over lines or customers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans import from_tables
from tillroll.schemas import FEED_SCHEMA
from tillroll.streaming.feed_stream import as_instant, counted_lines, hourly_aggregate

LINE_AND_CUSTOMER_QUERIES = [
    "clean_transactions",
    "customer_profile",
    "customer_features",
    "rfm_scores",
    "sales_by_country",
    "sales_by_month",
    "country_month_rollup",
    "top_customers_by_country",
    "score_with_saved_model",
    "merge_line_feed",
    "read_transactions_csv",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LINE_AND_CUSTOMER_QUERIES)
def test_plan_has_no_python_udf_and_no_single_partition_step(spark, sf0001, name):
    df = getattr(from_tables, name)(spark, sf0001)
    plan = _plan(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, f"{name} runs Python: {marker}"
    assert "SinglePartition" not in plan, f"{name} funnels rows into one partition"


def test_parquet_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(from_tables.impute_median(spark, sf0001))
    assert "ReadSchema: struct<CustomerID:string,Frequency:double,Monetary:double,Recency:double>" in plan


def test_feed_merge_combines_before_shuffling(spark, sf0001):
    from tillroll.plans.feed import latest_deliveries
    from tillroll.sources import tables

    plan = _plan(latest_deliveries(tables.line_feed(spark, sf0001)))
    assert "partial_max_by" in plan


def test_hourly_sales_parse_each_invoice_time_once(spark):
    # A made-up delivery.
    at = dt.datetime(2023, 1, 2, 4)
    feed = spark.createDataFrame([(1, "5", "A", "CUP", 2, "1/2/2023 3:04", 1.5, "7", "UK", 1, at)], FEED_SCHEMA)
    hourly = hourly_aggregate(counted_lines(feed).withColumn("event_time", as_instant(F.col("invoice_ts"))))
    assert hourly._jdf.queryExecution().optimizedPlan().toString().count("gettimestamp(") == 1
    assert [tuple(r)[2:] for r in hourly.collect()] == [(1, 2, 3.0)]
