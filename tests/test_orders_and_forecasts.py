"""Global orders, as-of matches, forecasts and the RFM table that follows the feed."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, forecasts, rfm
from tillroll.operators.ordering import carried_forward, in_order
from tillroll.plans import from_tables as q
from tillroll.schemas import FEED_SCHEMA, RAW_COLUMNS
from tillroll.sources import tables
from tillroll.streaming import rfm_refresh, sessions


def test_places_and_sums_run_over_all_parts(spark):
    values = random.Random(1).sample(range(10_000), 3000)
    rows = spark.createDataFrame([(v,) for v in values], "v long").repartition(6)
    found = sorted(tuple(r) for r in in_order(rows, F.desc("v"), value="v").select("place", "v", "running").collect())
    ordered = sorted(values, reverse=True)
    assert found == list(zip(range(3000), ordered, np.cumsum(ordered).tolist()))
    assert in_order(rows.limit(0), "v").count() == 0


def test_a_frequent_key_finds_its_latest_value_across_parts(spark):
    draw = random.Random(3)
    rows = [("hot" if draw.random() < 0.6 else f"k{draw.randrange(30)}", t, t if draw.random() < 0.01 else None) for t in range(4000)]
    latest, expected = {}, []
    for key, at, value in sorted(rows):
        latest[key] = value if value is not None else latest.get(key)
        expected.append((key, at, latest[key]))
    table = spark.createDataFrame(rows, "key string, at long, value long").repartition(5)
    found = carried_forward(table, ["key"], ["at"], "value")
    assert sorted(tuple(r) for r in found.select("key", "at", "latest").collect()) == expected
    assert carried_forward(table.limit(0), ["key"], ["at"], "value").count() == 0


def test_forecast_tells_buyers_and_ignores_later_lines(spark, sf001):
    clean = q.clean_transactions(spark, sf001).checkpoint()
    rows = forecasts.repurchase_forecast(clean).collect()
    bought = np.array([r["bought"] for r in rows])
    chance = np.array([r["probability"] for r in rows])
    higher = chance[bought][:, None] - chance[~bought]
    assert ((higher > 0) + 0.5 * (higher == 0)).mean() >= 0.65
    assert ((chance - bought) ** 2).mean() < bought.mean() * (1 - bought.mean())
    past = clean.where(F.col("InvoiceDate") < F.lit(forecasts.CUTOFF).cast("timestamp_ntz"))
    alone = {r["CustomerID"]: r["probability"] for r in forecasts.repurchase_forecast(past).collect()}
    assert alone == pytest.approx({r["CustomerID"]: r["probability"] for r in rows}, abs=1e-9)


def test_demand_forecast_beats_last_year_and_ignores_later_lines(spark, sf001):
    clean = q.clean_transactions(spark, sf001).checkpoint()
    at, year = F.col("InvoiceDate"), dt.timedelta(days=365)
    start, end = (F.lit(t - year).cast("timestamp_ntz") for t in (forecasts.CUTOFF, forecasts.CUTOFF + forecasts.HORIZON))
    before = dict(clean.where((at >= start) & (at < end)).groupBy("StockCode").agg(F.sum("Quantity")).collect())
    rows = forecasts.product_demand_forecast(clean).collect()
    assert all(r["units_forecast"] >= 0 for r in rows)
    error = sum(abs(r["units_forecast"] - r["units_sold"]) for r in rows)
    assert error < sum(abs(before.get(r["StockCode"], 0) - r["units_sold"]) for r in rows)
    past = clean.where(at < F.lit(forecasts.CUTOFF).cast("timestamp_ntz"))
    alone = {r["StockCode"]: r["units_forecast"] for r in forecasts.product_demand_forecast(past).collect()}
    assert alone == pytest.approx({r["StockCode"]: r["units_forecast"] for r in rows}, abs=1e-6)


def test_forecast_without_examples_is_even(spark, sf0001):
    clean = q.clean_transactions(spark, sf0001)
    early = forecasts.repurchase_forecast(clean, cutoff=dt.datetime(2022, 1, 20)).collect()
    assert early and all(0 <= r["probability"] <= 1 for r in early)


def test_rfm_table_equals_a_full_scoring_after_every_trigger(spark, sf0001):
    history = tables.invoice_lines(spark, sf0001).select(*RAW_COLUMNS)
    feed = tables.line_feed(spark, sf0001).toPandas().sort_values(["received_at", "batch_id"], kind="stable")
    landing, kept = tempfile.mkdtemp(prefix="feed-landing-"), tempfile.mkdtemp(prefix="rfm-refresh-")
    third = len(feed) // 3
    for start, end in ((0, third), (third, 2 * third), (2 * third, len(feed))):
        time.sleep(0.05)  # files are taken in the order of their times
        part = spark.createDataFrame(feed.iloc[start:end], FEED_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(landing)
        table = rfm_refresh.refresh_from_feed(spark, history, landing, kept)
        first = rfm_refresh.earliest_deliveries(spark.createDataFrame(feed.iloc[:end], FEED_SCHEMA))
        full = rfm.rfm_scores(cleaning.clean_lines(history.unionByName(first.select(*RAW_COLUMNS))))
        assert sorted(map(str, table.collect())) == sorted(map(str, full.collect()))
    # The last trigger again, as after a stop before it was marked as done.
    again = rfm_refresh.RefreshedTable(spark, kept)
    again.add(spark.createDataFrame(feed.iloc[start:], FEED_SCHEMA), 2)
    assert sorted(map(str, again.current().collect())) == sorted(map(str, full.collect()))


def test_sessions_do_not_depend_on_how_the_feed_is_cut(spark, sf0001):
    feed = tables.line_feed(spark, sf0001).toPandas().sort_values(["received_at", "batch_id"], kind="stable")
    landing, kept = tempfile.mkdtemp(prefix="feed-landing-"), tempfile.mkdtemp(prefix="sessions-")
    for start in range(0, len(feed), 500):
        time.sleep(0.05)  # files are taken in the order of their times
        part = spark.createDataFrame(feed.iloc[start : start + 500], FEED_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(landing)
        table = sessions.customer_sessions(spark, landing, kept)
    whole = sorted(map(str, q.stream_customer_sessions(spark, sf0001).collect()))
    assert sorted(map(str, table.collect())) == whole
    state = sessions.SessionTable(spark, kept)
    assert 0 < spark.read.parquet(state.finished).count() and state._last_open().count() < len(whole)
    state.add(part, 3)  # the last trigger again, as after a stop
    assert sorted(map(str, state.current().collect())) == whole


def test_a_replaced_feed_is_read_anew(spark, sf0001, odd):
    folder = tempfile.mkdtemp(prefix="tables-")
    for source, rows in ((sf0001, 400), (odd, 700)):
        tables.line_feed(spark, source).limit(rows).write.mode("overwrite").parquet(f"{folder}/line_feed.parquet")
        given = tables.line_feed(spark, folder).select("line_id").distinct().count()
        assert q.merge_line_feed(spark, folder).count() == given
        assert q.merge_line_feed(spark, folder).count() == given
