"""Feed merge and the streaming jobs against brute-force pandas versions, with restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.plans import feed as feed_plan
from tillroll.schemas import EXPORT_FILES_SCHEMA, FEED_COLUMNS, FEED_SCHEMA
from tillroll.sources import csv_exports
from tillroll.streaming import csv_stream, feed_stream


def _feed(spark, folder):
    return spark.read.parquet(os.path.join(folder, "line_feed.parquet"))


def _latest_brute(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["line_id", "received_at", "batch_id"])
    return pdf.groupby("line_id").tail(1)


def _first_brute(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["line_id", "received_at", "batch_id"])
    return pdf.groupby("line_id").head(1)


def _key_rows(pdf: pd.DataFrame, cols):
    return sorted(tuple("\x00" if pd.isna(v) else str(v) for v in row) for row in pdf[cols].itertuples(index=False))


def test_merge_in_batches_equals_one_pass_and_is_idempotent(spark, odd):
    feed = _feed(spark, odd)
    pdf = feed.toPandas()
    cuts = sorted(pdf["batch_id"].quantile([0.3, 0.6]).astype(int).tolist())
    stepwise = tempfile.mkdtemp(prefix="merge-steps-")
    for cut in cuts:
        feed_plan.merge_line_feed(spark, feed, stepwise, up_to_batch=cut)
    # Applying a batch again after a stop changes nothing.
    feed_plan.merge_line_feed(spark, feed, stepwise, up_to_batch=cuts[-1])
    final = feed_plan.merge_line_feed(spark, feed, stepwise).toPandas()
    once = feed_plan.merge_line_feed(spark, feed, tempfile.mkdtemp(prefix="merge-once-")).toPandas()
    want = _latest_brute(pdf)
    # Ties on (received_at, batch_id) may pick either copy; compare the ordering keys and ids.
    keys = ["line_id", "received_at", "batch_id"]
    assert _key_rows(final, keys) == _key_rows(want, keys)
    assert _key_rows(once, keys) == _key_rows(want, keys)
    assert final["line_id"].is_unique


def _land(spark, pdf: pd.DataFrame, folder: str, schema, name: str) -> None:
    """Drop one Parquet file into a landing folder, as an upstream system would."""
    pdf.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False, coerce_timestamps="us")


def test_first_deliveries_are_sorted_once(spark):
    day = dt.datetime(2023, 5, 1)
    sent = [(1, 5, 2), (1, 4, 3), (1, 4, 1), (2, 9, 1), (3, 0, 7), (3, 0, 7), (3, 1, 1)]
    rows = [
        (line, "536365", "85123A", None, batch, "5/1/2023 8:00", 2.5, None, "France", batch, day + dt.timedelta(hours=hour))
        for line, hour, batch in sent
    ]
    first = feed_stream.earliest_deliveries(spark.createDataFrame(rows, FEED_SCHEMA).repartition(3))
    assert first.columns == FEED_COLUMNS
    assert sorted(first.collect()) == sorted([rows[2], rows[3], rows[4]])
    plan = feed_stream.earliest_deliveries(spark.createDataFrame(rows, FEED_SCHEMA))._jdf.queryExecution()
    steps = plan.executedPlan().toString()
    assert steps.count("Exchange ") == 1
    assert steps.count("Sort ") == 1 and steps.index("Sort ") < steps.index("Exchange ")


def test_first_delivery_stream_survives_restart(spark, sf001):
    pdf = _feed(spark, sf001).toPandas()
    pdf = pdf.sort_values(["received_at", "batch_id"], kind="stable")
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    base = tempfile.mkdtemp(prefix="feed-stream-")
    sink, ckpt = f"{base}/first", f"{base}/ckpt"
    parts = [pdf.iloc[: len(pdf) // 3], pdf.iloc[len(pdf) // 3: 2 * len(pdf) // 3], pdf.iloc[2 * len(pdf) // 3:]]
    _land(spark, parts[0], landing, FEED_SCHEMA, "part-a")
    feed_stream.ingest_first_deliveries(spark, landing, sink, ckpt)
    # The stream stops; more deliveries land; it restarts from its checkpoint.
    _land(spark, parts[1], landing, FEED_SCHEMA, "part-b")
    _land(spark, parts[2], landing, FEED_SCHEMA, "part-c")
    feed_stream.ingest_first_deliveries(spark, landing, sink, ckpt, max_files_per_trigger=1)
    # A run with nothing new repeats nothing.
    feed_stream.ingest_first_deliveries(spark, landing, sink, ckpt)
    got = spark.read.parquet(sink).toPandas()
    want = _first_brute(pdf)
    assert got["line_id"].is_unique and len(got) == len(want)
    cols = FEED_COLUMNS
    assert _key_rows(got, cols) == _key_rows(want, cols)

    # Hourly sales and the late side output over the first deliveries.
    changes = f"{base}/hourly"
    feed_stream.hourly_sales(spark, sink, changes, f"{base}/ckpt-hourly")
    hourly = feed_stream.current_hourly_sales(spark, changes).toPandas()
    first = want.copy()
    first["ts"] = pd.to_datetime(first["InvoiceDate"], format="%m/%d/%Y %H:%M")
    first["end"] = first["ts"].dt.floor("h") + pd.Timedelta(hours=1)
    ok = (
        ~first["InvoiceNo"].str.startswith("C")
        & (first["Quantity"] > 0)
        & (first["UnitPrice"] > 0)
        & (first["received_at"] <= first["end"] + pd.Timedelta(hours=48))
    )
    counted = first[ok].copy()
    counted["amount"] = counted["Quantity"] * counted["UnitPrice"]
    exp = counted.groupby(counted["end"] - pd.Timedelta(hours=1)).agg(
        lines=("line_id", "size"), units=("Quantity", "sum"), sales=("amount", "sum")
    )
    got_h = hourly.set_index("window_start").sort_index()
    assert list(got_h.index) == list(exp.index)
    assert (got_h["lines"].values == exp["lines"].values).all()
    assert (got_h["units"].values == exp["units"].values).all()
    assert got_h["sales"].values == pytest.approx(exp["sales"].values)

    late_sink = f"{base}/late"
    feed_stream.late_quarantine(spark, sink, late_sink, f"{base}/ckpt-late")
    late = spark.read.parquet(late_sink).toPandas()
    deadline = first["end"] + pd.Timedelta(hours=48)
    late_want = first[first["received_at"] > deadline]
    assert sorted(late["line_id"]) == sorted(late_want["line_id"])
    minutes = ((late_want["received_at"] - deadline[late_want.index]).dt.total_seconds() // 60).astype(int)
    assert dict(zip(late["line_id"], late["late_minutes"])) == dict(zip(late_want["line_id"], minutes))


def test_first_deliveries_of_many_lines_take_no_call_for_each_line(spark, tmp_dir):
    # Made-up deliveries: every line comes twice, the second time in the same file.
    k = F.col("id") % 50_000
    feed = spark.range(100_000).select(
        k.alias("line_id"), *[F.lit("1").alias(c) for c in ("InvoiceNo", "StockCode", "Description")],
        F.lit(1).cast("long").alias("Quantity"), F.lit("1/2/2023 3:04").alias("InvoiceDate"), F.lit(1.0).alias("UnitPrice"),
        F.lit("7").alias("CustomerID"), F.lit("UK").alias("Country"), F.col("id").alias("batch_id"),
        F.lit(dt.datetime(2023, 1, 2)).cast("timestamp_ntz").alias("received_at"),
    )
    feed.coalesce(1).write.parquet(f"{tmp_dir}/feed")
    query = feed_stream.ingest_first_deliveries(spark, f"{tmp_dir}/feed", f"{tmp_dir}/first", f"{tmp_dir}/progress")
    assert query.lastProgress["stateOperators"] == []
    got = spark.read.parquet(f"{tmp_dir}/first")
    assert got.count() == 50_000 and got.where("batch_id = line_id").count() == 50_000


def test_csv_stream_reads_each_file_once(spark, odd):
    files = spark.read.parquet(os.path.join(odd, "export_files.parquet")).toPandas()
    content = bytes(files["content"].iloc[0])
    header, body = content.split(b"\n", 1)
    lines = body.split(b"\n")
    half = len(lines) // 2
    # Two made-up landing files cut from one export, each with its own header.
    first = header + b"\n" + b"\n".join(lines[:half]) + b"\n"
    second = header + b"\n" + b"\n".join(x for x in lines[half:] if x) + b"\n"
    landing = tempfile.mkdtemp(prefix="csv-landing-")
    base = tempfile.mkdtemp(prefix="csv-stream-")

    def land(i, blob):
        pdf = pd.DataFrame(
            {"file_id": [i], "file_name": [f"exports/part{i}.csv"], "received_at": [dt.datetime(2024, 1, 1, i)],
             "content": [blob]}
        )
        _land(spark, pdf, landing, EXPORT_FILES_SCHEMA, f"file-{i}")

    land(1, first)
    csv_stream.ingest_exports(spark, landing, f"{base}/lines", f"{base}/ckpt")
    land(2, second)
    csv_stream.ingest_exports(spark, landing, f"{base}/lines", f"{base}/ckpt")
    csv_stream.ingest_exports(spark, landing, f"{base}/lines", f"{base}/ckpt")
    got = spark.read.parquet(f"{base}/lines")
    whole = csv_exports.read_transactions_csv(spark.read.parquet(os.path.join(odd, "export_files.parquet")))
    assert got.count() == whole.count()
    assert got.select("file_name").distinct().count() == 2
    assert got.drop("file_name").exceptAll(whole).count() == 0
