"""Results follow the input, survive a cut-off commit, and keep values exactly."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators.customers import avg_transaction_value
from tillroll.plans import from_tables
from tillroll.plans.feed import latest_deliveries, merge_line_feed
from tillroll.sources import sinks, tables
from tillroll.sources.csv_exports import read_transactions_csv
from tillroll.streaming.feed_stream import late_lines


def test_a_new_input_file_changes_the_result_in_the_same_session(spark, sf0001, tmp_dir):
    path = f"{tmp_dir}/invoice_lines.parquet"
    lines = tables.invoice_lines(spark, sf0001)
    half = F.crc32("InvoiceNo") % 2 == 0
    lines.where(half).write.parquet(path)
    before = from_tables.sales_summary(spark, tmp_dir).first()
    lines.where(~half).write.mode("append").parquet(path)
    after = from_tables.sales_summary(spark, tmp_dir).first()
    assert after["total_transactions"] > before["total_transactions"]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_merge_ignores_a_version_whose_commit_was_cut_off(spark, sf0001, tmp_dir):
    feed = tables.line_feed(spark, sf0001)
    middle = feed.approxQuantile("batch_id", [0.5], 0.01)[0]
    target = f"{tmp_dir}/lines"
    merge_line_feed(spark, feed, target, up_to_batch=int(middle))
    newest = feed.agg(F.max("batch_id")).first()[0]
    cut_off = f"{target}/version={newest}"
    latest_deliveries(feed).limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(cut_off)
    assert not os.path.exists(f"{cut_off}/_SUCCESS")
    assert merge_line_feed(spark, feed, target).count() == feed.select("line_id").distinct().count()


@pytest.mark.parametrize("inner", ["x" * 1_000_000, 'a""b,\n' * 20_000])
def test_a_very_long_quoted_field_and_a_last_record_without_line_end(spark, inner):
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    text = f'{header}\n1,A,"{inner}",2,1/2/2023 3:04,1.5,7,UK\n2,B,last,3,1/2/2023 3:04,2,8,UK'
    files = spark.createDataFrame([(1, bytearray(text.encode("latin-1")))], "file_id long, content binary")
    rows = {r["InvoiceNo"]: r for r in read_transactions_csv(files).collect()}
    assert rows["1"]["Description"] == inner.replace('""', '"')
    assert rows["2"]["Quantity"] == 3 and len(rows) == 2


def test_averages_are_not_rounded(spark):
    lines = spark.createDataFrame([("c", str(k), 0.85 if k == 0 else 0.0) for k in range(3)], "CustomerID string, InvoiceNo string, TotalAmount double")
    lines = lines.withColumn("TotalAmount", F.col("TotalAmount").cast("decimal(38,4)"))
    assert avg_transaction_value(lines).first()["Avg_Transaction_Value"] == 0.85 / 3


def test_saved_text_keeps_its_spaces(spark, tmp_dir):
    path = sinks.write_csv(spark.createDataFrame([(" 5 ",), ("5",)], "id string"), f"{tmp_dir}/ids")
    assert {r["id"] for r in spark.read.option("header", True).csv(path).collect()} == {" 5 ", "5"}


def test_lateness_does_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    row = (1, "1", "3/26/2023 0:30", dt.datetime(2023, 3, 28, 2, 0))  # clocks change on 26 March
    first = spark.createDataFrame([row], "line_id long, InvoiceNo string, InvoiceDate string, received_at timestamp_ntz")
    found = []
    try:
        for name in ("UTC", "Europe/London"):
            spark.conf.set("spark.sql.session.timeZone", name)
            late = late_lines(first)
            assert dict(late.dtypes)["window_end"] == "timestamp_ntz"
            found.append(late.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] and found[0][0]["late_minutes"] == 60
