"""Structured Streaming over the shops' delivery feed.

Three restart-safe streams, each with its own checkpoint:

``ingest_first_deliveries``
    Appends each ``line_id`` exactly once - its first delivery by
    (``received_at``, ``batch_id``).  Within a micro-batch the earliest
    delivery of a new line wins; lines that earlier micro-batches appended are
    left out by a join on their ids, so a redelivery or correction is dropped
    however late it comes.  Each micro-batch writes a folder named by its
    number, once: when a stopped stream repeats its last micro-batch, a finished
    folder stays as it is.

``hourly_sales``
    Reads the first-delivery table as a stream and sums lines, units and
    sales per invoice hour.  A line counts only if it is not a cancellation,
    has positive quantity and price, and arrived at most 48 hours after its
    hour ended; that rule is an explicit filter, so results do not depend on
    how deliveries were split into micro-batches.  There is no watermark:
    the state holds one row for each hour with sales.  Each micro-batch writes the windows it changed to a
    changelog partition named by its batch id (rewritten if the batch is
    replayed); the current table is the last change of every window.

``late_quarantine``
    The side output: first deliveries later than the 48-hour allowance, with
    their lateness in minutes.

Sources and sinks are folders of Parquet files, so a stream picks up new
files landing in its source folder.  ``availableNow`` runs process what is
there and stop, which is how scheduled jobs use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import is_cancellation, parse_invoice_time
from tillroll.schemas import FEED_COLUMNS, FEED_SCHEMA
from tillroll.sources import versioned
from tillroll.sources.tables import stream_location

ALLOWED_LATENESS = "48 hours"


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files landing in ``source`` (a folder or one file)."""
    folder, name = stream_location(spark, source)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def earliest_deliveries(feed: DataFrame) -> DataFrame:
    """One row for each line_id: its first delivery by (received_at, batch_id).

    Few lines come twice, so deliveries are dealt out by line first and then sorted once; combining them
    before that would sort all of them twice.
    """
    place = F.row_number().over(Window.partitionBy("line_id").orderBy("received_at", "batch_id"))
    dealt = feed.select(*FEED_COLUMNS).repartition("line_id")
    return dealt.withColumn("place", place).where("place = 1").drop("place")


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_first_deliveries(
    spark: SparkSession, source: str, sink: str, checkpoint: str, *, max_files_per_trigger: int | None = None,
    wait: bool = True,
):
    """Stream the feed in ``source`` into the append-only first-delivery table ``sink``."""

    def append(batch: DataFrame, number: int) -> None:
        last = versioned.latest_version(spark, sink)
        if last is not None and last >= number:
            return
        first = earliest_deliveries(batch)
        if last is not None:
            first = first.join(spark.read.parquet(sink).where(F.col("version") < number), "line_id", "left_anti")
        versioned.write_version(first, sink, number)

    stream = read_feed_stream(spark, source, max_files_per_trigger)
    query = _run(stream.writeStream.foreachBatch(append), checkpoint)
    if wait:
        query.awaitTermination()
    return query


def _window_end(invoice_ts: Column) -> Column:
    """Start of the next whole hour, without a time zone (truncation would bring one in)."""
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(invoice_ts), F.extract(F.lit("SECOND"), invoice_ts))
    return invoice_ts - past + F.expr("INTERVAL 1 HOUR")


def counted_lines(first: DataFrame) -> DataFrame:
    """First deliveries that count toward hourly sales, with their invoice time."""
    sold = first.where(~is_cancellation(F.col("InvoiceNo")) & (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
    # Exploding a one-element array parses each time once, not again for every use in the filter.
    ts = F.explode(F.array(parse_invoice_time(F.col("InvoiceDate"))))
    return (
        sold.withColumn("invoice_ts", ts)
        .withColumn("window_end", _window_end(F.col("invoice_ts")))
        .where(F.col("received_at") <= F.col("window_end") + F.expr(f"INTERVAL {ALLOWED_LATENESS}"))
    )


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def as_instant(ntz: Column) -> Column:
    """A zone-less time as the instant it names in UTC (event-time columns need instants)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ntz))


def as_local(instant: Column) -> Column:
    """Inverse of ``as_instant``, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def hourly_aggregate(lines: DataFrame) -> DataFrame:
    amount = F.col("Quantity").cast("decimal(20,0)") * F.col("UnitPrice").cast("decimal(18,4)")
    return lines.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count("*").alias("lines"),
        F.sum("Quantity").alias("units"),
        F.sum(amount).alias("sales"),
    ).select(
        as_local(F.col("w.start")).alias("window_start"),
        as_local(F.col("w.end")).alias("window_end"),
        "lines",
        "units",
        F.col("sales").cast("double").alias("sales"),
    )


def hourly_sales(
    spark: SparkSession, first_table: str, changelog: str, checkpoint: str, *, wait: bool = True
):
    """Stream the first-delivery table into an hourly-sales changelog (see module notes)."""
    stream = spark.readStream.schema(FEED_SCHEMA).parquet(first_table)
    # No watermark: lateness is judged by received_at, and a line dated in the future must not
    # make later lines count as late.  The state is one row for each hour with sales.
    lines = counted_lines(stream).withColumn("event_time", as_instant(F.col("invoice_ts")))
    agg = hourly_aggregate(lines)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changelog.rstrip('/')}/batch={batch_id}")

    query = _run(agg.writeStream.outputMode("update").foreachBatch(write_changes), checkpoint)
    if wait:
        query.awaitTermination()
    return query


def current_hourly_sales(spark: SparkSession, changelog: str) -> DataFrame:
    """The latest value of every window in the changelog."""
    log = spark.read.parquet(changelog)
    cols = ["window_end", "lines", "units", "sales"]
    return (
        log.groupBy("window_start")
        .agg(F.max_by(F.struct(*cols), F.col("batch")).alias("v"))
        .select("window_start", *[F.col(f"v.{c}").alias(c) for c in cols])
    )


def late_lines(first: DataFrame) -> DataFrame:
    """First deliveries later than the allowance, with whole minutes of lateness."""
    ts = parse_invoice_time(F.col("InvoiceDate"))
    end = _window_end(ts)
    deadline = end + F.expr(f"INTERVAL {ALLOWED_LATENESS}")
    late_us = F.timestamp_diff("MICROSECOND", deadline, F.col("received_at"))
    return first.where(F.col("received_at") > deadline).select(
        "line_id",
        "InvoiceNo",
        "InvoiceDate",
        "received_at",
        end.alias("window_end"),
        F.floor(late_us / F.lit(60_000_000)).cast("bigint").alias("late_minutes"),
    )


def late_quarantine(
    spark: SparkSession, first_table: str, sink: str, checkpoint: str, *, wait: bool = True
):
    """Stream late first deliveries into the quarantine table ``sink``."""
    stream = spark.readStream.schema(FEED_SCHEMA).parquet(first_table)
    query = _run(late_lines(stream).writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    if wait:
        query.awaitTermination()
    return query
