"""Customer sessions from the shops' feed: purchases that belong to one order to dispatch.

Each trigger takes in the lines that arrive for the first time and joins them to the sessions
that they reach.  The feed comes in the order of arrival, and a line counts only if it arrives
within 48 hours after the end of its invoice hour.  So once later deliveries are in, no line
can reach an old session any more; it is then written out for good, and its state is dropped.

What a trigger writes is named by its number and only builds on earlier ones, so a repeated
trigger writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import normalize_customer_id
from tillroll.schemas import AMOUNT, PRICE
from tillroll.sources import versioned
from tillroll.streaming.feed_stream import counted_lines, read_feed_stream
from tillroll.streaming.rfm_refresh import earliest_deliveries

#: Time between two lines of a session, at most.
GAP = "INTERVAL 24 HOURS"
#: A line that counts is at most this much older than its arrival: 48 hours and what is left of its hour.
OLDEST = "INTERVAL 49 HOURS"

INVOICE_SCHEMA = "CustomerID string, InvoiceNo string, at timestamp_ntz, lines long, units long, sales decimal(38,4)"


def invoice_parts(first: DataFrame) -> DataFrame:
    """The lines that count, with a customer, summed by invoice and time."""
    customer = normalize_customer_id(F.col("CustomerID")).alias("CustomerID")
    amount = F.col("Quantity").cast("decimal(20,0)") * F.col("UnitPrice").cast(PRICE)
    return (
        counted_lines(first)
        .where("CustomerID IS NOT NULL")
        .groupBy(customer, "InvoiceNo", F.col("invoice_ts").alias("at"))
        .agg(F.count("*").alias("lines"), F.sum("Quantity").alias("units"), F.sum(amount.cast(AMOUNT)).cast("decimal(38,4)").alias("sales"))
    )


def with_sessions(parts: DataFrame) -> DataFrame:
    """The parts with ``session_start`` and ``session_end`` of the longest run that each belongs to."""
    in_order = Window.partitionBy("CustomerID").orderBy("at")
    before = F.lag("at").over(in_order)
    begins = before.isNull() | (F.col("at") > before + F.expr(GAP))
    marked = parts.withColumn("begins", begins.cast("int"))
    # Parts of one time share a frame, and only the first of them can begin a session.
    session = Window.partitionBy("CustomerID", "session")
    return marked.withColumn("session", F.sum("begins").over(in_order)).select(
        *parts.columns, F.min("at").over(session).alias("session_start"), F.max("at").over(session).alias("session_end")
    )


def sessions(parts: DataFrame) -> DataFrame:
    """One row per session of the parts given."""
    return (
        parts.groupBy("CustomerID", "session_start", "session_end")
        .agg(
            F.count_distinct("InvoiceNo").alias("invoices"),
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum("sales").cast("double").alias("sales"),
        )
        .select("CustomerID", "session_start", "session_end", "invoices", "lines", "units", "sales")
    )


class SessionTable:
    """Finished sessions and the invoices of open ones, below a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.seen, self.finished, self.open = (f"{folder.rstrip('/')}/{name}" for name in ("seen", "finished", "open"))

    def _last_open(self, before: int | None = None) -> DataFrame:
        last = versioned.latest_version(self.spark, self.open, before)
        if last is None:
            return self.spark.createDataFrame([], INVOICE_SCHEMA)
        return versioned.read_version(self.spark, self.open, last)

    def add(self, deliveries: DataFrame, number: int) -> None:
        """Take in the deliveries of a trigger."""
        first = earliest_deliveries(deliveries)
        if versioned.latest_version(self.spark, self.seen, number) is not None:
            known = self.spark.read.parquet(self.seen).where(F.col("version") < number)
            first = first.join(known, "line_id", "left_anti")
        first = first.checkpoint()
        now = deliveries.agg(F.max("received_at")).first()[0]
        if now is None:
            return
        parts = self._last_open(number).unionByName(invoice_parts(first)).groupBy("CustomerID", "InvoiceNo", "at")
        parts = parts.agg(*[F.sum(c).alias(c) for c in ("lines", "units")], F.sum("sales").cast("decimal(38,4)").alias("sales"))
        placed = with_sessions(parts).checkpoint()
        reachable = F.col("session_end") + F.expr(GAP) >= F.lit(now).cast("timestamp_ntz") - F.expr(OLDEST)
        versioned.write_version(sessions(placed.where(~reachable)), self.finished, number)
        versioned.write_version(placed.where(reachable).drop("session_start", "session_end"), self.open, number)
        versioned.write_version(first.select("line_id"), self.seen, number)

    def current(self) -> DataFrame:
        """All sessions so far, open ones included."""
        still_open = sessions(with_sessions(self._last_open()))
        if versioned.latest_version(self.spark, self.finished) is None:
            return still_open
        return self.spark.read.parquet(self.finished).drop("version").unionByName(still_open)


def customer_sessions(spark: SparkSession, source: str, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the feed in ``source`` up to its end and return all sessions; the next run goes on from there."""
    table = SessionTable(spark, folder)
    stream = read_feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(table.add)
    stream = stream.option("checkpointLocation", f"{folder.rstrip('/')}/_progress").trigger(availableNow=True)
    stream.start().awaitTermination()
    return table.current()
