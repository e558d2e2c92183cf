"""Keeping the RFM table current while the shops' feed comes in.

Every trigger adds the lines that the feed delivers for the first time and then brings the
table up to date.  New lines may move the outlier fences, so lines of other customers can
enter or leave the clean lines, too.  Only the customers to whom that happens, and those of
the new lines, are worked out again; the others keep their metrics.  The scores depend on
everybody's metrics and are set anew.

What a trigger writes is named by its number and only builds on earlier ones.  When a stopped
stream repeats its last trigger, the same folders are written again.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import AS_OF
from tillroll.operators import cleaning
from tillroll.operators.rfm import publish_rfm, rfm_metrics_exact, score_metrics
from tillroll.schemas import RAW_COLUMNS
from tillroll.sources import versioned
from tillroll.streaming.feed_stream import earliest_deliveries, read_feed_stream

#: The number under which the history is kept, before the first trigger.
HISTORY = -1


def saleable_lines(raw: DataFrame) -> DataFrame:
    """De-duplicated raw lines after all cleaning steps before the outlier filters."""
    steps = (
        cleaning.normalize_ids,
        cleaning.drop_cancellations,
        cleaning.parse_invoice_date,
        cleaning.exact_price,
        cleaning.drop_nonpositive,
        cleaning.line_amount,
        cleaning.normalize_country,
    )
    for step in steps:
        raw = step(raw)
    return raw


class RefreshedTable:
    """The RFM table below a folder, with the lines and metrics that it rests on."""

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.datetime | str = AS_OF):
        self.spark, self.as_of = spark, as_of
        self.seen, self.lines, self.fences, self.metrics, self.rfm = (
            f"{folder.rstrip('/')}/{name}" for name in ("seen", "lines", "fences", "metrics", "rfm")
        )

    def _before(self, path: str, number: int) -> DataFrame:
        return self.spark.read.parquet(path).where(F.col("version") < number)

    def start(self, history: DataFrame) -> None:
        """Take in the history, unless an earlier run has done so."""
        if versioned.latest_version(self.spark, self.rfm) is None:
            versioned.write_version(self.spark.createDataFrame([], "line_id long"), self.seen, HISTORY)
            rows = cleaning.distinct_lines(history.select(*RAW_COLUMNS)).drop("_copies")
            versioned.write_version(rows, self.lines, HISTORY)
            self._refresh(HISTORY)

    def add(self, deliveries: DataFrame, number: int) -> None:
        """Bring the table up to date with the deliveries of a trigger."""
        first = earliest_deliveries(deliveries).join(self._before(self.seen, number), "line_id", "left_anti").checkpoint()
        if first.isEmpty():
            return
        # The ids come last: only with them does the trigger count as taken in.
        rows = cleaning.drop_incomplete(first.select(*RAW_COLUMNS)).distinct()
        rows = rows.join(self._before(self.lines, number), RAW_COLUMNS, "left_anti")
        versioned.write_version(rows, self.lines, number)
        self._refresh(number)
        versioned.write_version(first.select("line_id"), self.seen, number)

    def _refresh(self, number: int) -> None:
        lines = saleable_lines(self.spark.read.parquet(self.lines).where(F.col("version") <= number))
        fences = cleaning.outlier_fences(lines)
        kept = F.lit(True)
        for fence in fences:
            kept = kept & fence.keep()
        clean, last = lines.where(kept), self._last(number)
        if last is None:
            metrics = rfm_metrics_exact(clean, self.as_of)
        else:
            moved = (F.col("version") == number) | (kept != self._kept_before(last))
            customers = lines.where(moved).select("CustomerID").distinct().checkpoint()
            metrics = versioned.read_version(self.spark, self.metrics, last).join(customers, "CustomerID", "left_anti")
            again = rfm_metrics_exact(clean.join(customers, "CustomerID", "left_semi"), self.as_of)
            metrics = metrics.unionByName(again)
        versioned.write_version(metrics, self.metrics, number)
        bounds = [(k, f.column, str(f.lower), str(f.upper), f.rows_in) for k, f in enumerate(fences)]
        bounds = self.spark.createDataFrame(bounds, "pass int, column string, lower string, upper string, rows long")
        versioned.write_version(bounds, self.fences, number)
        scored = score_metrics(versioned.read_version(self.spark, self.metrics, number))
        versioned.write_version(publish_rfm(scored), self.rfm, number)

    def _last(self, number: int) -> int | None:
        """The last finished refresh before this one."""
        return versioned.latest_version(self.spark, self.rfm, before=number)

    def _kept_before(self, version: int):
        kept = F.lit(True)
        for row in versioned.read_version(self.spark, self.fences, version).orderBy("pass").collect():
            bounds = (Decimal(row[b]) if row["rows"] else None for b in ("lower", "upper"))
            kept = kept & cleaning.Fence(row["column"], None, None, *bounds, row["rows"]).keep()
        return kept

    def current(self) -> DataFrame:
        """The table after the last finished refresh."""
        return versioned.read_latest(self.spark, self.rfm)


def refresh_from_feed(
    spark: SparkSession,
    history: DataFrame,
    source: str,
    folder: str,
    *,
    as_of: dt.datetime | str = AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the feed in ``source`` up to its end and return the 13-column RFM table.

    The table equals a full scoring of ``history`` and every line's first delivery, after each
    trigger.  ``folder`` keeps the stream's progress and tables; the next run goes on from there.
    """
    table = RefreshedTable(spark, folder, as_of)
    table.start(history)
    stream = read_feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(table.add)
    stream = stream.option("checkpointLocation", f"{folder.rstrip('/')}/_progress").trigger(availableNow=True)
    stream.start().awaitTermination()
    return table.current()
