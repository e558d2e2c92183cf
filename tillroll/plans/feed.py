"""Upserting the shops' delivery feed into a table of current invoice lines.

A line may be delivered several times: redeliveries repeat it, corrections
change its quantity or price.  The current version of a line is its delivery
with the greatest ``received_at`` (then the greater ``batch_id``).  Choosing it
is a ``max_by`` aggregate keyed by ``line_id`` with map-side combining, so
repeated deliveries collapse before the shuffle.

``merge_line_feed`` applies feed batches in ``batch_id`` order to a versioned
table (see ``tillroll.sources.versioned``): the new version is the previous
one plus the new batches, reduced to the latest delivery per line.  The
version number is the last applied ``batch_id``, so a restart continues after
it and re-applying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import FEED_COLUMNS, require_columns
from tillroll.sources import versioned


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per line_id: the delivery that is latest by (received_at, batch_id)."""
    require_columns(feed, FEED_COLUMNS, "line feed")
    others = [c for c in FEED_COLUMNS if c != "line_id"]
    return (
        feed.groupBy("line_id")
        .agg(F.max_by(F.struct(*others), F.struct("received_at", "batch_id")).alias("d"))
        .select("line_id", *[F.col(f"d.{c}").alias(c) for c in others])
    )


def merge_line_feed(
    spark: SparkSession,
    feed: DataFrame,
    target_path: str,
    *,
    up_to_batch: int | None = None,
) -> DataFrame:
    """Apply every feed batch after the table's last applied batch (up to ``up_to_batch``).

    Returns the current table after the merge.
    """
    require_columns(feed, FEED_COLUMNS, "line feed")
    feed = feed.select(*FEED_COLUMNS)
    last = versioned.latest_version(spark, target_path)
    pending = feed if last is None else feed.where(F.col("batch_id") > F.lit(last))
    if up_to_batch is not None:
        pending = pending.where(F.col("batch_id") <= F.lit(up_to_batch))
    newest = pending.agg(F.max("batch_id").alias("b")).first()["b"]
    if newest is None:
        current = versioned.read_latest(spark, target_path)
        return current if current is not None else latest_deliveries(feed.limit(0))
    base = pending if last is None else versioned.read_version(spark, target_path, last).unionByName(pending)
    versioned.write_version(latest_deliveries(base), target_path, int(newest))
    return versioned.read_version(spark, target_path, int(newest))


def current_lines(spark: SparkSession, target_path: str) -> DataFrame:
    """The current-lines table as of its last applied batch."""
    table = versioned.read_latest(spark, target_path)
    if table is None:
        raise FileNotFoundError(f"no merged feed table at {target_path}")
    return table
