"""Batch jobs from invoice lines to the RFM table and its companion outputs.

``rfm_job`` cleans the lines once, scores customers and writes:

* ``customer_segments``   the saved RFM table (CSV with header, text columns)
* ``dashboard``           the nested dashboard record (JSON)
* ``rfm_records``         the per-customer dashboard section (JSON lines)
* ``data_quality_report`` schema check, null counts and summary (JSON)

Input columns are checked before anything is written, quality findings never
block the writes, and each output replaces its folder, so a rerun after a stop
leaves exactly one run's outputs.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import AS_OF
from tillroll.operators.cleaning import run_cleaning
from tillroll.operators.dashboard import dashboard_bundle
from tillroll.operators.quality import quality_report
from tillroll.operators.rfm import (
    publish_rfm,
    rfm_records,
    rfm_table,
    saved_rfm_table,
)
from tillroll.schemas import RAW_COLUMNS, SAVED_RFM_COLUMNS, require_columns
from tillroll.sources import sinks
from tillroll.sources.csv_exports import parse_exports

OUTPUTS = ("customer_segments", "dashboard", "rfm_records", "data_quality_report")


@dataclass
class RfmJobResult:
    rfm: DataFrame
    clean: DataFrame
    outputs: dict[str, str]


def score_lines(lines: DataFrame, as_of: _dt.datetime | str = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Clean and score raw lines; returns (clean lines, scored customers).

    The cleaning keeps the prepared lines and the scoring keeps the customers' metrics; what is
    left to do from there is cheaper than writing it again.
    """
    clean = run_cleaning(lines).clean
    return clean, rfm_table(clean, as_of)


def write_rfm_outputs(clean: DataFrame, scored: DataFrame, rfm: DataFrame, output_dir: str) -> dict[str, str]:
    """Write the four outputs as concurrent Spark jobs (they share only cached inputs).

    Each write replaces its own folder; a failure in any of them is raised.
    """
    base = output_dir.rstrip("/")
    paths = {name: f"{base}/{name}" for name in OUTPUTS}
    writes = [
        lambda: sinks.write_csv(saved_rfm_table(scored), paths["customer_segments"]),
        lambda: sinks.write_json(dashboard_bundle(clean).coalesce(1), paths["dashboard"]),
        lambda: sinks.write_json(rfm_records(rfm), paths["rfm_records"]),
        lambda: sinks.write_json(quality_report(rfm).coalesce(1), paths["data_quality_report"]),
    ]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()
    return paths


def rfm_job(lines: DataFrame, output_dir: str, as_of: _dt.datetime | str = AS_OF) -> RfmJobResult:
    """Raw invoice lines to the 13-column RFM table, writing the four outputs."""
    require_columns(lines, RAW_COLUMNS, "invoice lines")
    clean, scored = score_lines(lines.select(*RAW_COLUMNS), as_of)
    rfm = publish_rfm(scored)
    outputs = write_rfm_outputs(clean, scored, rfm, output_dir)
    return RfmJobResult(rfm, clean, outputs)


def csv_to_rfm_job(files: DataFrame, output_dir: str, as_of: _dt.datetime | str = AS_OF) -> RfmJobResult:
    """CSV export files to the RFM table; a file lacking a column fails the run first."""
    lines = parse_exports(files, check=True)
    return rfm_job(lines, output_dir, as_of)


def feed_rfm_refresh(
    lines: DataFrame, current_feed_lines: DataFrame, output_dir: str, as_of: _dt.datetime | str = AS_OF
) -> RfmJobResult:
    """RFM over the batch lines plus the current version of every feed line."""
    both = lines.select(*RAW_COLUMNS).unionByName(current_feed_lines.select(*RAW_COLUMNS))
    return rfm_job(both, output_dir, as_of)


# ---------------------------------------------------------------------------
# Snapshot maintenance


def fresh_snapshot_rows(lines: DataFrame, as_of: _dt.datetime | str = AS_OF) -> DataFrame:
    """Freshly computed customers in the snapshot's 15-column layout (numbers as doubles)."""
    _, scored = score_lines(lines, as_of)
    return scored.select(
        "CustomerID",
        F.col("Frequency").cast("double").alias("Frequency"),
        F.col("Monetary").cast("double").alias("Monetary"),
        F.col("Total_Items").cast("double").alias("Total_Items"),
        F.col("Unique_Products").cast("double").alias("Unique_Products"),
        "Country",
        F.col("Avg_Transaction_Value").cast("double").alias("Avg_Transaction_Value"),
        F.date_format("LastPurchaseDate", "yyyy-MM-dd").alias("LastPurchaseDate"),
        F.date_format("FirstPurchaseDate", "yyyy-MM-dd").alias("FirstPurchaseDate"),
        F.col("Customer_Lifetime_Days").cast("double").alias("Customer_Lifetime_Days"),
        F.col("Recency").cast("double").alias("Recency"),
        "R_score",
        "F_score",
        "M_score",
        "RFM_Score",
    )


def upsert_snapshot(snapshot: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh rows replace stored ones by CustomerID; customers absent from the fresh data stay.

    Written as an anti join plus a union: idempotent, and each side is shuffled
    once on the customer id.
    """
    require_columns(snapshot, SAVED_RFM_COLUMNS, "snapshot")
    kept = snapshot.select(*SAVED_RFM_COLUMNS).join(fresh.select("CustomerID"), "CustomerID", "left_anti")
    return fresh.select(*SAVED_RFM_COLUMNS).unionByName(kept)


def rfm_snapshot_upsert(
    spark: SparkSession, snapshot: DataFrame, lines: DataFrame, target_path: str, as_of=AS_OF
) -> DataFrame:
    """Upsert fresh RFM rows into the snapshot and write the result as a new table."""
    merged = upsert_snapshot(snapshot, fresh_snapshot_rows(lines, as_of))
    sinks.write_parquet(merged, target_path)
    return spark.read.parquet(target_path)


def rfm_migration(snapshot: DataFrame, fresh_rfm: DataFrame) -> DataFrame:
    """Customers per (old code, new code) with old and new spend (full outer on CustomerID)."""
    old = snapshot.select(
        "CustomerID",
        F.col("RFM_Score").alias("old_code"),
        F.when(
            ~F.isnan("Monetary") & (F.abs("Monetary") != F.lit(float("inf"))), F.col("Monetary")
        ).alias("old_m"),
    )
    new = fresh_rfm.select(
        "CustomerID", F.col("RFM_Score").alias("new_code"), F.col("Monetary").alias("new_m")
    )
    pairs = old.join(new, "CustomerID", "full_outer")
    return pairs.groupBy("old_code", "new_code").agg(
        F.count("*").alias("customers"),
        F.sum("old_m").alias("old_monetary"),
        F.sum("new_m").alias("new_monetary"),
    )
