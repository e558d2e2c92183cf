"""Streaming ingest of CSV export files as they land.

The source folder receives Parquet files of export rows (file id, name, arrival
time and the whole CSV as bytes).  Each micro-batch parses its files exactly
as the batch parser does and appends their records, tagged with the file name,
to a Parquet sink.  The file source remembers which files it has read and the
file sink commits each batch once, so a restart from the checkpoint neither
skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import EXPORT_FILES_SCHEMA
from tillroll.sources.csv_exports import parse_exports
from tillroll.sources.tables import stream_location


def export_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder, name = stream_location(spark, source)
    reader = spark.readStream.schema(EXPORT_FILES_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(folder)
    return parse_exports(files, keep=["file_name"], check=False)


def ingest_exports(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
):
    """Append the records of every landed export file to ``sink`` (availableNow run)."""
    lines = export_lines_stream(spark, source, max_files_per_trigger)
    query = (
        lines.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query
