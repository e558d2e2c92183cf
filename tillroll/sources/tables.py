"""Readers for the retail tables, one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; Parquet keeps the schema, so nothing is inferred."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def line_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_feed")


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def rfm_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rfm_snapshot")


def segment_models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "segment_models")


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming a table.

    A file stream watches a folder.  A table stored as one file is watched
    through its parent folder with a filter on its name; a table stored as a
    folder of part files is watched directly.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), hpath.getName()
    return path, None


def first_file(spark: SparkSession, path: str) -> str:
    """Name, size and time of the oldest file of a table.

    It stays the same while files are added, and changes when the table is replaced.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [f for f in fs.listStatus(hpath) if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
    oldest = min(((f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in files), default=())
    return " ".join(map(str, oldest))


def read_rfm_csv(spark: SparkSession, path: str) -> DataFrame:
    """A saved RFM table (CSV folder with header) back as typed rows.

    Numbers come back as doubles and scores as longs, the layout of the saved
    snapshot table, so the result can feed clustering directly; empty fields
    are missing values.
    """
    from tillroll.schemas import SNAPSHOT_SCHEMA

    return (
        spark.read.schema(SNAPSHOT_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )
