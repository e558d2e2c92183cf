"""A Parquet table kept as numbered versions, for restart-safe upserts.

Each committed state of the table is written as ``<path>/version=<n>``.
Only a version with Spark's success marker counts, so a reader always sees one
complete state, also after a commit that was cut off.  Rewriting version ``n`` after a stop replaces it with the same rows,
which makes every step idempotent.  Old versions are kept (they are the
table's history) and are never read once a newer version exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The highest version (below ``before``) whose write was completed; the success marker is written last."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version=*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    versions = [int(f.getPath().getParent().getName().partition("=")[2]) for f in found or []]
    return max((v for v in versions if before is None or v < before), default=None)


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/version={version}")


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    v = latest_version(spark, path)
    return None if v is None else read_version(spark, path, v)


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={version}")
