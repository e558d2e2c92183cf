"""Shared defaults and the location of job outputs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

#: Recency is measured to this instant unless a job is given another one.
AS_OF = _dt.datetime(2024, 1, 1, 0, 0, 0)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``; a job that needs to cut lineage or keep
    a table between runs writes below it, never to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, e.g. ``scratch_path(spark, "rfm_job")``."""
    return "/".join([checkpoint_root(spark), "tillroll", *parts])
