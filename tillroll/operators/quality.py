"""Data-quality checks of the RFM table: schema conformance, null counts, report.

Findings are returned as data and never stop a job.  Null counting is one
aggregate over the table, whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.rfm import rfm_summary
from tillroll.schemas import RFM_CONTRACT


def schema_conformance(df: DataFrame, contract: Sequence[tuple[str, str]] = RFM_CONTRACT) -> DataFrame:
    """One row per contract column: expected and actual type and ok/missing/mismatch."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for name, expected in contract:
        got = actual.get(name)
        status = "missing" if got is None else ("ok" if got == expected else "mismatch")
        rows.append((name, expected, got, status))
    return df.sparkSession.createDataFrame(
        rows, "column string, expected string, actual string, status string"
    )


def _missing(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Null (or NaN, for floating-point columns) count of every column, in one pass."""
    counts = df.agg(
        *[F.count_if(_missing(f)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
    )
    pairs = [
        F.struct(F.lit(f.name).alias("column"), F.col(f"c{i}").cast("bigint").alias("nulls"))
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*pairs)))


def quality_report(rfm: DataFrame, contract: Sequence[tuple[str, str]] = RFM_CONTRACT) -> DataFrame:
    """One record: missing columns, type mismatches, null counts and summary statistics."""
    actual = {f.name: f.dataType.simpleString() for f in rfm.schema.fields}
    missing = sorted(name for name, _ in contract if name not in actual)
    mismatches = [
        (name, expected, actual[name])
        for name, expected in contract
        if name in actual and actual[name] != expected
    ]
    mismatch_map = (
        F.map_from_entries(
            F.array(
                *[
                    F.struct(F.lit(n), F.struct(F.lit(e).alias("expected"), F.lit(a).alias("actual")))
                    for n, e, a in mismatches
                ]
            )
        )
        if mismatches
        else F.create_map().cast("map<string,struct<expected:string,actual:string>>")
    )
    nulls = null_counts(rfm).agg(
        F.map_from_entries(F.collect_list(F.struct("column", "nulls"))).alias("null_counts")
    )
    summary_cols = ["metric", "mean", "min", "max", "customers"]
    summary = rfm_summary(rfm).agg(
        F.sort_array(F.collect_list(F.struct(*summary_cols))).alias("summary_stats")
    )
    # Both inputs are single rows; a union and a first() combine them without a join.
    left = nulls.select("null_counts", F.lit(None).cast(summary.schema["summary_stats"].dataType).alias("summary_stats"))
    right = summary.select(F.lit(None).cast(nulls.schema["null_counts"].dataType).alias("null_counts"), "summary_stats")
    one = left.unionByName(right).agg(
        F.first("null_counts", ignorenulls=True).alias("null_counts"),
        F.first("summary_stats", ignorenulls=True).alias("summary_stats"),
    )
    missing_arr = (
        F.array(*[F.lit(m) for m in missing]) if missing else F.array().cast("array<string>")
    )
    return one.select(
        F.struct(
            missing_arr.alias("missing_columns"),
            mismatch_map.alias("type_mismatches"),
            F.col("null_counts"),
        ).alias("validation_results"),
        F.col("summary_stats"),
    )
