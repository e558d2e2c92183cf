"""Places and running totals in one global order, without a task that sees all rows.

The rows are dealt by range and sorted inside their partitions.  What a partition
lacks is only what lies before it, which is one number per partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_order(
    rows: DataFrame, *order: str | Column, place: str = "place", value: str | None = None, running: str = "running"
) -> DataFrame:
    """The rows with their ``place``, from 0, in the given order.

    With ``value``, a numeric column without nulls, ``running`` is its sum over this row
    and all before it, exact for decimals.  Rows that are equal in ``order`` take their
    places in any order, but keep them: the sorted rows are written to the checkpoint
    folder.  An empty table stays empty.
    """
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = dealt.withColumn(place, F.monotonically_increasing_id()).checkpoint()
    # The id counts from 0 in each partition, above the partition's number in bits 33 and up.
    part, row = F.shiftright(place, 33), F.col(place).bitwiseAND((1 << 33) - 1)
    kind = dealt.select(F.sum(value)).schema[0].dataType if value else "int"
    found = dealt.groupBy(part.alias("_part")).agg(F.count("*"), F.sum(value) if value else F.lit(0).cast("int"))
    parts = sorted(found.collect())
    starts = [0, *accumulate(p[1] for p in parts)]
    totals = [0 * p[2] for p in parts[:1]] + list(accumulate(p[2] for p in parts))
    before = rows.sparkSession.createDataFrame(
        [(p[0], start, total) for p, start, total in zip(parts, starts, totals)],
        f"_part long, _start long, _total {kind if value is None else kind.simpleString()}",
    )
    placed = dealt.withColumn("_part", part).join(F.broadcast(before), "_part")  # a row for each partition
    if value:
        here = Window.partitionBy("_part").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
        placed = placed.withColumn(running, (F.sum(value).over(here) + F.col("_total")).cast(kind))
    return placed.withColumn(place, row + F.col("_start")).drop("_part", "_start", "_total")


def carried_forward(rows: DataFrame, keys: list[str], order: list[str], value: str, name: str = "latest") -> DataFrame:
    """The rows with the last ``value`` that is not null, up to and including the row, among rows of equal keys.

    This is an as-of join when one side's rows bring the values and the other side's rows
    have none: each of these finds the latest match before it in ``order``.  The rows are dealt by range
    of keys and order, so that a frequent key is spread over many tasks; each part hands its last
    value on to the next.  The keys must not be null.  Rows that are equal in keys and order
    stand in any order.
    """
    dealt = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    dealt = dealt.withColumn("_place", F.monotonically_increasing_id())
    dealt = dealt.withColumn("_part", F.shiftright("_place", 33)).checkpoint()
    key, given = F.struct(*keys), F.when(F.col(value).isNotNull(), F.col("_place"))
    ends = dealt.groupBy("_part").agg(
        F.min_by(key, "_place").alias("first"), F.max_by(F.struct(key.alias("key"), value), given).alias("last")
    )
    handed, last = [], None
    for part in sorted(ends.collect()):  # a row for each part
        if last is not None and last["key"] == part["first"]:
            handed.append((part["_part"], *part["first"], last[value]))
        last = part["last"] or last
    schema = dealt.select("_part", *keys, F.col(value).alias("_handed")).schema
    before = F.broadcast(rows.sparkSession.createDataFrame(handed, schema))
    here = Window.partitionBy("_part", *keys).orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    found = dealt.withColumn(name, F.last(value, ignorenulls=True).over(here)).join(before, ["_part", *keys], "left")
    return found.select(*rows.columns, F.coalesce(name, "_handed").alias(name))
