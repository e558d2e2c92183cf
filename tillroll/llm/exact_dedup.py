"""Exact de-duplication by merging sorted digest runs in a tree.

Every input partition forms one sorted run of (digest, length, smallest row).
Runs then meet in rounds: in each round the runs whose numbers share all but
their last digit (base ``ways``) are merged, until one logical run is left.
Each merge is spread over the whole cluster by digest, so no task ever holds a
whole run, and a text that fills a third of the input arrives at a merge as at
most ``ways`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A stretch of white space that is not already one plain space.
_LOOSE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

_TEXT = ["digest", "length"]


def normalised(text: Column) -> Column:
    """The text with each stretch of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), _LOOSE_SPACE, " ")


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ways: int = 8
) -> DataFrame:
    """One row per document with the document that stands for its text.

    Returns the id column, ``keep_id`` (smallest id with an equal text),
    ``group_size``, ``kept`` and ``text_sha256``.  Texts are equal when they agree
    after normalising white space; SHA-256 digest and length must both match before
    an id is merged into a group.  Null and empty texts are one group.  Exactly one
    row of a group is kept, also when rows repeat an id; a row without an id stays
    only if no row of its group has one.  An empty table gives an empty result.
    """
    text = normalised(F.col(f"`{text_column}`"))
    digests = docs.select(
        F.col(f"`{id_column}`").alias("id"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.length(text).alias("length"),
    ).checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    runs = digests.groupBy("run", *_TEXT).agg(first.alias("keep"), F.count("*").alias("size"))

    merged, last = runs, digests.agg(F.max("run")).first()[0] or 0
    while last:
        last //= ways
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / ways))
            .groupBy("run", *_TEXT)
            .agg(F.min("keep").alias("keep"), F.sum("size").alias("size"))
        )
    shared = merged.where("size > 1").select(*_TEXT, "keep", "size")
    # The verdict goes back by run, so a frequent text is no hot join key.
    verdicts = runs.select("run", *_TEXT).join(shared, _TEXT)
    return digests.join(verdicts, ["run", *_TEXT], "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
