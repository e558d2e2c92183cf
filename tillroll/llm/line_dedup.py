"""Near-duplicate lines by an exact set-similarity join.

A line is the set of its words.  Its words are ordered by rarity; two lines whose sets
have a Jaccard similarity of at least the threshold must share some of their rarest words,
so only a short prefix of each set is joined.  Position, length and a signature of the set
rule out most candidates without losing any match, and the similarity of the others is
computed from the whole lines.

A line goes as soon as one earlier line is similar.  So each line is first compared with
the most frequent line among those that share one of its rarest words, which settles nearly all members of a
large family of similar lines; only the others are looked up in the join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import scratch_path

_SPACE = r"[\x20\x09-\x0D]+"
#: Word counts are kept by hash bucket; the table has this fixed size.
BUCKETS = 1 << 16
#: Common words that a candidate pair must have in its prefixes, if the sets are that large.
SHARED = 2
#: Rarest words by which lines are grouped around their most frequent one.
GROUPS = 3
#: A word's order: its rarity class in the highest byte, then its hash.
_HASH_BITS = 56
#: Bits of a word that are joined; equal words always meet, and chance matches are verified.
_JOINED_BITS = (1 << 40) - 1


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def rarity_classes(docs: DataFrame, text_column: str) -> Column:
    """An array with the logarithm of the word count of each hash bucket, over all texts."""
    words = docs.select(F.explode(F.split(f"`{text_column}`", _SPACE)).alias("word"))
    counts = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).alias("bucket")).count().collect()
    classes = ["0"] * BUCKETS
    for bucket, count in counts:
        classes[bucket] = str(min(int(count).bit_length(), 127))
    return F.split(F.lit(",".join(classes)), ",").cast("array<long>")


def _ranked(line: Column, classes: Column) -> Column:
    """The distinct words of a line as numbers, rarest first."""
    hashes = F.transform(_words(line), lambda w: F.xxhash64(w))
    return F.sort_array(
        F.array_distinct(
            F.transform(
                hashes,
                lambda h: F.shiftleft(F.get(classes, F.pmod(h, F.lit(BUCKETS)).cast("int")), _HASH_BITS).bitwiseOR(
                    F.shiftrightunsigned(h, 64 - _HASH_BITS)
                ),
            )
        )
    )


def _signature() -> Column:
    """64 parities: each word flips one bit, so sets differ in at least as many words as bits."""

    def flip(bits: Column, word: Column) -> Column:
        bit = word.bitwiseAND(63).cast("int")
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))

    return F.aggregate("ranked", F.lit(0).cast("long"), flip)


def distinct_lines(docs: DataFrame, id_column: str, text_column: str, percent: int) -> DataFrame:
    """One row per distinct word set: its first line (``at``), ``copies`` and description."""
    classes = rarity_classes(docs, text_column)
    size = F.size("ranked")
    lines = (
        docs.select(
            F.col(f"`{id_column}`").alias("id"), F.posexplode(F.split(f"`{text_column}`", "\n")).alias("line", "own")
        )
        .select("id", "line", _ranked(F.col("own"), classes).alias("ranked"))
        .select(
            F.struct("id", "line").alias("at"),
            size.alias("size"),
            F.xxhash64("ranked").alias("words"),
            _signature().alias("parities"),
            F.slice("ranked", 1, size - F.ceil(size * percent / 100).cast("int") + SHARED).alias("prefix"),
        )
        .where("size > 0")
    )
    return (
        lines.groupBy("words", "size", "parities")
        .agg(F.min(F.struct("at", "prefix")).alias("first"), F.count("*").alias("copies"))
        .select("first.*", "size", "parities", "copies")
    )


def _overlap(x: Column, y: Column, percent: int) -> Column:
    """The least number of common words for sets of these sizes."""
    return F.ceil(percent * (x + y) / (100 + percent))


def _possible(x: str, y: str, percent: int) -> Column:
    """Whether the lengths and parities of two lines allow them to be similar."""
    sizes = F.col(f"{x}.size"), F.col(f"{y}.size")
    differing = F.bit_count(F.col(f"{x}.parities").bitwiseXOR(F.col(f"{y}.parities")))
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (
        differing <= sizes[0] + sizes[1] - 2 * _overlap(*sizes, percent)
    )


def _group_pairs(lines: DataFrame, percent: int) -> DataFrame:
    """Each line with the closest of the most frequent lines that share one of its rarest words."""
    members = lines.select("at", "size", "parities", "copies", F.explode(F.slice("prefix", 1, GROUPS)).alias("group"))
    leader = F.min(F.struct((-F.col("copies")).alias("order"), "at", "size", "parities"))
    leaders = members.groupBy("group").agg(leader.alias("x"), F.count("*").alias("n")).where("n > 1")
    y = members.select("group", F.struct("at", "size", "parities").alias("y"))
    distance = F.bit_count(F.col("x.parities").bitwiseXOR(F.col("y.parities")))
    return (
        y.join(leaders, "group")
        .where((F.col("x.at") < F.col("y.at")) & _possible("x", "y", percent))
        .groupBy(F.col("y.at").alias("later"))
        .agg(F.min(F.struct(distance.alias("distance"), F.col("x.at").alias("at"))).alias("best"))
        .select(F.col("best.at").alias("earlier"), "later")
    )


def _prefix_pairs(asked: DataFrame, settled: DataFrame, percent: int) -> DataFrame:
    """Each asked line with all earlier lines that may be similar by their rarest words.

    Pairs of settled lines never meet, so a large family of similar lines does not cost its square.
    """
    size, x, y = F.col("size"), F.col("x.size"), F.col("y.size")
    entries, others = (
        side.select("at", "size", "parities", F.posexplode("prefix").alias("place", "word"))
        .withColumn("word", F.col("word").bitwiseAND(_JOINED_BITS))
        for side in (asked, settled)
    )
    # The smaller set of a pair shares more of its words, so a shorter prefix is enough.
    short = entries.where(F.col("place") < size - _overlap(size, size, percent) + SHARED)
    left = F.least(x - F.col("x.place"), y - F.col("y.place"))
    meet = (
        (F.col("x.word") == F.col("y.word"))
        & _possible("x", "y", percent)
        & (left >= _overlap(x, y, percent) - F.least("x.place", "y.place"))
    )
    earlier = F.col("x.at") < F.col("y.at")
    once = F.when(F.col("x.open"), (x < y) | ((x == y) & earlier)).otherwise(earlier)
    probes = short.withColumn("open", F.lit(True)).union(others.withColumn("open", F.lit(False)))
    return (
        probes.alias("x")
        .join(entries.alias("y"), meet & once)
        .select(
            F.least("x.at", "y.at").alias("earlier"),
            F.greatest("x.at", "y.at").alias("later"),
            _overlap(x, y, percent).alias("common"),
        )
        .groupBy("earlier", "later")
        .agg(F.count("*").alias("found"), F.first("common").alias("common"))
        .where(F.col("found") >= F.least("common", F.lit(SHARED)))
        .select("earlier", "later")
    )


def _documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``document`` and ``text``: rows with one id, or without an id, are told apart by a hash of their texts."""
    key, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`").cast("string")
    document = F.struct(key.isNull().alias("unnamed"), key.alias("id"), F.xxhash64(text).alias("mark"))
    return docs.select(document.alias("document"), text.alias("text"))


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``key`` and ``text``; a key is never null, so all joins on it share one shuffle of the texts."""
    key = F.struct(F.col(f"`{id_column}`").alias("id"))
    return docs.select(key.alias("key"), F.col(f"`{text_column}`").cast("string").alias("text"))


def _similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``at`` of the later lines of all pairs whose whole word sets are similar enough."""
    asked = pairs.select(F.explode(F.array("earlier", "later")).alias("at"))
    asked = asked.groupBy(F.struct("at.id").alias("key")).agg(F.collect_set("at.line").alias("lines"))
    # Exploding a one-element array splits each text once, not once for every asked line.
    split = texts.join(asked, "key").select("key.id", "lines", F.explode(F.array(F.split("text", "\n"))).alias("own"))
    found = F.transform("lines", lambda n: F.struct(n.alias("line"), F.get("own", n).alias("own")))
    sets = split.select("id", F.explode(found).alias("f")).select(
        F.struct("id", "f.line").alias("at"), F.array_distinct(_words(F.col("f.own"))).alias("words")
    )
    both = pairs.join(sets.select(F.col("at").alias("earlier"), F.col("words").alias("a")), "earlier").join(
        sets.select(F.col("at").alias("later"), F.col("words").alias("b")), "later"
    )
    shared = F.size(F.array_intersect("a", "b"))
    similar = both.where(100 * shared >= percent * (F.size("a") + F.size("b") - shared))
    return similar.select(F.col("later").alias("at")).distinct()


def first_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """``at`` (document and line, from 0) of every line with a word that is similar to no earlier one.

    ``id_column`` must tell the documents apart.  Lines are earlier by it and then by place.  Similar means a Jaccard
    similarity of at least ``percent`` of their word sets, so order and repeats of words
    do not matter.
    """
    spark = docs.sparkSession
    root = scratch_path(spark, "line_dedup", uuid.uuid4().hex)

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    texts = _keyed(docs, id_column, text_column)
    lines = written(distinct_lines(docs, id_column, text_column, percent), "lines")
    settled = written(_similar(written(_group_pairs(lines, percent), "group_pairs"), texts, percent), "settled")
    asked = lines.join(settled, "at", "left_anti")
    pairs = written(_prefix_pairs(asked, lines.join(settled, "at", "left_semi"), percent), "prefix_pairs")
    return asked.select("at").join(_similar(pairs, texts, percent), "at", "left_anti")


def without_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80
) -> DataFrame:
    """The id column, the text without its repeated lines, and ``removed_lines`` (their number).

    A line is repeated if an earlier line of the table is similar (see ``first_lines``).
    Every document returns, also one that loses all its lines; a null text stays null, and
    lines without a word stay.  Lines are earlier by document id and then by place; documents
    without an id come last, and those that share one go by a hash of their texts.  Repeated rows with one id and
    text are one document, so both keep the same lines.
    """

    docs = _documents(docs, id_column, text_column)
    kept = first_lines(docs, "document", "text", percent)
    kept = kept.groupBy(F.struct("at.id").alias("key")).agg(F.collect_set("at.line").alias("kept"))
    lines = F.split("text", "\n")
    known = F.coalesce("kept", F.array().cast("array<int>"))
    stays = F.filter(lines, lambda own, k: F.array_contains(known, k) | ~own.rlike(r"[^\x20\x09-\x0D]"))
    return (
        _keyed(docs, "document", "text")
        .join(kept, "key", "left")
        .select(
            F.col("key.id.id").alias(id_column),
            F.array_join(stays, "\n").alias(text_column),
            F.coalesce(F.size(lines) - F.size(stays), F.lit(0)).alias("removed_lines"),
        )
    )
