"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments.  Two fingerprints that differ in few bits
differ in very few bits of at least one segment, so each fingerprint looks up
every value in a small Hamming ball around each of its segments, and the complete
distance is verified on the matches.
"""

from __future__ import annotations

from math import comb

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.rows import map_slices, utf8

BITS = 64
_SEED = 42
#: The eight bits of each byte value, highest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACE = np.arange(8) * 256


def fingerprint(text: bytes, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; zero without words."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    if len(spaces) < shingle:
        hashes = xxhash.xxh64_digest(joined, _SEED)
    else:
        starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
        hashes = b"".join(
            [xxhash.xxh64_digest(joined[a:b], _SEED) for a, b in zip(starts, ends[shingle - 1 :])]
        )
    places = (np.frombuffer(hashes, np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel()
    ones = np.bincount(places, minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(ones * 16 > len(places)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """``id`` and ``fingerprint`` of every document's whole text."""

    def run(ids, texts):
        return {"id": ids, "fingerprint": [fingerprint(t, shingle) for t in texts.to_pylist()]}

    rows = docs.select(F.col(f"`{id_column}`").alias("id"), utf8(text_column).alias("text"))
    return map_slices(rows, run, f"id {docs.schema[id_column].dataType.simpleString()}, fingerprint long")


def segment_plan(rows: int, distance: int) -> list[tuple[int, int, int]]:
    """(offset, width, radius) of each segment, for the cheapest exact search.

    The radii are such that fingerprints beyond the radius in every segment differ in
    more than ``distance`` bits.  Fewer segments mean more look-ups but fewer chance
    matches; the cost of both is weighed for the number of fingerprints.  Every plan
    finds the same links, and looks around at least one segment if ``distance`` is not 0.
    """
    plans = []
    for count in range(1, max(distance, 1) + 1):
        segments, cost, offset = [], 0.0, 0
        for k in range(count):
            width = BITS // count + (k < BITS % count)
            radius = (distance + 1) // count + (k < (distance + 1) % count) - 1
            ball = sum(comb(width, r) for r in range(radius + 1))
            segments.append((offset, width, radius))
            cost += ball * (1 + rows / 2**width)
            offset += width
        plans.append((cost, segments))
    return min(plans)[1]


def _ball(width: int, radius: int) -> list[int]:
    """All values of ``width`` bits with at most ``radius`` bits set."""
    found = {0}
    for _ in range(radius):
        found |= {value | 1 << bit for value in found for bit in range(width)}
    return sorted(found)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``x`` < ``y`` of distinct fingerprints that differ in 1 to ``distance`` bits."""
    prints = prints.select("fingerprint").distinct()
    segments = segment_plan(prints.count(), distance)
    masks = [((1 << width) - 1) << offset for offset, width, _ in segments]
    table = F.array(
        *[F.struct(F.lit(k).alias("k"), F.lit(_signed(m)).alias("mask")) for k, m in enumerate(masks)]
    )
    probes = F.array(
        *[
            F.struct(
                F.lit(k).alias("k"),
                F.lit(_signed(masks[k])).alias("mask"),
                F.lit(_signed(flip << offset)).alias("flip"),
            )
            for k, (offset, width, radius) in enumerate(segments)
            for flip in _ball(width, radius)
        ]
    )
    stored = prints.select(F.col("fingerprint").alias("y"), F.explode(table).alias("s")).select(
        "y", "s.k", F.col("y").bitwiseAND(F.col("s.mask")).alias("value")
    )
    asked = prints.select(F.col("fingerprint").alias("x"), F.explode(probes).alias("s")).select(
        "x", "s.k", F.col("x").bitwiseAND(F.col("s.mask")).bitwiseXOR(F.col("s.flip")).alias("value")
    )
    near = (F.col("x") < F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= distance)
    same = (asked["k"] == stored["k"]) & (asked["value"] == stored["value"])
    # Spark's size estimate leaves out the explode; without the hint it would send all look-ups through its driver.
    return asked.hint("merge").join(stored.hint("merge"), same & near).select("x", "y").distinct()


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 4,
    distance: int = 4,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (hex) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits,
    and ``component_id`` is the smallest id reachable over links.  Only distinct
    fingerprints are compared, so copies cost nothing.  Null, empty and blank texts have
    fingerprint zero and are linked like any other; repeated rows all return; an empty
    table gives an empty result.
    """
    prints = fingerprints(docs, id_column, text_column, shingle).checkpoint()
    roots = connected_components(close_fingerprints(prints, distance)).withColumnRenamed(
        "node", "fingerprint"
    )
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    named = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
