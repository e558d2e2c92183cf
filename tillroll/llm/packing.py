"""Packing documents into training sequences of a fixed length.

Texts longer than a sequence are cut between words; nothing is dropped.  The pieces
are dealt by hash into shards of bounded size, and each shard is packed best-fit,
longest piece first: open sequences are ordered by the room left, and the search goes
up from the tightest one until it finds one without a conflict.  Sequences carry bitmaps
of their sources and duplicate clusters, and never hold two of either.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.exact_dedup import normalised
from tillroll.llm.rows import map_slices, utf8

_WORD_START = re.compile(rb"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]")
#: A shard holds about this many documents and bytes of text, so that it fits a task.
SHARD_DOCUMENTS, SHARD_BYTES = 2048, 8_000_000


def cut(text: bytes, capacity: int) -> list[tuple[int, bytes]]:
    """(words, piece) of a text in order; the pieces join to the whole text."""
    words = len(text.split())
    if words <= capacity:
        return [(words, text)]
    starts = [m.start() for m in islice(_WORD_START.finditer(text), capacity, None, capacity)]
    pieces = [text[a:b] for a, b in zip([0, *starts], [*starts, len(text)])]
    return [(min(capacity, words - k * capacity), piece) for k, piece in enumerate(pieces)]


def best_fit(lengths: list[int], conflicts: list[int], capacity: int) -> list[int]:
    """The bin of each item, taken in the given order.

    ``conflicts`` are bitmaps; items that share a bit never share a bin.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by the room left
    open_rooms, used, placed = 0, [], []  # open_rooms: bit r is set if a bin has room r
    for length, bits in zip(lengths, conflicts):
        room, chosen = length, None
        while chosen is None and (higher := open_rooms >> room):
            room += (higher & -higher).bit_length() - 1
            chosen = next((b for b in rooms[room] if not used[b] & bits), None)
            room += chosen is None
        if chosen is None:
            room, chosen = capacity, len(used)
            used.append(0)
        else:
            rooms[room].remove(chosen)
            if not rooms[room]:
                open_rooms ^= 1 << room
        used[chosen] |= bits
        rooms[room - length].append(chosen)
        open_rooms |= 1 << (room - length)
        placed.append(chosen)
    return placed


def _bitmaps(*columns: list) -> list[int]:
    """One bit for every value that occurs twice or more; null has none."""
    maps, bit = [0] * len(columns[0]), 1
    for values in columns:
        bits = {}
        for value, count in Counter(values).items():
            if count > 1 and value is not None:
                bits[value], bit = bit, bit << 1
        maps = [m | bits.get(v, 0) for m, v in zip(maps, values)]
    return maps


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row per training sequence of at most ``capacity`` words.

    Returns ``sequence_id``, ``n_words`` and, in one order, ``doc_ids``, ``pieces`` (number
    of the piece in its document) and ``texts``.  Documents with the same text up to white
    space form a duplicate cluster, and so do the pieces of one document.  Documents
    without a source only conflict by cluster, and those without an id are packed like all others.  Null, empty and blank texts are packed with
    no words; an empty table gives no sequences.
    """
    text = F.col(f"`{text_column}`")
    size = docs.agg(F.count("*"), F.sum(F.octet_length(text))).first()
    shards = max(1, ceil(size[0] / SHARD_DOCUMENTS), ceil((size[1] or 0) / SHARD_BYTES))

    def split(ids, sources, clusters, unnamed, texts):
        pieces = [(k, n, *p) for k, t in enumerate(texts.to_pylist()) for n, p in enumerate(cut(t, capacity))]
        at = pa.array([p[0] for p in pieces], pa.int64())
        return {
            "id": ids.take(at),
            "source": sources.take(at),
            "cluster": clusters.take(at),
            "unnamed": unnamed.take(at),
            "piece": [p[1] for p in pieces],
            "words": [p[2] for p in pieces],
            "text": [p[3].decode(errors="replace") for p in pieces],
        }

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(
        F.col(f"`{id_column}`").alias("id"),
        F.col(f"`{source_column}`").cast("string").alias("source"),
        F.xxhash64(normalised(text)).alias("cluster"),
        # Spreads rows without an id over the shards.
        F.when(F.col(f"`{id_column}`").isNull(), F.monotonically_increasing_id()).alias("unnamed"),
        utf8(text_column).alias("text"),
    )
    pieces = map_slices(rows, split, f"id {kind}, source string, cluster long, unnamed long, piece long, words long, text string")

    def pack(key, table):
        listed = table.sort_by([("words", "descending"), ("id", "ascending"), ("piece", "ascending"), ("text", "ascending")])
        column = {name: listed[name].to_pylist() for name in listed.column_names}
        bins = best_fit(column["words"], _bitmaps(column["source"], column["cluster"]), capacity)
        members: dict[int, list[int]] = {}
        for row, number in enumerate(bins):
            members.setdefault(number, []).append(row)
        made = {
            "sequence_id": [(key[0].as_py() << 32) + number for number in members],
            "n_words": [sum(column["words"][r] for r in rows) for rows in members.values()],
        }
        for name, source in (("doc_ids", "id"), ("pieces", "piece"), ("texts", "text")):
            values = [[column[source][r] for r in rows] for rows in members.values()]
            made[name] = pa.array(values, pa.list_(table[source].type))
        return pa.table(made)

    return (
        pieces.withColumn("shard", F.pmod(F.xxhash64("id", "piece", "unnamed"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(
            pack,
            f"sequence_id long, n_words long, doc_ids array<{kind}>, pieces array<long>, texts array<string>",
        )
    )
