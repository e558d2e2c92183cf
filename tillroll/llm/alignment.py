"""How the tokens of two tokenizers meet in the same text.

Each tokenizer gives a token-byte incidence matrix: a row for each token, with a one at
every byte that the token covers.  The product of one matrix with the other's transpose
has an entry wherever two tokens overlap.  Where tokens of both end at the same byte, the
text falls into groups; the product of the token-group matrices links all tokens that
share one.  The matrices are sparse and are multiplied row by row.

Neither tokenizer joins a character to a space after it, so texts are cut before such
spaces.  The pieces repeat a lot, and each is aligned once for a batch of texts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.config import scratch_path
from tillroll.llm.bpe import open_tokenizer, token_bytes
from tillroll.llm.rows import map_slices

#: Memory of each of the two generations of remembered pieces in a worker, about.
CACHE_BYTES = 100_000_000
#: Pairs whose counts every task knows; the counts of all others are joined to the texts.
KNOWN_PAIRS = 1 << 19

#: What stands before an id: others of its side of the group, a new group, the second side.
_MARKS = ",;|"
#: Rows whose links are counted or looked up at once; bounds the memory of a task.
SLICE_ROWS = 1024

_PIECE_SPACE = "▁"
#: A piece starts at a space that follows no white space.
_CUT = re.compile(r"(?<=\S)(?= )")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


@dataclass
class Rows:
    """A sparse matrix of ones by rows: the columns of row r are columns[starts[r]:starts[r + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Rows(np.searchsorted(self.columns[order], np.arange(self.width + 1)), rows[order], len(self.starts) - 1)

    def times(self, other: Rows) -> Rows:
        """Where the product has entries: each row gathers the other's rows that its columns name."""
        sizes = np.diff(other.starts)[self.columns]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        columns = other.columns[np.repeat(other.starts[:-1][self.columns], sizes) + offsets]
        entries = np.sort(rows * other.width + columns, kind="stable")
        entries = entries[np.diff(entries, prepend=-1) > 0]
        return Rows(np.searchsorted(entries, np.arange(len(self.starts)) * other.width), entries % other.width, other.width)


def spans(ends: np.ndarray) -> Rows:
    """The token-byte matrix of tokens that follow one another and end at the given bytes."""
    starts = np.concatenate([[0], ends])
    return Rows(starts, np.arange(starts[-1]), int(starts[-1]))


class Vocabulary:
    """One side of the alignment: ids of many strings at once, and the bytes of each id."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
            codes = [_BYTE_PIECE.fullmatch(n) for n in names]
            spelled = [n.replace(_PIECE_SPACE, " ").encode() for n in names]
            self.pieces = [bytes([int(c[1], 16)]) if c else s for c, s in zip(codes, spelled)]
            # The model puts a space before each text but the empty one; every piece starts with that space.
            space = [model.piece_to_id(_PIECE_SPACE)]
            self.encode = lambda texts: [i or space for i in model.encode([t[1:] for t in texts], num_threads=1)]
        else:
            tokenizer = open_tokenizer(path)
            tokenizer.encode_special_tokens = True
            self.pieces = token_bytes(tokenizer)
            self.encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.lengths = np.array([len(p) for p in self.pieces])
        self.bytes = lambda ids: b"".join(map(self.pieces.__getitem__, ids))
        self.crosses = any(re.search(r"\S ", p.decode(errors="replace")) for p in self.pieces)


class Aligner:
    """Aligns pieces of text and remembers them in two generations: pieces in use move on to the new one."""

    def __init__(self, first: str, second: str):
        self.a, self.b = Vocabulary(first), Vocabulary(second)
        self.whole = self.a.crosses or self.b.crosses
        self.id_type = "<u2" if max(len(self.a.pieces), len(self.b.pieces)) <= 1 << 16 else "<u4"
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}
        self.size = 0

    def cut(self, text: str | None) -> list[str]:
        """The pieces of a space and the text; none for a null or empty text."""
        if not text:
            return []
        return [f" {text}"] if self.whole else _CUT.split(f" {text}")

    def align(self, texts: list[str | None]) -> list[list[tuple]]:
        """For each text its pieces' tuples of groups, links and counts, or [] if a piece doesn't keep its bytes."""
        if self.size > CACHE_BYTES:
            self.older, self.known, self.size = self.known, {}, 0
        cut = [self.cut(t) for t in texts]
        fresh = set(chain.from_iterable(cut)).difference(self.known)
        again = fresh.intersection(self.older)
        self.known |= {p: self.older[p] for p in again}
        self.size += 500 * len(again)
        fresh = list(fresh - again)
        for start in range(0, len(fresh), 4096):
            self._learn(fresh[start : start + 4096])
        found = [[self.known[p] for p in pieces] for pieces in cut]
        return [[] if None in pieces else pieces for pieces in found]

    def _learn(self, texts: list[str]) -> None:
        """Remember what is known of each piece; all are aligned at once, as if they were one text."""
        a, b = self.a.encode(texts), self.b.encode(texts)
        raw = [t.encode() for t in texts]
        right = [self.a.bytes(x) == r == self.b.bytes(y) for x, y, r in zip(a, b, raw)]
        self.known |= dict.fromkeys(texts)
        self.size += 150 * len(texts) + sum(map(len, raw))
        if not all(right):
            a, b, raw, texts = (list(compress(v, right)) for v in (a, b, raw, texts))
        if not texts:
            return
        edges, cuts = [], []  # of the texts, in tokens; and the last byte of every token
        for ids, side in ((a, self.a), (b, self.b)):
            edges.append(np.cumsum([0, *map(len, ids)]))
            cuts.append(np.cumsum(side.lengths[np.fromiter(chain.from_iterable(ids), np.int64, edges[-1][-1])]))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, e[-1]) for ids, e in zip((a, b), edges))
        bounds = np.intersect1d(*cuts, assume_unique=True)
        overlaps = spans(cuts[0]).times(spans(cuts[1]).transposed())
        groups = [Rows(np.arange(len(c) + 1), np.searchsorted(bounds, c), len(bounds)) for c in cuts]
        shared = groups[0].times(groups[1].transposed())

        links = np.column_stack([np.repeat(a, np.diff(overlaps.starts)), b[overlaps.columns]]).astype(self.id_type)
        packed, size = links.tobytes(), 2 * links.itemsize
        # Written out by group, the first tokenizer's ids before the second one's, each after its own mark.
        order = np.argsort(np.concatenate([2 * groups[0].columns, 2 * groups[1].columns + 1]), kind="stable")
        marks = np.concatenate([np.where(np.diff(g.columns, prepend=-1) > 0, m, 0) for g, m in zip(groups, (1, 2))])
        written = [f"{_MARKS[m]}{n}" for m, n in zip(marks[order].tolist(), np.concatenate([a, b])[order].tolist())]
        tokens = sum(edges).tolist()
        at = (overlaps.starts[edges[0]] * size).tolist()
        counts = [*map(np.diff, edges), np.diff(np.searchsorted(bounds, np.cumsum([0, *map(len, raw)]), "right"))]
        counts = zip(*[c.tolist() for c in (*counts, np.diff(shared.starts[edges[0]]))])
        for k, (text, numbers) in enumerate(zip(texts, counts)):
            self.known[text] = "".join(written[tokens[k] : tokens[k + 1]]), packed[at[k] : at[k + 1]], *numbers
        self.size += sum(map(len, written)) + len(packed) + 200 * len(texts)


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """One aligner for each worker process, kept between tasks."""
    return Aligner(first, second)


def align_tokens(
    docs: DataFrame, first: str, second: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The tokens of both tokenizers in every text, with a space put before it.

    Returns the id column; ``n_a`` and ``n_b`` tokens; ``n_groups``, and ``groups`` as text: the ids of both sides in
    ``a1,a2|b1;a3|b2``; ``n_links`` overlapping pairs of tokens, and ``n_shared`` pairs that share a
    group; ``links`` holds the ids of the overlapping pairs, packed one after the other as unsigned 16-bit
    (with a larger vocabulary 32-bit) integers.  ``first`` and ``second`` are files: ``.json`` for the
    tokenizers library, ``.model`` for sentencepiece.  Special tokens in a text are plain text.  Null and empty texts
    and those whose tokens don't join to the same bytes have no tokens.  Each row counts, also repeated ones.
    """

    def run(ids, texts):
        found = aligner(first, second).align(texts.to_pylist())
        groups, links, *counts = zip(*[list(zip(*f)) or [()] * 6 for f in found])
        made = {"id": ids, "groups": ["".join(g)[1:] for g in groups], "links": list(map(b"".join, links))}
        made["n_links"] = [len(v) // (2 * int(aligner(first, second).id_type[2:])) for v in made["links"]]
        return made | {n: list(map(sum, c)) for n, c in zip(("n_a", "n_b", "n_groups", "n_shared"), counts)}

    kind = docs.schema[id_column].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long, n_shared long"
    rows = docs.select(F.col(f"`{id_column}`"), F.col(f"`{text_column}`").cast("string"))
    return map_slices(rows, run, f"id {kind}, {counts}, groups string, links binary").withColumnRenamed("id", id_column)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _pairs(links: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids as ``a + (b << 32)``, which of them each link is, and the links of each row."""
    data = b"".join(links["links"].to_pylist())
    sizes = links["n_links"].to_numpy()
    half = len(data) // max(2 * int(sizes.sum()), 1) or 2  # bytes of an id
    codes, link = np.unique(np.frombuffer(data, f"<u{2 * half}"), return_inverse=True)
    codes = codes.astype(np.int64)
    return (codes & ((1 << 8 * half) - 1)) + (codes >> 8 * half << 32), link, sizes


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Each ``pair`` of linked ids (the second one in the upper 32 bits), its number of ``links``, and whether it is
    the ``best`` of the second id, ties included."""

    def run(batches):
        for batch in _parts(batches):
            pairs, link, _ = _pairs(batch)
            counts = np.bincount(link, minlength=len(pairs))
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "links"])

    found = aligned.select("n_links", "links").mapInArrow(run, "pair long, links long")
    found = found.groupBy("pair").agg(F.sum("links").alias("links")).withColumn("b", F.shiftright("pair", 32)).checkpoint()
    most = found.groupBy("b").agg(F.max("links").alias("most"))  # no more rows than the vocabulary has
    return found.join(F.broadcast(most), "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, ...]:
    """The most frequent pairs, at most so many, sorted, with their links and whether they are best."""
    size = F.length(F.bin("links"))
    room, least = most, 1 << 62
    for bits, pairs in sorted(counts.groupBy(size).count().collect(), reverse=True):
        if pairs > room:
            break
        room, least = room - pairs, 1 << (bits - 1)
    table = counts.where(F.col("links") >= least).toArrow().sort_by("pair")
    return tuple(table[n].to_numpy() for n in ("pair", "links", "best"))


def with_link_counts(aligned: DataFrame, most_known: int = KNOWN_PAIRS) -> DataFrame:
    """The rows with ``count_sum`` and ``n_best`` in place of ``links``.

    A link's count is the number of links in all texts that hold the same two ids together.
    ``count_sum`` adds up the counts of a row's links, and ``n_best`` is the number of them with the highest
    count of their second id.  The ``most_known`` most frequent pairs are sent to all tasks; what a row
    has of other, rarer pairs is joined to their counts.  Rows are known by a key of their own, so ids may
    repeat or be null.
    """
    spark = aligned.sparkSession
    path = scratch_path(spark, "alignment", uuid.uuid4().hex)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    counts = pair_counts(stored).checkpoint()
    pairs, links, best = _frequent(counts, most_known)
    known = spark.sparkContext.broadcast((np.append(pairs, -1), np.append(links, 0), np.append(best, False)))

    def run(batches):
        pairs, links, best = known.value
        for batch in _parts(batches):
            own, link, sizes = _pairs(batch)
            at = np.searchsorted(pairs[:-1], own)
            at[pairs[at] != own] = len(pairs) - 1
            ends = np.cumsum(sizes)
            rare = np.flatnonzero((at == len(pairs) - 1)[link])
            sums = [np.concatenate([[0], np.cumsum(v[at][link], dtype=np.int64)]) for v in (links, best)]
            made = [pa.array(np.diff(total[ends], prepend=0)) for total in sums]
            offsets = pa.array(np.concatenate([[0], np.searchsorted(rare, ends)]), pa.int32())
            made.append(pa.ListArray.from_arrays(offsets, pa.array(own[link[rare]])))
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["links"]).columns, *made], names)

    names = [*[c for c in stored.columns if c != "links"], "count_sum", "n_best", "rare"]
    kept = StructType([f for f in stored.schema if f.name != "links"])
    kept = StructType([*kept, *StructType.fromDDL("count_sum long, n_best long, rare array<long>")])
    found = stored.mapInArrow(run, kept).checkpoint()
    _remove(spark, path)  # the checkpoint has taken its place
    rare = found.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").count().join(counts, "pair")
    rare = rare.groupBy("row").agg(
        F.sum(F.col("count") * F.col("links")).alias("more"), F.sum(F.when(F.col("best"), F.col("count"))).alias("more_best")
    )
    return found.join(rare, "row", "left").select(
        *[c for c in names if c not in ("row", "count_sum", "n_best", "rare")],
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
    )


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
