"""Token ids in seekable Zstandard files, one independent frame per document.

A file holds, in ascending id order, one Zstandard frame for each document's packed
ids, then a skippable frame with the document ids, and last the seek table of the
public "zstd seekable format": compressed size, plain size and checksum of each frame.
A reader finds a document in the table and decompresses its frame alone; any
Zstandard tool can still unpack the whole file.
"""

from __future__ import annotations

import re
import struct
import uuid
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.bpe import PACKED, FragmentCache
from tillroll.llm.rows import SLICE_ROWS, slices, utf8

_SKIPPABLE, _TABLE, _TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_HAS_CHECKSUMS = 0x80


class WordEncoder(FragmentCache):
    """Normalising and splitting leave plain lower-case words as they are, so these go straight to the model."""

    def fresh(self, fragments: list[bytes]) -> list[list[int]]:
        model = self.tokenizer.model
        plain = [f.isalpha() and f.islower() for f in fragments]
        others = iter(super().fresh([f for f, own in zip(fragments, plain) if not own]))
        return [
            [token.id for token in model.tokenize(f.decode())] if own else next(others)
            for f, own in zip(fragments, plain)
        ]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, kept between tasks."""
    return WordEncoder(path)


#: Between a letter and an ASCII symbol other than the apostrophe, which can start a word's ending.
_LETTER_THEN_SYMBOL = re.compile(rb"(?<=[a-z])(?=[!-&(-/:-@[-`{-~])")


#: A capital that a combining mark may follow.  Some marks join only the small letter to one character.
_MARKED_CAPITAL = re.compile(rb"([A-Z])(?=[\x80-\xff])")


def _lower(text: bytes) -> bytes:
    """ASCII capitals as small letters, where that leaves the tokenizer's result as it is."""
    if text.isascii():
        return text.lower()
    parts = _MARKED_CAPITAL.split(text)
    parts[::2] = [part.lower() for part in parts[::2]]
    return b"".join(parts)


def word_fragments(text: bytes) -> list[bytes]:
    """The words of a text, alike where the tokenizer sees no difference.

    It ignores case, once marks are joined to their letters, and always parts a letter
    from a symbol, so both are settled here and fewer different fragments are left.
    Special tokens depend on case.
    """
    return text.split() if b"<|" in text else _LETTER_THEN_SYMBOL.sub(b" ", _lower(text)).split()


#: Stands for a document without an id; such documents come first.
UNNAMED = -(1 << 63)


def _checksum(ids: bytes) -> int:
    return xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to an open binary file."""

    def __init__(self, out):
        self.out, self.keys, self.entries = out, [], []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, key: int, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.keys.append(key)
        self.entries.append((len(frame), len(ids), _checksum(ids)))

    def close(self) -> None:
        keys = np.array(self.keys, "<i8").tobytes()
        self.out.write(struct.pack("<II", _SKIPPABLE, len(keys)) + keys)
        entries = [*self.entries, (8 + len(keys), 0, _checksum(b""))]
        table = np.array(entries, _ENTRY).tobytes()
        end = struct.pack("<IBI", len(entries), _HAS_CHECKSUMS, _TABLE_END)
        self.out.write(struct.pack("<II", _TABLE, len(table) + len(end)) + table + end)


class FrameReader:
    """Reads single documents of a file by their place in it."""

    def __init__(self, source, size: int):
        self.source = source
        source.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != _TABLE_END or flags != _HAS_CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        source.seek(size - 9 - count * _ENTRY.itemsize)
        table = np.frombuffer(source.read(count * _ENTRY.itemsize), _ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(table["packed"].astype(np.int64))])
        source.seek(int(self.starts[-2]) + 8)
        self.keys = np.frombuffer(source.read(int(table["packed"][-1]) - 8), "<i8")
        self.table = table[:-1]
        self.decompressor = zstandard.ZstdDecompressor()

    def ids(self, place: int) -> bytes:
        """The packed ids of one document; raises if the frame is damaged."""
        self.source.seek(int(self.starts[place]))
        frame = self.source.read(int(self.table["packed"][place]))
        ids = self.decompressor.decompress(frame)
        if _checksum(ids) != self.table["checksum"][place]:
            raise ValueError(f"document {self.keys[place]} is damaged")
        return ids

    def find(self, key: int) -> bytes | None:
        """The packed ids of the first document with this id."""
        place = int(np.searchsorted(self.keys, key))
        return self.ids(place) if place < len(self.keys) and self.keys[place] == key else None


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the files; returns one row per file.

    ``folder`` is a new folder that all executors reach.  The rows hold ``part`` (files in
    ascending order of document ids), ``file``, ``documents``, ``tokens`` and ``start``,
    the tokens in all files before.  The tokenizer must drop white space and case, and part
    letters from symbols.  A task that is run again writes a file of its own, and only the
    files named here count.  Null texts
    count as empty.  Ids are integers; documents without one come first, and those that share one follow
    each other by a hash of their texts.
    """

    end = np.array([end_id], PACKED).tobytes()

    def write(batches):
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, documents, tokens = f"{part:06d}-{uuid.uuid4().hex}.tokens", 0, 0
        with store.open_output_stream(f"{root}/{name}") as out:
            writer = FrameWriter(out)
            for keys, texts in slices(chain([first], batches)):
                encoded = encoder.encode([word_fragments(t) for t in texts.to_pylist()])
                for key, ids in zip(keys.to_pylist(), encoded):
                    writer.add(key, ids + end)
                    documents, tokens = documents + 1, tokens + len(ids) // 4 + 1
            writer.close()
        made = {"part": [part], "file": [name], "documents": [documents], "tokens": [tokens]}
        yield pa.RecordBatch.from_pydict(made)

    key = F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(UNNAMED)).alias("id")
    rows = docs.select(key, utf8(text_column).alias("text"))
    order = ["id", F.xxhash64("text")]
    files = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(write, "part long, file string, documents long, tokens long")
        .checkpoint()
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (packed) of every document in the named files."""

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for name, start in ((n.as_py(), s.as_py()) for names, starts in slices(batches) for n, s in zip(names, starts)):
            with store.open_input_file(f"{root}/{name}") as source:
                reader = FrameReader(source, source.size())
                for at in range(0, len(reader.keys), SLICE_ROWS):
                    keys = reader.keys[at : at + SLICE_ROWS]
                    ids = [reader.ids(place) for place in range(at, at + len(keys))]
                    ends = start + np.cumsum([len(i) // 4 for i in ids])
                    starts = [start, *ends[:-1].tolist()]
                    start = int(ends[-1])
                    names = pa.array(keys, mask=keys == UNNAMED)
                    yield pa.RecordBatch.from_pydict({"doc_id": names, "start": starts, "ids": ids})

    return (
        files.select("file", "start")
        .repartition(max(files.count(), 1), "file")
        .mapInArrow(read, "doc_id long, start long, ids binary")
    )
