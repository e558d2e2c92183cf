"""Byte-level BPE encoding and decoding with forced boundaries.

Two neighbouring bytes that occur side by side in no vocabulary token can never be
merged, so the text can be cut between them.  The fragments between such cuts are
short and repeat a lot; each is encoded once and the ids are concatenated.  The
result equals encoding the whole text with the ``tokenizers`` library.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import map_slices, utf8

#: Token ids are stored packed, as little-endian unsigned 32-bit integers.
PACKED = "<u4"
#: Memory of each of the two generations of remembered fragments in a worker.
CACHE_BYTES = 40_000_000

_ASCII_SPACE = [*range(0x09, 0x0E), 0x20]
#: Last UTF-8 bytes of the white space characters beyond ASCII.
_SPACE_ENDS = [*range(0x80, 0x8B), 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]


def open_tokenizer(path: str):
    """A tokenizer file without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class FragmentCache:
    """Packed ids by fragment; new fragments are encoded in one call.

    When a generation is full, the one before it is given up.  Fragments in use move on to
    the new one, so frequent fragments are encoded once.
    """

    def __init__(self, path: str):
        self.tokenizer = open_tokenizer(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.size = 0

    def fresh(self, fragments: list[bytes]) -> list[list[int]]:
        """The ids of fragments that are not remembered."""
        made = self.tokenizer.encode_batch_fast([f.decode() for f in fragments], add_special_tokens=False)
        return [e.ids for e in made]

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        """The packed ids of texts that are given as lists of fragments."""
        if self.size > CACHE_BYTES:
            self.older, self.known, self.size = self.known, {}, 0
        known, older = self.known, self.older
        missing = set(chain.from_iterable(texts)).difference(known)
        fresh = [f for f in missing if f not in older]
        found = {f: array("I", ids).tobytes() for f, ids in zip(fresh, self.fresh(fresh))}
        found |= {f: older[f] for f in missing if f in older}
        known |= found
        self.size += sum(map(len, found)) + sum(map(len, found.values())) + 180 * len(found)
        return [b"".join(map(known.__getitem__, fragments)) for fragments in texts]


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes of every token, by id."""
    symbols, added = _byte_of_symbol(), tokenizer.get_added_tokens_decoder()
    pieces = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, number in tokenizer.get_vocab(with_added_tokens=True).items():
        pieces[number] = token.encode() if number in added else bytes(symbols[c] for c in token)
    return pieces


def certain_cuts(pieces: list[bytes]) -> np.ndarray:
    """For each pair of neighbouring bytes, whether a text may be cut between them.

    Besides pairs that occur in a token, these stay together: the bytes of one
    character, white space with what follows it, and an apostrophe with what precedes
    it, as word splitting looks at both sides there.
    """
    cuts = np.ones((256, 256), bool)
    for piece in pieces:
        codes = np.frombuffer(piece, np.uint8)
        cuts[codes[:-1], codes[1:]] = False
    cuts[:, 0x80:0xC0] = False
    cuts[:, ord("'")] = False
    follows_space = np.ones(256, bool)
    follows_space[_ASCII_SPACE] = False
    cuts[np.ix_(_ASCII_SPACE + _SPACE_ENDS, np.flatnonzero(follows_space))] = False
    return cuts.ravel()


class ByteEncoder(FragmentCache):
    def __init__(self, path: str):
        super().__init__(path)
        self.cuts = certain_cuts(token_bytes(self.tokenizer))

    def fragments(self, text: bytes) -> list[bytes]:
        codes = np.frombuffer(text, np.uint8).astype(np.uint16)
        at = (np.flatnonzero(self.cuts[codes[:-1] * 256 + codes[1:]]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *at], [*at, len(text)])] if text else []


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder for each worker process, kept between tasks."""
    return ByteEncoder(path)


@lru_cache(maxsize=1)
def _pieces(path: str) -> list[bytes]:
    return token_bytes(open_tokenizer(path))


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``ids``, the packed token ids of the whole text.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can open.
    Special tokens are not added, but their strings in a text are recognised.  Null and
    empty texts have no ids; repeated rows all return.
    """

    def run(ids, texts):
        encoder = byte_encoder(tokenizer)
        return {id_column: ids, "ids": encoder.encode([encoder.fragments(t) for t in texts.to_pylist()])}

    rows = docs.select(F.col(f"`{id_column}`"), utf8(text_column))
    return map_slices(rows, run, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """Adds ``text``, decoded from ``ids``; bytes that are no valid UTF-8 become U+FFFD."""

    def run(keys, packed):
        pieces = _pieces(tokenizer)
        texts = [
            b"".join([pieces[i] for i in np.frombuffer(ids, PACKED).tolist()]).decode(errors="replace")
            for ids in packed.to_pylist()
        ]
        return {id_column: keys, "ids": packed, "text": texts}

    kind = encoded.schema[id_column].dataType.simpleString()
    return map_slices(encoded.select(f"`{id_column}`", "ids"), run, f"`{id_column}` {kind}, ids binary, text string")
