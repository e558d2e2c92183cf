"""Language identification by cross-parsing.

Labelled running text of each language is held as a suffix automaton.  A text is parsed
into the longest phrases that occur there, across words; the fewer phrases a language
needs, weighted by the bits that name a place in its sample, the closer the text is to it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import map_slices, slices, utf8

UNKNOWN = "und"
_GAP = re.compile(r"[\W\d_]+")
#: Characters that are parsed in one go.
STRETCH = 4096
#: Entries of a language's table, letters times states; bounds the text that is learned.
TABLE_SIZE = 5_000_000


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that reads every substring; state 0 is the start."""
    moves: list[dict[str, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for char in text:
        state, at = len(moves), last
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        while at >= 0 and char not in moves[at]:
            moves[at][char] = state
            at = links[at]
        if at >= 0:
            target = moves[at][char]
            if lengths[target] > lengths[at] + 1:
                clone = len(moves)
                moves.append(moves[target].copy())
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                while at >= 0 and moves[at].get(char) == target:
                    moves[at][char] = clone
                    at = links[at]
                links[target] = target = clone
            links[state] = target
        last = state
    return moves


def phrases(moves: list[dict[str, int]], text: str) -> int:
    """How many longest matches cover the text; an unseen character is one of its own."""
    count, state = 0, 0
    for char in text:
        following = moves[state].get(char) if state else None
        if following is None:
            count += 1
            following = moves[0].get(char, 0)
        state = following
    return count


class CrossParser:
    """Parses many texts at once against the automata of all languages.

    The automata lie in one table of transitions, a row for each state and a column for each letter.
    Texts are read side by side, a character of each at a time.
    """

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = np.array([language for language, _ in samples])
        self.bits = np.array([log2(len(text) + 1) for _, text in samples])
        letters = sorted(set("".join(text for _, text in samples)) - {" "})
        self.width = len(letters) + 2
        # Columns of all characters: 0 for what is no letter, the last one for letters that no sample has.
        self.column = np.fromiter((chr(k).isalpha() for k in range(0x110000)), np.uint16, 0x110000) * (self.width - 1)
        self.column[[ord(c) for c in letters]] = range(1, self.width - 1)
        rows, self.starts = [np.zeros((1, self.width), np.int32)], []
        for _, text in samples:
            moves, first = suffix_automaton(text), sum(map(len, rows))
            table = np.zeros((len(moves), self.width), np.int32)
            sizes = [len(m) for m in moves]
            codes = self.column[np.frombuffer("".join(chain.from_iterable(moves)).encode("utf-32-le"), np.uint32)]
            states = np.fromiter(chain.from_iterable(m.values() for m in moves), np.int64, sum(sizes))
            table[np.repeat(np.arange(len(moves)), sizes), codes] = (states + first) * self.width
            self.starts.append(table[0])
            rows.append(table)
        self.table, self.starts = np.concatenate(rows).ravel(), np.array(self.starts)

    def letters(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The columns of all texts' characters, each stretch of non-letters as one, and the text of each."""
        codes = [np.frombuffer(t.lower().encode("utf-32-le", "replace"), np.uint32) for t in texts]
        text = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
        columns = self.column[np.concatenate([*codes, np.empty(0, np.uint32)])]
        kept = columns > 0
        kept[1:] |= (columns[:-1] > 0) & (text[1:] == text[:-1])
        return columns[kept], text[kept]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text in each language, and the letters and gaps of each text.

        A phrase ends at the latest with a stretch of ``STRETCH`` characters.
        """
        columns, text = self.letters(texts)
        sizes = np.bincount(text, minlength=len(texts))
        pieces = -(-sizes // STRETCH)  # stretches of each text
        owner = np.repeat(np.arange(len(texts)), pieces)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        lengths = np.minimum(sizes[owner] - number * STRETCH, STRETCH)
        counts = np.zeros((len(self.languages), len(owner)), np.int64)
        if len(owner):
            grid = np.zeros((len(owner), lengths.max()), columns.dtype)
            grid[np.arange(grid.shape[1]) < lengths[:, None]] = columns
            order = np.argsort(-lengths, kind="stable")
            grid = np.ascontiguousarray(grid[order].T)
            open_at = np.searchsorted(-lengths[order], -np.arange(len(grid)))  # stretches longer than each place
            state = np.zeros(counts.shape, np.int64)
            found = np.zeros(counts.shape, np.int64)
            for column, still in zip(grid, open_at.tolist()):
                column = column[:still]
                following = self.table[state[:, :still] + column]
                ended = following == 0
                found[:, :still] += ended
                state[:, :still] = np.where(ended, self.starts[:, column], following)
            counts[:, order] = found
        total = np.zeros((len(texts), len(self.languages)), np.int64)
        np.add.at(total, owner, counts.T)
        return total, sizes

    def predict(self, texts: list[str]) -> list[tuple[str, float, float]]:
        """Each text's language; by which share its phrases cost less than the runner-up's; and its
        phrases for each character, near 1 where the language has nothing like it."""
        counts, sizes = self.phrases(texts)
        costs = counts * self.bits
        best = costs.argmin(1)
        own = np.take_along_axis(costs, best[:, None], 1)[:, 0]
        np.put_along_axis(costs, best[:, None], np.inf, 1)
        lead = 1 - own / np.maximum(costs.min(1), 1e-9)
        strange = np.take_along_axis(counts, best[:, None], 1)[:, 0] / np.maximum(sizes, 1)
        found = zip(self.languages[best].tolist(), lead.tolist(), strange.tolist(), sizes.tolist())
        return [(language, score, odd) if size else (UNKNOWN, 0.0, 1.0) for language, score, odd, size in found]


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """One parser for each worker process, kept between tasks."""
    return CrossParser(samples)


def learn_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    documents: int = 40,
    longest: int = 10_000,
) -> tuple[tuple[str, str], ...]:
    """A bounded sample of each language in lower case, as (language, text).

    The sample holds at most ``documents`` whole texts per language, those with the
    smallest hashes of their ids, among texts of at most ``longest`` characters.  Rows
    without a language are left out.
    """
    language, text = F.col(f"`{language_column}`"), F.col(f"`{text_column}`")
    rows = labelled.where(language.isNotNull() & F.length(text).between(1, longest))
    key = F.col(f"`{id_column}`")
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    chosen = (
        rows.select(key.alias("id"), language.cast("string").alias("language"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= documents)
        .select("id", "language")
        .collect()
    )
    texts: dict[str, list[str]] = {r["language"]: [] for r in chosen}
    for row in rows.where(key.isin([r["id"] for r in chosen])).select(language, text).toLocalIterator():
        if row[0] in texts:
            texts[row[0]].append("".join(c if c.isalpha() else " " for c in _GAP.sub(" ", row[1].lower())).strip())
    joined = {name: " ".join(sorted(filter(None, found))) for name, found in texts.items()}
    longest_sample = TABLE_SIZE // (2 * len(set("".join(joined.values()))) + 2)
    return tuple((name, f" {found[:longest_sample]} ") for name, found in sorted(joined.items()) if found)


def identify_languages(
    docs: DataFrame,
    samples: tuple[tuple[str, str], ...],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The id column, ``lang_pred`` and ``score`` (0 to 1) of every document's whole text.

    A null text, and one without a letter, is ``und`` with score 0; so is every text if
    there are no samples.  Languages that cost the same go by name.
    """

    def run(ids, texts):
        decoded = [t.decode(errors="replace") for t in texts.to_pylist()]
        made = _parser(samples).predict(decoded) if samples else [(UNKNOWN, 0.0)] * len(ids)
        return {id_column: ids, "lang_pred": [m[0] for m in made], "score": [m[1] for m in made]}

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_column}`"), utf8(text_column))
    return map_slices(rows, run, f"`{id_column}` {kind}, lang_pred string, score double")


def in_known_language(
    docs: DataFrame, samples: tuple[tuple[str, str], ...], text_column: str = "text", most_phrases: float = 0.7
) -> DataFrame:
    """The rows whose text is in one of the learned languages, with all their columns.

    Texts without a letter go, and so do those that need more than ``most_phrases`` phrases for each character even in
    the nearest language: another script, or letters at random.  Text in a learned language needs about 0.15.  Without
    samples, every text with a letter stays.
    """
    place = docs.columns.index(text_column)

    def run(batches):
        for batch in batches:
            known = []
            for (column,) in slices([batch.select([place])]):
                texts = [t or "" for t in column.to_pylist()]
                if samples:
                    known += [name != UNKNOWN and odd <= most_phrases for name, _, odd in _parser(samples).predict(texts)]
                else:
                    known += [any(map(str.isalpha, t)) for t in texts]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(key: Column) -> Column:
    """A third of the documents, by a checksum of the id; none of them is learned from."""
    return F.crc32(key.cast("string")) % 3 == 1
