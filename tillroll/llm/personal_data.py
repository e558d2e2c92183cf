"""Personal data in text: exact patterns, and a sequence tagger for what they miss.

E-mail addresses, IPv4 addresses, payment cards and international phone numbers are
found by their form.  A conditional random field over word shapes adds phone numbers
without a country code, IPv6 addresses and access tokens.  It reads each stretch of
words that hold a digit or an @; no other word can be part of such data, so nothing is
lost by leaving the rest out.
"""

from __future__ import annotations

import ipaddress
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import map_slices, slices, utf8
from tillroll.llm.sequence_tagger import SequenceTagger

KINDS = ("email", "ip", "card", "phone", "secret")
_ORDER = {kind: k for k, kind in enumerate(KINDS)}

#: (kind, start, end) in code points, end exclusive.
Span = tuple[str, int, int]

_LOCAL_PART = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = re.compile(r"^[^0-9A-Za-z+(]*|[^0-9A-Za-z]*$")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_card(text: str) -> bool:
    digits = _digits(text)
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, begin, at = [], 0, text.find("@")
    while at >= 0:
        stem, domain = text[begin:at], _DOMAIN.match(text, at + 1)
        start = begin + len(stem.rstrip(_LOCAL_PART))
        begin = at + 1
        if start < at and domain:
            begin = domain.end()
            found.append(("email", start, begin))
        at = text.find("@", begin)
    return found


def pattern_spans(text: str) -> list[Span]:
    """What the exact patterns find, by start and then by kind."""
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    found += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], _ORDER[s[0]]))


def _shape(word: str) -> str:
    """Letters as x, digits as d with their number up to five, the rest as it is."""
    word = re.sub(r"[^\W\d_]+", "x", _EDGES.sub("", word))
    return re.sub(r"\d+", lambda m: "d" * min(len(m[0]), 5), word)[:24]


def word_features(words: list[str], before: str, after: str) -> list[tuple[str, ...]]:
    """Shape and length of each word, with the shapes next to it."""
    shapes = [before, *map(_shape, words), after]
    return [
        (
            f"shape={shapes[k]}",
            f"kinds={re.sub('d+', 'd', shapes[k])}",
            f"before={shapes[k - 1]}",
            f"after={shapes[k + 1]}",
            f"mixed={len(set(re.findall('[xd]', shapes[k]))) == 2 and word.strip('\"\'').isalnum()},{min(len(word) // 8, 4)}",
        )
        for k, word in enumerate(words, 1)
        for word in [words[k - 1]]
    ]


def labelled_examples(count: int = 600, seed: int = 7) -> list[tuple[list[str], list[str]]]:
    """A small table of made-up word runs with their labels (B- starts a span, I- continues it)."""
    draw = random.Random(seed)

    def fill(pattern: str) -> str:
        kinds = {"9": "0123456789", "h": "0123456789abcdef", "a": "abcdefghiklmnoprstu"}
        return "".join(draw.choice(kinds[c]) if c in kinds else c for c in pattern)

    telling = {
        "phone": ["(999) 999-9999", "999-999-9999", "099 999 9999", "+9 (999) 999-9999", "099/9999999"],
        "ip": ["9hhh:hhh9::9", "hhh9:9:hhh:h9h::h9", "999.99.99.9"],
        "secret": ["h9" * 16, "h9" * 20, "h9h" * 21 + "9", "a9aA9" * 5],
        "email": ["aaaa.99@aaa9.test"],
        "card": ["9999 9999 9999 9999", "9999999999999999"],
    }
    plain = ["9", "99", "1999", "99.9", "9,999", "1999-99-99", "99:99", "9.", "a9", "99%", "A9-999", "9999999", "99/99/1999", "9.9.9", "x99", "@aaaa", "99999", "999-999"]
    rows = []
    for _ in range(count):
        words, labels = [], []
        for _ in range(draw.choice((1, 1, 1, 2, 3))):
            kind = draw.choice([*telling, *[None] * 5])
            made = fill(draw.choice(telling[kind] if kind else plain)).split(" ")
            words += made
            labels += [f"B-{kind}", *[f"I-{kind}"] * (len(made) - 1)] if kind else ["O"]
        words[-1] += draw.choice(("", "", ".", ",", '"', "###"))
        rows.append((words, labels))
    return rows


def train_tagger(examples: list[tuple[list[str], list[str]]]) -> SequenceTagger:
    """Fit the tagger to (words, labels) rows, as ``labelled_examples`` makes them."""
    features = [word_features(words, "x", "x") for words, _ in examples]
    return SequenceTagger.fit(features, [labels for _, labels in examples])


def _word_runs(text: str) -> list[tuple[list[re.Match], str, str]]:
    """Stretches of words with a digit or @, with the shapes of the words around them."""
    runs, run, before, last = [], [], "", ""
    for word in _WORD.finditer(text):
        if _TELLING.search(word[0]):
            run.append(word)
            continue
        last = "x" if word[0].isalpha() else _shape(word[0])
        if run:
            runs.append((run, before, last))
            run = []
        before = last
    return [*runs, (run, before, "")] if run else runs


def _holds(kind: str, text: str) -> bool:
    """Whether a tagged span can be what the tagger says."""
    if kind == "phone":
        return 9 <= len(_digits(text)) <= 15
    if kind == "secret":
        return len(text) >= 20
    if kind == "card":
        return _is_card(text)
    if (kind, 0, len(text)) in pattern_spans(text):
        return True
    try:
        return kind == "ip" and ipaddress.ip_address(text).version == 6
    except ValueError:
        return False


#: A card number as issuers write it, in one piece or in groups of four, with punctuation around it.
_PLAIN_CARD = re.compile(r"^\W*[3-6][0-9]{3}(?:[0-9]{8,15}|(?:[ -][0-9]{4}){3})\W*$")


def _cards(text: str, words: list[re.Match], plain: bool = False) -> list[list[re.Match]]:
    """The words of each card in a tagged stretch, which can hold several.

    If the stretch is not made of cards alone, only ``plain`` ones count: those that begin and are grouped as
    cards usually are.  Rows of years and the like then stay.
    """
    found, at = [], 0
    while at < len(words):
        ends = range(min(at + 19, len(words)), at, -1)
        parts = ((e, text[words[at].start() : words[e - 1].end()]) for e in ends)
        end = next((e for e, part in parts if _is_card(part) and (not plain or _PLAIN_CARD.search(part))), at)
        if end > at:
            found.append(words[at:end])
        elif not plain:
            return _cards(text, words, plain=True)
        at = max(end, at + 1)
    return found


def find_spans(texts: list[str], tagger: SequenceTagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans and those that the tagger adds beside them."""
    exact = [pattern_spans(t) if _TELLING.search(t) else [] for t in texts]
    runs = [(k, *run) for k, t in enumerate(texts) if _TELLING.search(t) for run in _word_runs(t)]
    tags = tagger.tag([word_features([w[0] for w in run], a, b) for _, run, a, b in runs])
    added: list[list[Span]] = [[] for _ in texts]
    taken = [{p for _, a, b in spans for p in range(a, b)} for spans in exact]
    for (k, run, _, _), labels in zip(runs, tags):
        place = 0
        while place < len(run):
            first, kind = place, labels[place].partition("-")[2]
            place += 1
            while kind and place < len(run) and labels[place] == f"I-{kind}":
                place += 1
            own = run[first:place]
            for words in _cards(texts[k], own) if kind == "card" else [own] if kind else []:
                start, end = words[0].start(), words[-1].end()
                lead, trail = _EDGES.match(texts[k][start:end]).end(), len(texts[k][start:end].rstrip("\"'#$%&*,.;:!?)]}"))
                start, end = start + lead, start + trail
                if _holds(kind, texts[k][start:end]) and taken[k].isdisjoint(range(start, end)):
                    added[k].append((kind, start, end))
    return list(zip(exact, added))


def personal_data(
    docs: DataFrame, tagger: SequenceTagger, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id column and ``spans`` (kind, start, end, exact) of every document's whole text.

    Spans are in code points, sorted by start and then by kind; ``exact`` marks those of
    the patterns.  Null and empty texts have none.
    """

    def run(ids, texts):
        found = find_spans([t.decode(errors="replace") for t in texts.to_pylist()], tagger)
        spans = [
            sorted([(*s, True) for s in exact] + [(*s, False) for s in added], key=lambda s: (s[1], _ORDER[s[0]]))
            for exact, added in found
        ]
        names = ("kind", "start", "end", "exact")
        return {id_column: ids, "spans": [[dict(zip(names, s)) for s in row] for row in spans]}

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_column}`"), utf8(text_column))
    return map_slices(
        rows, run, f"`{id_column}` {kind}, spans array<struct<kind: string, start: long, end: long, exact: boolean>>"
    )


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; of overlapping spans the first one's."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], _ORDER[s[0]])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, tagger: SequenceTagger, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in the text masked; null texts stay null."""
    place = docs.columns.index(text_column)

    def run(batches):
        for batch in batches:
            texts: list[str | None] = []
            for (column,) in slices([batch.select([place])]):
                own = column.to_pylist()
                found = find_spans([t or "" for t in own], tagger)
                texts += [t and masked(t, exact + added) for t, (exact, added) in zip(own, found)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
