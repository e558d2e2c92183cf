"""Conversations as token ids with a loss mask, for instruction tuning.

Role and text of each turn are encoded on their own, spread over the cluster, and
only the ids meet.  A turn is laid out as

    <s> role [INST] text </s>

where the marks are reserved ids beyond the vocabulary, so no text can forge one.
Control strings inside a role or text are escaped by a backslash after their first
character; the written-out form can thus be read back as well.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import PACKED, open_tokenizer, token_bytes
from tillroll.llm.rows import map_slices, utf8

#: Turn start, start of the text, turn end: the ids after the vocabulary, in this order.
MARKS = ("<s>", "[INST]", "</s>")
_CONTROL = r"(s>|/s>|INST\]|/INST\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escape(text: str) -> str:
    """The text without any control string; ``unescape`` restores it exactly."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


@lru_cache(maxsize=1)
def _vocabulary(path: str):
    tokenizer = open_tokenizer(path)
    tokenizer.encode_special_tokens = True
    return tokenizer, token_bytes(tokenizer)


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """``conv_id``, packed ``ids`` and ``loss_spans`` of every conversation.

    ``turns`` has conv_id, turn, role and text; ``tokenizer`` is the path of a byte-level
    BPE file.  Turns go by number; a missing number comes first, and turns that share one
    go by their encoded role and text, so repeated rows all stay.  Null roles and texts are empty.
    ``loss_spans`` lists (start, end) token positions of the assistant's texts, without
    marks.  A conversation must fit into one row.
    """

    def encode(conversations, numbers, roles, texts):
        encoder, pieces = _vocabulary(tokenizer)
        start, text, end = (np.array([len(pieces) + k], PACKED).tobytes() for k in range(3))
        both = [escape(t.decode()) for column in (roles, texts) for t in column.to_pylist()]
        ids = [np.array(e.ids, PACKED).tobytes() for e in encoder.encode_batch_fast(both, add_special_tokens=False)]
        heads = [start + role + text for role in ids[: len(roles)]]
        return {
            "conv_id": conversations,
            "turn": numbers,
            "head": heads,
            "body": ids[len(roles) :],
            "tail": [end] * len(roles),
            "learned": [r == b"assistant" for r in roles.to_pylist()],
        }

    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    rows = turns.select("conv_id", "turn", utf8("role"), utf8("text"))
    encoded = map_slices(
        rows,
        encode,
        f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, head binary, body binary, tail binary, learned boolean",
    )
    ordered = encoded.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "head", "body", "tail", "learned"))).alias("turns")
    )

    def assemble(conversations, turns):
        ids, spans = [], []
        for listed in turns.to_pylist():
            parts = [t[part] for t in listed for part in ("head", "body", "tail")]
            ends = np.cumsum([len(p) // 4 for p in parts]).tolist()
            ids.append(b"".join(parts))
            spans.append([{"start": ends[3 * k], "end": ends[3 * k + 1]} for k, t in enumerate(listed) if t["learned"]])
        return {"conv_id": conversations, "ids": ids, "loss_spans": spans}

    return map_slices(
        ordered,
        assemble,
        f"conv_id {kinds['conv_id']}, ids binary, loss_spans array<struct<start: long, end: long>>",
    )


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Formatted conversations back as text, from their ids and loss spans alone.

    Returns ``conv_id``, ``turns`` (role and text), ``loss_text`` (all text under the loss
    mask) and ``formatted`` (the written-out form with marks and escapes).
    """

    def read(conversations, packed, spans):
        _, pieces = _vocabulary(tokenizer)
        first = len(pieces)
        symbols = [*pieces, *(m.encode() for m in MARKS)]

        def text(ids) -> str:
            return b"".join([symbols[i] for i in ids.tolist()]).decode(errors="replace")

        found: dict[str, list] = {"conv_id": conversations, "turns": [], "loss_text": [], "formatted": []}
        for ids, learned in zip(packed.to_pylist(), spans.to_pylist()):
            codes = np.frombuffer(ids, PACKED)
            marks = np.flatnonzero(codes >= first).reshape(-1, len(MARKS)).tolist()
            found["turns"].append(
                [
                    {"role": unescape(text(codes[a + 1 : b])), "text": unescape(text(codes[b + 1 : c]))}
                    for a, b, c in marks
                ]
            )
            found["loss_text"].append("".join(unescape(text(codes[s["start"] : s["end"]])) for s in learned))
            found["formatted"].append(text(codes))
        return found

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return map_slices(
        formatted.select("conv_id", "ids", "loss_spans"),
        read,
        f"conv_id {kind}, turns array<struct<role: string, text: string>>, loss_text string, formatted string",
    )


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of what can be read back from the formatted conversations."""
    back = read_conversations(format_conversations(turns, tokenizer), tokenizer)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
