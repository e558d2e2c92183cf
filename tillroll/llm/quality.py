"""Document quality rules with a verdict on whole hosts.

Each document is counted and judged on its own.  The failures are then added up by
host; a host's failure rate is shrunk toward the rate of all hosts by a beta prior
fitted to them, so that a host with few documents is not judged by chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import map_slices, utf8

_SYMBOLS = b"#*$%&|<>"
#: Failing hosts that are sent to all tasks; more of them are joined by a shuffle.
MOST_SENT = 100_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a word window found twice or more in the text."""
    number = {w: k for k, w in enumerate(dict.fromkeys(words))}
    if len(number) == len(words) or len(words) <= window:
        return 0
    codes = np.array([number[w] for w in words])
    seen = codes
    for k in range(1, window):
        _, seen = np.unique(seen[:-1] * len(number) + codes[k:], return_inverse=True)
    again = np.bincount(seen)[seen] > 1
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def document_counts(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    """``id``, ``host`` and the counts of every document; a null text has no words."""

    def run(ids, hosts, texts):
        counts = zip(*[text_counts(t) for t in texts.to_pylist()])
        return {"id": ids, "host": hosts} | dict(zip(COUNTS, map(list, counts)))

    rows = docs.select(F.col(f"`{id_column}`"), F.col(f"`{host_column}`").cast("string"), utf8(text_column))
    kind = docs.schema[id_column].dataType.simpleString()
    return map_slices(rows, run, f"id {kind}, host string, " + ", ".join(f"{c} long" for c in COUNTS))


def host_rates(judged: DataFrame) -> DataFrame:
    """``host``, its ``documents`` and ``failures``, and the shrunk ``failure_rate``.

    The prior's mean and weight come from the mean and variance of the hosts' own rates
    (method of moments).  If these do not differ, every host gets the common rate.
    """
    hosts = judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
    )
    own = F.col("failures") / F.col("documents")
    mean, spread = hosts.agg(F.avg(own), F.var_pop(own)).first()
    if not spread:
        return hosts.withColumn("failure_rate", F.lit(float(mean or 0)))
    weight = max(mean * (1 - mean) / spread - 1, 0.0)
    return hosts.withColumn(
        "failure_rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    )


def quality_verdicts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Counts and verdict of every document.

    A document fails by itself with fewer than ``min_words`` words, or when more than
    ``max_repeat_percent`` of its words lie in repeated three-word windows.  ``kept`` is
    false for these and for all documents of a host whose shrunk failure rate exceeds
    ``max_host_rate``.  Documents without a host are judged on their own.  Repeated rows count
    each; an empty table gives an empty result.
    """
    repeats = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    judged = (
        document_counts(docs, id_column, text_column, host_column)
        .withColumn("base_failed", (F.col("n_words") < min_words) | repeats)
        .checkpoint()
    )
    bad = host_rates(judged).where(F.col("failure_rate") > max_host_rate).select("host", "failure_rate")
    bad = bad.checkpoint()
    if bad.count() <= MOST_SENT:  # a large host then needs no shuffle
        bad = F.broadcast(bad)
    return judged.join(bad, "host", "left").select(
        F.col("id").alias(id_column),
        *COUNTS,
        "base_failed",
        (~F.col("base_failed") & F.col("failure_rate").isNull()).alias("kept"),
    )
