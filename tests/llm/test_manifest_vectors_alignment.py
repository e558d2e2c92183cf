"""Manifests, nearest vectors and token alignment against brute-force versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import alignment, language, line_dedup, merkle, packing, queries, vector_search


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves, fanout):
    """The root of a list of digests, and the joined siblings before and after each leaf, level by level."""
    nodes, below, proofs = list(leaves), [[k] for k in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    proofs[leaf].append(tuple("".join(nodes[k] for k in run if (k > own) == after and k != own) for after in (False, True)))
        nodes, below = [digest(*(nodes[k] for k in run)) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize(("fanout", "height"), [(2, 1), (2, 3), (3, 1), (5, 2)])
def test_manifest_matches_a_plain_tree(spark, fanout, height):
    draw = random.Random(fanout)
    rows = [(k, draw.choice([None, "de", "en", "en", "en", "ø"]), draw.choice([None, "", "x", "é\n"]), "own") for k in range(90)]
    rows += [(None, "en", "a", "own"), (None, "en", "b", "own"), (5, "en", "again", "own"), (5, "en", "again", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree string").repartition(5)
    docs = docs.withColumn("leaf", merkle.row_digest("doc_id", "lang", "text"))
    groups = defaultdict(list)
    for key, lang, text, _ in rows:
        groups[lang].append((key is not None, key or 0, digest(encoded(key), encoded(lang), encoded(text))))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    found = {n: tree([leaf for *_, leaf in sorted(groups[n])], fanout) for n in names}
    root, upper = tree([found[n][0] for n in names], fanout)
    expected = Counter()
    for name, above in zip(names, upper):
        subroot, proofs = found[name]
        for (*_, leaf), proof in zip(sorted(groups[name]), proofs):
            expected[leaf, subroot, root, tuple(proof + above)] += 1
    made = merkle.merkle_manifest(docs, "leaf", fanout=fanout, height=height).collect()
    assert Counter((r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["proof"]))) for r in made) == expected


def test_altered_rows_are_found_out(spark):
    docs = spark.createDataFrame([(k, "en", str(k), k == 3) for k in range(7)], "doc_id long, lang string, text string, bad boolean")
    docs = docs.selectExpr("*", "sha2(text, 256) AS leaf", "sha2(IF(bad, 'x', text), 256) AS claimed")
    found = {r["doc_id"]: r for r in merkle.verify_rows(docs, "leaf", "claimed").collect()}
    assert [k for k, r in sorted(found.items()) if not r["verified"]] == [3]
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found.values())
    assert merkle.verify_rows(docs.limit(0), "leaf", "claimed").count() == 0


def nearest(rows, k):
    vectors = {}
    for key, values, _ in rows:
        if key is not None and values and len(values) == 8 and None not in values and np.isfinite(values).all() and any(values):
            vectors[key] = np.array(values, np.float32).astype(float)
    return {
        q: sorted(((-float(vectors[q] @ v), key) for key, v in vectors.items() if key != q))[:k] for q in vectors if q % 5 == 0
    }


def test_small_tables_give_all_candidates_and_smallest_ids_of_copies(spark):
    draw = np.random.default_rng(4)
    same = [0.5] * 8
    rows = [(k, same if k % 3 else draw.standard_normal(8).round(3).tolist(), "x") for k in range(60)]
    rows += [(60, None, "x"), (65, [0.0] * 8, "x"), (70, [1.0, None] + same[2:], "x"), (75, [float("nan")] * 8, "x"), (80, [1.0], "x")]
    rows += [(None, same, "x"), (10, rows[10][1], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string").repartition(4)
    found = defaultdict(list)
    for r in vector_search.nearest_vectors(table, table.where("vec_id % 5 = 0"), k=25).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    expected = nearest(rows, 25)
    assert found.keys() == expected.keys()
    for query, hits in found.items():
        assert [h[0] for h in hits] == list(range(1, 26))
        assert len({h[1] for h in hits} & {key for _, key in expected[query]}) >= 23
        assert hits == sorted(hits, key=lambda h: (-h[2], h[1]))
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0


def test_most_neighbours_are_found(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    found = defaultdict(dict)
    for r in queries.vector_neighbours(spark, sf001).collect():
        found[r["query_id"]][r["vec_id"]] = r["score"]
    hits = 0
    for query in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[query]
        order = [k for k in np.lexsort((ids, -scores)) if k != query][:20]
        own = found[ids[query]]
        hits += sum(ids[k] in own for k in order)
        assert len(own) == 20 and all(own[ids[k]] == pytest.approx(scores[k], rel=1e-12) for k in order if ids[k] in own)
    assert hits >= 0.9 * 20 * len(found)


def aligned(texts, first, second):
    """Ids, groups and links of each text, by the ends of its tokens."""
    a, b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a.encode_special_tokens = True
    pieces = [alignment.Vocabulary(f).pieces for f in (first, second)]
    for text in texts:
        ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        if not text or any(b"".join(p[k] for k in own) != f" {text}".encode() for own, p in zip(ids, pieces)):
            yield [], [], "", []
            continue
        ends = [np.cumsum([len(p[k]) for k in own]).tolist() for own, p in zip(ids, pieces)]
        bounds = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[], []] for _ in bounds]
        for side in (0, 1):
            for k, end in zip(ids[side], ends[side]):
                groups[bisect_left(bounds, end)][side].append(str(k))
        links = []
        for k, start, end in zip(ids[0], [0, *ends[0]], ends[0]):
            links += [(k, ids[1][j]) for j in range(bisect_right(ends[1], start), bisect_left(ends[1], end) + 1)]
        yield *ids, ";".join("|".join(map(",".join, g)) for g in groups), links


@pytest.mark.parametrize("known", [0, 6, alignment.KNOWN_PAIRS])
def test_alignment_matches_brute_force(spark, known):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = [None, "", " ", "a ", "x▁y", " <|endoftext|> <s></s> <0x41>", "\n  a\t b \r\n\r\n c", "ab" * 3000, "日本語 é ́ 　 x", "a b", "a b"]
    rows = [(None if k == 9 else 5, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string")
    expected = list(aligned(texts, *files))
    counts = Counter(pair for *_, links in expected for pair in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    wanted = Counter(
        (len(a), len(b), groups, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))
        for a, b, groups, links in expected
    )
    found = alignment.with_link_counts(alignment.align_tokens(docs, *files), known)
    columns = ("n_a", "n_b", "groups", "n_links", "n_best", "count_sum")
    assert Counter(tuple(r[c] for c in columns) for r in found.collect()) == wanted
    assert alignment.with_link_counts(alignment.align_tokens(docs.limit(0), *files)).count() == 0


def test_alignment_query_digests_the_groups(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    expected = {k: digest(g) if a else "" for k, (a, _, g, _) in zip(texts, aligned(texts.values(), *files))}
    assert {r["doc_id"]: r["groups_sha256"] for r in queries.tokenizer_alignment(spark, odd).collect()} == expected


def test_texts_are_parsed_like_one_at_a_time():
    samples = (("a", " the cat sat on the mat "), ("b", " le chat est là "))
    texts = ["The cat, the CAT!", "½ ②", "中文", "", "là là " * 2000]
    parser = language.CrossParser(samples)
    counts, sizes = parser.phrases(texts)
    joined = " ".join(["là"] * 4000) + " "
    stretches = [joined[k : k + language.STRETCH] for k in range(0, len(joined), language.STRETCH)]
    for n, (_, sample) in enumerate(samples):
        automaton = language.suffix_automaton(sample)
        assert counts[0, n] == language.phrases(automaton, "the cat the cat ")
        assert counts[4, n] == sum(language.phrases(automaton, s) for s in stretches)
    assert sizes.tolist() == [16, 0, 2, 0, 12_000]
    assert [p[0] for p in parser.predict(texts)] == ["a", "und", "b", "und", "b"]


def test_foreign_scripts_are_in_no_known_language(spark):
    docs = spark.createDataFrame([(1, "the cat"), (2, "中文字"), (3, None), (4, "12")], "doc_id long, text string")
    kept = language.in_known_language(docs, (("en", " the cat sat "), ("fr", " le chat ")))
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_rows_without_an_id_are_packed_evenly(spark):
    docs = spark.createDataFrame([(None, f"word{k} again", "s") for k in range(5000)], "doc_id long, text string, source string")
    packed = packing.pack_documents(docs, 64)
    assert packed.selectExpr("sum(size(doc_ids))").first()[0] == 5000
    assert packed.selectExpr("sequence_id >> 32 AS shard", "size(doc_ids) AS n").groupBy("shard").sum("n").count() > 1


def test_unique_lines_stay_whatever_the_ids(spark):
    common = " ".join(f"w{k}" for k in range(20))
    unique = "totally unique words stand here"
    for one, two in ((7, 7), (None, None), (7, None)):
        rows = [(1, common), (one, f"{common} more"), (two, unique), (two, unique), (two, None)]
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        found = Counter(tuple(r) for r in line_dedup.without_repeated_lines(docs).collect())
        assert found == Counter([(1, common, 0), (one, "", 1), (two, unique, 0), (two, unique, 0), (two, None, 0)])
