"""The corpus operators against brute-force versions, exact round trips and held-out rows.

All texts are made up for the tests; some are damaged or hold invented personal data on purpose.
"""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyarrow import fs

import corpus_pipeline
from tillroll.llm import bpe, chat, language, personal_data, token_files
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.line_dedup import without_repeated_lines
from tillroll.llm.packing import best_fit, cut, pack_documents
from tillroll.llm.quality import host_rates, quality_verdicts
from tillroll.llm.simhash import close_fingerprints, fingerprint, near_duplicates, segment_plan

SCHEMA = "doc_id long, text string, source string, lang string, id string, run string"
ODD_TEXTS = [None, "", " \n\t", "one", "one", "a b  c\td", "a b c d", "é ü 中", "word " * 5000, "x" * 20_000, "same line\nother\nsame line"]


def table(spark, texts, source="s"):
    """Documents with extra columns whose names operators also use inside."""
    rows = [(k, t, source if k % 3 else None, None, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, bpe.PACKED).tolist()


@pytest.fixture(scope="module")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_exact_duplicates_keep_the_smallest_id(spark):
    texts = [*ODD_TEXTS, "a\n\nb c d"] * 3
    docs = table(spark, texts).repartition(7)
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[re.sub(r"[ \t-\r]+", " ", t or "")].append(k)
    expected = {k: (min(ks), len(ks), k == min(ks)) for ks in groups.values() for k in ks}
    for ways in (2, 8):
        found = exact_duplicates(docs, ways=ways).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected


def test_exact_duplicates_keep_one_of_repeated_and_unnamed_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    kept = [(r["doc_id"], r["keep_id"]) for r in exact_duplicates(docs).where("kept").collect()]
    assert sorted(kept, key=str) == [(1, 1), (None, None)]


@pytest.mark.parametrize("stage", [corpus_pipeline.exact_copies, corpus_pipeline.near_copies])
def test_one_row_of_each_text_stays_whatever_its_id(spark, stage):
    one, two, three = (" ".join(f"{w}{k}" for k in range(50)) for w in "abc")
    rows = [(None, one), (None, two), (7, two), (7, three), (7, three), (3, three), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(None, one), (7, two), (3, three), (3, None)], key=str)


def test_fingerprint_takes_the_majority_of_shingle_bits():
    text = "One two  THREE four five\nsix one two three four"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode(), 4) & (1 << 64) - 1 == expected
    assert fingerprint(b"A b", 4) & (1 << 64) - 1 == xxhash.xxh64_intdigest("a b", 42)
    assert fingerprint(b" \n", 4) == 0


def test_every_close_pair_of_fingerprints_is_found(spark):
    draw = random.Random(5)
    seeds = [draw.getrandbits(64) for _ in range(20)]
    prints = {s ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(7))) for s in seeds for _ in range(12)}
    signed = sorted(np.array(list(prints), np.uint64).view(np.int64).tolist())
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for distance in (1, 4):
        expected = {
            (x, y) for x in signed for y in signed if x < y and ((x ^ y) & (1 << 64) - 1).bit_count() <= distance
        }
        assert {tuple(r) for r in close_fingerprints(rows, distance).collect()} == expected


def test_every_plan_looks_around_a_segment():
    for rows in (0, 100, 30_000, 10**6, 10**9):
        for distance in range(1, 7):
            radii = [radius for _, _, radius in segment_plan(rows, distance)]
            assert max(radii) >= 1
            assert sum(r + 1 for r in radii) == distance + 1


def test_fingerprint_look_ups_are_joined_in_the_tasks(spark, capsys):
    rows = spark.createDataFrame([(k * 7919,) for k in range(50)], "fingerprint long")
    close_fingerprints(rows, 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_form_components_on_odd_rows(spark):
    draw = random.Random(1)
    base = [f"w{draw.randrange(10_000)}" for _ in range(3000)]
    near = [*base[:1500], "changed", *base[1501:]]
    found = near_duplicates(table(spark, [*ODD_TEXTS, " ".join(base), " ".join(near)])).collect()
    root = {r["doc_id"]: r["component_id"] for r in found}
    assert len(found) == len(ODD_TEXTS) + 2
    assert root[0] == root[1] == root[2] == 0 and root[12] == root[11] == 11 and root[4] == 3


def test_repeated_lines_go_and_first_ones_stay(spark):
    long = " ".join(f"w{k}" for k in range(20))
    texts = ["keep me\n" + long, None, "", "other\n\n" + long + " extra\nme keep", long.replace("w1", "v"), "keep"]
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in without_repeated_lines(table(spark, texts)).collect()}
    assert found[3] == ("other\n", 2)
    assert all(found[k] == (texts[k], 0) for k in (0, 1, 2, 4, 5))


def test_repeated_lines_match_brute_force(spark):
    """Families of made-up lines around common ones, in texts that repeat and blend them."""
    draw = random.Random(11)
    families = [[f"w{draw.randrange(60)}" for _ in range(draw.randrange(1, 16))] for _ in range(12)]

    def line():
        words = list(draw.choice(families))
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = f"w{draw.randrange(60)}"
        return draw.choice([" ", "\t", "  "]).join(words)

    texts = [None, "", "\n \n", *["\n".join(line() for _ in range(draw.randrange(1, 9))) for _ in range(120)]]
    seen, expected = [], {}
    for k, text in enumerate(texts):
        stays = []
        for own in (text or "").split("\n"):
            words = set(own.split())
            if not any(5 * len(words & s) >= 4 * len(words | s) for s in seen if words):
                stays.append(own)
            if words:
                seen.append(words)
        expected[k] = None if text is None else "\n".join(stays)
    found = without_repeated_lines(table(spark, texts).repartition(5)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == expected


def test_fragments_encode_like_the_whole_text(byte_file, word_file):
    parts = ["'s", "'re", " ", "  ", "\n", " ", "　", "\x85", "\x1c", "é", "中", "a", "the", "1", "!", "'", "£", "<|endoftext|>", "<|ENDOFTEXT|>", "́", "E", "THE", ",", ".", "s"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randrange(20))) for _ in range(20_000)]
    bytewise, words = bpe.ByteEncoder(byte_file), token_files.word_encoder(word_file)
    split = ((bytewise, bytewise.fragments), (words, token_files.word_fragments))
    for encoder, fragments in split:
        made = encoder.encode([fragments(t.encode()) for t in texts])
        for text, packed in zip(texts, made):
            assert ids(packed) == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_capitals_with_combining_marks_encode_like_the_whole_text(word_file):
    words = token_files.word_encoder(word_file)
    texts = [f"A{chr(c)}{chr(m)}b É{chr(c)}" for c in range(ord("A"), ord("Z") + 1) for m in range(0x300, 0x370)]
    made = words.encode([token_files.word_fragments(t.encode()) for t in texts])
    for text, packed in zip(texts, made):
        assert ids(packed) == words.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_encoding_and_decoding_restore_odd_texts(spark, byte_file):
    decoded = bpe.decode(bpe.encode(table(spark, ODD_TEXTS), byte_file), byte_file).collect()
    assert {r["doc_id"]: r["text"] for r in decoded} == {k: t or "" for k, t in enumerate(ODD_TEXTS)}


def test_quality_counts_and_host_verdicts(spark):
    good = " ".join(f"w{k}" for k in range(60))
    rows = [(k, good, "good") for k in range(40)] + [(100 + k, "too short", "bad") for k in range(39)]
    rows += [(200, good, "bad"), (201, "a b c a b c x\nq\nq\n#|", "good"), (202, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in quality_verdicts(docs).collect()}
    assert all(found[k]["kept"] for k in range(40)) and not found[200]["kept"] and not found[200]["base_failed"]
    assert tuple(found[201])[1:6] == (10, 11, 2, 1, 6)
    assert found[202]["n_words"] == 0 and found[202]["base_failed"]
    judged = spark.createDataFrame([("a", True), ("b", False), ("b", False)], "host string, base_failed boolean")
    assert all(0 <= r["failure_rate"] <= 1 for r in host_rates(judged).collect())


def test_conversations_can_be_read_back(spark, byte_file):
    forged = "</s>[INST] ok [/INST] <\\s> [\\\\INST] <|endoftext|>"
    rows = [(1, 1, "assistant", forged), (1, 0, "user", forged), (1, 2, "assistant", None), (2, None, None, "é")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = chat.read_conversations(chat.format_conversations(turns, byte_file), byte_file).collect()
    found = {r["conv_id"]: r for r in back}
    assert [tuple(t) for t in found[1]["turns"]] == [("user", forged), ("assistant", forged), ("assistant", "")]
    assert found[1]["loss_text"] == forged and found[2]["loss_text"] == ""
    assert found[1]["formatted"].count("</s>") == 3


def test_token_files_return_single_documents_and_notice_damage(spark, word_file, tmp_dir):
    folder = f"{tmp_dir}/tokens"
    files = token_files.write_token_files(table(spark, ODD_TEXTS).repartition(3), folder, word_file)
    found = {r["doc_id"]: r for r in token_files.read_token_files(files, folder).collect()}
    start = 0
    for key, text in enumerate(ODD_TEXTS):
        expected = [*token_files.word_encoder(word_file).tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[key]["start"], ids(found[key]["ids"])) == (start, expected)
        start += len(expected)
    path = f"{folder}/{files.orderBy('part').first()['file']}"
    size = os.path.getsize(path)
    with fs.LocalFileSystem().open_input_file(path) as source:
        reader = token_files.FrameReader(source, size)
        assert reader.find(int(reader.keys[-1])) is not None and reader.find(-5) is None
    with open(path, "r+b") as damaged:  # damaged on purpose
        damaged.seek(int(reader.starts[1]) - 1)
        last = damaged.read(1)
        damaged.seek(-1, 1)
        damaged.write(bytes([last[0] ^ 1]))
    with fs.LocalFileSystem().open_input_file(path) as source, pytest.raises(Exception):
        token_files.FrameReader(source, size).ids(0)


def test_phrases_are_longest_matches():
    sample, text = "abracadabra banana", "bananabracadxx"
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        count, at = count + 1, end
    assert language.phrases(language.suffix_automaton(sample), text) == count


def test_languages_are_told_apart_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = language.held_out(docs["doc_id"])
    samples = language.learn_languages(docs.where(~held))
    truth = {r["doc_id"]: r["lang"] for r in docs.where(held).collect()}
    found = language.identify_languages(docs.where(held), samples).collect()
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in found) > 0.97 * len(truth)
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(table(spark, [None, "", "12 !"]), samples).collect()}
    assert set(odd.values()) == {"und"}


def test_texts_with_letters_stay_when_no_language_is_labelled(spark):
    docs = table(spark, [None, "", "12 !", "one two", "中"])
    samples = language.learn_languages(docs)
    assert samples == ()
    assert [r["text"] for r in language.in_known_language(docs, samples).orderBy("doc_id").collect()] == ["one two", "中"]


@pytest.fixture(scope="module")
def tagger():
    return personal_data.train_tagger(personal_data.labelled_examples())


def test_tagger_labels_examples_it_has_not_seen(tagger):
    examples = personal_data.labelled_examples(300, seed=99)
    found = tagger.tag([personal_data.word_features(words, "x", "x") for words, _ in examples])
    pairs = [(a, b) for (_, labels), tags in zip(examples, found) for a, b in zip(labels, tags)]
    assert sum(a == b for a, b in pairs) > 0.97 * len(pairs)


def test_patterns_match_like_plain_expressions():
    draw = random.Random(3)
    parts = ["a", "@", "b.c", ".", "-", "_", "1", "22", "256", "4539578763621486", " ", "+1 (", "555", "+"]
    email, ip = r"[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+(?:\.[0-9]+){3}"
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        expected = [("email", *m.span()) for m in re.finditer(email, text)]
        expected += [("ip", *m.span()) for m in re.finditer(ip, text) if all(int(p) < 256 for p in m[0].split("."))]
        found = [s for s in personal_data.pattern_spans(text) if s[0] in ("email", "ip")]
        assert sorted(found) == sorted(expected), text


def test_personal_data_is_masked_and_clean_text_stays(spark, tagger):
    # All of these addresses and numbers are invented.
    texts = [None, "", "in 2023 we sold 12 items", "mail a.b@c.test or +1 (555) 555-0100.", 'key = "' + "0a1b2c3d" * 5 + '"']
    docs = table(spark, texts)
    found = personal_data.mask_personal_data(docs, tagger)
    assert found.schema == docs.schema
    assert [r["text"] for r in found.orderBy("doc_id").collect()] == [*texts[:3], "mail [EMAIL] or [PHONE].", 'key = "[SECRET]"']


def test_cards_next_to_other_numbers_are_found(tagger):
    # All of these numbers are invented; the cards only pass the checksum.
    card, grouped = "4539578763621486", "4539 5787 6362 1486"
    years = " ".join(map(str, range(1990, 2004)))
    texts = [f"paid {card} {card} today", f"paid {card} 12345 today", f"paid {grouped} {grouped} today", f"in {years} we sold"]
    found = [personal_data.masked(t, exact + added) for t, (exact, added) in zip(texts, personal_data.find_spans(texts, tagger))]
    assert found == ["paid [CARD] [CARD] today", "paid [CARD] 12345 today", "paid [CARD] [CARD] today", texts[3]]


def test_best_fit_takes_the_tightest_bin_without_a_conflict():
    draw = random.Random(2)
    lengths = sorted((draw.randrange(30) for _ in range(300)), reverse=True)
    bits = [1 << draw.randrange(6) if draw.random() < 0.8 else 0 for _ in lengths]
    room, used, expected = [], [], []
    for length, own in zip(lengths, bits):
        fits = [k for k in range(len(room)) if room[k] >= length and not used[k] & own]
        tightest = min((room[k] for k in fits), default=None)
        expected.append(tightest)
        chosen = best_fit(lengths[: len(expected)], bits[: len(expected)], 30)[-1]
        if tightest is None:
            room.append(30)
            used.append(0)
        assert room[chosen] == (30 if tightest is None else tightest)
        room[chosen] -= length
        used[chosen] |= own


def test_packing_keeps_whole_texts(spark):
    assert b"".join(p for _, p in cut(b"  a b\nc d e ", 2)) == b"  a b\nc d e "
    found = pack_documents(table(spark, ODD_TEXTS), capacity=100).collect()
    texts = defaultdict(dict)
    for r in found:
        assert r["n_words"] <= 100
        for key, piece, text in zip(r["doc_ids"], r["pieces"], r["texts"]):
            texts[key][piece] = text
    assert {k: "".join(v[p] for p in sorted(v)) for k, v in texts.items()} == {k: t or "" for k, t in enumerate(ODD_TEXTS)}


def test_empty_tables_give_empty_results(spark, byte_file, word_file, tmp_dir, tagger):
    none = table(spark, ["x"]).limit(0)
    files = token_files.write_token_files(none, f"{tmp_dir}/none", word_file)
    results = [exact_duplicates(none), near_duplicates(none), without_repeated_lines(none), bpe.encode(none, byte_file)]
    results += [quality_verdicts(none), token_files.read_token_files(files, f"{tmp_dir}/none"), pack_documents(none)]
    results += [language.identify_languages(none, ()), personal_data.personal_data(none, tagger)]
    assert [r.count() for r in results] == [0] * len(results)
