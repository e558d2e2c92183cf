"""The corpus operators applied to whole tables of a folder, with result columns for checking."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import scratch_path
from tillroll.llm import bpe, language, token_files
from tillroll.llm import personal_data as pii
from tillroll.llm.alignment import align_tokens, with_link_counts
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.line_dedup import without_repeated_lines
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import quality_verdicts
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.vector_search import nearest_vectors
from tillroll.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text, by exact text up to white space."""
    return exact_duplicates(_documents(spark, folder))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups by 4-word SimHash fingerprints at most 4 bits apart."""
    return near_duplicates(_documents(spark, folder), shingle=4, distance=4)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(_documents(spark, folder), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and keep-or-drop verdict of every document, hosts included."""
    return quality_verdicts(_documents(spark, folder))


def token_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document, read back from new token files."""
    target = scratch_path(spark, "token_files", uuid.uuid4().hex)
    files = token_files.write_token_files(
        _documents(spark, folder), target, _tokenizer("word_bpe_49k.json"), end_id=1
    )
    return token_files.read_token_files(files, target).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, folder)
    samples = language.learn_languages(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.identify_languages(docs, samples)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def _written(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the exact patterns, and all spans."""
    tagger = pii.train_tagger(pii.labelled_examples())
    exact = F.filter("spans", lambda s: s["exact"])
    return (
        pii.personal_data(_documents(spark, folder), tagger)
        .withColumn("exact", exact)
        .select(
            "doc_id",
            *[_count("exact", kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
            F.sha2(_written("exact"), 256).alias("base_sha256"),
            _written("spans").alias("spans"),
        )
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 words."""
    return pack_documents(_documents(spark, folder), capacity=2048)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that are similar to an earlier line of the table."""
    return without_repeated_lines(_documents(spark, folder), percent=80)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in every document."""
    aligned = align_tokens(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
