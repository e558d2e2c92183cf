"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on everything the stage before it kept.
All but the last return rows with the columns of ``documents``.  ``run`` writes the result
of every stage to the shared checkpoint folder and reads it back for the next one, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import scratch_path
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.language import in_known_language, learn_languages
from tillroll.llm.packing import pack_documents
from tillroll.llm.personal_data import labelled_examples, mask_personal_data, train_tagger
from tillroll.llm.simhash import near_duplicates
from tillroll.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without any language, such as null texts and pure numbers."""
    return in_known_language(docs, learn_languages(docs))


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows with ``row_key``, which is unique and sorts by id, rows without an id last.

    The keys are written with the rows, so they are the same each time the rows are read.
    """
    path = scratch_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    docs.withColumn("row_key", key).write.parquet(path)
    return spark.read.parquet(path)


def _only(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows whose keys are in ``kept``, without the keys."""
    rows = kept.select(F.col("row_key.row").alias("row"))
    return keyed.join(rows, keyed["row_key.row"] == rows["row"], "left_semi").drop("row_key")


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of equal texts, that with the smallest id."""
    keyed = _with_row_keys(spark, docs)
    return _only(keyed, exact_duplicates(keyed, id_column="row_key").where("kept"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id."""
    keyed = _with_row_keys(spark, docs)
    found = near_duplicates(keyed, id_column="row_key", shingle=4, distance=4)
    return _only(keyed, found.where("component_id.row = row_key.row"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data in the texts; every document stays."""
    masked = mask_personal_data(docs, train_tagger(labelled_examples()))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all texts into training sequences of 2,048 words."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("language", known_language),
    ("exact_dedup", exact_copies),
    ("near_dedup", near_copies),
    ("personal_data", personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed sequences."""
    root = scratch_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
