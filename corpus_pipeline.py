"""Turns a table of raw documents into training data in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept. All but
the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.llm.decontamination import find_leaks
from statsync.llm.jaccard_join import jaccard_join
from statsync.llm.language_id import UNKNOWN, identify, is_held_out, learn_profiles
from statsync.llm.personal_data import mask_personal_data
from statsync.llm.pieces import encode_texts, read_vocabulary
from statsync.session import new_work_dir
from statsync.sources.tables import read_table


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named by their place, so that none clashes with what an operator adds, and the new name of each."""
    names = {name: f"column {place}" for place, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _named(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    return docs.select(*[F.col(number).alias(name) for name, number in names.items()])


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` is filled in where it was missing."""
    profiles = learn_profiles(docs.where(~is_held_out(F.col("doc_id"))))
    numbered, names = _numbered(docs)
    found = identify(numbered, profiles, names["text"]).where(F.col("lang_pred") != UNKNOWN)
    return _named(found.withColumn(names["lang"], F.coalesce(names["lang"], "lang_pred")), names)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    copies = jaccard_join(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    numbered, names = _numbered(docs)
    found = find_leaks(numbered, read_table(spark, data_dir, "benchmark"), names["text"])
    return _named(found.where(F.size("leaks") == 0), names)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data masked."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the piece ids of their text in ``ids``, and in ``restored`` whether these decode to exactly it.

    Columns that had these names are replaced.
    """
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_texts(docs, vocabulary)


STAGES = [
    ("language", identified),
    ("near copies", without_near_copies),
    ("test items", without_test_items),
    ("personal data", without_personal_data),
    ("pieces", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
