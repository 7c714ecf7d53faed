"""Prepares a text corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the stage before it kept and returns documents with the same
columns; the last returns the packed pieces. Every stage's result is written as Parquet and read
again, so that a failed stage starts from the files of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawprint.llm.packing import pack_documents, read_tokenizer
from pawprint.llm.quality_rules import keep_good_documents
from pawprint.llm.secret_scan import redact_secrets
from pawprint.llm.similarity_join import keep_one_of_each
from pawprint.llm.source_mixing import repeat_documents
from pawprint.llm.texts import documents, stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the adaptive quality rules keep."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark."""
    return redact_secrets(docs)


def source_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source comes near its target weight."""
    return repeat_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents packed into training sequences, one row per piece."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("source weights", source_weights),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
