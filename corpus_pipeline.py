"""Prepares the ``documents`` table for training a language model.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns it was given; the last returns packed sequences. ``run``
stores every stage's result in the shared checkpoint folder before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from abode.llm import language, lines, packing, simhash, suffixes
from abode.llm.common import read_table, store


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return language.drop_unidentified(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier document already has."""
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once."""
    return suffixes.drop_repeated_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("lines", deduplicate_lines),
    ("near duplicates", drop_near_duplicates),
    ("passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
