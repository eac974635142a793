"""From raw documents to a training sequence, in five stages.

Each stage takes (spark, documents, folder of the tables) and works on what
its predecessor kept.  Between stages the documents are written as Parquet and
read again, so that a lost executor never costs more than one stage.  All
stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm import decontamination, language_id, quality, simhash, source_mixing
from shelfspark.session import materialize
from shelfspark.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host does."""
    return quality.keep_good_documents(docs)


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return language_id.keep_known_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that share passages with the benchmark."""
    return decontamination.keep_clean_documents(docs, read_table(spark, root, "benchmark"))


def training_sequence(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their weights, in training order."""
    return source_mixing.training_sequence(docs)


STAGES = [
    ("quality rules", good_documents),
    ("language identification", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", clean_documents),
    ("source mixing", training_sequence),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
