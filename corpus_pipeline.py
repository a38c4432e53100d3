"""Turns a folder's raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is
written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.llm import language_id, packing, quality_trees, simhash, suffix_dedup
from canopy.llm.queries import byte_vocabulary
from canopy.llm.texts import written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier, fitted to the folder's labels, rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_trees.keep_good_documents(docs, quality_trees.fit_quality(docs, labels))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in which no language can be identified."""
    return language_id.keep_identified(docs, language_id.fit_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts long strings that occur earlier in the corpus out of the texts."""
    return suffix_dedup.remove_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return packing.pack_documents(docs, byte_vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
