"""The corpus operators with production parameters, applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import (
    bpe,
    embedding_dedup,
    host_reputation,
    language_id,
    packing,
    personal_data,
    quality_trees,
    simhash,
    suffix_dedup,
    weak_supervision,
)
from canopy.llm.texts import in_holdout

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from those outside the holdout."""
    docs = _table(spark, folder, "documents")
    found = language_id.identify_language(docs, language_id.fit_language_model(docs))
    return found.select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from labelled ones outside the holdout."""
    docs = _table(spark, folder, "documents")
    found = quality_trees.score_quality(docs, quality_trees.fit_quality(docs, _table(spark, folder, "labels")))
    return found.select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles are linked by two or fewer differing bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that also start earlier in the corpus."""
    return suffix_dedup.removal_report(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the lower-casing word vocabulary and decoded again."""
    return bpe.encode_documents(_table(spark, folder, "documents"), f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens of the byte-level vocabulary."""
    return packing.pack_documents(_table(spark, folder, "documents"), byte_vocabulary(tokenizer_dir))


def byte_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The byte-level vocabulary's merge ranks, which give the same ids as its tokenizer file."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url, by rule or by the reputation of its host.

    The number in a url's path names the document that the page shows; its labels tell whether the page was good.
    """
    labels = _table(spark, folder, "labels")
    outcomes = labels.select(F.col("doc_id").alias("outcome_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return host_reputation.judge_urls(_table(spark, folder, "pages"), outcomes, URL_RULES)


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether rules weighed by their estimated accuracy keep it."""
    return weak_supervision.judge_quality(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of equal labels linked by a cosine of at least 0.98."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what its form gives away, and all spans with what the corpus adds."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("seeds", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("seeds"), 256).alias("base_sha256"), listed("spans").alias("spans"))
