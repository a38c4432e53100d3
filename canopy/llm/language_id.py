"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one row per n-gram bucket and one
column per language, broadcast to the executors. Scoring looks up the rows of
all n-grams of a batch and sums them per text. Its size is fixed by the number
of buckets and of languages, not by the corpus.

A text that is null or has no letter is ``und`` with score 0. Ties go to the
alphabetically first language. Without any labelled text, all are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.texts import column, in_holdout, keep_rows, slices

UNDETERMINED = "und"
BUCKETS = 1 << 15
ORDERS = (2, 3)
# Fitting reads at most about this many documents of each language.
MAX_TRAINING_DOCS = 3_000
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order: bucket of every n-gram of the lower-cased texts, and offsets by text.

    Positions whose n-gram would run over the end of their text get the bucket ``BUCKETS``.
    """
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    offsets = np.concatenate(([0], np.cumsum(pc.utf8_length(lower).to_numpy(zero_copy_only=False), dtype=np.int64)))
    points = np.frombuffer("".join(lower.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    for n in ORDERS:
        value = np.full(len(points), n, np.uint32)
        for k in range(n):
            value[: len(points) - k] += points[k:] * _MIX[k]
            value ^= value >> np.uint32(15)
            value *= np.uint32(0x2C1B3C6D)
        bucket = (value >> np.uint32(17)).astype(np.int32)
        for k in range(1, n):
            ends = offsets[1:] - k
            bucket[ends[ends >= offsets[:-1]]] = BUCKETS
        yield bucket, offsets


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray  # (BUCKETS + 1) x languages; the last row is zero

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the most probable language of each text and its posterior probability."""
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for lo, hi in slices(texts, max(100_000, 4_000_000 // max(len(self.languages), 1))):
            total = np.tile(self.prior, (hi - lo, 1))
            for bucket, offsets in _grams(texts.slice(lo, hi - lo)):
                filled = np.flatnonzero(np.diff(offsets))
                if len(filled):
                    total[filled] += np.add.reduceat(self.log_probability[bucket], offsets[filled], axis=0)
            top = total.max(axis=1, keepdims=True)
            best[lo:hi] = total.argmax(axis=1)
            score[lo:hi] = 1 / np.exp(total - top).sum(axis=1)
        return best, score

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language name and score of each text."""
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        best, score = self.predict(texts)
        return np.where(letters, np.array(self.languages, object)[best], UNDETERMINED), np.where(letters, score, 0.0)


def fit_language_model(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Learns from text and lang of documents outside the holdout, about ``max_docs`` of each language at most."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~in_holdout(F.col("doc_id")))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS + 1, 0)))
    share = F.lit(0)
    for name in languages:
        share = F.when(F.col("lang") == name, int(1_000_000 * min(1, max_docs / sizes[name]))).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) < share).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS + 1), np.int64)
        index = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            texts, lang = column(batch, "text"), np.array([index[x] for x in column(batch, "lang").to_pylist()])
            for lo, hi in slices(texts):
                for bucket, offsets in _grams(texts.slice(lo, hi - lo)):
                    cell = np.repeat(lang[lo:hi], np.diff(offsets)) * (BUCKETS + 1) + bucket
                    counts += np.bincount(cell, minlength=counts.size).reshape(counts.shape)
        of, bucket = np.nonzero(counts[:, :BUCKETS])
        names = ["language", "bucket", "n"]
        yield pa.RecordBatch.from_arrays([pa.array(of.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(counts[of, bucket])], names)

    table = sample.mapInArrow(run, "language int, bucket int, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((BUCKETS, len(languages)))
    counts[table["bucket"].to_numpy(), table["language"].to_numpy()] = table["n"].to_numpy()
    smooth = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * BUCKETS))
    total = np.array([sizes[name] for name in languages], float)
    return LanguageModel(languages, np.log(total / total.sum()), np.vstack([smooth, np.zeros(len(languages))]))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, score = shared.value.label(column(batch, "text"))
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(name, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is one of the model's with at least the given probability, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batch: pa.RecordBatch) -> np.ndarray:
        name, score = shared.value.label(column(batch, "text"))
        return (name != UNDETERMINED) & (score >= least_score)

    return keep_rows(docs, keep)
