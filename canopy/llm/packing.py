"""Packs documents into training sequences in the order of a space-filling curve.

Each document becomes a vector of hashed byte trigrams, projected to three
dimensions. The Hilbert curve through that space gives it a place: documents close
on the curve have similar vectors. Spark sorts the texts by that key into ranges,
and each task fills sequences with its range's documents one after another, so
neighbours on the curve share a sequence.

Documents are cut where a sequence is full. The rest at the end of a range is
split into sequences whose lengths are powers of two, which need no padding. Equal
texts have equal keys and are ordered by doc_id, so a large group of copies still
spreads over ranges. A null text counts as empty and holds only the end token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.bpe import encoder
from canopy.llm.texts import column, slices, text_bytes

SEQUENCE_TOKENS = 2048
DIMENSIONS = 3
AXIS_BITS = 16
_BUCKETS = 1024
_PROJECTION = np.random.default_rng(11).choice([-1.0, 1.0], (_BUCKETS, DIMENSIONS))
_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def hilbert_keys(points: np.ndarray, bits: int = AXIS_BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of non-negative integers below ``2**bits`` (Skilling's method)."""
    x = points.astype(np.int64).T.copy()
    for shift in range(bits - 1, 0, -1):
        low = (1 << shift) - 1
        for axis in range(len(x)):
            set_ = (x[axis] >> shift) & 1 == 1
            swap = np.where(set_, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> shift) & 1 == 1, (1 << shift) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> shift) & 1)
    return key


def curve_keys(texts: pa.Array) -> np.ndarray:
    """Place of each text on the curve; texts under three bytes lie at the centre."""
    keys = []
    for lo, hi in slices(texts, 1_000_000):
        data, offsets = text_bytes(texts.slice(lo, hi - lo))
        n, row = hi - lo, np.repeat(np.arange(hi - lo, dtype=np.int32), np.diff(offsets))
        wide = data.astype(np.uint32)
        gram = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(22)
        inside = row[:-2] == row[2:]
        counts = np.bincount(row[:-2][inside] * _BUCKETS + gram[inside].astype(np.int64), minlength=n * _BUCKETS)
        vectors = np.sqrt(counts.reshape(n, _BUCKETS))
        vectors /= np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-9)
        # A projection of a unit vector onto random signs stays within a few units of 0.
        scaled = np.clip(vectors @ _PROJECTION / 8 + 0.5, 0, 1) * ((1 << AXIS_BITS) - 1)
        keys.append(hilbert_keys(scaled.astype(np.int64)))
    return np.concatenate(keys) if keys else np.zeros(0, np.int64)


class _Packer:
    """Fills one sequence after another; pieces of the open sequence wait until its length is known."""

    def __init__(self, first_id: int, capacity: int):
        self.next_id, self.capacity = first_id, capacity
        self.open: list[tuple[int | None, int, bytes, int]] = []  # doc_id, start, ids, doc_tokens
        self.filled = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, at = len(ids) // 4, 0
        while at < total:
            n = min(total - at, self.capacity - self.filled)
            self.open.append((doc_id, at, ids[4 * at : 4 * (at + n)], total))
            at += n
            self.filled += n
            if self.filled == self.capacity:
                self._close(self.capacity)

    def _close(self, length: int) -> None:
        """Writes the first ``length`` waiting tokens as one sequence."""
        offset, waiting = 0, []
        for doc_id, start, ids, total in self.open:
            n = min(len(ids) // 4, length - offset)
            if n:
                self.rows.append((doc_id, start, n, zlib.crc32(ids[: 4 * n]), total, self.next_id, offset))
                offset += n
            if 4 * n < len(ids):
                waiting.append((doc_id, start + n, ids[4 * n :], total))
        self.open, self.filled, self.next_id = waiting, self.filled - length, self.next_id + 1

    def finish(self) -> None:
        while self.filled:
            self._close(1 << (self.filled.bit_length() - 1))

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) if self.rows else [()] * 7
        self.rows = []
        names = [part.split()[0] for part in _SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_token: int = 1, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts there, its length and checksum, and its place in a sequence."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curve_keys(column(batch, "text"))
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), column(batch, "text"), pa.array(keys)], ["doc_id", "text", "place"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_token], "<u4").tobytes()
        own = encoder(tokenizer_file)
        packer = _Packer(TaskContext.get().partitionId() << 40, capacity)
        for batch in batches:
            texts, ids = column(batch, "text"), column(batch, "doc_id").to_pylist()
            for lo, hi in slices(texts, 1_000_000):
                for doc_id, found in zip(ids[lo:hi], own.encode(texts.slice(lo, hi - lo).to_pylist()), strict=True):
                    packer.add(doc_id, found + end)
                yield packer.take()
        packer.finish()
        yield packer.take()

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    placed = docs.mapInArrow(keyed, "doc_id bigint, text string, place bigint")
    ranges = placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return ranges.select("doc_id", "text").mapInArrow(packed, _SCHEMA)
