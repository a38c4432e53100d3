"""SimHash near-duplicates: 64-bit fingerprints joined with themselves in binary tries.

Fingerprints that differ in at most ``max_bits`` of 64 bits agree in one of
``max_bits + 1`` blocks of bits. So every distinct fingerprint enters one trie
per block, rotated to have that block on top; Spark deals the subtries below the
blocks out to tasks. A task walks pairs of subtrie nodes together, level by
level, adds up the bits in which their prefixes differ and drops a pair once it
exceeds the budget. Copies of a text share a fingerprint and enter once.

A subtrie with more than ``max_node`` fingerprints is not walked in one task:
there each fingerprint meets the others at its single-bit flips, which finds
the same links for a budget of two bits in linear space.

Null and empty texts and those without words have fingerprint 0 and are linked
like any other. Rows with equal ids count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.components import connected_components, merge_roots
from canopy.llm.texts import column, written

SHINGLE_WORDS = 3
MAX_BITS = 2
MAX_NODE = 100_000
_HASHES_AT_ONCE = 100_000
_PAIRS_AT_ONCE = 200_000
_TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles: a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_TO_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
    n = len(words) - width + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, _HASHES_AT_ONCE):
        part = hashes[lo : lo + _HASHES_AT_ONCE].astype(">u8")
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in column(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, code bigint")


def trie_self_join(codes: np.ndarray, top_bits: int, max_bits: int, root: np.ndarray) -> None:
    """Merges in ``root`` all pairs of ``codes`` that agree in their top bits and differ in at most ``max_bits`` others.

    ``codes`` are sorted and distinct, so a trie node is a range of them. Pending node
    pairs are kept on a stack and expanded a bounded number at a time.
    """
    n = len(codes)
    if n < 2:
        return
    block = codes >> np.uint64(64 - top_bits)
    starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
    ends = np.append(starts[1:], n)
    many = ends - starts > 1
    starts, ends = starts[many], ends[many]
    ones: dict[int, np.ndarray] = {}
    stack = [(63 - top_bits, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            stack.append((bit, pairs[:, _PAIRS_AT_ONCE:]))
            pairs = pairs[:, :_PAIRS_AT_ONCE]
        size_a, size_b = pairs[1] - pairs[0], pairs[3] - pairs[2]
        small = size_a * size_b <= 16
        _join_leaves(codes, pairs[:, small], max_bits, root)
        a_lo, a_hi, b_lo, b_hi, differ = pairs[:, ~small]
        if not len(a_lo) or bit < 0:
            continue
        if bit not in ones:
            ones[bit] = np.concatenate(([0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        set_before = ones[bit]
        a_mid = a_hi - (set_before[a_hi] - set_before[a_lo])
        b_mid = b_hi - (set_before[b_hi] - set_before[b_lo])
        apart = a_lo != b_lo  # a node paired with itself has only one mixed pair of children
        children = np.concatenate(
            [
                np.stack([a_lo, a_mid, b_lo, b_mid, differ]),
                np.stack([a_mid, a_hi, b_mid, b_hi, differ]),
                np.stack([a_lo, a_mid, b_mid, b_hi, differ + 1]),
                np.stack([a_mid, a_hi, b_lo, b_mid, differ + 1])[:, apart],
            ],
            axis=1,
        )
        held = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= max_bits)
        if held.any():
            stack.append((bit - 1, children[:, held]))


def _join_leaves(codes: np.ndarray, pairs: np.ndarray, max_bits: int, root: np.ndarray) -> None:
    """Compares the few fingerprints below each pair of small nodes."""
    a_lo, a_hi, b_lo, b_hi, _ = pairs
    size_b = b_hi - b_lo
    count = (a_hi - a_lo) * size_b
    at = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    a = np.repeat(a_lo, count) + at // np.repeat(size_b, count)
    b = np.repeat(b_lo, count) + at % np.repeat(size_b, count)
    near = np.bitwise_count(codes[a] ^ codes[b]) <= max_bits
    merge_roots(root, a[near], b[near])


def _rotated(code, shift: int):
    return code if not shift else F.shiftleft(code, shift).bitwiseOR(F.shiftrightunsigned(code, 64 - shift))


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS, max_node: int = MAX_NODE) -> DataFrame:
    """Links (u, v) between nodes of ``codes`` (node, code; codes distinct) that connect all pairs within ``max_bits`` bits."""
    if max_bits != 2:
        max_node = 1 << 62
    blocks = max_bits + 1
    width = 64 // blocks
    turned = F.explode(F.array(*[F.struct(F.lit(k).alias("turn"), _rotated(F.col("code"), k * width).alias("code")) for k in range(blocks)]))
    tries = codes.select("node", turned.alias("t")).select("node", "t.*")
    tries = tries.withColumn("block", F.shiftrightunsigned("code", 64 - width))
    crowded = written(tries.groupBy("turn", "block").count().where(F.col("count") > max_node).select("turn", "block"), "crowded-nodes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(len(b) for b in held) >= 4 * _HASHES_AT_ONCE:
                table = pa.Table.from_batches(held)
                turn, code = table["turn"].to_numpy(), table["code"].to_numpy().view(np.uint64)
                block = code >> np.uint64(64 - width)
                new = np.flatnonzero((turn[1:] != turn[:-1]) | (block[1:] != block[:-1]))
                if len(new):  # the last subtrie may go on in the next batch
                    cut = int(new[-1]) + 1
                    yield from _links(table.slice(0, cut), width, max_bits)
                    held = table.slice(cut).to_batches()
        if held:
            yield from _links(pa.Table.from_batches(held), width, max_bits)

    crowd = not crowded.isEmpty()
    walked = tries.join(crowded, ["turn", "block"], "left_anti") if crowd else tries
    walked = walked.repartition("turn", "block").select("turn", F.col("code").bitwiseXOR(F.lit(-(1 << 63))).alias("sort"), "code", "node")
    links = walked.sortWithinPartitions("turn", "sort").select("turn", "code", "node").mapInArrow(run, "u bigint, v bigint")
    if crowd:
        flips = F.array(F.col("code"), *[F.col("code").bitwiseXOR(F.lit((1 << b) - (1 << 64 if b == 63 else 0))) for b in range(64)])
        met = tries.join(crowded, ["turn", "block"], "left_semi").select("node", "code").distinct().select("node", F.explode(flips).alias("flip"))
        # At most 65 distinct codes share a flip, and any two of them differ in at most two bits.
        met = met.groupBy("flip").agg(F.min("node").alias("v"), F.collect_list("node").alias("nodes"))
        links = links.unionByName(met.select(F.explode("nodes").alias("u"), "v").where("u <> v").distinct())
    return links


def _links(table: pa.Table, width: int, max_bits: int) -> Iterator[pa.RecordBatch]:
    turn, code, node = (table[c].to_numpy() for c in ("turn", "code", "node"))
    for t in np.unique(turn):
        mine = np.flatnonzero(turn == t)
        root = np.arange(len(mine))
        trie_self_join(code[mine].view(np.uint64), width, max_bits, root)
        linked = np.flatnonzero(root != np.arange(len(mine)))
        yield pa.RecordBatch.from_arrays([pa.array(node[mine][linked]), pa.array(node[mine][root[linked]])], ["u", "v"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, max_node: int = MAX_NODE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable by links, of every document."""
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    codes = written(prints.groupBy("code").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(codes.where("node is not null"), max_bits, max_node))
    found = codes.join(roots, "node", "left").select("code", F.coalesce("root", "node").alias("component_id"))
    return prints.join(found, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id, with all its columns."""
    dropped = near_duplicates(docs, **options).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
