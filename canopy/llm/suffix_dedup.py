"""Suffix-array deduplication: removes every byte of a long string that also starts earlier in the corpus.

Three steps:

1. Every ``length``-byte window names an anchor, the k-gram with the smallest
   hash in it (the leftmost on ties). Equal windows name equal anchors, so runs
   of windows with one anchor, the segments, can be dealt out by anchor hash.
2. A segment whose bytes occur earlier as a whole is repeated as a whole. Where
   different segments share an anchor, their first occurrences go into a suffix
   array, built in two stages: only suffixes smaller than their successors are
   sorted directly; scans over the buckets of first bytes put the others in
   place. Neighbours whose common prefix has ``length`` bytes are equal windows.
   The segments around one frequent passage may be too many for one task: they
   are cut into windows and dealt out anew by the content of each.
3. The windows found repeated are cut out of their texts.

Earlier means a smaller doc_id, or the same document and a smaller start. Null
texts count as empty; texts shorter than ``length`` bytes are kept as they are.
Rows with equal doc_id are one document to this order, so none of them is
removed for repeating another; a row with a null doc_id is kept whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.texts import column, slices, text_bytes, written

LENGTH = 100
GRAM = 32
# A suffix array is built over whole anchor groups holding at least this many bytes together.
ARRAY_BYTES = 2_000_000
# Anchor groups above this many bytes are dealt out window by window.
GROUP_BYTES = 8_000_000
_BYTE_CODE = np.random.default_rng(3).integers(0, 2**64, 256, dtype=np.uint64, endpoint=False)
_POSITION = np.uint64((1 << 24) - 1)
_SEGMENTS = "anchor bigint, doc_id bigint, start bigint, n bigint, bytes binary"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes (a power of two) from each position on, by doubling."""
    value, step, factor = _BYTE_CODE[data], 1, 0x9E3779B97F4A7C15
    while step < GRAM:
        value = value[:-step] * np.uint64(factor) + value[step:]
        factor = factor * factor % 2**64
        step *= 2
    value ^= value >> np.uint64(31)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(29))


def _sliding_min(value: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        value = np.minimum(value[:-step], value[step:])
        step *= 2
    return np.minimum(value[: len(value) - (width - step)], value[width - step :]) if width > step else value


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor, within each text: anchor hash, row, start in the data, number of windows."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    grams = _gram_hashes(data)
    packed = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_min(packed, length - GRAM + 1) & _POSITION).astype(np.int64)
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    windows = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(offsets[:-1], sizes)
    new = np.ones(len(windows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (anchor[windows[1:]] != anchor[windows[:-1]])
    first = np.flatnonzero(new)
    return grams[anchor[windows[first]]], rows[first], windows[first], np.diff(np.append(first, len(windows)))


def _segment_table(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = column(batch, "text"), column(batch, "doc_id").to_numpy(zero_copy_only=False)
            for lo, hi in slices(texts):
                data, offsets = text_bytes(texts.slice(lo, hi - lo))
                # Positions are packed into 24 bits; a very long text is read in overlapping pieces.
                for piece, bounds, shift in _pieces(data, offsets, length):
                    anchor, row, start, n = segments(piece, bounds, length)
                    raw = piece.tobytes()
                    spans = zip(start.tolist(), (start + n + length - 1).tolist(), strict=True)
                    content = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in spans), np.uint64, len(start))
                    doc, start = ids[lo + row], start - bounds[row] + shift
                    known = _later_here(anchor, content, doc, start)
                    # What is decided here needs no neighbours, so a hot anchor's copies spread over all tasks.
                    anchor = np.where(known, content ^ (doc * 2654435761 + start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), anchor)
                    columns = [anchor.view(np.int64), content.view(np.int64), doc, start, n.astype(np.int32), known]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "doc_id", "start", "n", "known"])

    return docs.mapInArrow(run, "anchor bigint, content bigint, doc_id bigint, start bigint, n int, known boolean")


def _later_here(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Marks segments of which these rows hold an earlier copy."""
    order = np.lexsort((start, doc, content, anchor))
    a, c = anchor[order], content[order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (c[1:] != c[:-1])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return later


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int, most: int = 12_000_000) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The data itself, or one over-long text in pieces that overlap by ``length - 1`` bytes."""
    if len(data) <= most:
        yield data, offsets, 0
        return
    for lo in range(0, len(data) - length + 1, most):
        piece = data[lo : lo + most + length - 1]
        yield piece, np.array([0, len(piece)]), lo


def _words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number, so that numbers order as strings do."""
    value = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        value = (value[:-step] << np.uint64(8 * step)) | value[step:]
    return value


def _sort_directly(at: np.ndarray, words: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` ordered by their first ``depth`` bytes, eight at a time; only ties are looked at again."""

    def word(positions: np.ndarray, k: int) -> np.ndarray:
        here = positions + k
        left = np.clip(ends[positions] - here, 0, 8)  # bytes past the end of a segment count as zero
        value = words[np.minimum(here, len(words) - 1)]
        drop = (64 - 8 * left).astype(np.uint64)
        return np.where(left > 0, (value >> np.minimum(drop, np.uint64(63))) << np.minimum(drop, np.uint64(63)), np.uint64(0))

    key = word(at, 0)
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    new = np.ones(len(at), bool)
    new[1:] = key[1:] != key[:-1]
    for k in range(8, depth, 8):
        tied = ~new
        tied[:-1] |= ~new[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        group = np.cumsum(new)[places]
        key = word(at[places], k)
        order = np.lexsort((key, group))
        at[places] = at[places[order]]
        key, group = key[order], group[order]
        new[places[1:]] |= (key[1:] != key[:-1]) | (group[1:] != group[:-1])
    return at


def suffix_array(text: np.ndarray, first: np.ndarray, ends: np.ndarray, needed: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of segments in the order of their first ``depth`` bytes, by two-stage sorting.

    ``first`` marks the first byte of each segment, ``ends`` holds the end of each
    byte's segment and ``needed`` marks the suffixes asked for. A suffix ends with
    its segment. Suffixes smaller than their successors are sorted directly. The
    others follow from the order of their successors: scanning the array from its
    start meets every successor before the place where its predecessor belongs.
    """
    n = len(text)
    # The first differing byte decides between a suffix and its successor.
    following = np.append(text[1:], 0)
    following[np.append(first[1:], True)] = 0
    change = np.flatnonzero(text != following)
    nearest = np.searchsorted(change, np.arange(n))
    smaller = np.ones(n, bool)
    known = nearest < len(change)
    decided = change[nearest[known]]
    smaller[known] = (text[decided] < following[decided]) | (decided >= ends[known.nonzero()[0]])
    # Past the last needed suffix of a segment only the chain to the next directly sorted one matters.
    wanted = needed.copy()
    while True:
        more = np.flatnonzero(wanted & ~smaller) + 1
        more = more[more < n]
        more = more[~first[more] & ~wanted[more]]
        if not len(more):
            break
        wanted[more] = True
    direct = _sort_directly(np.flatnonzero(wanted & smaller), _words_at(text), ends, depth)
    # A segment's last byte has the empty suffix as successor, which comes before all others.
    last = np.flatnonzero(wanted & ~smaller & np.append(first[1:], True))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place_predecessors(scanned: np.ndarray, byte: int) -> np.ndarray:
        """Hands the larger predecessors of the scanned suffixes to their buckets; returns those of this very bucket."""
        before = scanned[~first[scanned]] - 1
        before = before[~smaller[before] & wanted[before]]
        before = before[np.argsort(text[before], kind="stable")]
        bytes_, starts = np.unique(text[before], return_index=True)
        own = np.zeros(0, np.int64)
        for b, part in zip(bytes_.tolist(), np.split(before, starts[1:]), strict=False):
            if b == byte:
                own = part
            else:
                waiting[b].append(part)
        return own

    by_byte = np.searchsorted(text[direct], np.arange(257))
    lasts = last[np.argsort(text[last], kind="stable")]
    last_by_byte = np.searchsorted(text[lasts], np.arange(257))
    result = []
    for byte in range(256):
        wave = np.concatenate([lasts[last_by_byte[byte] : last_by_byte[byte + 1]], *waiting[byte]])
        while len(wave):
            result.append(wave)
            wave = place_predecessors(wave, byte)
        own = direct[by_byte[byte] : by_byte[byte + 1]]
        if len(own):
            result.append(own)
            place_predecessors(own, byte)
    return np.concatenate(result) if result else np.zeros(0, np.int64)


def common_prefixes(order: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Bytes that each suffix of ``order`` shares with the one before it, counted up to ``length``; 0 for the first."""
    shared = np.zeros(len(order), np.int64)
    open_ = np.arange(1, len(order))
    for k in range(0, length, 8):
        differ = words[np.minimum(order[open_] + k, len(words) - 1)] ^ words[np.minimum(order[open_ - 1] + k, len(words) - 1)]
        equal = differ == 0
        part = open_[~equal]
        shared[part] = k + (63 - np.floor(np.log2(differ[~equal].astype(np.float64))).clip(0, 63).astype(np.int64)) // 8
        open_ = open_[equal]
        shared[open_] = k + 8
    return np.minimum(shared, length)


def repeated_windows(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For segments in order of occurrence: per segment, which of its windows equal an earlier window of any segment."""
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts], np.int64)
    stops = np.cumsum(sizes)
    ends = np.repeat(stops, sizes)
    first = np.zeros(len(text), bool)
    first[stops - sizes] = True
    needed = ends - np.arange(len(text)) >= length
    order = suffix_array(text, first, ends, needed, length)
    order = order[needed[order]]
    repeated = np.zeros(len(text), bool)
    if len(order):
        starts = np.flatnonzero(common_prefixes(order, _words_at(text), length) < length)
        earliest = np.minimum.reduceat(order, starts)
        repeated[order] = order != np.repeat(earliest, np.diff(np.append(starts, len(order))))
    return [repeated[b - s : b - length + 1] for b, s in zip(stops.tolist(), sizes.tolist(), strict=True)]


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    yield from zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist(), strict=True)


def _sorted_in_arrays(cut: DataFrame, length: int) -> DataFrame:
    """Ranges of repeated windows among segments (``_SEGMENTS``), a suffix array for some groups at a time.

    Segments without bytes are ranges found before and pass through.
    """

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        found = [(d, s, n) for _, d, s, n, b in rows if b is None]
        rows = sorted(set((d, s, b) for _, d, s, _, b in rows if b is not None and len(b) >= length))
        if rows:
            repeated = repeated_windows([b for *_, b in rows], length)
            found += [(d, s + at, n) for (d, s, _), flags in zip(rows, repeated, strict=True) for at, n in _runs(flags)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= ARRAY_BYTES and row[0] != held[-1][0]:
                    yield flush(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4] or b"")
        if held:
            yield flush(held)

    return cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc_id bigint, start bigint, n bigint")


def _window_by_window(parts: list[tuple[int, int, bytes]], length: int) -> Iterator[tuple]:
    """Segments (doc_id, start, bytes) cut into windows that have their own content as anchor.

    Windows that repeat earlier ones of these very segments are known by that and leave
    without bytes, under spread anchors, so few copies of a frequent window meet in a task.
    """
    parts = sorted(set(parts))
    for (doc, start, raw), repeated in zip(parts, repeated_windows([b for *_, b in parts], length), strict=True):
        for at, n in _runs(repeated):
            yield xxhash.xxh3_64_intdigest(f"{doc} {start + at}"), doc, start + at, n, None
        for at in np.flatnonzero(~repeated).tolist():
            window = raw[at : at + length]
            yield xxhash.xxh3_64_intdigest(window), doc, start + at, 1, window


def _segment_batch(rows: list[tuple]) -> pa.RecordBatch:
    anchors, ids, starts, sizes, parts = zip(*rows, strict=True) if rows else ([],) * 5
    anchors = np.array([a % 2**64 for a in anchors], np.uint64).view(np.int64)
    columns = [pa.array(anchors), *(pa.array(c, pa.int64()) for c in (ids, starts, sizes)), pa.array(parts, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "start", "n", "bytes"])


def undecided_segments(found: DataFrame, length: int, group_bytes: int) -> DataFrame:
    """Segments that are ``later`` copies of others, or that share an anchor with different ones; ``large`` marks groups over ``group_bytes``."""
    occurrences = Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    found = found.withColumn("later", F.col("known") | (F.rank().over(occurrences) > 1))
    first_bytes = F.sum(F.when(~F.col("later"), F.col("n") + length - 1))
    groups = found.withColumn("new", F.row_number().over(occurrences) == 1).groupBy("anchor")
    groups = groups.agg(F.count_if("new").alias("contents"), first_bytes.alias("size")).where("contents > 1")
    groups = groups.select(F.col("anchor").alias("key"), (F.col("size") > group_bytes).alias("large"))
    # A null-safe join deals out both sides anew, without which Spark does not split a frequent anchor, and filters
    # neither before that, so that both read the segments of one shuffle.
    joined = found.join(groups, F.col("anchor").eqNullSafe(F.col("key")), "left")
    return joined.where("later or key is not null").select("anchor", "doc_id", "start", "n", "later", "large")


def repeated_ranges(docs: DataFrame, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """doc_id, ranges: per document, the starts of windows that also occur earlier, as (start, number of windows).

    Groups of segments with one anchor are sorted in one task up to ``group_bytes``, larger ones window by window.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = written(undecided_segments(_segment_table(docs, length), length, group_bytes), "repeated-segments")

    spots = found.where("not later").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n", "large")).alias("spots"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, large, size = [], [], 0
            for doc, text, spots in zip(*(column(batch, c) for c in ("doc_id", "text", "spots")), strict=True):
                raw, doc = (text.as_py() or "").encode("utf-8", "surrogatepass"), doc.as_py()
                for spot in spots.as_py():
                    part = raw[spot["start"] : spot["start"] + spot["n"] + length - 1]
                    if not spot["large"]:
                        rows.append((spot["anchor"], doc, spot["start"], spot["n"], part))
                    elif len(part) >= length:
                        large.append((doc, spot["start"], part))
                        size += len(part)
                if size >= ARRAY_BYTES // 4:
                    yield _segment_batch(list(_window_by_window(large, length)))
                    large, size = [], 0
            yield _segment_batch(rows + list(_window_by_window(large, length)))

    texts = docs.join(spots, "doc_id").select("doc_id", "text", "spots")
    sorted_ = _sorted_in_arrays(texts.mapInArrow(cut, _SEGMENTS), length)
    whole = found.where("later").select("doc_id", "start", F.col("n").cast("bigint").alias("n"))
    return whole.unionByName(sorted_).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))


def remaining(raw: bytes, ranges: list[dict] | None, length: int) -> tuple[bytes, int, int]:
    """The bytes no repeated window covers, the number of bytes removed and of removed runs."""
    kept, at, removed, runs, end = [], 0, 0, 0, -1
    for start, stop in sorted((r["start"], min(r["start"] + r["n"] + length - 1, len(raw))) for r in ranges or ()):
        if start > end:
            runs += 1
            kept.append(raw[at:start])
        elif stop <= end:
            continue
        removed += stop - max(start, end)
        at = end = stop
    kept.append(raw[at:])
    return b"".join(kept), removed, runs


def _with_ranges(docs: DataFrame, length: int, schema: str | object, row: Callable[[pa.RecordBatch, list], pa.RecordBatch]) -> DataFrame:
    """``docs`` joined with their repeated ranges, mapped batch by batch with what remains of each text."""
    found = repeated_ranges(docs, length).select(F.col("doc_id").alias("_range_id"), F.col("ranges").alias("_ranges"))
    width = len(docs.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, ranges = batch.select(list(range(width))), batch.column(width)
            left = [
                remaining((t.as_py() or "").encode("utf-8", "surrogatepass"), r.as_py(), length)
                for t, r in zip(column(own, "text"), ranges, strict=True)
            ]
            yield row(own, left)

    spare = "_ranges"
    while spare in docs.columns:
        spare += "_"
    joined = docs.join(found, docs["doc_id"].cast("bigint") == found["_range_id"], "left")
    return joined.select(*[docs[c] for c in docs.columns], found["_ranges"].alias(spare)).mapInArrow(run, schema)


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and the SHA-256 of what is kept, for every document."""

    def row(own: pa.RecordBatch, left: list) -> pa.RecordBatch:
        kept, removed, runs = zip(*left, strict=True) if left else ([], [], [])
        sizes = [len(k) + r for k, r in zip(kept, removed, strict=True)]
        columns = [column(own, "doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
        digests = pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())
        return pa.RecordBatch.from_arrays([*columns, digests], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return _with_ranges(docs, length, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", row)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All documents with repeated strings cut from their texts; a character cut in half goes, other columns stay."""

    def row(own: pa.RecordBatch, left: list) -> pa.RecordBatch:
        at = own.schema.get_field_index("text")
        old = own.column(at)
        texts = [t.as_py() if not removed else kept.decode("utf-8", "ignore") for t, (kept, removed, _) in zip(old, left, strict=True)]
        return own.set_column(at, "text", pa.array(texts, old.type))

    return _with_ranges(docs, length, docs.schema, row)
