"""Quality classifier: histogram gradient-boosted trees over document statistics.

Every text is reduced to a row of statistics (character classes, word and line
shapes, repetition) in NumPy, a whole Arrow batch at a time. The trees are
fitted to the logistic loss on a bounded sample of labelled documents, split on
binned statistics, and flattened into arrays, so that scoring walks all rows of
a batch down a tree together. The model is a few kilobytes and travels inside
the task's closure.

A null or empty text, and one without words, has statistics of zero and gets the
score its statistics lead to. With no labelled rows at all every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.texts import bounded_sample, column, in_holdout, keep_rows, slices, text_bytes

# Fitting reads at most about this many labelled documents.
MAX_TRAINING_ROWS = 20_000
KEEP_FROM_SCORE = 0.3

_CLASSES = {
    "space": b" ",
    "newline": b"\n",
    "other_space": b"\t\r\x0b\x0c",
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "digit": bytes(range(48, 58)),
    "sentence": b".,;:!?",
    "quote": b"'\"()-",
    "symbol": b"#*$%&|<>{}[]\\/_=+~^@`",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS = np.zeros((256, len(_CLASSES)), np.int64)
for _i, _members in enumerate(_CLASSES.values()):
    _BYTE_CLASS[list(_members), _i] = 1
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\r\x0b\x0c")] = True
_WEIGHTS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def _spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and rows of the maximal runs where ``inside`` holds; a run ends with its text."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.zeros(len(inside) + 1, bool)
    first[offsets[:-1]] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends - starts, np.searchsorted(offsets, starts, "right") - 1


def _span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    at = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    byte = data[np.repeat(starts, lengths) + at].astype(np.uint64) + np.uint64(1)
    powers = _WEIGHTS[at & 63] * ((at >> 6).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    return np.add.reduceat(byte * powers, np.cumsum(lengths) - lengths)


def _distinct(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct hashes in each row."""
    order = np.lexsort((hashes, rows))
    r, h = rows[order], hashes[order]
    new = np.ones(len(r), bool)
    new[1:] = (r[1:] != r[:-1]) | (h[1:] != h[:-1])
    return np.bincount(r[new], minlength=n)


def _slice_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    size = np.diff(offsets)
    row = np.repeat(np.arange(n), size)
    histogram = np.bincount(row * 256 + data, minlength=256 * n).reshape(n, 256)
    shares = histogram @ _BYTE_CLASS / np.maximum(size, 1)[:, None]

    starts, lengths, of = _spans(~_SPACE[data], offsets)
    words = np.bincount(of, minlength=n)
    per_word = np.maximum(words, 1)
    hashes = _span_hashes(data, starts, lengths)
    again = np.zeros(len(of), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    last = data[starts + lengths - 1]
    closed = (last == ord(".")) | (last == ord("!")) | (last == ord("?"))
    mean_length = np.bincount(of, lengths, n) / per_word
    square_length = np.bincount(of, lengths.astype(float) ** 2, n) / per_word

    line_starts, line_lengths, line_of = _spans(data != ord("\n"), offsets)
    lines = np.bincount(line_of, minlength=n)
    distinct_lines = _distinct(line_of, _span_hashes(data, line_starts, line_lengths), n)
    extra = [
        np.log1p(size),
        np.log1p(words),
        mean_length,
        np.sqrt(np.maximum(square_length - mean_length**2, 0)),
        _distinct(of, hashes, n) / per_word,
        np.bincount(of, again, n) / per_word,
        np.bincount(of, closed, n) / per_word,
        np.bincount(of, lengths == 1, n) / per_word,
        np.log1p(lines),
        distinct_lines / np.maximum(lines, 1),
        histogram.max(axis=1) / np.maximum(size, 1),
    ]
    return np.column_stack([shares, *extra])


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text, over the whole text."""
    parts = [_slice_statistics(*text_bytes(texts.slice(lo, hi - lo))) for lo, hi in slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(_CLASSES) + 11))


@dataclass
class BoostedTrees:
    """Binary trees flattened into arrays: node i tests ``feature[i] <= threshold[i]``; a leaf points to itself."""

    depth: int = 0
    base: float = 0.0
    roots: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    feature: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    threshold: np.ndarray = field(default_factory=lambda: np.zeros(0))
    left: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    right: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    value: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 4, n_bins: int = 64, rate: float = 0.2, min_leaf: int = 10, penalty: float = 1.0
) -> BoostedTrees:
    """Boosted trees for the logistic loss; each level of a tree is searched with one histogram over (node, feature, bin)."""
    n, width = x.shape
    if not n:
        return BoostedTrees()
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    if y.min() == y.max():
        return BoostedTrees(base=base)
    edges = np.sort(np.quantile(x, np.arange(1, n_bins) / n_bins, axis=0, method="lower"), axis=0)
    bins = np.column_stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(width)])
    cell = bins + np.arange(width) * n_bins
    margin = np.full(n, base)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots = []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = p - y, p * (1 - p)
        roots.append(len(nodes))
        nodes.append([0, np.inf, len(nodes), len(nodes), 0.0])
        at = np.full(n, roots[-1])
        level = [roots[-1]]
        for _ in range(depth):
            place = np.full(len(nodes), -1)
            place[level] = np.arange(len(level))
            live = np.flatnonzero(place[at] >= 0)
            slot = place[at[live]]
            flat = (slot[:, None] * width * n_bins + cell[live]).ravel()
            shape = (len(level), width, n_bins)

            def running(w: np.ndarray | None) -> np.ndarray:
                w = None if w is None else np.repeat(w[live], width)
                return np.bincount(flat, w, len(level) * width * n_bins).reshape(shape).cumsum(axis=2)

            g, h, c = running(slope), running(curve), running(None)
            all_g, all_h, all_c = g[:, :, -1:], h[:, :, -1:], c[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain[(c < min_leaf) | (all_c - c < min_leaf)] = -np.inf
            best = gain.reshape(len(level), -1).argmax(axis=1)
            grown = []
            for k, node in enumerate(level):
                f, b = divmod(int(best[k]), n_bins)
                if gain[k, f, b] <= 1e-6:
                    continue
                mine = live[slot == k]
                nodes[node][:4] = [f, edges[b, f], len(nodes), len(nodes) + 1]
                at[mine] = np.where(bins[mine, f] <= b, len(nodes), len(nodes) + 1)
                for _ in range(2):
                    grown.append(len(nodes))
                    nodes.append([0, np.inf, len(nodes), len(nodes), 0.0])
            level = grown
            if not level:
                break
        sums = np.bincount(at, slope, len(nodes)), np.bincount(at, curve, len(nodes))
        step = -rate * sums[0] / (sums[1] + penalty)
        for node in np.unique(at):
            nodes[node][4] = step[node]
        margin += step[at]
    table = np.array(nodes)
    whole = table[:, [0, 2, 3]].astype(np.int32)
    return BoostedTrees(depth, base, np.array(roots), whole[:, 0], table[:, 1], whole[:, 1], whole[:, 2], table[:, 4])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Trees fitted to ``labels.quality`` on documents outside the holdout, at most about ``max_rows`` of them."""
    known = labels.where(F.col("quality").isin(0, 1) & ~in_holdout(F.col("doc_id"))).select("doc_id", "quality")
    known = F.broadcast(bounded_sample(known, "doc_id", max_rows))
    width = len(_CLASSES) + 11

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = document_statistics(column(batch, "text"))
            rows = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), width).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), rows, column(batch, "quality")], ["doc_id", "x", "quality"])

    sample = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(known, "doc_id").select("doc_id", "text", "quality")
    rows = sample.mapInArrow(run, "doc_id bigint, x array<double>, quality int").toArrow().sort_by("doc_id")
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, width) if rows.num_rows else np.zeros((0, width))
    return fit_trees(x, rows["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """doc_id, score, predicted (1 from a score of 0.3) for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.scores(document_statistics(column(batch, "text")))
            columns = [column(batch, "doc_id"), pa.array(score), pa.array((score >= KEEP_FROM_SCORE).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double, predicted int")


def keep_good_documents(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """The documents that the model does not reject, with all their columns."""
    return keep_rows(docs, lambda batch: model.scores(document_statistics(column(batch, "text"))) >= KEEP_FROM_SCORE)
