"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Every anchor is searched for with the threshold algorithm. A block of rows keeps one
list per dimension, sorted by component. An anchor reads each list from the end that its
own sign favours, rows met for the first time are scored in full with whole numbers, and
the components last read give the highest score that an unread row can have. Reading
stops once that threshold lies strictly below the last place of every window: below its
kth score, or below the window's lower end while it has fewer rows.

Anchors travel to the rows in groups of bounded size, and each task returns its best rows
per window only. First the positives are found, then the windows that their scores open.

Rows take no part if label or vector is null, if a component is null or not finite, or if
scores of such components could exceed a BIGINT. Vectors of different lengths never meet.
Rows that repeat a vec_id enter once, with the smallest label and vector. Ties go to the
smaller vec_id. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.texts import column, written

SCALE = 256
BLOCK_ROWS = 8192
# Anchors that are sent to the tasks at once, with their windows.
ANCHORS_AT_ONCE = 20_000
_FIRST_DEPTH = 64
_NONE = np.iinfo(np.int64).min
# Lower end of a window that no row fits; it never keeps a search going.
_CLOSED = np.iinfo(np.int64).max


@dataclass
class Windows:
    """What is searched for: anchors, and per anchor the score ranges (low to high, both included) whose first k rows count."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray
    k: int
    same_label: bool


class Block:
    """Rows of one vector length with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.rising = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rising, axis=0)
        self.exact = vectors.astype(np.float64)
        self.largest = int(np.abs(vectors).max(initial=0))

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products; through floating point where that is exact, as it is much faster."""
        if self.largest * int(np.abs(anchor).max(initial=0)) * len(anchor) < 2**53:
            return (self.exact[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ anchor


def search(block: Block, anchor_id: int, label: int, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, best: np.ndarray) -> int:
    """Puts the block's best rows into ``best`` (windows x k x (score, -id), best first); returns how many rows were scored."""
    n = len(block.ids)
    unread = np.ones(n, bool)
    used = np.flatnonzero(anchor)
    falls = anchor[used] > 0
    depth, scored = 0, 0
    while True:
        upto = min(n, depth * 4 or _FIRST_DEPTH) if len(used) else n
        new = np.zeros(n, bool)
        new[block.rising[n - upto : n - depth, used[falls]]] = True
        new[block.rising[depth:upto, used[~falls]]] = True
        if upto == n:
            new[:] = True
        rows = np.flatnonzero(new & unread)
        unread[rows] = False
        scored += len(rows)
        scores = block.scores(rows, anchor)
        fits = (block.labels[rows] == label) == same_label
        if same_label:
            fits &= block.ids[rows] != anchor_id
        rows, scores = rows[fits], scores[fits]
        for w in range(len(low)):
            last = max(best[w, -1, 0], low[w])
            found = np.flatnonzero((scores >= last) & (scores <= high[w]))
            if len(found):
                both = np.concatenate([best[w], np.stack([scores[found], -block.ids[rows[found]]], axis=1)])
                best[w] = both[np.lexsort((both[:, 1], both[:, 0]))[::-1][: best.shape[1]]]
        if upto == n:
            return scored
        ends = np.where(falls, block.values[n - upto, used], block.values[upto - 1, used])
        threshold = sum(a * b for a, b in zip(anchor[used].tolist(), ends.tolist(), strict=True))
        if threshold < np.maximum(best[:, -1, 0], low).min(initial=_CLOSED):
            return scored
        depth = upto


def _blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    vectors = column(batch, "vector")
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    ids, labels = column(batch, "vec_id").to_numpy(), column(batch, "label").to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield Block(ids[rows], labels[rows], vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size))


def best_rows(rows: DataFrame, windows: Windows) -> DataFrame:
    """anchor_id, window (its number), score, vec_id and rank of the first k rows of every window."""
    n_windows = windows.low.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(windows.ids), n_windows, windows.k, 2), _NONE)
        for batch in batches:
            for block in _blocks(batch):
                for i, anchor in enumerate(windows.vectors):
                    if len(anchor) == block.vectors.shape[1]:
                        search(block, windows.ids[i], windows.labels[i], anchor, windows.low[i], windows.high[i], windows.same_label, best[i])
        i, w, k = np.nonzero(best[..., 0] != _NONE)
        found = best[i, w, k]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (windows.ids[i], w, found[:, 0], -found[:, 1])], ["anchor_id", "window", "score", "vec_id"])

    found = rows.select("vec_id", "label", "vector").mapInArrow(run, "anchor_id bigint, window bigint, score bigint, vec_id bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= windows.k)


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and vector (components times ``scale``, rounded down) of the rows that take part, each vec_id once."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    most = F.sqrt(F.lit(2.0**62) / F.greatest(F.size("embedding"), F.lit(1)))
    usable = F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale + 1 < most))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.struct(F.col("label").cast("bigint").alias("label"), scaled.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score from (vec_id, embedding, label).

    Rows where ``is_anchor`` (of vec_id) holds are the anchors. Their positives are the best rows of their own label.
    Negatives of a positive are the best rows of other labels whose score is ``low_percent`` to ``high_percent`` of its own.
    """
    rows = written(whole_vectors(vectors), "whole-vectors")
    rows = written(rows.repartition(-(-rows.count() // BLOCK_ROWS) or 1, "vec_id"), "vector-blocks")
    anchors = rows.where(is_anchor)
    groups = -(-anchors.count() // ANCHORS_AT_ONCE) or 1
    out = []
    for group in range(groups):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow()
        ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
        sent = [np.array(v, np.int64) for v in own["vector"].to_pylist()]
        everything = np.full((len(ids), 1), _NONE + 1), np.full((len(ids), 1), _CLOSED)
        found = best_rows(rows, Windows(ids, labels, sent, *everything, n_positives, True)).toArrow()

        at = np.searchsorted(np.sort(ids), found["anchor_id"].to_numpy())
        at, nth = np.argsort(ids)[at], found["rank"].to_numpy() - 1
        low, high = np.full((len(ids), n_positives), _CLOSED), np.full((len(ids), n_positives), _NONE)
        score = found["score"].to_pylist()
        low[at, nth] = [-(-low_percent * s // 100) for s in score]
        high[at, nth] = [high_percent * s // 100 for s in score]
        low[low > high] = _CLOSED
        negatives = best_rows(rows, Windows(ids, labels, sent, low, high, n_negatives, False))
        positives = found.select(["anchor_id", "rank", "vec_id", "score"]).rename_columns(["anchor_id", "nth", "positive_id", "positive_score"])
        positives = rows.sparkSession.createDataFrame(positives)
        negatives = negatives.withColumn("nth", (F.col("window") + 1).cast("int"))
        out.append(
            negatives.join(F.broadcast(positives), ["anchor_id", "nth"]).select(
                "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            )
        )
    result = out[0]
    for more in out[1:]:
        result = result.unionByName(more)
    return result
