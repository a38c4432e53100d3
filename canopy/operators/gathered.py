"""Exact split search for nodes whose rows lie together in one partition.

Once no open node has more than GATHERED_MAX_ROWS rows or GATHERED_MAX_VALUES values, ``gather_nodes`` brings the
rows of every node together, and they stay together for all further levels: a
child's rows lie where its parent's did. ``gathered_candidates`` then searches a
level in one pass without a shuffle. A task reads its nodes in pieces of bounded
size and sorts one feature at a time. Candidates are ranked by the same exact
quotients as everywhere else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canopy.functions.columns import split_key
from canopy.operators.splits import SCORE_SLACK

# Nodes of at most this many (weighted) rows and values are searched by one task each.
GATHERED_MAX_ROWS = 1 << 20
GATHERED_MAX_VALUES = 1 << 26
# A task holds about this many rows at a time, or those of one gathered node.
PIECE_ROWS = 1 << 16
# Small tables are searched in tasks of this many values.
VALUES_PER_TASK = 500_000

FOUND = "feature int, value double, next_value double, n bigint, s2 bigint, n_left bigint, s_left bigint, n_right bigint, s_right bigint"


def gather_nodes(each: DataFrame, node_keys: Sequence[str], n_values: int) -> DataFrame:
    """``each`` with the rows of a node together in one partition, and ``block``, which changes only between nodes."""
    most = int(each.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = min(most, max(1, -(-n_values // VALUES_PER_TASK)))
    return each.withColumn("block", F.xxhash64(*node_keys)).repartition(tasks, "block").sortWithinPartitions("block")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches joined to pieces that end where a block does."""
    held, n_rows, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch["block"].to_numpy()
        begins = np.flatnonzero(np.diff(blocks, prepend=blocks[0] if last is None else last))
        if n_rows + len(blocks) > PIECE_ROWS and len(begins):
            yield pa.Table.from_batches([*held, batch.slice(0, begins[-1])])
            batch = batch.slice(begins[-1])
            held, n_rows = [], 0
        held.append(batch)
        n_rows += batch.num_rows
        last = blocks[-1]
    if held:
        yield pa.Table.from_batches(held)


def starts(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal ``groups`` begins."""
    return np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))


def _running(amounts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Running sums of ``amounts`` that begin anew with each run of equal ``groups``."""
    sums, first = np.cumsum(amounts), starts(groups)
    return sums - np.repeat(sums[first] - amounts[first], np.diff(first, append=len(groups)))


def _sorted_bits(values: np.ndarray) -> np.ndarray:
    """Whole numbers that order as the float ``values`` do, with -0.0 as 0.0."""
    bits = (values + np.float32(0)).view(np.uint32)
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.int64)


def searched(piece: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of ``piece``, a feature that each may be split on and its value there, until all such features were named."""
    lists = {c: piece[c].combine_chunks() for c in ("vals", "allowed")}
    vals, allowed = (lists[c].values.to_numpy(zero_copy_only=False) for c in lists)
    first, first_allowed = (lists[c].offsets.to_numpy()[:-1].astype(np.int64) for c in lists)
    width, n_allowed = (np.diff(lists[c].offsets.to_numpy()) for c in lists)
    every = n_allowed == 0
    n_searched = np.where(every, width, n_allowed)
    for i in range(n_searched.max(initial=0)):
        rows = np.flatnonzero(n_searched > i)
        feature = np.full(len(rows), i)
        drawn = ~every[rows]
        feature[drawn] = allowed[first_allowed[rows[drawn]] + i]
        yield rows, feature, vals[first[rows] + feature]


def left_sums(weight: np.ndarray, own: np.ndarray, at: np.ndarray, of_kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running rows, sum of squares and cross term of the left side within each run of equal ``at``.

    ``own`` numbers the kinds of rows, one per node and class, and ``of_kind`` has their rows.
    """
    # What a row adds to the left side's sum of squares depends on the rows of its class before it.
    by_kind = np.argsort(own, kind="stable")
    before = np.empty_like(weight)
    before[by_kind] = _running(weight[by_kind], own[by_kind]) - weight[by_kind]
    return _running(weight, at), _running(2 * before * weight + weight * weight, at), _running(of_kind[own] * weight, at)


def _best_thresholds(piece: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Row numbers that name nodes of ``piece``, and for each a threshold that may be the node's best."""
    _, named, node = np.unique(piece["place"].to_numpy(), return_index=True, return_inverse=True)
    classes, label = np.unique(piece["label"].to_numpy(), return_inverse=True)
    w, min_leaf = piece["w"].to_numpy(), piece["min_leaf"].to_numpy()[named]
    kinds, kind = np.unique(node * len(classes) + label, return_inverse=True)
    # Numbers of 16 bits are sorted fastest.
    kind = kind.astype(np.uint16 if len(kinds) <= 1 << 16 else np.int64)
    of_kind = np.bincount(kind, w).astype(np.int64)
    n, s2 = (np.bincount(kinds // len(classes), sums).astype(np.int64) for sums in (of_kind, of_kind**2))

    best, found = np.zeros(len(named)), []
    for rows, feature, value in searched(piece):
        key = (node[rows] << 32) | _sorted_bits(value)
        order = np.argsort(key)
        key, rows, feature, value = key[order], rows[order], feature[order], value[order]
        at = node[rows]
        n_left, s_left, cross = left_sums(w[rows], kind[rows], at, of_kind)

        ends = np.flatnonzero((key[1:] != key[:-1]) & (at[1:] == at[:-1]))
        ends = ends[(n_left[ends] >= min_leaf[at[ends]]) & (n[at[ends]] - n_left[ends] >= min_leaf[at[ends]])]
        if not len(ends):
            continue
        in_node = at[ends]
        n_right, s_right = n[in_node] - n_left[ends], s2[in_node] - 2 * cross[ends] + s_left[ends]
        score = s_left[ends] / n_left[ends] + s_right / n_right
        first = starts(in_node)
        best[in_node[first]] = np.maximum(best[in_node[first]], np.maximum.reduceat(score, first))
        top = np.flatnonzero(score >= best[in_node] * (1 - SCORE_SLACK))
        sides = [value[ends[top] + step].astype(np.float64) for step in (0, 1)]
        found.append([in_node[top], score[top], feature[ends[top]], *sides, n_left[ends[top]], s_left[ends[top]], n_right[top], s_right[top]])
    if not found:
        return np.array([], dtype=np.int64), {}

    in_node, score, feature, value, next_value, n_left, s_left, n_right, s_right = (np.concatenate(part) for part in zip(*found))
    top = np.flatnonzero(score >= best[in_node] * (1 - SCORE_SLACK))
    # Of thresholds with equal sides the first is the best; they stand in the order of features and values.
    top = top[np.lexsort((s_right[top], s_left[top], n_left[top], in_node[top]))]
    sides = np.stack([in_node[top], n_left[top], s_left[top], s_right[top]])
    top = top[np.concatenate([[True], (sides[:, 1:] != sides[:, :-1]).any(axis=0)])]
    at = in_node[top]
    columns = {"feature": feature.astype(np.int32), "value": value, "next_value": next_value, "n_left": n_left, "s_left": s_left, "n_right": n_right, "s_right": s_right}
    return named[at], {"n": n[at], "s2": s2[at]} | {name: column[top] for name, column in columns.items()}


def gathered_candidates(rows: DataFrame, node_keys: Sequence[str]) -> DataFrame:
    """node keys..., feature, value, next_value, n_left, s_left, n_right, s_right, rank_key: thresholds that may be their node's best.

    ``rows``: node keys..., block, vals (equally many in all rows of a node), label, w, and of the row's node min_leaf, allowed (features that it may split
    on, empty for all) and place (a number of its own). A node's rows lie together, as ``gather_nodes`` puts them.
    """
    columns = ["block", "vals", "label", "w", "min_leaf", "allowed", "place"]
    return searched_in_place(rows.select(*node_keys, *columns), node_keys, _best_thresholds)


def searched_in_place(rows: DataFrame, node_keys: Sequence[str], best_of: Callable[[pa.Table], tuple[np.ndarray, dict[str, np.ndarray]]]) -> DataFrame:
    """The thresholds that ``best_of`` finds in pieces of ``rows``, which end where a block does, with node keys and rank_key."""
    node_keys = list(node_keys)
    measures = StructType.fromDDL(FOUND)
    schema = StructType([rows.schema[k] for k in node_keys] + measures.fields)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            named, found = best_of(piece)
            if len(named):
                keys = piece.select(node_keys).take(pa.array(named)).combine_chunks()
                columns = [keys[k].combine_chunks() for k in node_keys] + [pa.array(found[name]) for name in measures.names]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    found = rows.mapInArrow(search, schema)
    rank_key, _ = split_key(*(F.col(c) for c in ("n", "s2", "n_left", "s_left", "n_right", "s_right")))
    return found.withColumn("rank_key", rank_key)
