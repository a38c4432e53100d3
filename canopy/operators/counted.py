"""Split search over binned values, counted where the rows lie.

A task counts the rows of its examples per node, feature, bin and class in arrays, and
only these counts are shuffled: one row per task, node and feature. They are added
up and searched in arrays too. What is sent depends on the number of nodes and bins
and not on the rows, as long as a task holds rows of few groups (``by_group``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canopy.operators.gathered import gather_nodes, left_sums, searched_in_place, starts
from canopy.operators.splits import SCORE_SLACK

# Rows are counted in pieces of about this many bytes.
PIECE_BYTES = 1 << 24
CELLS = "min_leaf bigint, place bigint, feature int, bins array<int>, labels array<int>, counts array<bigint>"


def by_group(rows: DataFrame, keys: Sequence[str], n_partitions: int) -> DataFrame:
    """``rows`` in partitions of equal size that hold as few groups as possible; ``rows`` must be persisted."""
    numbered = rows.withColumn("_at", F.monotonically_increasing_id())
    return numbered.repartitionByRange(n_partitions, *keys, "_at").drop("_at")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches joined to pieces of about PIECE_BYTES."""
    held, n_bytes = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n_bytes += batch.nbytes
        if n_bytes >= PIECE_BYTES:
            yield pa.Table.from_batches(held)
            held, n_bytes = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _summed(cells: np.ndarray, w: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``cells`` (whole numbers below ``n_cells``) in order, and the sum of ``w`` in each."""
    if n_cells <= 8 * len(cells):
        rows, sums = np.bincount(cells), np.bincount(cells, w)
        filled = np.flatnonzero(rows)
        return filled, sums[filled].astype(np.int64)
    filled, cell = np.unique(cells, return_inverse=True)
    return filled, np.bincount(cell, w).astype(np.int64)


class OpenNodes:
    """The open nodes of a level, for tasks to look up: node keys..., min_leaf, place and allowed (features that it may split on, empty for all)."""

    def __init__(self, nodes: pa.Table, keys: Sequence[str]):
        self.keys, self.known = list(keys), nodes.drop_columns("allowed")
        allowed = nodes["allowed"].combine_chunks()
        self.allowed, self.first = allowed.values.to_numpy(zero_copy_only=False), allowed.offsets.to_numpy()
        groups = list(zip(*(nodes[k].to_pylist() for k in self.keys)))
        self.groups = {group: number for number, group in enumerate(dict.fromkeys(groups))}
        tree, node = (nodes[c].to_numpy().astype(np.int64) for c in ("tree_id", "node_id"))
        self.n_trees, self.n_nodes = int(tree.max()) + 1, int(node.max()) + 1
        codes = self._codes(np.array([self.groups[group] for group in groups]), tree, node)
        self.order = np.argsort(codes)
        self.codes = codes[self.order]

    def _codes(self, group: np.ndarray, tree: np.ndarray, node: np.ndarray) -> np.ndarray:
        return (group * self.n_trees + tree) * self.n_nodes + node

    def members(self, piece: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of ``piece``, number of the node and weight for every example and tree in which it lies in an open node."""
        columns = [piece[k].combine_chunks().dictionary_encode() for k in self.keys]
        mixed = np.zeros(len(piece), dtype=np.int64)
        for column in columns:
            mixed = mixed * len(column.dictionary) + column.indices.to_numpy()
        _, named, group = np.unique(mixed, return_index=True, return_inverse=True)
        numbers = np.array([self.groups.get(tuple(column[int(at)].as_py() for column in columns), -1) for at in named])[group]

        lists = {c: piece[c].combine_chunks() for c in ("trees", "weights", "nodes")}
        tree, w, node = (column.flatten().to_numpy() for column in lists.values())
        row = np.repeat(np.arange(len(piece)), np.diff(lists["trees"].offsets.to_numpy()))
        # Nodes and trees beyond those of the level would stand for others.
        there = np.flatnonzero((node >= 0) & (node < self.n_nodes) & (tree < self.n_trees) & (numbers[row] >= 0))
        codes = self._codes(numbers[row[there]], tree[there].astype(np.int64), node[there].astype(np.int64))
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        found = self.codes[at] == codes
        return row[there[found]], self.order[at[found]], w[there[found]]


def _cells(piece: pa.Table, nodes: OpenNodes) -> tuple[np.ndarray, list[pa.Array]]:
    """Numbers of ``nodes`` that rows of ``piece`` lie in, and feature, bins, labels and counts for each."""
    row, place, w = nodes.members(piece)
    reached, node = np.unique(place, return_inverse=True)
    classes, label = np.unique(piece["label"].to_numpy(), return_inverse=True)
    label, vals = label[row], piece["vals"].combine_chunks()
    first, width = vals.offsets.to_numpy()[:-1].astype(np.int64)[row], np.diff(vals.offsets.to_numpy())[row]
    vals = vals.values.to_numpy(zero_copy_only=False)
    n_allowed = np.diff(nodes.first)[place]
    n_searched, found = np.where(n_allowed == 0, width, n_allowed), []
    for i in range(n_searched.max(initial=0)):
        some = slice(None) if n_searched.min() > i else np.flatnonzero(n_searched > i)
        feature_of = np.full(len(reached), i, dtype=np.int32)
        drawn = np.flatnonzero(np.diff(nodes.first)[reached] > i)
        feature_of[drawn] = nodes.allowed[nodes.first[reached[drawn]] + i]
        bins = vals[first[some] + feature_of[node[some]]].astype(np.int64)
        n_bins = int(bins.max()) + 1
        cells, sums = _summed((node[some] * n_bins + bins) * len(classes) + label[some], w[some], len(reached) * n_bins * len(classes))
        in_node = cells // (n_bins * len(classes))
        begins = starts(in_node)
        here = in_node[begins]
        found.append([reached[here], feature_of[here], np.diff(begins, append=len(cells)), cells // len(classes) % n_bins, classes[cells % len(classes)], sums])
    if not found:
        return np.array([], dtype=np.int64), []
    at, feature, sizes, bins, labels, sums = (np.concatenate(part) for part in zip(*found))
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (bins.astype(np.int32), labels.astype(np.int32), sums)]
    return at, [pa.array(feature), *lists]


def _best_bins(piece: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Row numbers that name a node and feature of ``piece``, and for each a bin that may be the best to split after."""
    _, node = np.unique(piece["place"].to_numpy(), return_inverse=True)
    feature = piece["feature"].to_numpy()
    _, named, part = np.unique(node * (int(feature.max()) + 1) + feature, return_index=True, return_inverse=True)
    lists = {c: piece[c].combine_chunks() for c in ("bins", "labels", "counts")}
    part = np.repeat(part, np.diff(lists["bins"].offsets.to_numpy()))
    bins, labels, counts = (column.flatten().to_numpy() for column in lists.values())

    classes, label = np.unique(labels, return_inverse=True)
    n_bins, n_classes = int(bins.max()) + 1, len(classes)
    cells, weight = _summed((part * n_bins + bins) * n_classes + label, counts, len(named) * n_bins * n_classes)
    at, value = cells // (n_bins * n_classes), cells // n_classes % n_bins
    kinds, own = np.unique(at * n_classes + cells % n_classes, return_inverse=True)
    of_kind = np.bincount(own, weight).astype(np.int64)
    n, s2 = (np.add.reduceat(sums, starts(kinds // n_classes)) for sums in (of_kind, of_kind**2))
    n_left, s_left, cross = left_sums(weight, own, at, of_kind)

    min_leaf = piece["min_leaf"].to_numpy()[named]
    ends = np.flatnonzero((at[1:] == at[:-1]) & (value[1:] != value[:-1]))
    ends = ends[(n_left[ends] >= min_leaf[at[ends]]) & (n[at[ends]] - n_left[ends] >= min_leaf[at[ends]])]
    if not len(ends):
        return np.array([], dtype=np.int64), {}
    here, n_left, s_left = at[ends], n_left[ends], s_left[ends]
    n_right, s_right = n[here] - n_left, s2[here] - 2 * cross[ends] + s_left
    score = s_left / n_left + s_right / n_right
    first = starts(here)
    best = np.repeat(np.maximum.reduceat(score, first), np.diff(first, append=len(here)))
    top = score >= best * (1 - SCORE_SLACK)
    columns = {
        "feature": feature[named[here]], "value": value[ends].astype(np.float64), "next_value": value[ends + 1].astype(np.float64), "n": n[here], "s2": s2[here],
        "n_left": n_left, "s_left": s_left, "n_right": n_right, "s_right": s_right,
    }
    return named[here[top]], {name: column[top] for name, column in columns.items()}


def counted_candidates(rows: DataFrame, keys: Sequence[str], open_nodes: DataFrame, n_values: int) -> DataFrame:
    """keys..., tree_id, node_id, feature, value, next_value, n_left, s_left, n_right, s_right, rank_key: bins that may be the best of their node and feature.

    ``rows``: keys..., vals (bins), label, trees, weights, nodes. ``open_nodes``: keys..., tree_id, node_id, min_leaf, allowed (features that
    the node may split on, empty for all); they are sent to every task and have fewer than 2**31 (weighted) rows each.
    ``n_values``: about how many values are counted.
    """
    node_keys = [*keys, "tree_id", "node_id"]
    schema = StructType([open_nodes.schema[k] for k in node_keys] + StructType.fromDDL(CELLS).fields)
    found = open_nodes.select(*node_keys, "min_leaf", F.monotonically_increasing_id().alias("place"), "allowed").toArrow()
    sent = rows.sparkSession.sparkContext.broadcast(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = OpenNodes(sent.value, keys)
        for piece in _joined(batches):
            at, cells = _cells(piece, nodes)
            if len(at):
                known = nodes.known.take(pa.array(at)).combine_chunks()
                yield from pa.Table.from_arrays([*known.columns, *cells], names=schema.names).to_batches(max_chunksize=1 << 14)

    counts = rows.select(*keys, "vals", "label", "trees", "weights", "nodes").mapInArrow(count, schema)
    return searched_in_place(gather_nodes(counts, [*node_keys, "feature"], n_values), node_keys, _best_bins)
