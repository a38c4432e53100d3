"""Scoring rows with stored trees and forests.

The node tables of the models in use are held once per worker as flat arrays,
and every Arrow batch of rows walks all trees of its models together, one
comparison per level. Only a row's model key and features go to the walk and
only the leaves come back, so no row ever carries a model, nothing is shuffled,
and a streaming DataFrame is scored the same way.

Models are broadcast in blocks of whole trees, each of a checked number of
nodes; a model store of several blocks is walked one block after the other.

Routing: ``features[feature] <= threshold`` (in double) goes left, anything
else (greater, NaN, null element) goes right. A row is bad in a tree when its
array is null or too short for a feature read on its path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.plans.session import broadcast_if_small, cut_data

# Nodes broadcast at once (about 32 bytes each): the node table is a model
# store, not data, but its size is still checked.
BLOCK_MAX_NODES = 2_000_000
# (row, tree) pairs walked at once, so that large forests keep a batch's memory bounded.
WALK_MAX_PAIRS = 1_000_000

LEAF = "tree_id int, bad boolean, node_id int, depth int, label int"
PATH_TYPES = {"node_id": "int", "label": "int", "feature": "int", "threshold": "double"}


def scoring_table(nodes: DataFrame, keys: Sequence[str] = ("model_id",)) -> DataFrame:
    """keys..., tree_id, node_id, tree_offset, position, feature, threshold, left, right, label.

    Trees of a model are concatenated in tree_id order; ``tree_offset`` counts
    the nodes of the model's earlier trees, and children become positions.
    """
    keys = list(keys)
    sizes = nodes.groupBy(*keys, "tree_id").agg(F.count("*").alias("_size"))
    w = Window.partitionBy(*keys).orderBy("tree_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "tree_id", F.coalesce(F.sum("_size").over(w), F.lit(0)).cast("bigint").alias("tree_offset"))
    j = nodes.join(offsets, [*keys, "tree_id"])
    child = lambda c: F.when(F.col(c) < 0, F.lit(-1).cast("bigint")).otherwise(F.col("tree_offset") + F.col(c))
    return j.select(
        *keys,
        F.col("tree_id").cast("int").alias("tree_id"),
        F.col("node_id").cast("int").alias("node_id"),
        "tree_offset",
        (F.col("tree_offset") + F.col("node_id")).cast("bigint").alias("position"),
        F.col("feature").cast("int").alias("feature"),
        F.col("threshold").cast("double").alias("threshold"),
        child("left_child").alias("left"),
        child("right_child").alias("right"),
        F.col("label").cast("int").alias("label"),
    )


@dataclass
class TreeBlock:
    """Trees as flat arrays: the nodes of all trees one after the other, children as offsets within their tree.

    ``models`` gives, by model key, the range of the model's trees in ``tree_ids`` and ``roots``.
    """

    models: dict[str, tuple[int, int]]
    tree_ids: np.ndarray
    roots: np.ndarray
    nodes: dict[str, np.ndarray]


def _model_key(keys: Sequence[str]) -> Column:
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def tree_blocks(nodes: DataFrame, keys: Sequence[str] = ("model_id",)) -> list[Broadcast]:
    """The models of ``nodes`` (one per combination of ``keys``), broadcast in blocks of whole trees.

    A block holds at most BLOCK_MAX_NODES nodes, unless a single tree is larger.
    """
    spark = nodes.sparkSession
    keyed = nodes.withColumn("_key", _model_key(keys))
    order = ["_key", "tree_id"]
    trees = keyed.groupBy(*order).agg(F.count("*").alias("size")).orderBy(*order).toArrow().to_pydict()
    sizes = np.array(trees["size"], dtype=np.int64)
    cuts, held = [0], 0
    for i, size in enumerate(sizes):
        if held and held + size > BLOCK_MAX_NODES:
            cuts.append(i)
            held = 0
        held += size
    columns = ["feature", "threshold", "left_child", "right_child", "label", "node_id", "depth"]
    blocks = []
    for start, end in zip(cuts, [*cuts[1:], len(sizes)]):
        part = keyed
        if len(cuts) > 1:
            place = F.struct("_key", "tree_id")
            first, last = ((trees["_key"][i], trees["tree_id"][i]) for i in (start, end - 1))
            bound = lambda t: F.struct(F.lit(t[0]).alias("_key"), F.lit(t[1]).cast(nodes.schema["tree_id"].dataType).alias("tree_id"))
            part = keyed.where((place >= bound(first)) & (place <= bound(last)))
        table = part.orderBy(*order, "node_id").select(*columns).toArrow()
        models: dict[str, tuple[int, int]] = {}
        for i, key in enumerate(trees["_key"][start:end]):
            models[key] = (models.get(key, (i, i))[0], i + 1)
        roots = np.cumsum(sizes[start:end]) - sizes[start:end]
        arrays = {c: table[c].to_numpy().astype(np.float64 if c == "threshold" else np.int32) for c in columns}
        # Node ids of a pruned tree have gaps; the walk needs the places of the children.
        tree = np.repeat(np.arange(end - start), sizes[start:end])
        ids = (tree << 32) + arrays["node_id"]
        for side in ("left_child", "right_child"):
            place = np.searchsorted(ids, (tree << 32) + arrays[side]) - roots[tree]
            arrays[side] = np.where(arrays[side] < 0, -1, place).astype(np.int32)
        block = TreeBlock(models, np.array(trees["tree_id"][start:end], dtype=np.int32), roots, arrays)
        blocks.append(spark.sparkContext.broadcast(block))
    return blocks


def _leaf_type(paths: Sequence[str]) -> str:
    path = ", ".join(f"{c}: {PATH_TYPES[c]}" for c in paths)
    return LEAF + (f", path array<struct<{path}>>" if paths else "")


def _walk(block: TreeBlock, keys: pa.Array, features: pa.Array, paths: Sequence[str]) -> pa.Array:
    """Per row, the leaves it reaches in the trees of its model; with ``paths``, also these columns of every node on the way."""
    coded = keys.dictionary_encode()
    ranges = np.array([block.models.get(k, (0, 0)) for k in coded.dictionary.to_pylist()], dtype=np.int64).reshape(-1, 2)
    first, last = ranges[coded.indices.to_numpy(zero_copy_only=False)].T
    n_trees = last - first
    row = np.repeat(np.arange(len(keys)), n_trees)
    ends = np.concatenate([[0], np.cumsum(n_trees)])
    tree = np.arange(len(row)) - ends[row] + first[row]

    starts = features.offsets.to_numpy().astype(np.int64)
    widths = np.where(features.is_null().to_numpy(zero_copy_only=False), 0, np.diff(starts))[row]
    values = features.values.to_numpy(zero_copy_only=False).astype(np.float64)
    starts = starts[:-1][row]

    node, root = block.nodes, block.roots[tree]
    at, bad = root.copy(), np.zeros(len(row), dtype=bool)
    moving = np.arange(len(row))
    steps = [(moving, at)]
    while True:
        moving = moving[node["feature"][at[moving]] >= 0]
        feature = node["feature"][at[moving]]
        short = widths[moving] <= feature
        bad[moving[short]] = True
        moving, feature = moving[~short], feature[~short]
        if not len(moving):
            break
        here = at[moving]
        left = values[starts[moving] + feature] <= node["threshold"][here]
        at[moving] = root[moving] + np.where(left, node["left_child"][here], node["right_child"][here])
        if paths:
            steps.append((moving, at[moving]))

    fields = {"tree_id": pa.array(block.tree_ids[tree]), "bad": pa.array(bad)}
    fields |= {c: pa.array(node[c][at]) for c in ("node_id", "depth", "label")}
    if paths:
        steps[0] = (steps[0][0], root)
        pair, seen = (np.concatenate(part) for part in zip(*steps))
        seen = seen[np.argsort(pair, kind="stable")]
        path_ends = np.concatenate([[0], np.cumsum(np.bincount(pair, minlength=len(row)))]).astype(np.int32)
        visited = pa.StructArray.from_arrays([pa.array(node[c][seen]) for c in paths], list(paths))
        fields["path"] = pa.ListArray.from_arrays(pa.array(path_ends), visited)
    leaves = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), leaves)


def _leaves_of(trees: Broadcast, paths: Sequence[str]):
    def leaves(keys: pa.Array, features: pa.Array) -> pa.Array:
        block = trees.value
        most = max((last - first for first, last in block.models.values()), default=1)
        rows = max(1, WALK_MAX_PAIRS // most)
        parts = [_walk(block, keys.slice(i, rows), features.slice(i, rows), paths) for i in range(0, max(len(keys), 1), rows)]
        return pa.concat_arrays(parts)

    # Marked as nondeterministic so that filters on the leaves do not repeat the walk.
    return F.arrow_udf(leaves, f"array<struct<{_leaf_type(paths)}>>").asNondeterministic()


def with_leaves(rows: DataFrame, trees: list[Broadcast], keys: Sequence[str] = ("model_id",), features: str = "features", paths: Sequence[str] = ()) -> DataFrame:
    """Adds ``walks``: per tree of the row's model, in order, struct(tree_id, bad, node_id, depth, label) of the leaf reached.

    With ``paths``, each also has ``path``: these columns (of PATH_TYPES) of every node on the way, root first.
    A row whose model is not in ``trees`` has no walks.
    """
    values = F.col(features).cast("array<double>")
    if not trees:
        return rows.withColumn("walks", F.array().cast(f"array<struct<{_leaf_type(paths)}>>"))
    out = rows.withColumn("walks", _leaves_of(trees[0], paths)(_model_key(keys), values))
    for block in trees[1:]:
        # A written table between the blocks keeps only one of them in a worker's memory; a stream can't have one.
        out = out if rows.isStreaming else cut_data(out)
        out = out.withColumn("_more", _leaves_of(block, paths)(_model_key(keys), values))
        out = out.withColumn("walks", F.concat("walks", "_more")).drop("_more")
    return out


def vote(walks: Column) -> Column:
    """struct(prediction, votes, bad): hard majority over trees, smallest label on ties; null when bad in any tree."""
    labels = F.transform(walks, lambda w: w["label"])
    bad = F.exists(walks, lambda w: w["bad"])
    tally = F.transform(
        F.array_distinct(labels),
        lambda lab: F.struct((-F.size(F.filter(labels, lambda x: x == lab))).alias("nv"), lab.alias("label")),
    )
    best = F.array_min(tally)
    return F.struct(
        F.when(bad, F.lit(None)).otherwise(best["label"]).alias("prediction"),
        F.when(bad, F.lit(None)).otherwise(-best["nv"]).cast("int").alias("votes"),
        bad.alias("bad"),
    )


def score_rows(rows: DataFrame, nodes: DataFrame, keys: Sequence[str] = ("model_id",), features: str = "features") -> DataFrame:
    """Rows with ``walks``, ``prediction``, ``votes``, ``bad`` and ``known`` (the model has nodes) from their keys' model."""
    return score_with(rows, tree_blocks(nodes, keys), keys, features)


def score_with(rows: DataFrame, trees: list[Broadcast], keys: Sequence[str] = ("model_id",), features: str = "features") -> DataFrame:
    """``score_rows`` with models already broadcast; ``rows`` may be a streaming DataFrame."""
    out = with_leaves(rows, trees, keys, features).withColumn("_v", vote(F.col("walks")))
    return out.select(
        *rows.columns,
        "walks",
        (F.size("walks") > 0).alias("known"),
        F.col("_v.prediction").alias("prediction"),
        F.col("_v.votes").alias("votes"),
        F.col("_v.bad").alias("bad"),
    )


def score_status(scored: DataFrame) -> DataFrame:
    """Adds ``status``: 'unknown_model', 'bad_row' or 'ok'; prediction is null unless 'ok'."""
    status = F.when(~F.col("known"), "unknown_model").when(F.col("bad"), "bad_row").otherwise("ok")
    return scored.withColumn("status", status).withColumn(
        "prediction", F.when(F.col("status") == "ok", F.col("prediction"))
    )


def unique_requests(requests: DataFrame) -> DataFrame:
    """Requests with repeats of request_id dropped; repeats are identical rows, so any copy will do."""
    return requests.dropDuplicates(["request_id"])


def batch_score(requests: DataFrame, nodes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """request_id, model_id, prediction, status (and ``extra`` request columns) of every distinct request, scored with its model_id's nodes."""
    scored = score_status(score_rows(requests, nodes.where(F.col("model_id").isNotNull())))
    return scored.select("request_id", "model_id", F.col("prediction").cast("int"), "status", *extra).dropDuplicates(["request_id"])


def predict_with_model(requests: DataFrame, model: DataFrame, nodes: DataFrame) -> DataFrame:
    """Requests of the one-row ``model`` (model_id), scored: request_id, walks, prediction, votes, bad."""
    chosen = broadcast_if_small(model.select("model_id"))
    mine = unique_requests(requests.join(chosen, "model_id"))
    model_nodes = nodes.join(chosen, "model_id")
    return score_rows(mine, model_nodes)


def predict_tree(requests: DataFrame, model: DataFrame, nodes: DataFrame) -> DataFrame:
    """request_id, prediction (null for a bad row), ok."""
    s = predict_with_model(requests, model, nodes)
    return s.select("request_id", F.col("prediction").cast("int").alias("prediction"), (~F.col("bad")).alias("ok"))


def predict_forest(requests: DataFrame, model: DataFrame, nodes: DataFrame) -> DataFrame:
    """request_id, prediction, votes, ok: majority vote, smallest label on ties; nulls when bad in any tree."""
    s = predict_with_model(requests, model, nodes)
    return s.select("request_id", F.col("prediction").cast("int"), F.col("votes").cast("int"), (~F.col("bad")).alias("ok"))


def forest_votes(requests: DataFrame, model: DataFrame, nodes: DataFrame) -> DataFrame:
    """request_id, label, votes for rows not bad in any tree; counted per row without a shuffle."""
    s = predict_with_model(requests, model, nodes).where(~F.col("bad"))
    labels = F.transform(F.col("walks"), lambda w: w["label"])
    tally = F.transform(
        F.array_distinct(labels),
        lambda lab: F.struct(lab.alias("label"), F.size(F.filter(labels, lambda x: x == lab)).alias("votes")),
    )
    return s.select("request_id", F.explode(tally).alias("t")).select(
        "request_id", F.col("t.label").cast("int").alias("label"), F.col("t.votes").cast("int").alias("votes")
    )


def leaf_assignment(requests: DataFrame, model: DataFrame, nodes: DataFrame) -> DataFrame:
    """request_id, tree_id, leaf_node, leaf_depth, leaf_label for every tree in which the row is not bad."""
    s = predict_with_model(requests, model, nodes)
    return (
        s.select("request_id", F.explode("walks").alias("w"))
        .where(~F.col("w.bad"))
        .select(
            "request_id",
            F.col("w.tree_id").cast("int").alias("tree_id"),
            F.col("w.node_id").cast("int").alias("leaf_node"),
            F.col("w.depth").cast("int").alias("leaf_depth"),
            F.col("w.label").cast("int").alias("leaf_label"),
        )
    )


def active_model(models: DataFrame, dataset: str, kind: str) -> DataFrame:
    """The active model of a dataset and kind, as a one-row table (several would all be kept)."""
    return models.where((F.col("status") == "active") & (F.col("dataset") == dataset) & (F.col("model_kind") == kind)).select(
        "model_id", "dataset"
    )
