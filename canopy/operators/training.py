"""Level-wise growth of CART classification trees for many groups and trees at once.

Every fit group (a dataset, a benchmark configuration, a model kind...) and
every tree of a forest is one more grouping key, so one pass per depth level
serves all trees. An example is stored once, whatever the number of trees: with
its features it carries the trees that drew it, their weights, and the node it
has reached in each. Per level:

1. one scan counts classes per (node, feature, value) for the features that open
   nodes may split on: all, or k drawn by a keyed hash of seed, tree and node. For
   exact fits of large nodes it counts per range of values, and a second scan reads
   only the ranges that may hold the best threshold;
   Once all open nodes are small enough for one task each, their rows are brought together
   by node instead, and exact fits search them in place (``gathered_candidates``);
2. ``split_candidates`` ranks the thresholds; the arg-max per node is a
   partial+final aggregate. The winner's sums tell the size and purity of both
   children, and so which of them stay open;
3. children get breadth-first ids, and every example moves on in all its trees.

Fits of binned values alone count their rows where they lie, in arrays (``counted_candidates``).
Only for levels with too many open nodes to send to every task are they counted by
shuffles; on all features, these read just the rows of the smaller child of every
split, as the larger one has what is left of its parent's histogram.

Labels and impurities need class counts. They are taken once at the end, from the
leaves that the examples have reached, and added up over each leaf's ancestors.

``rows``: keys..., features ARRAY<FLOAT>, label INT, trees ARRAY<INT>, weights ARRAY<BIGINT>.
``params``: keys..., max_depth, min_leaf, n_features, k, seed, method
('exact' or 'histogram'); k >= n_features means all features at every node.
``edges``: keys..., feature, bin, upper_edge, for histogram groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from canopy.functions.columns import WIDE
from canopy.functions.hashing import keyed_hash
from canopy.operators.binning import edge_arrays, with_edge_bins
from canopy.operators import counted, gathered, splits
from canopy.operators.splits import best_per, feature_ranges, narrowed_values, split_candidates
from canopy.operators.stats import group_stats, reduce_class_counts
from canopy.plans.session import BROADCAST_MAX_ROWS, broadcast_if_small, checkpointed, cut_lineage, cut_with, data_spread, materialised, partitions_for

NODE_COLUMNS = [
    "tree_id",
    "node_id",
    "depth",
    "feature",
    "threshold",
    "left_child",
    "right_child",
    "label",
    "gini",
    "sample_count",
    "is_leaf",
]

CHECKPOINT_EVERY = 4
# Feature draws are broadcast up to this many feature numbers.
BROADCAST_MAX_DRAWS = 16_000_000
# Binned rows are counted where they lie; the more of them a task holds, the fewer counts are sent.
COUNTED_ROWS_PER_PARTITION = 50_000


def _maybe_broadcast(df: DataFrame, fits: bool) -> DataFrame:
    return F.broadcast(df) if fits else df


def allowed_features(n_features, k, seed, tree_id, node_id):
    """Features a node may split on: all, or the k with the smallest keyed hash (ties by index)."""
    every = F.when(n_features > 0, F.sequence(F.lit(0), n_features - 1)).otherwise(F.array().cast("array<int>"))
    drawn = F.transform(
        F.slice(
            F.array_sort(
                F.transform(every, lambda f: F.struct(keyed_hash("feat", seed, tree_id, node_id, f).alias("h"), f.alias("f")))
            ),
            1,
            F.greatest(k, F.lit(1)),
        ),
        lambda s: s["f"],
    )
    return F.when(k >= n_features, every).otherwise(F.array_sort(drawn))


def prepare_rows(rows: DataFrame, keys: list[str], params: DataFrame, edge_arr: DataFrame | None, n_groups: int) -> DataFrame:
    """Training rows with ``vals`` (feature values, or bin ids in histogram groups) and ``nodes``, the root in every tree.

    A node of ``nodes`` that is still open stands as its id, a leaf as ``-1 - id``.
    """
    vals = F.col("features").cast("array<float>")
    if edge_arr is not None:
        rows = with_edge_bins(rows.select(*keys, "features", "label", "trees", "weights"), edge_arr, keys, "left")
        rows = rows.join(_maybe_broadcast(params.select(*keys, "method"), n_groups <= BROADCAST_MAX_ROWS), keys)
        vals = F.when(F.col("method") == "histogram", F.col("bins").cast("array<float>")).otherwise(vals)
    roots = F.transform("trees", lambda _: F.lit(0))
    return rows.select(*keys, vals.alias("vals"), F.col("label").cast("int").alias("label"), "trees", "weights", roots.alias("nodes"))


def _members(rows: DataFrame, keys: list[str], *more: str) -> DataFrame:
    """One row per example and tree: keys..., label, tree_id, node (as in ``nodes``), w and the columns of ``more``."""
    each = rows.select(*keys, *more, "label", "trees", "weights", F.posexplode("nodes").alias("_i", "node"))
    return each.select(
        *keys, *more, "label", F.get("trees", "_i").alias("tree_id"), "node", F.get("weights", "_i").cast("bigint").alias("w")
    )


def _open_values(rows: DataFrame, keys: list[str], drawn: DataFrame | None) -> DataFrame:
    """keys..., tree_id, node_id, feature, value, label, w for every feature that an open node may split on."""
    node_keys = [*keys, "tree_id", "node_id"]
    each = _members(rows, keys, "vals").where(F.col("node") >= 0).withColumnRenamed("node", "node_id")
    if drawn is None:
        long = each.select(*node_keys, "label", "w", F.posexplode("vals").alias("feature", "value"))
    else:
        each = each.join(drawn, node_keys).select(*node_keys, "label", "w", "vals", F.explode("allowed").alias("feature"))
        long = each.withColumn("value", F.get("vals", "feature"))
    return long.select(*node_keys, F.col("feature").cast("int").alias("feature"), F.col("value").cast("double").alias("value"), "label", "w")


def _value_counts(long: DataFrame, keys: list[str], *more: str) -> DataFrame:
    """``long`` with the rows of equal value and label added up."""
    return long.groupBy(*keys, "tree_id", "node_id", *more, "feature", "value", "label").agg(F.sum("w").alias("w"))


def child_histograms(rows: DataFrame, keys: list[str], parents: DataFrame, splits: DataFrame, small: bool) -> DataFrame:
    """keys..., tree_id, node_id, feature, value, label, w of all open children of ``splits``.

    ``parents`` are the histograms of the level before; ``splits`` has its split nodes with ``left`` and ``right``,
    structs of node_id, n and open. Rows are only read for the smaller child of each.
    """
    node_keys = [*keys, "tree_id", "node_id"]
    fewer = F.col("left.n") <= F.col("right.n")
    pairs = splits.where(F.col("left.open") | F.col("right.open")).select(
        *node_keys, F.when(fewer, F.col("left")).otherwise(F.col("right")).alias("less"), F.when(fewer, F.col("right")).otherwise(F.col("left")).alias("more")
    )
    open_id = lambda side: F.when(F.col(f"{side}.open"), F.col(f"{side}.node_id"))
    counted = pairs.select(*keys, "tree_id", F.col("less.node_id").alias("node_id"), open_id("less").alias("own"), open_id("more").alias("other"))

    reached = F.when(F.col("node") >= 0, F.col("node")).otherwise(-1 - F.col("node")).alias("node_id")
    members = _members(rows, keys, "vals").select(*keys, "tree_id", reached, "label", "w", "vals").join(_maybe_broadcast(counted, small), node_keys)
    long = members.select(*node_keys, "own", "other", "label", "w", F.posexplode("vals").alias("feature", "value"))
    found = _value_counts(long.withColumn("value", F.col("value").cast("double")), keys, "own", "other")

    shape = [*node_keys, "feature", "value", "label", "w"]
    signed = F.array(F.struct(F.col("own").alias("node_id"), F.col("w")), F.struct(F.col("other").alias("node_id"), (-F.col("w")).alias("w")))
    taken = found.select(*keys, "tree_id", "feature", "value", "label", F.inline(signed)).where(F.col("node_id").isNotNull()).select(*shape)
    heirs = pairs.where("more.open").select(*node_keys, F.col("more.node_id").alias("heir"))
    given = parents.join(_maybe_broadcast(heirs, small), node_keys).withColumn("node_id", F.col("heir")).select(*shape)
    return _value_counts(given.unionByName(taken), keys).where("w > 0")


def _next_node(value: Column, node: Column) -> Column:
    """Where an example goes from a node of the level: a child, or nowhere if the node could not be split."""
    return F.when(value <= node["split_at"], node["left"]).otherwise(node["right"])


def move_examples(rows: DataFrame, keys: list[str], level: DataFrame, n_nodes: int, limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``rows`` with ``nodes`` moved to the next level.

    ``level`` holds every node of the level: keys..., tree_id, node_id, feature, split_at, left and right. It is broadcast
    as one array per tree, in which a node is found by its id. Above ``limit`` nodes the examples are joined
    instead, with one row per example and tree from then on.
    """
    if n_nodes > limit:
        each = _members(rows, keys, "vals").withColumn("node_id", F.when(F.col("node") >= 0, F.col("node")))
        each = each.join(level, [*keys, "tree_id", "node_id"], "left")
        moved = F.when(F.col("node_id").isNull(), F.col("node")).when(F.col("feature").isNull(), -1 - F.col("node"))
        moved = moved.otherwise(_next_node(F.get("vals", "feature"), F.struct("split_at", "left", "right")))
        return each.select(*keys, "vals", "label", F.array("tree_id").alias("trees"), F.array("w").alias("weights"), F.array(moved).alias("nodes"))

    node = F.struct("node_id", "feature", "split_at", "left", "right")
    per_tree = level.groupBy(*keys, "tree_id").agg(F.struct(F.min("node_id").alias("first"), F.array_sort(F.collect_list(node)).alias("nodes")).alias("tree"))
    routes = per_tree.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("tree_id", "tree"))).alias("routes"))

    def moved(at: Column, i: Column) -> Column:
        def within(tree: Column) -> Column:
            return F.get(tree["nodes"], at - tree["first"])

        def onward(node: Column) -> Column:
            return F.when(node["feature"].isNull(), -1 - at).otherwise(_next_node(F.get(F.col("vals"), node["feature"]), node))

        # One-element arrays keep the look-ups from being repeated for every use.
        tree = F.array(F.element_at(F.col("routes"), F.get(F.col("trees"), i)))
        return F.when(at < 0, at).otherwise(F.get(F.transform(F.transform(tree, within), onward), F.lit(0)))

    return rows.join(F.broadcast(routes), keys, "left").select(*rows.columns, F.transform("nodes", moved).alias("_moved")).drop("nodes").withColumnRenamed("_moved", "nodes")


def gathered_examples(rows: DataFrame, keys: list[str], open_nodes: DataFrame, n_values: int) -> DataFrame:
    """The ``rows`` in open nodes, one per example and tree, those of a node together."""
    asked = open_nodes.select(*keys, "tree_id", F.col("node_id").alias("node"))
    each = _members(rows, keys, "vals").join(F.broadcast(asked), [*keys, "tree_id", "node"], "left_semi")
    each = gathered.gather_nodes(each, [*keys, "tree_id", "node"], n_values)
    return each.select(*keys, "block", "vals", "label", *[F.array(c).alias(name) for c, name in (("tree_id", "trees"), ("w", "weights"), ("node", "nodes"))])


def _leaf_classes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """keys..., tree_id, node_id, label, c: rows per class in the leaves that ``rows`` have reached."""
    reached = F.when(F.col("node") >= 0, F.col("node")).otherwise(-1 - F.col("node"))  # a root that stays a leaf never moves
    return _members(rows, keys).withColumn("node_id", reached).groupBy(*keys, "tree_id", "node_id", "label").agg(F.sum("w").alias("c"))


def _with_class_counts(nodes: DataFrame, leaves: DataFrame, keys: list[str]) -> DataFrame:
    """``nodes`` with label, gini and sample_count, from the ``leaves``' classes."""
    node_keys = [*keys, "tree_id", "node_id"]
    above = F.explode(F.concat("ancestors", F.array("node_id"))).alias("node_id")
    counts = leaves.join(nodes.select(*node_keys, "ancestors"), node_keys).select(*keys, "tree_id", above, "label", "c")
    counts = counts.groupBy(*node_keys, "label").agg(F.sum("c").alias("c"))
    return nodes.join(reduce_class_counts(counts, node_keys).withColumnRenamed("n", "sample_count"), node_keys)


def grow(rows: DataFrame, keys: Sequence[str], params: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Node tables of all trees: keys..., tree_id, node_id, depth, feature, threshold, children, label, gini, sample_count, is_leaf.

    The small table of each level is checkpointed as soon as it is computed, as
    later plans use it several times. The examples are persisted at every level
    and cut with a reliable checkpoint every CHECKPOINT_EVERY levels.
    """
    keys = list(keys)
    node_keys = [*keys, "tree_id", "node_id"]
    params = params.select(
        *keys,
        F.col("max_depth").cast("int").alias("max_depth"),
        F.col("min_leaf").cast("bigint").alias("min_leaf"),
        F.col("n_features").cast("int").alias("n_features"),
        F.col("k").cast("int").alias("k"),
        F.col("seed").cast("bigint").alias("seed"),
        "method",
    )
    params, facts = cut_with(params, F.count("*").alias("n"), F.max(F.when(F.col("k") < F.col("n_features"), F.col("k"))).alias("draws"), F.count_if(F.col("method") != "histogram").alias("exact"), F.max("n_features").alias("widest"))
    n_groups, draws, exact, widest = facts["n"], facts["draws"], facts["exact"], facts["widest"]
    # Histograms are as small as bins and classes; counts of exact values may be as large as the data and are not kept.
    keep_counts = draws is None and not exact
    # One row per fit group: the parameter and edge tables are as small as the list of fits.
    arrays = cut_lineage(edge_arrays(edges, keys)) if edges is not None else None
    edge_arr = broadcast_if_small(arrays, n_groups) if edges is not None else None

    spread = data_spread(rows.sparkSession)
    prepared = prepare_rows(rows, keys, params, arrays, n_groups)
    if exact:
        current = checkpointed(prepared, **spread)[0]
    else:
        spread["rows_per_partition"] = COUNTED_ROWS_PER_PARTITION
        prepared, n_rows = materialised(prepared)
        current = checkpointed(counted.by_group(prepared, keys, partitions_for(n_rows, **spread)), **spread)[0]
        prepared.unpersist()
    roots = group_stats(_members(current, keys), [*keys, "tree_id"], "w").select(*keys, "tree_id", F.lit(0).alias("node_id"), "n", "s2")
    roots = roots.withColumn("ancestors", F.array().cast("array<int>")).join(_maybe_broadcast(params, n_groups <= BROADCAST_MAX_ROWS), keys)

    def is_open(n: Column, s2: Column, depth: int) -> Column:
        pure = s2.cast(WIDE) == (n.cast(WIDE) * n.cast(WIDE)).cast(WIDE)
        return ~pure & (n >= 2 * F.col("min_leaf")) & (F.col("max_depth") > depth)

    state = ["ancestors", "n", "s2", "max_depth", "min_leaf", "n_features", "k", "seed", "method", "open"]
    own = F.when(F.col("open"), F.col("n"))
    n_values = F.sum(own * F.least("k", "n_features"))
    sizes = [F.count_if("open").alias("n_open"), F.max(own).alias("max_n"), F.max(own * F.col("n_features")).alias("max_values"), n_values.alias("n_values"), F.count("*").alias("n")]
    frontier, facts = cut_with(roots.withColumn("open", is_open(F.col("n"), F.col("s2"), 0)).select(*node_keys, *state), *sizes)

    def in_one_task(facts: Row) -> bool:
        return (facts["max_n"] or 0) <= gathered.GATHERED_MAX_ROWS and (facts["max_values"] or 0) <= gathered.GATHERED_MAX_VALUES

    # Where a node is large enough, exact values are searched by ranges, which all levels share.
    by_range = bool(exact) and (facts["max_n"] or 0) >= splits.NARROW_FROM and not in_one_task(facts)
    spans = broadcast_if_small(cut_lineage(feature_ranges(current, keys)), n_groups) if by_range else None
    levels: list[DataFrame] = []
    passed: list[DataFrame] = []
    counts: DataFrame | None = None
    # Classes in the leaves whose rows were left behind when those of open nodes were gathered.
    settled: list[DataFrame] = []
    together = False
    depth = 0
    while facts["n_open"]:
        open_nodes = frontier.where("open")
        small = facts["n_open"] <= BROADCAST_MAX_ROWS
        drawn = None
        allowed = allowed_features(F.col("n_features"), F.col("k"), F.col("seed"), F.col("tree_id"), F.col("node_id")).alias("allowed")
        few_draws = facts["n_open"] * (draws or 0) <= BROADCAST_MAX_DRAWS and small
        gather = bool(exact) and few_draws and in_one_task(facts)
        in_place = not exact and few_draws and facts["max_n"] < splits.MAX_BIGINT_NODE
        narrow = by_range and not gather and facts["max_n"] >= splits.NARROW_FROM and small and facts["n_open"] * (draws or widest) <= BROADCAST_MAX_DRAWS
        if draws is not None and not (narrow or gather or in_place):
            drawn = _maybe_broadcast(open_nodes.select(*node_keys, allowed), few_draws)
        if in_place and counts is not None:
            passed.append(counts)
            counts = None
        if keep_counts and not in_place:
            before = counts
            if before is None:
                counts = _value_counts(_open_values(current, keys, None), keys)
            else:
                counts = child_histograms(current, keys, before, levels[-1].where(F.col("feature").isNotNull()), small)
                passed.append(before)
            counts = cut_lineage(counts) if depth % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1 else counts.persist()
        if gather:
            if not together:
                settled.append(cut_lineage(_leaf_classes(current, keys).join(open_nodes.select(*node_keys), node_keys, "left_anti")))
                passed.append(current)
                current, together = gathered_examples(current, keys, open_nodes, facts["n_values"]).persist(), True
        if gather or in_place:
            # Empty for all features: null arrays are slow to hand over to Python.
            drawn = F.when(F.col("k") < F.col("n_features"), allowed).otherwise(F.array().cast("array<int>")).alias("allowed")
            asked = open_nodes.select(*node_keys, "min_leaf", drawn)
        if gather:
            asked = asked.withColumn("place", F.monotonically_increasing_id())
            each = _members(current, keys, "block", "vals").where("node >= 0").withColumnRenamed("node", "node_id")
            candidates = gathered.gathered_candidates(each.join(F.broadcast(asked), node_keys), node_keys)
        elif in_place:
            candidates = counted.counted_candidates(current, keys, asked, facts["n_values"])
        elif keep_counts:
            values = counts
        elif narrow:
            each = _members(current.join(spans, keys), keys, "vals", "lows", "steps").where(F.col("node") >= 0).withColumnRenamed("node", "node_id")
            values, ranges = narrowed_values(each, node_keys, open_nodes.select(*node_keys, "n", "s2", "min_leaf", allowed), facts["max_n"])
            passed.append(ranges)
        else:
            values = _open_values(current, keys, drawn)
        if not (gather or in_place):
            candidates = split_candidates(
                values,
                node_keys,
                open_nodes.select(*node_keys, "n", "s2", "min_leaf"),
                broadcast_nodes=small,
                max_n=facts["max_n"],
                only_best=True,
                n_values=facts["n_values"],
            )
        best = best_per(candidates, node_keys, ["feature", "value", "next_value", "n_left", "s_left", "n_right", "s_right"], ["feature", "value"])

        level = frontier.join(best, node_keys, "left")
        midpoint = (F.col("value") + F.col("next_value")) / F.lit(2.0)
        split_at, threshold = midpoint, midpoint
        if edge_arr is not None:
            level = level.join(edge_arr, keys, "left")
            binned = F.col("method") == "histogram"
            split_at = F.when(binned, F.col("value")).otherwise(midpoint)
            threshold = F.when(binned, F.get(F.get(F.col("edges"), F.col("feature")), F.col("value").cast("int"))).otherwise(midpoint)
        tree = Window.partitionBy(*keys, "tree_id")
        splits_before = F.count("feature").over(tree.orderBy("node_id").rowsBetween(Window.unboundedPreceding, -1))
        left = (F.max("node_id").over(tree) + 1 + 2 * splits_before).cast("int")
        level = level.withColumns({"split_at": split_at, "threshold": threshold, "left_child": F.when(F.col("feature").isNotNull(), left)})

        def child(side: str, node_id: Column) -> Column:
            """A child as the next frontier sees it."""
            n, s2 = F.col(f"n_{side}"), F.col(f"s_{side}").cast(WIDE)
            return F.struct(node_id.alias("node_id"), n.alias("n"), s2.alias("s2"), is_open(n, s2, depth + 1).alias("open"))

        level = level.select(
            *node_keys, *state, "feature", "threshold", "split_at", "left_child",
            child("left", F.col("left_child")).alias("left"), child("right", F.col("left_child") + 1).alias("right"),
        )
        splits_found = F.count("feature").alias("n_split")
        level, found = cut_with(level, splits_found)
        levels.append(level.withColumn("depth", F.lit(depth)))

        def code(side: str) -> Column:
            return F.when(F.col(f"{side}.open"), F.col(f"{side}.node_id")).otherwise(-1 - F.col(f"{side}.node_id")).alias(side)

        routes = level.select(*node_keys, "feature", "split_at", code("left"), code("right"))
        moved = move_examples(current, keys, routes, facts["n"])
        # A join of examples and nodes deals the rows anew.
        together = together and facts["n"] <= BROADCAST_MAX_ROWS
        depth += 1
        if depth % CHECKPOINT_EVERY == 0:
            moved = checkpointed(moved, **spread)[0]
            passed.append(current)
        for done in passed:
            done.unpersist()
        # Computed by the next level's scan; until then it reads the examples of this one.
        passed = [current]
        current = moved.persist()

        children = level.where(F.col("feature").isNotNull()).withColumn("ancestors", F.concat("ancestors", F.array("node_id")))
        kept = [c for c in state if c not in ("n", "s2", "open")]
        frontier = children.select(*keys, "tree_id", *kept, F.explode(F.array("left", "right")).alias("_c")).select(*keys, "tree_id", *kept, "_c.*").select(*node_keys, *state)
        facts = frontier.agg(*sizes).first() if found["n_split"] else {"n_open": 0}

    # What is left of the last frontier are leaves.
    unsplit = {"feature": F.lit(None).cast("int"), "threshold": F.lit(None).cast("double"), "left_child": F.lit(None).cast("int"), "depth": F.lit(depth)}
    shape = [*node_keys, "ancestors", *unsplit]
    nodes = frontier.withColumns(unsplit).select(*shape)
    for level in levels:
        nodes = nodes.unionByName(level.select(*shape))
    nodes = cut_lineage(nodes)
    leaf = F.col("feature").isNull()
    leaves = _leaf_classes(current, keys)
    for left_behind in settled:
        leaves = leaves.unionByName(left_behind)
    out = _with_class_counts(nodes, leaves, keys).withColumns(
        {
            "is_leaf": leaf,
            "threshold": F.coalesce("threshold", F.lit(0.0)),
            "right_child": F.when(leaf, -1).otherwise(F.col("left_child") + 1),
            "left_child": F.coalesce("left_child", F.lit(-1)),
            "feature": F.coalesce("feature", F.lit(-1)),
        }
    )
    out = cut_lineage(out.select(*keys, *NODE_COLUMNS))
    for done in [*passed, current, *([counts] if counts is not None else [])]:
        done.unpersist()
    return out
