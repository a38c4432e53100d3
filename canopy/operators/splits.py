"""Gini split search over (node, feature, value) class counts.

The input is a long table of (keys..., feature, value, label, w) where ``keys``
identify a tree node (a dataset's root, or (group, tree_id, node_id) during
training) and ``value`` is either the feature value (exact search) or its bin
id (binned search). Work per level:

1. one hash aggregate to class counts per distinct (node, feature, value, label),
   with map-side combine, so tied values collapse before the shuffle;
2. one repartition on (node, feature, value chunk); both running-sum windows
   and the per-value reduction then reuse that partitioning;
3. per class, the running count before each value gives the increment of the
   left side's sum of squared class counts; per value, running sums give
   n_left, the left sum of squares and the cross term of the right side.

Candidates are every value but a part's last, with at least ``min_leaf`` rows on
each side. They are ranked by exact quotients at every node size; where only the
best one counts, scores in double precision first drop those that cannot be it.

Training does not sort all values of large nodes. ``narrowed_values``
counts classes per range of values first; only ranges that may hold the best threshold
are then read value by value, and the others stand as their two ends. The result is the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.columns import WIDE, split_key, value_chunk
from canopy.operators.ranking import chunked_cumsum
from canopy.operators.stats import group_stats
from canopy.plans.session import materialised


# Nodes with at most this many (weighted) rows run their running sums in one
# window partition per (node, feature); larger nodes use value chunks.
PLAIN_WINDOW_MAX_ROWS = 1 << 20
# Small tables are swept in tasks of this many values; by size alone they would share one or two tasks.
VALUES_PER_TASK = 25_000
# Below this many rows, twice the square of a node's size fits a BIGINT, so sums of squares need no decimals.
MAX_BIGINT_NODE = 1 << 31
# A score in double precision comes from five roundings of at most 2**-53 each; two scores that lie further
# apart than this share are ordered as their exact values are.
SCORE_SLACK = 2.0**-48
# Nodes with at least this many (weighted) rows are searched by ranges first, this many per feature.
NARROW_FROM = 1 << 14
RANGES = 128
# Range scores are compared with their bounds up to this share, far above what rounding may add.
RANGE_SLACK = 2.0**-30


def largest_node(nodes: DataFrame) -> int:
    """Row count of the largest node (0 when there are none): decides plain or chunked windows."""
    return int(nodes.agg(F.max("n")).first()[0] or 0)


def sweep_tasks(spark: SparkSession, n_values: int | None) -> int:
    """The number of tasks for ``n_values`` rows, at most the session's own number of partitions.

    It is always stated: sorted counts take many times the room of shuffled ones, by whose size tasks are gathered otherwise.
    """
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return most if n_values is None else min(most, max(1, -(-n_values // VALUES_PER_TASK)))


def _running(df: DataFrame, part: list[str], sums: list[str], chunked: bool, with_next=False, with_total=False) -> DataFrame:
    if chunked:
        return chunked_cumsum(df, part, "value", "_chunk", sums, with_next=with_next, with_total=with_total)
    w = Window.partitionBy(*part).orderBy("value")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.sum(s).over(run).alias(f"{s}_cum") for s in sums]
    if with_next:
        cols.append(F.lead("value").over(w).alias("_next"))
    if with_total:
        # In the order of the running sums, so that one pass gives both.
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        cols.extend(F.sum(s).over(whole).alias(f"{s}_tot") for s in sums)
    return df.select("*", *cols)


def _left_sums(counts: DataFrame, keys: list[str], whole: str, chunked: bool, carried: Sequence[str] = (), more: Sequence[Column] = ()) -> DataFrame:
    """Per value: rows (nv), what it adds to the left side's sum of squares (dl) and to the cross term (dx), and their running sums.

    ``counts``: keys..., feature, _chunk, value, label, d. ``more`` are aggregates of each value's classes over the ``carried`` columns.
    """
    per_class = _running(counts, [*keys, "feature", "label"], ["d"], chunked, with_total=True)
    before, d = (F.col("d_cum") - F.col("d")).cast(whole), F.col("d").cast(whole)
    per_class = per_class.select(
        *keys,
        "feature",
        "_chunk",
        "value",
        "d",
        (F.lit(2) * before * d + d * d).cast(whole).alias("dl"),
        (F.col("d_tot").cast(whole) * d).cast(whole).alias("dx"),
        *carried,
    )
    per_value = per_class.groupBy(*keys, "feature", "_chunk", "value").agg(
        F.sum("d").alias("nv"), F.sum("dl").alias("dl"), F.sum("dx").alias("dx"), *more
    )
    return _running(per_value, [*keys, "feature"], ["nv", "dl", "dx"], chunked, with_next=True)


def split_candidates(
    long: DataFrame,
    keys: Sequence[str],
    nodes: DataFrame,
    broadcast_nodes: bool = True,
    chunked: bool | None = None,
    max_n: int | None = None,
    only_best: bool = False,
    n_values: int | None = None,
) -> DataFrame:
    """All split candidates of every node.

    ``long``: keys..., feature, value DOUBLE, label, w BIGINT.
    ``nodes``: keys..., n, s2, min_leaf (one row per node).
    ``chunked``: force or skip value chunks; by default decided from ``max_n``, the rows of the largest node.
    ``n_values``: about how many rows ``long`` has, where known; the sweeps of small tables then still use all cores.
    ``only_best``: return only candidates that may be the best of their feature, so that few need exact quotients.
    Returns keys..., feature, value, next_value, n_left, n_right, s_left, s_right, rank_key, gain.
    """
    keys = list(keys)
    max_n = largest_node(nodes) if max_n is None else max_n
    chunked = max_n > PLAIN_WINDOW_MAX_ROWS if chunked is None else chunked
    whole = "bigint" if max_n < MAX_BIGINT_NODE else WIDE
    counts = long.groupBy(*keys, "feature", "value", "label").agg(F.sum("w").cast("bigint").alias("d"))
    chunk = value_chunk(F.col("value")) if chunked else F.lit(0).cast("bigint")
    part = [*keys, "feature", "_chunk"] if chunked else [*keys, "feature"]
    counts = counts.withColumn("_chunk", chunk).repartition(sweep_tasks(long.sparkSession, n_values), *part)
    run = _left_sums(counts, keys, whole, chunked)
    node_side = F.broadcast(nodes) if broadcast_nodes else nodes
    c = run.join(node_side, keys)
    n_left = F.col("nv_cum")
    n_right = F.col("n") - F.col("nv_cum")
    s_left = F.col("dl_cum")
    s_right = (F.col("s2").cast(whole) - F.lit(2) * F.col("dx_cum") + F.col("dl_cum")).cast(whole)
    c = c.where((n_left >= F.col("min_leaf")) & (n_right >= F.col("min_leaf")))
    if only_best:
        score = s_left.cast("double") / n_left.cast("double") + s_right.cast("double") / n_right.cast("double")
        c = c.withColumn("_score", score)
        highest = F.max("_score").over(Window.partitionBy(*keys, "feature", "_chunk"))
        c = c.withColumn("_highest", highest).where(F.col("_score") >= F.col("_highest") * (1 - SCORE_SLACK))
    rank_key, gain = split_key(F.col("n"), F.col("s2"), n_left, s_left, n_right, s_right)
    return c.select(
        *keys,
        "feature",
        "value",
        F.col("_next").alias("next_value"),
        n_left.alias("n_left"),
        n_right.alias("n_right"),
        s_left.alias("s_left"),
        s_right.alias("s_right"),
        rank_key.alias("rank_key"),
        gain.alias("gain"),
    )


def feature_ranges(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys..., lows, steps: per group, arrays by feature that cut its values into RANGES ranges of equal width."""
    each = rows.select(*keys, F.posexplode("vals").alias("feature", "value")).withColumn("value", F.col("value").cast("double"))
    ends = each.groupBy(*keys, "feature").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    step = F.coalesce(F.try_divide(F.lit(float(RANGES)), F.col("high") - F.col("low")), F.lit(0.0))
    spans = ends.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("feature", "low", step.alias("step")))).alias("_s"))
    return spans.select(*keys, F.col("_s.low").alias("lows"), F.col("_s.step").alias("steps"))


def _judged_ranges(counts: DataFrame, keys: list[str], nodes: DataFrame, max_n: int) -> DataFrame:
    """keys..., feature, range, low, high, classes and ``searched``: whether a threshold within the range may be its node's best.

    Let L and R be the class counts before and after a range, and g(v) the sum of squares of v over its rows. A
    threshold within the range adds a part of its rows to either side. As g(v + w) <= g(v) + g(w) and g(v) is at most
    the rows of v, its score is at most g(L) + g(R) + the rows of the range. The ends of ranges are thresholds
    themselves; a range whose bound lies below the best of them holds no better one. Nor does one of a single class.
    """
    whole = "bigint" if max_n < MAX_BIGINT_NODE else WIDE
    classes = F.collect_list(F.struct("label", "d")).alias("classes")
    counts = counts.withColumns({"value": F.col("range").cast("double"), "_chunk": F.lit(0).cast("bigint")})
    run = _left_sums(counts, keys, whole, False, ["label", "low", "high"], [F.min("low").alias("low"), F.max("high").alias("high"), classes])
    run = run.join(F.broadcast(nodes.select(*keys, "n", "s2", "min_leaf")), keys)

    def purity(squares: Column, n: Column) -> Column:
        return F.coalesce(F.try_divide(squares.cast("double"), n.cast("double")), F.lit(0.0))

    n_right = F.col("n") - F.col("nv_cum")
    right = purity(F.col("s2").cast(whole) - F.lit(2) * F.col("dx_cum") + F.col("dl_cum"), n_right)
    allowed = (F.col("nv_cum") >= F.col("min_leaf")) & (n_right >= F.col("min_leaf"))
    at_end = F.when(allowed, purity(F.col("dl_cum"), F.col("nv_cum")) + right)
    within = purity(F.col("dl_cum") - F.col("dl"), F.col("nv_cum") - F.col("nv")) + right + F.col("nv")
    run = run.withColumns({"_end": at_end, "_within": within}).withColumn("_best", F.max("_end").over(Window.partitionBy(*keys)))
    mixed = (F.col("low") < F.col("high")) & (F.size("classes") > 1)
    searched = mixed & (F.col("_best").isNull() | (F.col("_within") >= F.col("_best") * (1 - RANGE_SLACK)))
    return run.select(*keys, "feature", F.col("value").cast("int").alias("range"), "low", "high", "classes", searched.alias("searched"))


def narrowed_values(each: DataFrame, keys: Sequence[str], nodes: DataFrame, max_n: int) -> tuple[DataFrame, DataFrame]:
    """(values, ranges): the values that ``split_candidates`` needs to find the best threshold of every node.

    ``each``: keys..., label, w, vals and its group's lows and steps, one row per example and node.
    ``nodes``: keys..., n, s2, min_leaf, allowed (features that the node may split on); it is broadcast.
    ``ranges`` is persisted and may be released once the values have been used.
    """
    keys = list(keys)
    value = F.get("vals", "feature").cast("double")
    in_range = F.least(F.lit(RANGES - 1), F.floor((F.col("value") - F.get("lows", "feature")) * F.get("steps", "feature")).cast("int"))

    large = nodes.where(F.col("n") >= NARROW_FROM)
    long = each.join(F.broadcast(large.select(*keys, "allowed")), keys).select(*keys, "label", "w", "vals", "lows", "steps", F.explode("allowed").alias("feature"))
    long = long.withColumn("value", value).select(*keys, "feature", "label", "w", "value", in_range.alias("range"))
    counts = long.groupBy(*keys, "feature", "range", "label").agg(F.sum("w").cast("bigint").alias("d"), F.min("value").alias("low"), F.max("value").alias("high"))
    ranges, _ = materialised(_judged_ranges(counts, keys, large, max_n))

    chosen = ranges.where("searched").groupBy(*keys, "feature").agg(F.collect_list("range").alias("_r"))
    flags = F.transform(F.sequence(F.lit(0), F.lit(RANGES - 1)), lambda r: F.array_contains("_r", r))
    chosen = chosen.groupBy(*keys).agg(F.collect_list(F.struct("feature", flags.alias("flags"))).alias("asked"))
    every = F.transform("allowed", lambda f: F.struct(f.alias("feature"), F.lit(None).cast("array<boolean>").alias("flags")))
    asked = chosen.unionByName(nodes.where(F.col("n") < NARROW_FROM).select(*keys, every.alias("asked")))
    read = each.join(F.broadcast(asked), keys).select(*keys, "label", "w", "vals", "lows", "steps", F.explode("asked").alias("_a"))
    read = read.select(*keys, "label", "w", "vals", "lows", "steps", "_a.feature", "_a.flags").withColumn("value", value)
    read = read.where(F.col("flags").isNull() | F.get("flags", in_range))

    # The lower end holds no rows: it only tells the value that follows the range before.
    lower = F.struct(F.col("low").alias("value"), F.get("classes", F.lit(0))["label"].alias("label"), F.lit(0).cast("bigint").alias("w"))
    upper = F.transform("classes", lambda c: F.struct(F.col("high").alias("value"), c["label"].alias("label"), c["d"].alias("w")))
    ends = ranges.where("not searched").select(*keys, "feature", F.inline(F.concat(F.array(lower), upper)))
    shape = [*keys, F.col("feature").cast("int").alias("feature"), "value", "label", F.col("w").cast("bigint").alias("w")]
    return read.select(*shape).unionByName(ends.select(*shape)), ranges


def midpoint(c: DataFrame) -> DataFrame:
    """Exact threshold: midpoint in double of a value and the next distinct value."""
    return c.withColumn("threshold", (F.col("value") + F.col("next_value")) / F.lit(2.0))


def best_per(c: DataFrame, keys: Sequence[str], payload: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The best candidate by rank_key within ``keys``; ties go to the smallest ``order`` columns."""
    best = F.min_by(F.struct(*payload), F.struct(F.col("rank_key"), *[F.col(o) for o in order]))
    return c.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.*")


def root_inputs(clean: DataFrame, min_leaf: int, keys: Sequence[str] = ("dataset",)) -> tuple[DataFrame, DataFrame]:
    """Long table and node table treating each group's clean rows as one root node."""
    keys = list(keys)
    long = clean.select(*keys, "label", F.posexplode("features").alias("feature", "_v")).select(
        *keys, F.col("feature").cast("int").alias("feature"), F.col("_v").cast("double").alias("value"), "label", F.lit(1).cast("bigint").alias("w")
    )
    nodes = group_stats(clean, keys).select(*keys, "n", "s2", F.lit(min_leaf).cast("bigint").alias("min_leaf"))
    return long, nodes


EXACT_COLUMNS = ["feature", "threshold", "n_left", "n_right", "gain"]


def exact_split_candidates(clean: DataFrame, min_leaf: int = 1) -> DataFrame:
    long, nodes = root_inputs(clean, min_leaf)
    return midpoint(split_candidates(long, ["dataset"], nodes)).select("dataset", *EXACT_COLUMNS)


def best_split_per_feature(clean: DataFrame, min_leaf: int = 1) -> DataFrame:
    long, nodes = root_inputs(clean, min_leaf)
    c = midpoint(split_candidates(long, ["dataset"], nodes, only_best=True))
    return best_per(c, ["dataset", "feature"], ["threshold", "n_left", "n_right", "gain"], ["threshold"]).select(
        "dataset", *EXACT_COLUMNS
    )


def best_split(clean: DataFrame, min_leaf: int = 1) -> DataFrame:
    long, nodes = root_inputs(clean, min_leaf)
    c = midpoint(split_candidates(long, ["dataset"], nodes, only_best=True))
    return best_per(c, ["dataset"], EXACT_COLUMNS, ["feature", "threshold"]).select("dataset", *EXACT_COLUMNS)
