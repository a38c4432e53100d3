"""Exact-size, partition-independent sampling by keyed hashes.

* ``train_test_split``: rows ranked by h('split', seed, row_key) within their
  group; the first floor(n * ratio) are test rows.
* ``cap_rows``: rows ranked by h('cap', seed, row_key); the first k are kept.
* ``bootstrap_weights``: per tree, N draws idx_j = h('boot', seed, tree, j) mod N
  over a dense row index; a row's weight is how often it was drawn. The draws
  are generated in bounded chunks spread over tasks, so no task generates a
  whole group's draws.

Ranks come from ``rank_within`` (bucketed by leading hash bits), so no window
ever holds a whole group. Keys must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.hashing import keyed_hash
from canopy.operators.ranking import rank_within

# Draws of one tree that a task makes at a time.
DRAW_CHUNK = 1 << 16


def _col(v) -> Column:
    """A parameter given as a Column, a column name or a Python value."""
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(v)


def ranked(rows: DataFrame, keys: Sequence[str], tag: str, seed, key_col: str = "row_key") -> DataFrame:
    """Rows with ``_h`` = h(tag, seed, key), ``_rank`` (0-based by hash within the group) and ``_n`` (group size)."""
    keys = list(keys)
    seed_c = F.lit(str(seed)) if isinstance(seed, int) else _col(seed)
    h = rows.withColumn("_h", keyed_hash(tag, seed_c, F.col(key_col)))
    return rank_within(h, keys, "_h", key_col)


def train_test_split(rows: DataFrame, ratio=0.2, seed=42, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """All rows with ``is_test``: exactly floor(n * ratio) test rows per group.

    ``ratio`` and ``seed`` are values, or column names holding one value per group.
    """
    r = ranked(rows, keys, "split", seed)
    n_test = F.floor(F.col("_n").cast("double") * _col(ratio).cast("double"))
    return r.withColumn("is_test", F.col("_rank") < n_test).drop("_h", "_rank", "_n")


def cap_rows(rows: DataFrame, max_rows: int = 1000, seed=42, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """At most ``max_rows`` rows per group, uniformly without replacement; all rows when the group is smaller."""
    r = ranked(rows, keys, "cap", seed)
    return r.where(F.col("_rank") < _col(max_rows)).drop("_h", "_rank", "_n")


def _draws(ranked_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys..., tree_id, _rank: N draws per tree from the groups' _n, _seed and _trees.

    The table of chunks is tiny and what it grows into is not. A stated number of partitions keeps adaptive
    execution from gathering the chunks in one task, and joins with the draws must not take them for small.
    """
    sizes = ranked_rows.groupBy(*keys).agg(F.first("_n").alias("_n"), F.first("_seed").alias("_seed"), F.first("_trees").alias("_trees"))
    chunks = sizes.select(
        *keys, "_n", "_seed", F.explode(F.sequence(F.lit(0), F.col("_trees") - 1)).alias("tree_id")
    ).select(
        *keys,
        "_n",
        "_seed",
        "tree_id",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / DRAW_CHUNK).cast("bigint"))).alias("_c"),
    )
    tasks = int(ranked_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(tasks, *keys, "tree_id", "_c")
    draws = chunks.select(
        *keys,
        "_n",
        "_seed",
        "tree_id",
        F.explode(
            F.sequence(F.col("_c") * DRAW_CHUNK, F.least((F.col("_c") + 1) * DRAW_CHUNK, F.col("_n")) - 1)
        ).alias("_j"),
    )
    return draws.select(*keys, "tree_id", F.pmod(keyed_hash("boot", F.col("_seed"), F.col("tree_id"), F.col("_j")), F.col("_n")).alias("_rank"))


def _indexed(rows: DataFrame, n_trees, seed, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the dense index (_rank) that draws refer to, and their group's _n, _seed and _trees."""
    seed_c = F.lit(str(seed)) if isinstance(seed, int) else _col(seed).cast("string")
    return ranked(rows.withColumn("_seed", seed_c).withColumn("_trees", _col(n_trees).cast("int")), keys, "index", F.col("_seed"))


def bootstrap_weights(rows: DataFrame, n_trees=10, seed=42, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """keys..., tree_id, row_key, weight >= 1 (plus the other row columns): exactly N draws with replacement per tree.

    ``n_trees`` and ``seed`` are values or column names (one value per group).
    Rows get a dense index 0..N-1 by h('index', seed, row_key); draw j of tree t
    picks index h('boot', seed, t, j) mod N, so tree t's weights depend only on
    (seed, t, N) and the first k trees of a larger forest are the k-tree forest.
    Draws are generated in chunks of DRAW_CHUNK spread over tasks and counted
    with a partial aggregate, so no task holds a whole group's draws.
    """
    keys = list(keys)
    r = _indexed(rows, n_trees, seed, keys)
    weights = _draws(r, keys).groupBy(*keys, "tree_id", "_rank").agg(F.count("*").alias("weight"))
    rest = [c for c in rows.columns if c not in (*keys, "row_key")]
    return r.join(weights.hint("merge"), [*keys, "_rank"]).select(*keys, F.col("tree_id").cast("int"), "row_key", "weight", *rest)


def bootstrap_members(rows: DataFrame, n_trees=10, seed=42, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """The draws of ``bootstrap_weights`` with one row per example: ``rows`` with trees ARRAY<INT> and weights ARRAY<BIGINT>.

    Both arrays are in the order of the trees; examples that no tree drew are absent. The draws are
    gathered by example before they meet the rows, so features are not copied per tree.
    """
    keys = list(keys)
    r = _indexed(rows, n_trees, seed, keys)
    draws = _draws(r, keys).repartition(*keys, "_rank").groupBy(*keys, "_rank", "tree_id").agg(F.count("*").alias("weight"))
    drawn = draws.groupBy(*keys, "_rank").agg(F.array_sort(F.collect_list(F.struct(F.col("tree_id").cast("int").alias("tree_id"), "weight"))).alias("_drawn"))
    return r.join(drawn.hint("merge"), [*keys, "_rank"]).select(*rows.columns, F.col("_drawn.tree_id").alias("trees"), F.col("_drawn.weight").alias("weights"))
