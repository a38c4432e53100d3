"""Training keeps one row per example, whatever the number of trees, and bins by arithmetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from canopy.operators import sampling
from canopy.operators.binning import bin_of, uniform_bin_of
from canopy.operators.training import child_histograms, move_examples
from canopy.plans import jobs
from tests.helpers import labelled


def test_members_hold_the_draws_of_all_trees_in_one_row(spark):
    df = labelled(spark, [(float(k),) for k in range(200)], [k % 3 for k in range(200)])
    drawn = {(r["tree_id"], r["row_key"], r["weight"]) for r in sampling.bootstrap_weights(df, 12, 7).collect()}
    rows = sampling.bootstrap_members(df.repartition(5), 12, 7).collect()
    assert len(rows) == len({r["row_key"] for r in rows}) <= 200
    assert {(t, r["row_key"], w) for r in rows for t, w in zip(r["trees"], r["weights"], strict=True)} == drawn


def test_examples_move_alike_with_and_without_a_broadcast(spark):
    rows = [
        ("a", [1.0, 5.0], 0, [0, 1, 2], [1, 2, 1], [3, -4, 6]),
        ("a", [2.5, 4.0], 1, [1], [3], [5]),
        ("b", [0.0], 1, [0], [1], [-1]),
    ]
    examples = spark.createDataFrame(rows, "g string, vals array<float>, label int, trees array<int>, weights array<bigint>, nodes array<int>")
    # Tree 0 splits node 3, tree 1 splits node 5 (the sibling of node 4), and node 6 of tree 2 cannot be split.
    level = [("a", 0, 3, 0, 1.0, 7, -9), ("a", 1, 4, None, None, None, None), ("a", 1, 5, 1, 4.5, 8, 9), ("a", 2, 6, None, None, None, None)]
    level = spark.createDataFrame(level, "g string, tree_id int, node_id int, feature int, split_at double, left int, right int")

    def reached(moved):
        return sorted((r["g"], r["label"], t, w, n) for r in moved.collect() for t, w, n in zip(r["trees"], r["weights"], r["nodes"], strict=True))

    want = [("a", 0, 0, 1, 7), ("a", 0, 1, 2, -4), ("a", 0, 2, 1, -7), ("a", 1, 1, 3, 8), ("b", 1, 0, 1, -1)]
    assert reached(move_examples(examples, ["g"], level, 4)) == want
    assert move_examples(examples, ["g"], level, 4).count() == 3
    assert reached(move_examples(examples, ["g"], level, 4, limit=3)) == want


def test_larger_children_get_what_is_left_of_their_parents_histogram(spark):
    # Node 1 of tree 0 is split into leaf 3 and node 4, node 2 into node 5 and leaf 6; node 7 is from another level.
    reached = [-4, 4, 4, 4, 5, -7, -7, -8]
    rows = [("a", [float(k % 2), float(k % 3)], k % 2, [0], [k + 1], [node]) for k, node in enumerate(reached)]
    examples = spark.createDataFrame(rows, "g string, vals array<float>, label int, trees array<int>, weights array<bigint>, nodes array<int>")
    parent_of = {-4: 1, 4: 1, 5: 2, -7: 2}

    def histogram(node_of):
        found = {}
        for _, vals, label, _, (w,), (node,) in rows:
            for feature, value in enumerate(vals):
                if node in node_of:
                    key = ("a", 0, node_of[node], feature, value, label)
                    found[key] = found.get(key, 0) + w
        return sorted((*key, w) for key, w in found.items())

    schema = "g string, tree_id int, node_id int, feature int, value double, label int, w bigint"
    child = "struct<node_id: int, n: bigint, open: boolean>"
    splits = [("a", 0, 1, (3, 1, False), (4, 9, True)), ("a", 0, 2, (5, 5, True), (6, 13, False))]
    splits = spark.createDataFrame(splits, f"g string, tree_id int, node_id int, left {child}, right {child}")
    got = child_histograms(examples, ["g"], spark.createDataFrame(histogram(parent_of), schema), splits, True)
    assert sorted(tuple(r) for r in got.collect()) == histogram({4: 4, 5: 5})


def test_computed_bins_equal_compared_bins(spark):
    rnd = random.Random(9)
    rows = []
    for low, width in [(0.0, 1.0), (-3.0, 1e-3), (1e8, 1e-3), (1e30, 1.0), (0.1, 0.7), (-1e-9, 2e-9)]:
        for n_bins in (1, 2, 32):
            edges = [low + width / n_bins * (b + 1) for b in range(n_bins)]
            near = [e * (1 + d) for e in edges for d in (0.0, 2e-16, -2e-16)]
            values = [*near, low, low - width, low + 2 * width, *(low + width * rnd.random() for _ in range(20)), 0.0, float("nan"), float("inf"), None]
            rows += [(v, edges) for v in values]
    df = spark.createDataFrame(rows, "v double, edges array<double>")
    got = df.select("v", uniform_bin_of(F.col("v"), F.col("edges")).alias("got"), bin_of(F.col("v"), F.col("edges")).alias("want"))
    assert got.where("not (got <=> want)").collect() == []


def test_ensembles_stay_close_to_the_single_tree(spark, data_dir):
    found = {(r["model_kind"], r["split_method"]): r["test_accuracy"] for r in jobs.compare_models(spark, f"{data_dir}/sf0.01").collect()}
    tree = found["tree", "exact"]
    assert found["forest", "exact"] >= tree - 0.03
    assert found["bagging", "exact"] >= tree - 0.03
