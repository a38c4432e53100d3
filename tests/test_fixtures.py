"""Hand-worked cases for impurity, majority, split search, growth, bins and scoring."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from canopy.operators import binning, sampling, scoring, splits, stats
from canopy.plans import fitting
from tests.helpers import labelled, node_rows


def _gini(spark, labels):
    df = labelled(spark, [0.0] * len(labels), labels)
    out = stats.gini_impurity(df).collect()
    return out[0]["gini"] if out else 0.0


def test_gini_values(spark):
    assert _gini(spark, [1, 1, 1, 1]) == pytest.approx(0.0)
    assert _gini(spark, [0, 0, 1, 1]) == pytest.approx(0.5)
    assert _gini(spark, [0, 0, 0, 1]) == pytest.approx(0.375)
    assert _gini(spark, []) == 0.0


def test_majority_ties_go_to_smallest_label(spark):
    df = labelled(spark, [0.0] * 5, [7, 7, -3, -3, 9])
    row = stats.majority_label(df).first()
    assert (row["label"], row["n_label"], row["n"]) == (-3, 2, 5)


def _fit(spark, xs, ys, **kw):
    return fitting.fit_model(labelled(spark, xs, ys), **kw)


def _train_accuracy(spark, xs, ys, nodes):
    rows = labelled(spark, xs, ys).withColumn("model_id", F.lit(1))
    scored = scoring.score_rows(rows, nodes.withColumn("model_id", F.lit(1)))
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def test_separable(spark):
    xs, ys = [0.1, 0.2, 0.3, 0.7, 0.8, 0.9], [0, 0, 0, 1, 1, 1]
    nodes = _fit(spark, xs, ys, max_depth=5, min_samples_leaf=1)
    assert nodes.count() == 3
    root = nodes.where("node_id = 0").first()
    assert root["feature"] == 0 and root["threshold"] == pytest.approx(0.5, abs=1e-6)
    assert _train_accuracy(spark, xs, ys, nodes) == 1.0


def test_xor_takes_zero_gain_split(spark):
    xs = [(0, 0), (1, 1), (0, 1), (1, 0)]
    ys = [0, 0, 1, 1]
    nodes = _fit(spark, xs, ys, max_depth=5, min_samples_leaf=1)
    expected = [
        (0, 0, 0, 0, 0.5, 1, 2, 0, 0.5, 4),
        (0, 1, 1, 1, 0.5, 3, 4, 0, 0.5, 2),
        (0, 2, 1, 1, 0.5, 5, 6, 0, 0.5, 2),
        (0, 3, 2, -1, 0.0, -1, -1, 0, 0.0, 1),
        (0, 4, 2, -1, 0.0, -1, -1, 1, 0.0, 1),
        (0, 5, 2, -1, 0.0, -1, -1, 1, 0.0, 1),
        (0, 6, 2, -1, 0.0, -1, -1, 0, 0.0, 1),
    ]
    assert node_rows(nodes) == expected
    assert _train_accuracy(spark, xs, ys, nodes) == 1.0


def test_pure_input_is_one_leaf(spark):
    nodes = _fit(spark, [1, 2, 3], [5, 5, 5], max_depth=10, min_samples_leaf=1)
    assert node_rows(nodes) == [(0, 0, 0, -1, 0.0, -1, -1, 5, 0.0, 3)]


def test_split_tie_lowest_feature_then_threshold(spark):
    xs = [(1, 2), (3, 4), (5, 6), (7, 8)]
    df = labelled(spark, xs, [0, 1, 0, 1])
    best = splits.best_split(df).first()
    assert best["feature"] == 0 and best["threshold"] == pytest.approx(2.0)
    assert best["gain"] == pytest.approx(1 / 6)


def test_min_leaf(spark):
    nodes = _fit(spark, [1, 2, 3, 4], [0, 1, 1, 1], max_depth=5, min_samples_leaf=2)
    root = nodes.where("node_id = 0").first()
    assert root["threshold"] == pytest.approx(2.5)
    left = nodes.where("node_id = 1").first()
    assert left["label"] == 0 and left["is_leaf"]
    best = splits.best_split(labelled(spark, [1, 2, 3, 4], [0, 1, 1, 1]), min_leaf=2).first()
    assert best["gain"] == pytest.approx(0.125)


def test_same_label_children_are_kept(spark):
    nodes = _fit(spark, [0, 0, 0, 1, 1, 1], [0, 0, 0, 0, 0, 1], max_depth=1, min_samples_leaf=1)
    rows = node_rows(nodes)
    assert len(rows) == 3
    assert rows[1][7] == 0 and rows[2][7] == 0


@pytest.mark.parametrize("method", ["exact", "histogram"])
def test_constant_feature_is_a_leaf(spark, method):
    nodes = _fit(spark, [7, 7], [0, 1], max_depth=5, min_samples_leaf=1, split_method=method)
    assert node_rows(nodes) == [(0, 0, 0, -1, 0.0, -1, -1, 0, 0.5, 2)]


def test_depth_zero(spark):
    nodes = _fit(spark, [0.1, 0.2, 0.3, 0.7, 0.8, 0.9], [0, 0, 0, 1, 1, 1], max_depth=0, min_samples_leaf=1)
    assert nodes.count() == 1 and nodes.first()["label"] == 0


def test_bin_edges_and_thresholds(spark):
    xs, ys = [0, 10, 20, 32], [0, 0, 1, 1]
    df = labelled(spark, xs, ys)
    edges = [r["upper_edge"] for r in binning.uniform_bin_edges(df).orderBy("bin").collect()]
    assert edges == pytest.approx([float(b) for b in range(1, 33)])
    bins = [r["bin"] for r in binning.assign_bins(df).orderBy("row_key").collect()]
    assert bins == [0, 9, 19, 31]
    hist = _fit(spark, xs, ys, split_method="histogram", max_depth=1, min_samples_leaf=1)
    exact = _fit(spark, xs, ys, max_depth=1, min_samples_leaf=1)
    assert hist.where("node_id = 0").first()["threshold"] == pytest.approx(10.0)
    assert exact.where("node_id = 0").first()["threshold"] == pytest.approx(15.0)


def test_label_gap_counts_every_class(spark):
    nodes = _fit(spark, [1, 2, 3, 4], [1, 1, 2, 2], split_method="histogram", max_depth=5, min_samples_leaf=1)
    assert nodes.count() == 3
    assert nodes.where("node_id = 0").first()["threshold"] == pytest.approx(2.03125)


def test_many_classes_binned_depth_one(spark):
    xs = list(range(70))
    nodes = _fit(spark, xs, xs, split_method="histogram", max_depth=1, min_samples_leaf=1)
    assert nodes.count() == 3


def test_adjacent_floats_split(spark):
    xs = [1.0000001192092896, 1.000000238418579]
    nodes = _fit(spark, xs, [0, 1], max_depth=3, min_samples_leaf=1)
    assert nodes.count() == 3
    assert _train_accuracy(spark, xs, [0, 1], nodes) == 1.0


@pytest.mark.parametrize("n,expected", [(150, 30), (178, 35), (569, 113), (1372, 274)])
def test_holdout_sizes(spark, n, expected):
    df = labelled(spark, [0.0] * n, [i % 3 for i in range(n)])
    split = sampling.train_test_split(df, 0.2, 42)
    assert split.where("is_test").count() == expected


@pytest.mark.parametrize("f,k", [(1, 1), (4, 2), (13, 3), (30, 5), (64, 8)])
def test_subset_sizes(spark, f, k):
    df = spark.createDataFrame([("sqrt", f, "forest")], "s string, f int, kind string")
    got = df.select(fitting.subset_size(F.col("s"), F.col("f"), F.col("kind")).alias("k")).first()["k"]
    assert got == k


def test_bad_parameters_raise(spark):
    df = labelled(spark, [1, 2], [0, 1])
    with pytest.raises(ValueError):
        fitting.fit_model(df, max_depth=-1)
    with pytest.raises(ValueError):
        fitting.fit_model(df, min_samples_leaf=0)
    with pytest.raises(ValueError):
        fitting.fit_model(df, model_kind="forest", n_trees=0)


def test_scoring_routes_nan_and_null_right_and_flags_short_rows(spark):
    nodes = spark.createDataFrame(
        [(1, 0, 0, 0, 1, 0.5, 1, 2, 0, 0.5, 4, False), (1, 0, 1, 1, -1, 0.0, -1, -1, 3, 0.0, 2, True), (1, 0, 2, 1, -1, 0.0, -1, -1, 4, 0.0, 2, True)],
        "model_id int, tree_id int, node_id int, depth int, feature int, threshold double, left_child int, right_child int, label int, gini double, sample_count long, is_leaf boolean",
    )
    reqs = spark.createDataFrame(
        [(1, 1, [0.0, 0.1]), (2, 1, [0.0, float("nan")]), (3, 1, [0.0, None]), (4, 1, [0.0]), (5, 1, None), (6, 1, [9.0, 0.5])],
        "request_id int, model_id int, features array<float>",
    )
    out = {r["request_id"]: (r["prediction"], r["bad"]) for r in scoring.score_rows(reqs, nodes).collect()}
    assert out == {1: (3, False), 2: (4, False), 3: (4, False), 4: (None, True), 5: (None, True), 6: (3, False)}


def test_forest_vote_ties_go_to_smallest_label(spark):
    walks = spark.createDataFrame(
        [([(7, False), (7, False), (-3, False), (-3, False), (9, False)],)], "w array<struct<label:int,bad:boolean>>"
    )
    row = walks.select(scoring.vote(F.col("w")).alias("v")).first()["v"]
    assert (row["prediction"], row["votes"]) == (-3, 2)


def test_gain_law_matches_formula(spark):
    xs = [1, 2, 2, 3, 4, 4, 5]
    ys = [0, 0, 1, 1, 2, 2, 2]
    c = splits.exact_split_candidates(labelled(spark, xs, ys)).orderBy("threshold").collect()
    n = len(ys)

    def g(lab):
        return 1 - sum((lab.count(k) / len(lab)) ** 2 for k in set(lab)) if lab else 0.0

    for r in c:
        left = [y for x, y in zip(xs, ys) if x <= r["threshold"]]
        right = [y for x, y in zip(xs, ys) if x > r["threshold"]]
        want = g(ys) - len(left) / n * g(left) - len(right) / n * g(right)
        assert math.isclose(r["gain"], want, abs_tol=1e-12)
        assert (r["n_left"], r["n_right"]) == (len(left), len(right))


def test_bagging_uses_all_features(spark):
    df = spark.createDataFrame([("sqrt", 16, "bagging"), ("3", 16, "bagging"), ("3", 16, "forest")], "s string, f int, kind string")
    got = [r["k"] for r in df.select(fitting.subset_size(F.col("s"), F.col("f"), F.col("kind")).alias("k")).collect()]
    assert got == [16, 16, 3]
