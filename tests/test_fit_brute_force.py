"""Spark fits equal the plain-Python grower node for node on random tables with many ties."""

from __future__ import annotations

import random

import pytest

from canopy.plans import fitting
from tests import brute_cart
from tests.helpers import labelled, node_rows


def _table(seed, n, width, n_labels, grid):
    rnd = random.Random(seed)
    xs = [tuple(round(rnd.uniform(-3, 3) * grid) / grid for _ in range(width)) for _ in range(n)]
    ys = [rnd.randrange(n_labels) - 1 for _ in range(n)]
    return xs, ys


def _rows(xs, ys):
    return [(f"r{i:05d}", list(x), y) for i, (x, y) in enumerate(zip(xs, ys))]


def _same(got, want):
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[5:8] == w[5:8] and g[9] == w[9], (g, w)
        assert g[4] == pytest.approx(w[4], rel=1e-12, abs=1e-12) and g[8] == pytest.approx(w[8], abs=1e-12), (g, w)


CASES = [
    # seed, rows, features, labels, grid (values are multiples of 1/grid: small grids force ties)
    (1, 40, 3, 2, 2),
    (2, 60, 2, 3, 4),
    (3, 50, 4, 4, 1),
    (4, 35, 3, 2, 1000),
]


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("method", ["exact", "histogram"])
def test_single_tree(spark, case, method):
    seed, n, width, n_labels, grid = case
    xs, ys = _table(seed, n, width, n_labels, grid)
    rows = _rows(xs, ys)
    edges = brute_cart.uniform_edges(rows) if method == "histogram" else None
    want = brute_cart.grow(rows, {r[0]: 1 for r in rows}, max_depth=4, min_leaf=2, method=method, edges=edges)
    got = node_rows(fitting.fit_model(labelled(spark, xs, ys), split_method=method, max_depth=4, min_samples_leaf=2))
    _same(got, want)


def test_subspace_tree(spark):
    xs, ys = _table(7, 50, 5, 3, 2)
    rows = _rows(xs, ys)
    want = brute_cart.grow(rows, {r[0]: 1 for r in rows}, max_depth=4, min_leaf=1, k=2, seed=42)
    got = node_rows(fitting.fit_model(labelled(spark, xs, ys), max_depth=4, min_samples_leaf=1, feature_subset="2", seed=42))
    _same(got, want)


@pytest.mark.parametrize("method", ["exact", "histogram"])
def test_forest(spark, method):
    xs, ys = _table(11, 45, 4, 3, 2)
    rows = _rows(xs, ys)
    edges = brute_cart.uniform_edges(rows) if method == "histogram" else None
    k = brute_cart.sqrt_k(4)
    want = []
    for t, w in enumerate(brute_cart.bootstrap(rows, 3, 42)):
        want += brute_cart.grow(rows, w, max_depth=3, min_leaf=2, method=method, edges=edges, k=k, seed=42, tree_id=t)
    got = node_rows(
        fitting.fit_model(labelled(spark, xs, ys), model_kind="forest", split_method=method, n_trees=3, max_depth=3, min_samples_leaf=2, feature_subset="sqrt")
    )
    _same(got, sorted(want))


def test_bagging(spark):
    xs, ys = _table(13, 40, 3, 2, 2)
    rows = _rows(xs, ys)
    want = []
    for t, w in enumerate(brute_cart.bootstrap(rows, 3, 42)):
        want += brute_cart.grow(rows, w, max_depth=3, min_leaf=2, tree_id=t)
    got = node_rows(fitting.fit_model(labelled(spark, xs, ys), model_kind="bagging", n_trees=3, max_depth=3, min_samples_leaf=2))
    _same(got, sorted(want))


def test_forest_prefix_and_partitioning(spark):
    xs, ys = _table(12, 40, 3, 2, 2)
    df = labelled(spark, xs, ys)
    big = node_rows(fitting.fit_model(df.repartition(7), model_kind="forest", n_trees=4, max_depth=3, min_samples_leaf=1))
    small = node_rows(fitting.fit_model(df.coalesce(1), model_kind="forest", n_trees=2, max_depth=3, min_samples_leaf=1))
    assert [r for r in big if r[0] < 2] == small
