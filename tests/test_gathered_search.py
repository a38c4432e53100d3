"""Nodes whose rows lie together are searched in place: levels shuffle no values, and trees stay the same."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from canopy.operators import gathered, splits
from canopy.plans.fitting import fit_model
from tests.helpers import labelled, node_rows


@pytest.fixture(scope="module")
def mixed(spark):
    """Made-up rows with ties, zeros of both signs, a constant feature and three classes."""
    rnd = random.Random(11)
    xs = [(rnd.gauss(0, 1), rnd.choice([-1.5, -0.0, 0.0, 2.0]), 3.0, float(rnd.randrange(40))) for _ in range(900)]
    ys = [(x[0] > 0.3) + (x[3] > 25) if rnd.random() < 0.9 else rnd.randrange(3) for x in xs]
    return labelled(spark, xs, ys).persist()


@pytest.mark.parametrize("piece_rows", [50, 1 << 16])
def test_best_thresholds_equal_those_of_sorted_counts(mixed, monkeypatch, piece_rows):
    monkeypatch.setattr(gathered, "PIECE_ROWS", piece_rows)
    parts = mixed.withColumn("dataset", F.concat("dataset", F.pmod(F.hash("row_key"), F.lit(7)).cast("string")))
    long, nodes = splits.root_inputs(parts, 3)
    order = ["feature", "value"]
    payload = ["feature", "value", "next_value", "n_left", "s_left", "n_right", "s_right"]
    want = splits.best_per(splits.split_candidates(long, ["dataset"], nodes, only_best=True), ["dataset"], payload, order)

    each = parts.select("dataset", F.col("features").cast("array<float>").alias("vals"), "label", F.lit(1).cast("bigint").alias("w"))
    asked = nodes.select("dataset", "min_leaf", F.array().cast("array<int>").alias("allowed"), F.monotonically_increasing_id().alias("place"))
    rows = gathered.gather_nodes(each, ["dataset"], 3600).join(F.broadcast(asked), "dataset")
    found = splits.best_per(gathered.gathered_candidates(rows, ["dataset"]), ["dataset"], payload, order)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect())) and found.count() == 7


@pytest.mark.parametrize(("kind", "limit"), [("tree", 700), ("forest", 1 << 18)])
def test_trees_do_not_depend_on_where_rows_are_gathered(mixed, monkeypatch, kind, limit):
    found, searched = [], []
    split_candidates = splits.split_candidates
    monkeypatch.setattr("canopy.operators.training.split_candidates", lambda *args, **named: searched.append(1) or split_candidates(*args, **named))
    for most in (0, limit):
        searched.clear()
        monkeypatch.setattr(gathered, "GATHERED_MAX_ROWS", most)
        found.append(node_rows(fit_model(mixed, kind, n_trees=1 if kind == "tree" else 3, max_depth=3, feature_subset="all" if kind == "tree" else "2")))
    assert found[0] == found[1]
    # Only levels with a node above the limit sort shuffled values.
    assert len(searched) == (1 if limit == 700 else 0)


def test_wide_nodes_are_not_gathered(mixed, monkeypatch):
    searched, split_candidates = [], splits.split_candidates
    monkeypatch.setattr("canopy.operators.training.split_candidates", lambda *args, **named: searched.append(1) or split_candidates(*args, **named))
    gathered_nodes = node_rows(fit_model(mixed, max_depth=1))
    assert not searched and gathered.GATHERED_MAX_ROWS >= 1_000_000
    # 900 rows of four features.
    monkeypatch.setattr(gathered, "GATHERED_MAX_VALUES", 3599)
    assert node_rows(fit_model(mixed, max_depth=1)) == gathered_nodes and searched
