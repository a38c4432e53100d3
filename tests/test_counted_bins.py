"""Binned values are counted where the rows lie: few counts are shuffled, and trees stay the same."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from canopy.operators import binning, training
from canopy.plans.fitting import fit_groups
from tests.helpers import labelled, node_rows


@pytest.mark.parametrize("kind", ["tree", "forest"])
def test_trees_equal_those_of_shuffled_values(spark, monkeypatch, kind):
    """Made-up rows of two groups with different widths; values and counts are shuffled when no node may be sent to tasks."""
    rnd = random.Random(3)
    xs = [(rnd.gauss(0, 1), float(rnd.randrange(5)), 2.0, rnd.random()) for _ in range(500)]
    ys = [(x[0] > 0.2) + (x[1] > 3) if rnd.random() < 0.9 else rnd.randrange(3) for x in xs]
    rows = labelled(spark, xs, ys)
    rows = rows.unionByName(rows.where("label < 2").withColumns({"dataset": F.lit("narrow"), "features": F.slice("features", 1, 2)})).persist()
    settings = {"model_kind": kind, "split_method": "histogram", "n_trees": 1 if kind == "tree" else 3, "max_depth": 4, "min_samples_leaf": 3, "feature_subset": "all" if kind == "tree" else "2", "seed": 7}
    specs = rows.select("dataset").distinct().select("dataset", *[F.lit(v).alias(k) for k, v in settings.items()])

    shuffled, split_candidates = [], training.split_candidates
    monkeypatch.setattr(training, "split_candidates", lambda *args, **named: shuffled.append(1) or split_candidates(*args, **named))
    in_place = fit_groups(rows, specs, ["dataset"])
    assert not shuffled
    monkeypatch.setattr(training.splits, "MAX_BIGINT_NODE", 0)
    monkeypatch.setattr(binning, "SENT_MAX_EDGES", 0)
    assert sorted(map(tuple, in_place.collect())) == sorted(map(tuple, fit_groups(rows, specs, ["dataset"]).collect()))
    assert shuffled and len(node_rows(in_place)) > 10
