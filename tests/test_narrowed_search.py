"""Large nodes are searched by ranges of values first: few values are sorted, and the best thresholds stay the same."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from canopy.operators import gathered, splits
from canopy.plans.fitting import fit_model
from tests.helpers import labelled, node_rows


@pytest.fixture(scope="module")
def mixed(spark):
    """Made-up rows: feature 0 tells the classes apart with some noise, 1 is noise, 2 is constant, 3 has few values, 4 is skewed."""
    rnd = random.Random(5)
    xs = [(rnd.random(), rnd.random(), 1.0, rnd.randrange(4) - 2.0, rnd.random() ** 12) for _ in range(1500)]
    ys = [(x[0] > 0.4) + (x[3] > 0) if rnd.random() < 0.9 else rnd.randrange(3) for x in xs]
    return labelled(spark, xs, ys).persist()


def _best(long, nodes):
    found = splits.midpoint(splits.split_candidates(long, ["dataset"], nodes, only_best=True))
    return splits.best_per(found, ["dataset"], splits.EXACT_COLUMNS, ["feature", "threshold"]).collect()


@pytest.mark.parametrize("min_leaf", [1, 40])
def test_few_values_are_sorted_and_the_best_threshold_stays(mixed, monkeypatch, min_leaf):
    monkeypatch.setattr(splits, "NARROW_FROM", 100)
    long, nodes = splits.root_inputs(mixed, min_leaf)
    rows = mixed.withColumnRenamed("features", "vals")
    each = rows.join(splits.feature_ranges(rows, ["dataset"]), "dataset").withColumn("w", F.lit(1))
    narrowed, _ = splits.narrowed_values(each, ["dataset"], nodes.withColumn("allowed", F.sequence(F.lit(0), F.lit(4))), 1500)
    assert {r["n"] for r in narrowed.groupBy("feature").agg(F.sum("w").alias("n")).collect()} == {1500}
    assert narrowed.select("feature", "value").distinct().count() < long.select("feature", "value").distinct().count() / 2
    assert _best(narrowed, nodes) == _best(long, nodes)


@pytest.mark.parametrize("kind", ["tree", "forest"])
def test_exact_fits_do_not_change(mixed, monkeypatch, kind):
    monkeypatch.setattr(gathered, "GATHERED_MAX_ROWS", 0)
    found = []
    for limit in (10**9, 300):
        monkeypatch.setattr(splits, "NARROW_FROM", limit)
        found.append(node_rows(fit_model(mixed, kind, n_trees=1 if kind == "tree" else 3, max_depth=3, feature_subset="all" if kind == "tree" else "2")))
    assert found[0] == found[1]
