"""Split ranking at node sizes that no small table reaches, with rows that carry weights."""

from pyspark.sql import functions as F
from canopy.operators.splits import best_per, midpoint, split_candidates
from canopy.operators.stats import reduce_class_counts


def _best(spark, counts):
    """Best split of one node from (feature, value, label, rows)."""
    long = spark.createDataFrame([("d", *c) for c in counts], "dataset string, feature int, value double, label int, w bigint")
    classes = long.where("feature = 0").groupBy("dataset", "label").agg(F.sum("w").alias("c"))
    nodes = reduce_class_counts(classes, ["dataset"]).select("dataset", "n", "s2", F.lit(1).cast("bigint").alias("min_leaf"))
    found = midpoint(split_candidates(long, ["dataset"], nodes))
    return best_per(found, ["dataset"], ["feature", "gain"], ["feature", "threshold"]).first()


def test_equal_splits_of_a_large_node_go_to_the_first_feature(spark):
    # Both features keep the class mix of 1:2 on either side, so neither gains anything.
    counts = [(0, 0.0, 0, 3000), (0, 0.0, 1, 6000), (0, 1.0, 0, 4001), (0, 1.0, 1, 8002)]
    counts += [(1, 0.0, 0, 1), (1, 0.0, 1, 2), (1, 1.0, 0, 7000), (1, 1.0, 1, 14000)]
    best = _best(spark, counts)
    assert (best["feature"], best["gain"]) == (0, 0.0)


def test_a_class_of_three_billion_rows_does_not_overflow(spark):
    big = 3_000_000_000
    best = _best(spark, [(0, 0.0, 0, big), (0, 1.0, 1, big), (1, 0.0, 0, big), (1, 0.0, 1, big - 1), (1, 1.0, 1, 1)])
    assert best["feature"] == 0
    assert abs(best["gain"] - 0.5) < 1e-12
