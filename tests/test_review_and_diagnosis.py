"""Explanations, triage, weak segments, suspect labels and feature selection on tables whose answers are known."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from canopy.operators import review
from canopy.operators.scoring import batch_score


def test_a_request_that_stays_in_its_ranges_keeps_its_prediction(spark, small_tables):
    requests = spark.read.parquet(f"{small_tables}/score_requests.parquet").dropDuplicates(["request_id"])
    nodes = spark.read.parquet(f"{small_tables}/tree_nodes.parquet")
    ranges = review.explain_predictions(requests, nodes).cache()
    finite = F.col("value").isNotNull() & ~F.isnan("value")
    outside = ranges.where(finite & ((F.col("value") <= F.col("lower")) | (F.col("value") > F.col("upper"))))
    assert ranges.count() > 1000 and outside.count() == 0
    # Listed features move to the end of their range, all others to a value of their own.
    moved = F.coalesce("upper", F.col("lower") * 0 + F.greatest("lower", F.lit(0.0)) * 2 + 1)
    edges = ranges.groupBy("request_id").agg(F.map_from_entries(F.collect_list(F.struct("feature", moved))).alias("to"))
    changed = requests.join(edges, "request_id").withColumn(
        "features", F.transform(F.col("features").cast("array<double>"), lambda _, i: F.coalesce(F.try_element_at("to", i), F.lit(-12345.5)))
    )
    before, after = (batch_score(r, nodes).where("status = 'ok'").select("request_id", F.col("prediction").alias(name)) for r, name in ((requests, "a"), (changed, "b")))
    both = before.join(after, "request_id").cache()
    assert both.count() == edges.count() and both.where("a != b").count() == 0


def test_votes_are_trusted_from_where_the_target_is_reached(spark):
    # Model 1: 4 of 4 right at 5 votes, 1 of 2 at 4, 3 of 3 at 3 and none at 2; model 2 is never right.
    rows = [(1, 5, 0, 0)] * 4 + [(1, 4, 0, 0), (1, 4, 0, 1)] + [(1, 3, 0, 0)] * 3 + [(1, 2, 0, 1)] * 4 + [(2, 5, 0, 1)]
    judged = spark.createDataFrame(rows, "model_id bigint, votes int, prediction int, truth int")
    found = {target: [tuple(r) for r in review.least_votes(judged, target).collect()] for target in (0.6, 0.85, 0.9, 1.0)}
    # At 3 votes and above, 8 of 9 are right.
    assert found == {0.6: [(1, 2)], 0.85: [(1, 3)], 0.9: [(1, 5)], 1.0: [(1, 5)]}


CLEAN = "dataset string, row_key string, example_id bigint, features array<float>, label int"
