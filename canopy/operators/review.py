"""What people need beside a prediction: the features that decided it, and whether its vote is clear enough to be trusted."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.scoring import score_rows, score_status, tree_blocks, unique_requests, vote, with_leaves
from canopy.plans.session import broadcast_if_small, cut_lineage


def explain_predictions(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """request_id, model_id, feature, value, lower, upper, prediction: one row per feature that a scored request was tested on.

    Over all trees of its model, the value lies above ``lower`` and not above ``upper``; null means no bound. While every
    listed feature stays in its range, the request reaches the same leaves. A null or NaN value
    goes right at every test, so it has no upper bound.
    """
    known = nodes.where(F.col("model_id").isNotNull())
    walked = with_leaves(unique_requests(requests), tree_blocks(known), paths=("feature", "threshold"))
    scored = walked.withColumn("_v", vote(F.col("walks"))).where((F.size("walks") > 0) & ~F.col("_v.bad"))
    passed = F.explode(F.flatten(F.transform("walks", lambda w: w["path"]))).alias("test")
    tests = scored.select("request_id", "model_id", "features", F.col("_v.prediction").cast("int").alias("prediction"), passed)
    tests = tests.where(F.col("test.feature") >= 0).select(
        "request_id", "model_id", "prediction", F.col("test.feature").alias("feature"), F.col("test.threshold").alias("threshold"),
        F.get("features", F.col("test.feature")).cast("double").alias("value"),
    )
    left = F.coalesce(F.col("value") <= F.col("threshold"), F.lit(False))
    # Requests are already dealt by their id, so this needs no further shuffle.
    return tests.groupBy("request_id", "feature").agg(
        F.first("model_id").alias("model_id"),
        F.first("value").alias("value"),
        F.max(F.when(~left, F.col("threshold"))).alias("lower"),
        F.min(F.when(left, F.col("threshold"))).alias("upper"),
        F.first("prediction").alias("prediction"),
    ).select("request_id", "model_id", "feature", "value", "lower", "upper", "prediction")


def voted_requests(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """request_id, model_id, prediction, votes, n_trees of every distinct request that its model can score."""
    scored = score_status(score_rows(requests, nodes.where(F.col("model_id").isNotNull()))).where("status = 'ok'")
    columns = F.col("prediction").cast("int").alias("prediction"), "votes", F.size("walks").alias("n_trees")
    return scored.select("request_id", "model_id", *columns).dropDuplicates(["request_id"])


def least_votes(judged: DataFrame, target: float) -> DataFrame:
    """model_id, min_votes: the fewest votes from which on at least the ``target`` share of predictions was right.

    ``judged``: model_id, votes, prediction, truth. Models that never reach the target are absent.
    Only counts per number of votes are ordered, at most one per tree of a model.
    """
    share = Fraction(str(target))
    counts = judged.groupBy("model_id", "votes").agg(F.count("*").alias("n"), F.count_if(F.col("prediction") == F.col("truth")).alias("right"))
    clearer = Window.partitionBy("model_id").orderBy(F.desc("votes"))
    counts = counts.select("model_id", "votes", F.sum("n").over(clearer).alias("n"), F.sum("right").over(clearer).alias("right"))
    wide = "decimal(38,0)"
    enough = F.col("right").cast(wide) * F.lit(share.denominator) >= F.col("n").cast(wide) * F.lit(share.numerator)
    return counts.where(enough).groupBy("model_id").agg(F.min("votes").alias("min_votes"))


def triage_predictions(requests: DataFrame, nodes: DataFrame, truth: DataFrame, target: float = 0.85) -> DataFrame:
    """request_id, model_id, prediction, vote_share, min_share, decision of every scored request, and has_truth.

    ``truth`` (request_id, label) tells how clear a model's vote must be for the ``target`` share of its predictions to be right.
    """
    scores = voted_requests(requests, nodes).join(truth.select("request_id", F.col("label").alias("truth")), "request_id", "left")
    scores = cut_lineage(scores)
    trusted = broadcast_if_small(least_votes(scores.where(F.col("truth").isNotNull()), target))
    accepted = F.coalesce(F.col("votes") >= F.col("min_votes"), F.lit(False))
    return scores.join(trusted, "model_id", "left").select(
        "request_id",
        "model_id",
        "prediction",
        (F.col("votes") / F.col("n_trees")).alias("vote_share"),
        (F.col("min_votes") / F.col("n_trees")).alias("min_share"),
        F.when(accepted, "accept").otherwise("review").alias("decision"),
        F.col("truth").isNotNull().alias("has_truth"),
    )
