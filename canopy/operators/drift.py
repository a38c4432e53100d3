"""Input drift: how far the feature values sent to a model have moved from its dataset's labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.columns import day_utc
from canopy.operators.binning import bin_of, class_histogram, edge_arrays, uniform_bin_edges
from canopy.operators.scoring import unique_requests
from canopy.plans.session import broadcast_if_small, cut_lineage


def request_drift(requests: DataFrame, models: DataFrame, clean: DataFrame) -> DataFrame:
    """model_id, week, feature, n_values, n_missing, drift: requests to ``models`` (model_id, dataset) against ``clean`` rows.

    Drift is the total variation distance between the bins of a week's finite values and those
    of the clean rows: the share of values that would have to move for both to be alike. Requests
    are counted per bin before they are shuffled.
    """
    edges = cut_lineage(uniform_bin_edges(clean))
    in_bin = class_histogram(clean, edges=edges).groupBy("dataset", "feature", "bin").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("dataset", "feature"))
    usual = in_bin.select("dataset", "feature", "bin", share.alias("usual"))

    day = day_utc(F.col("requested_at"))
    mine = unique_requests(requests.join(broadcast_if_small(models.select("model_id", "dataset")), "model_id"))
    mine = mine.withColumn("week", F.date_sub(day, F.weekday(day))).join(broadcast_if_small(edge_arrays(edges)), "dataset")

    def bin_if_finite(own_edges, feature):
        value = F.get(F.col("features"), feature)
        return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), bin_of(value, own_edges))

    counts = (
        mine.select("model_id", "dataset", "week", F.posexplode(F.transform("edges", bin_if_finite)).alias("feature", "bin"))
        .groupBy("model_id", "dataset", "week", "feature", "bin")
        .agg(F.count("*").alias("n"))
    )
    one_feature = ["model_id", "dataset", "week", "feature"]
    n_values = F.sum(F.when(F.col("bin").isNotNull(), F.col("n"))).over(Window.partitionBy(*one_feature))
    shares = counts.withColumn("now", F.col("n") / n_values).join(usual, ["dataset", "feature", "bin"], "left")
    excess = F.when(F.col("bin").isNotNull(), F.greatest(F.col("now") - F.coalesce("usual", F.lit(0.0)), F.lit(0.0)))
    per_feature = shares.groupBy(*one_feature).agg(
        F.coalesce(F.sum(F.when(F.col("bin").isNotNull(), F.col("n"))), F.lit(0)).alias("n_values"),
        F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"),
        F.sum(excess).alias("drift"),
    )
    drift = F.when(F.col("drift") > 1, 1.0).otherwise(F.col("drift"))  # a sum of shares may round above 1
    return per_feature.select("model_id", "week", F.col("feature").cast("int").alias("feature"), "n_values", "n_missing", drift.alias("drift"))
