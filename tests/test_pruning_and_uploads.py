"""Pruning against labelled rows, out-of-bag accuracy and predictions for uploaded files."""

from __future__ import annotations

from pyspark.sql import functions as F

from canopy.operators.drift import request_drift
from canopy.operators.scoring import score_rows
from canopy.plans import jobs
from tests.helpers import labelled


def pruned_by_recursion(tree, rows):
    """Node ids kept and which of them are leaves, for {node_id: node} and [(features, label)]."""
    leaves = set()

    def errors(node, own):
        wrong = sum(label != node["label"] for _, label in own)
        if not node["is_leaf"]:
            left = [r for r in own if r[0][node["feature"]] <= node["threshold"]]
            right = [r for r in own if not r[0][node["feature"]] <= node["threshold"]]
            below = errors(tree[node["left_child"]], left) + errors(tree[node["right_child"]], right)
            if own and wrong > below:
                return below
        leaves.add(node["node_id"])
        return wrong

    errors(tree[0], rows)
    kept, waiting = {}, [0]
    while waiting:
        node = tree[waiting.pop()]
        kept[node["node_id"]] = node["node_id"] in leaves
        if not kept[node["node_id"]]:
            waiting += [node["left_child"], node["right_child"]]
    return kept


CONFIGS = (
    "config_id int, dataset string, model_kind string, split_method string, feature_subset string, "
    "n_trees int, max_depth int, min_samples_leaf int, n_bins int, test_ratio double, seed bigint"
)


def test_tuning_scores_every_row_once_and_publishes_the_winner(spark, small_tables, scratch):
    report = {r["config_id"]: r for r in jobs.tune_and_publish_model(spark, small_tables, out=scratch).collect()}
    n_rows = jobs.clean_rows(spark, small_tables).where("dataset = 'cell_nuclei'").count()
    assert report and {r["n_rows"] for r in report.values()} == {n_rows}
    (winner,) = (r for r in report.values() if r["is_winner"])
    assert (-winner["n_correct"], winner["config_id"]) == min((-r["n_correct"], r["config_id"]) for r in report.values())
    config = spark.read.parquet(f"{small_tables}/run_configs.parquet").where(F.col("config_id") == winner["config_id"]).first()
    registered = spark.read.parquet(f"{scratch}/registry").first()
    assert all(registered[c] == config[c] for c in ("dataset", "model_kind", "split_method", "n_trees", "max_depth", "seed"))
    assert registered["status"] == "active"
    assert {r["model_id"] for r in spark.read.parquet(f"{scratch}/tree_nodes").collect()} == {registered["model_id"]}


def test_drift_of_one_feature(spark):
    """Hand-worked: half of the clean rows lie in the first bin and half in the last; all requests in the last."""
    clean = labelled(spark, [0, 0, 1, 1], [0, 0, 1, 1])
    requests = spark.createDataFrame(
        [(1, 7, [9.0]), (1, 7, [9.0]), (2, 7, [1.0]), (3, 7, [float("nan")]), (4, 7, None), (5, 8, [0.0])], "request_id bigint, model_id bigint, features array<float>"
    ).withColumn("requested_at", F.lit("2026-03-04 05:00:00").cast("timestamp"))
    models = spark.createDataFrame([(7, "d")], "model_id bigint, dataset string")
    (row,) = request_drift(requests, models, clean).collect()
    assert (str(row["week"]), row["n_values"], row["n_missing"], row["drift"]) == ("2026-03-02", 2, 2, 0.5)
