"""Jobs without a SQL statement: round trips, laws and agreement between jobs that must agree."""

from __future__ import annotations

import glob
import math
import os
import struct

from pyspark.sql import functions as F

from canopy.plans import jobs


def _f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def test_export_labeled_csv_round_trip(spark, small_tables, scratch):
    out = os.path.join(scratch, "csv")
    lines = jobs.export_labeled_csv(spark, small_tables, out=out)
    clean = jobs.clean_rows(spark, small_tables).where("dataset = 'cell_nuclei'")
    codes = {r["label"]: r["code"] for r in jobs.encode_labels(spark, small_tables).where("dataset = 'cell_nuclei'").collect()}
    want = {r["row_key"]: ([_f32(v) for v in r["features"]], codes[r["label"]]) for r in clean.collect()}
    written = [ln for path in glob.glob(os.path.join(out, "csv", "part-*")) for ln in open(path).read().splitlines()]
    assert len(written) == len(want) == lines.count()
    parsed = sorted(([_f32(float(v)) for v in ln.split(",")[:-1]], int(ln.split(",")[-1])) for ln in written)
    assert parsed == sorted(want.values())
    assert not any(ch.isalpha() and ch not in "Ee" for ln in written for ch in ln)


def test_export_labeled_csv_cap_and_digits(spark, small_tables):
    capped = jobs.export_labeled_csv(spark, small_tables, max_rows=7, digits=3).collect()
    assert len(capped) == 7
    assert all(len(v.split(".")[1]) == 3 for r in capped for v in r["line"].split(",")[:-1])


def test_holdout_report_matches_its_predictions(spark, small_tables, scratch):
    out = os.path.join(scratch, "holdout")
    report = jobs.holdout_report(spark, small_tables, out=out).first()
    n = report["n_train"] + report["n_test"]
    assert report["n_test"] == math.floor(n * 0.2)
    preds = spark.read.parquet(os.path.join(out, "test_predictions"))
    assert preds.count() == report["n_test"]
    acc = preds.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert math.isclose(report["test_accuracy"], acc)
    assert spark.read.parquet(os.path.join(out, "nodes")).count() == report["n_nodes"]


def test_compare_models_tree_row_equals_holdout(spark, small_tables):
    rows = {(r["model_kind"], r["split_method"]): r for r in jobs.compare_models(spark, small_tables).collect()}
    assert set(rows) == {("tree", "exact"), ("tree", "histogram"), ("bagging", "exact"), ("forest", "exact"), ("forest", "histogram")}
    hold = jobs.holdout_report(spark, small_tables).first()
    assert rows[("tree", "exact")]["n_nodes"] == hold["n_nodes"]
    assert math.isclose(rows[("tree", "exact")]["test_accuracy"], hold["test_accuracy"])
    assert rows[("forest", "exact")]["n_trees"] == 10 and rows[("tree", "histogram")]["n_trees"] == 1


def test_depth_sweep_laws(spark, small_tables):
    rows = sorted(jobs.depth_sweep(spark, small_tables).collect(), key=lambda r: r["max_depth"])
    assert [r["max_depth"] for r in rows] == list(range(1, 11))
    for a, b in zip(rows, rows[1:]):
        assert a["n_nodes"] <= b["n_nodes"]
        assert a["train_accuracy"] <= b["train_accuracy"] + 1e-12
    hold = jobs.holdout_report(spark, small_tables).first()
    assert rows[6]["n_nodes"] == hold["n_nodes"]
    assert math.isclose(rows[6]["test_accuracy"], hold["test_accuracy"])


def test_forest_size_sweep_laws(spark, small_tables):
    rows = sorted(jobs.forest_size_sweep(spark, small_tables).collect(), key=lambda r: r["n_trees"])
    assert [r["n_trees"] for r in rows] == [1, 5, 10, 20, 50]
    assert all(a["n_nodes"] < b["n_nodes"] for a, b in zip(rows, rows[1:]))
    from canopy.operators import sampling
    from canopy.plans import fitting

    rows_of = jobs.clean_rows(spark, small_tables).where("dataset = 'cell_nuclei'")
    train = sampling.train_test_split(rows_of, 0.2, 42).where(~F.col("is_test"))
    ten = fitting.fit_model(train, model_kind="forest", n_trees=10, max_depth=7, min_samples_leaf=2, feature_subset="sqrt")
    assert ten.count() == rows[2]["n_nodes"]


def test_benchmark_suite_rejects_invalid_configs(spark, small_tables):
    configs = spark.read.parquet(os.path.join(small_tables, "run_configs.parquet"))
    report = {r["config_id"]: r for r in jobs.dataset_benchmark_suite(spark, small_tables).collect()}
    assert set(report) == {r["config_id"] for r in configs.select("config_id").collect()}
    for c in configs.collect():
        r = report[c["config_id"]]
        invalid = c["max_depth"] < 0 or c["min_samples_leaf"] < 1 or c["n_trees"] < 1 or (c["model_kind"] == "tree" and c["n_trees"] != 1)
        fs = c["feature_subset"]
        invalid = invalid or not (fs in ("all", "sqrt") or (fs.isdigit() and int(fs) > 0))
        if invalid:
            assert r["status"] == "invalid_config" and r["n_train"] is None and r["test_accuracy"] is None
        else:
            assert r["status"] == "ok" and r["n_test"] == math.floor((r["n_train"] + r["n_test"]) * c["test_ratio"])


def test_publish_twice_registers_two_equal_models(spark, small_tables, scratch):
    out = os.path.join(scratch, "publish")
    first = jobs.train_and_publish_model(spark, small_tables, model_kind="tree", feature_subset="all", n_trees=1, out=out).first()
    second = jobs.train_and_publish_model(spark, small_tables, model_kind="tree", feature_subset="all", n_trees=1, out=out).first()
    existing = {r["model_id"] for r in spark.read.parquet(os.path.join(small_tables, "models.parquet")).select("model_id").collect()}
    assert first["model_id"] != second["model_id"] and not {first["model_id"], second["model_id"]} & existing
    nodes = spark.read.parquet(os.path.join(out, "tree_nodes"))
    cols = [c for c in nodes.columns if c != "model_id"]
    a = sorted(map(tuple, nodes.where(F.col("model_id") == first["model_id"]).select(*cols).collect()))
    b = sorted(map(tuple, nodes.where(F.col("model_id") == second["model_id"]).select(*cols).collect()))
    assert a == b and len(a) == first["n_nodes"]
    assert spark.read.parquet(os.path.join(out, "registry")).count() == 2


def test_approx_distinct_within_five_percent(spark, small_tables):
    exact = jobs.feature_profile(spark, small_tables).select("dataset", "feature", "n_distinct")
    approx = jobs.approx_feature_distinct(spark, small_tables)
    both = exact.join(approx, ["dataset", "feature"]).collect()
    assert both and all(abs(r["approx_distinct"] - r["n_distinct"]) <= 0.05 * r["n_distinct"] for r in both)


def test_approx_quantile_edges_rank_error(spark, small_tables):
    edges = jobs.approx_quantile_bin_edges(spark, small_tables)
    values = jobs.clean_rows(spark, small_tables).select("dataset", F.posexplode("features").alias("feature", "v")).select(
        "dataset", F.col("feature").cast("int"), F.col("v").cast("double").alias("v")
    )
    n = values.groupBy("dataset", "feature").agg(F.count("*").alias("n"))
    ranks = edges.join(values, ["dataset", "feature"]).groupBy("dataset", "feature", "bin", "upper_edge").agg(
        F.count_if(F.col("v") < F.col("upper_edge")).alias("below"), F.count_if(F.col("v") <= F.col("upper_edge")).alias("upto")
    )
    for r in ranks.join(n, ["dataset", "feature"]).collect():
        target = math.ceil((r["bin"] + 1) / 32 * r["n"])
        slack = 0.001 * r["n"] + 1
        assert r["below"] + 1 - slack <= target <= r["upto"] + slack, r


def test_forest_votes_sum_to_tree_count(spark, small_tables):
    votes = jobs.forest_votes(spark, small_tables).groupBy("request_id").agg(F.sum("votes").alias("v"), F.max("votes").alias("top"))
    preds = jobs.predict_forest(spark, small_tables).where("ok")
    trees = jobs.leaf_assignment(spark, small_tables).agg(F.countDistinct("tree_id")).first()[0]
    joined = votes.join(preds, "request_id").collect()
    assert joined and all(r["v"] == trees and r["top"] == r["votes"] for r in joined)
