"""Keyed-hash sampling: exact sizes, and the same draws under any partitioning or tree count."""

from __future__ import annotations

from pyspark.sql import functions as F

from canopy.operators import sampling
from tests.helpers import labelled


def _rows(spark, n=500):
    a = labelled(spark, [0.0] * n, [i % 3 for i in range(n)], dataset="a")
    b = labelled(spark, [0.0] * (n // 5), [i % 2 for i in range(n // 5)], dataset="b")
    return a.unionByName(b)


def test_split_is_layout_independent(spark):
    df = _rows(spark)
    one = {(r["dataset"], r["row_key"], r["is_test"]) for r in sampling.train_test_split(df.coalesce(1), 0.2, 7).collect()}
    many = {(r["dataset"], r["row_key"], r["is_test"]) for r in sampling.train_test_split(df.repartition(9).orderBy(F.rand(3)), 0.2, 7).collect()}
    assert one == many
    assert sum(1 for d, _, t in one if t and d == "a") == 100 and sum(1 for d, _, t in one if t and d == "b") == 20


def test_split_of_one_dataset_ignores_the_others(spark):
    df = _rows(spark)
    alone = {(r["row_key"], r["is_test"]) for r in sampling.train_test_split(df.where("dataset = 'a'"), 0.2, 7).collect()}
    together = {(r["row_key"], r["is_test"]) for r in sampling.train_test_split(df, 0.2, 7).where("dataset = 'a'").collect()}
    assert alone == together


def test_cap_rows_sizes(spark):
    df = _rows(spark)
    counts = {r["dataset"]: r["count"] for r in sampling.cap_rows(df, 60, 42).groupBy("dataset").count().collect()}
    assert counts == {"a": 60, "b": 60}
    assert sampling.cap_rows(df, 1000, 42).count() == df.count()


def test_bootstrap_sums_and_prefix(spark):
    df = _rows(spark).select("dataset", "row_key")
    five = sampling.bootstrap_weights(df.repartition(5), 5, 42)
    sums = {(r["dataset"], r["tree_id"]): r["s"] for r in five.groupBy("dataset", "tree_id").agg(F.sum("weight").alias("s")).collect()}
    assert all(v == (500 if d == "a" else 100) for (d, _), v in sums.items()) and len(sums) == 10
    two = sampling.bootstrap_weights(df.coalesce(1), 2, 42)
    pick = lambda w: {(r["dataset"], r["tree_id"], r["row_key"], r["weight"]) for r in w.collect()}
    assert pick(two) == pick(five.where("tree_id < 2"))
    distinct_share = five.where("dataset = 'a' AND tree_id = 0").count() / 500
    assert 0.55 < distinct_share < 0.72


def test_draws_are_dealt_out_and_never_broadcast(spark):
    df = _rows(spark).select("dataset", "row_key")
    draws = sampling._draws(sampling._indexed(df, 6, 42, ["dataset"]), ["dataset"])
    assert draws.select(F.spark_partition_id()).distinct().count() > 1
    for sample in (sampling.bootstrap_weights(df, 6, 42), sampling.bootstrap_members(df, 6, 42)):
        assert "rightHint=(strategy=merge)" in sample._jdf.queryExecution().optimizedPlan().toString()
