"""Scoring gives the same result whether the models fit one broadcast block or many, and carries no model through the rows."""

from __future__ import annotations

from canopy.operators import scoring
from canopy.plans import jobs


def test_one_block_and_many_blocks_agree(spark, small_tables, monkeypatch):
    whole = {tuple(r) for r in jobs.batch_score_requests(spark, small_tables).collect()}
    monkeypatch.setattr(scoring, "BLOCK_MAX_NODES", 1000)
    nodes = spark.read.parquet(f"{small_tables}/tree_nodes.parquet")
    assert 1 < len(scoring.tree_blocks(nodes)) < 100
    in_blocks = {tuple(r) for r in jobs.batch_score_requests(spark, small_tables).collect()}
    assert whole == in_blocks and len(whole) > 0


def test_large_forests_walk_a_batch_in_parts(spark, small_tables, monkeypatch):
    whole = {tuple(r) for r in jobs.forest_votes(spark, small_tables).collect()}
    monkeypatch.setattr(scoring, "WALK_MAX_PAIRS", 50)
    assert whole == {tuple(r) for r in jobs.forest_votes(spark, small_tables).collect()}


def test_no_table_without_nodes_fails(spark, small_tables):
    nodes = spark.read.parquet(f"{small_tables}/tree_nodes.parquet").limit(0)
    requests = spark.read.parquet(f"{small_tables}/score_requests.parquet")
    assert {r["status"] for r in scoring.batch_score(requests, nodes).select("status").distinct().collect()} == {"unknown_model"}
