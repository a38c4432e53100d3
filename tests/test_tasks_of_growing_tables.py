"""Tables that grow in the step that follows keep their partitions, however small they are when they are shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from canopy.operators import binning, curate, splits
from canopy.sources.tables import read_table
from tests.helpers import labelled


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_clean_rows_are_not_gathered_in_few_tasks(spark, small_tables):
    clean = curate.clean_examples(read_table(spark, small_tables, "examples"))
    assert clean.select(F.spark_partition_id()).distinct().count() == _partitions(spark)


def test_split_sweeps_state_their_tasks(spark):
    most = _partitions(spark)
    assert splits.sweep_tasks(spark, None) == most
    assert splits.sweep_tasks(spark, 10**9) == most
    assert splits.sweep_tasks(spark, 1) == 1


def test_quantile_counts_are_dealt_by_value_chunk(spark):
    edges = binning.quantile_bin_edges(labelled(spark, [1.0, 2.0, 3.0, 4.0], [0, 1, 0, 1]), 2)
    plan = edges._jdf.queryExecution().analyzed().toString()
    assert any("RepartitionByExpression" in line and "_chunk" in line and line.rstrip().endswith(f", {_partitions(spark)}") for line in plan.splitlines())
    assert [r["upper_edge"] for r in edges.orderBy("bin").collect()] == [2.5, 4.0]
