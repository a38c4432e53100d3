"""Keyed tables end equal whether batches are merged at once, in any order, or twice."""

from __future__ import annotations

import os

import pytest

from canopy.plans import jobs


@pytest.mark.parametrize("job, table", [(jobs.merge_outcomes, "outcomes"), (jobs.upsert_predictions, "score_requests")])
def test_merging_in_any_order_or_twice(spark, small_tables, scratch, job, table):
    rows = spark.read.parquet(f"{small_tables}/{table}.parquet")
    folders = []
    for part in range(2):
        folder = os.path.join(scratch, f"part{part}")
        for name in ("outcomes", "score_requests", "tree_nodes"):
            full = spark.read.parquet(f"{small_tables}/{name}.parquet")
            (rows.where(f"request_id % 2 = {part}") if name == table else full).write.parquet(f"{folder}/{name}.parquet")
        folders.append(folder)
    want = {tuple(r) for r in job(spark, small_tables).collect()}
    out = os.path.join(scratch, "out")
    for folder in (folders[1], folders[0], folders[1]):
        merged = job(spark, folder, out=out)
    assert {tuple(r) for r in merged.collect()} == want and want
