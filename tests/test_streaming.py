"""Streams fed in arrival-ordered parts, stopped and restarted, must end equal to the batch jobs."""

from __future__ import annotations

import datetime
import glob
import os
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from canopy.functions.columns import hour_start_utc
from canopy.plans import jobs
from canopy.streaming import jobs as streams

ARRIVAL = {"score_requests": "received_at", "outcomes": "labelled_at", "examples": "loaded_at", "raw_lines": "received_at"}
PARTS = 3


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v


def _rows(df, cols=None):
    return Counter(tuple(_hashable(v) for v in r) for r in (df.select(*cols) if cols else df).collect())


def _with_wrong_clocks(table):
    """The first request to arrive is dated 90 days ahead, the last one 40 days back (made up for the test)."""
    ids, times = table["request_id"], table["requested_at"]
    for row, days in ((0, 90), (table.num_rows - 1, -40)):
        moved = pc.add(times, pa.scalar(datetime.timedelta(days=days), pa.duration("us")))
        times = pc.if_else(pc.equal(ids, ids[row]), moved, times)
    return table.set_column(table.schema.get_field_index("requested_at"), "requested_at", times.cast(table.schema.field("requested_at").type))


@pytest.fixture()
def parted(small_tables, tmp_path):
    """Two copies of the small tables: ``first`` holds the first arrival-ordered part of each streamed table, ``full`` all parts."""
    root = tmp_path
    first, full = root / "first", root / "full"
    for target in (first, full):
        target.mkdir()
        for name in ("tree_nodes", "models"):
            shutil.copy(os.path.join(small_tables, f"{name}.parquet"), target / f"{name}.parquet")
    for name, order in ARRIVAL.items():
        table = pq.read_table(os.path.join(small_tables, f"{name}.parquet"))
        table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
        if name == "score_requests":
            table = _with_wrong_clocks(table)
        step = -(-table.num_rows // PARTS)
        for target, parts in ((first, 1), (full, PARTS)):
            folder = target / f"{name}.parquet"
            folder.mkdir()
            for i in range(parts):
                pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")
    return str(first), str(full)


def _restarted(spark, parted, job, scratch, **kw):
    """Run ``job`` on the first part, then again with the same progress folder once all parts have arrived."""
    return _resume(spark, parted, job, scratch, **kw)[1]


def _switch(parted, out):
    """Make the ``first`` folder hold all parts, as if the remaining files had arrived."""
    first, full = parted
    for name in ARRIVAL:
        for part in sorted(os.listdir(os.path.join(full, f"{name}.parquet"))):
            dst = os.path.join(first, f"{name}.parquet", part)
            if not os.path.exists(dst):
                shutil.copy(os.path.join(full, f"{name}.parquet", part), dst)


def _resume(spark, parted, job, scratch, **kw):
    first, _ = parted
    out = os.path.join(scratch, "out")
    partial = job(spark, first, out=out, max_files_per_trigger=1, **kw).count()
    _switch(parted, out)
    return partial, job(spark, first, out=out, max_files_per_trigger=1, **kw)


def test_stream_score_requests_restart(spark, parted, scratch):
    _, full = parted
    partial, got = _resume(spark, parted, streams.stream_score_requests, scratch)
    want = jobs.batch_score_requests(spark, full)
    assert 0 < partial < want.count()
    assert _rows(got, want.columns) == _rows(want)


def test_prediction_counts_do_not_depend_on_file_order(spark, parted, scratch):
    full = parted[1]
    files = sorted(glob.glob(os.path.join(full, "score_requests.parquet", "*.parquet")))
    found = []
    for name, order in (("forward", files), ("backward", files[::-1])):
        # File streams read the oldest files first.
        for age, file in enumerate(order):
            os.utime(file, (1_700_000_000 + 60 * age,) * 2)
        found.append(_rows(streams.stream_prediction_counts(spark, full, os.path.join(scratch, name), max_files_per_trigger=1)))
    assert found[0] == found[1] and found[0]


def test_stream_prediction_counts_matches_batch(spark, parted, scratch):
    _, full = parted
    got = _restarted(spark, parted, streams.stream_prediction_counts, scratch)
    req = spark.read.parquet(os.path.join(full, "score_requests.parquet")).dropDuplicates(["request_id"])
    scores = jobs.batch_score_requests(spark, full).where("status = 'ok'").join(req.select("request_id", "requested_at", "received_at"), "request_id")
    start = hour_start_utc(F.col("requested_at"))
    want = (
        scores.where(F.col("received_at") <= start + F.expr("INTERVAL 25 HOURS"))
        .groupBy("model_id", start.alias("window_start"), "prediction")
        .agg(F.count("*").alias("n"))
    )
    assert _rows(got, want.columns) == _rows(want)


def test_stream_curate_examples_restart(spark, parted, scratch):
    _, full = parted
    from canopy.operators import curate

    widths = curate.dataset_widths(curate.latest_versions(spark.read.parquet(os.path.join(full, "examples.parquet"))))
    got = _restarted(spark, parted, streams.stream_curate_examples, scratch, widths=widths)
    want = jobs.curate_examples(spark, full)
    assert _rows(got, want.columns) == _rows(want)


def test_stream_class_histogram_restart(spark, parted, scratch):
    _, full = parted
    edges = jobs.uniform_bin_edges(spark, full)
    got = _restarted(spark, parted, streams.stream_class_histogram, scratch, edges=edges)
    want = jobs.class_histogram(spark, full)
    assert _rows(got, want.columns) == _rows(want)


def test_stream_load_labeled_csv_restart(spark, parted, scratch):
    _, full = parted
    out = os.path.join(scratch, "out")
    got = _restarted(spark, parted, streams.stream_load_labeled_csv, scratch)
    want = jobs.load_labeled_csv(spark, full, out=os.path.join(scratch, "batch"))
    assert _rows(got, want.columns) == _rows(want)
    runs = sorted(glob.glob(os.path.join(out, "runs", "*", "prepared")), key=os.path.getmtime)
    prepared = spark.read.parquet(runs[-1])
    batch_prepared = spark.read.parquet(os.path.join(scratch, "batch", "prepared"))
    assert _rows(prepared, batch_prepared.columns) == _rows(batch_prepared)


def test_replayed_batch_is_read_once(spark, scratch):
    path = os.path.join(scratch, "log")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    streams.write_batch(batch, path, 0)
    streams.write_batch(batch, path, 0)
    streams.write_batch(batch.limit(1), path, 1)
    log = streams.read_committed(spark, path)
    assert sorted((r["batch_id"], r["k"]) for r in log.collect()) == [(0, 1), (0, 2), (1, 1)]
