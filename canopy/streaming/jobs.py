"""Streaming jobs over the Parquet tables.

Every job takes (spark, folder) like the batch jobs, plus ``out``: the folder
that holds its checkpoints and tables (by default a fresh folder under the
session's checkpoint dir). A run processes everything that has arrived
(``availableNow``) and returns the job's current result table; running again
with the same ``out`` resumes from the saved progress.

Two exactly-once patterns are used:

* a stateless or deduplicating stream written to a Parquet file sink, whose
  commit log makes every micro-batch land once;
* ``foreachBatch`` appending each micro-batch under its ``batch_id`` with an
  attempt id, then recording the attempt in a commit table. Readers take one
  committed attempt per batch, so a batch replayed after a failure is counted
  once and nothing is ever deleted. Keyed tables read such a log
  merge-on-read: the latest version per key, or the sum of per-batch deltas.

Tables rebuilt at the end of a run are written to a fresh folder under
``out``/runs, and the returned DataFrame reads that folder.
"""

from __future__ import annotations

import uuid

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.columns import hour_start_utc
from canopy.operators import binning, curate, outcomes, scoring
from canopy.plans.session import broadcast_if_small, cut_lineage, work_folder
from canopy.sources import csv_lines
from canopy.sources.tables import path_exists, read_table
from canopy.streaming.sources import run_available, stream_table

# An outcome counts only within this long after its request.
OUTCOME_WINDOW_DAYS = 14
# Hourly prediction counts accept a request up to this long after its window ends.
COUNT_LATENESS_HOURS = 24
# Files are spread over this many buckets in the CSV line log, so a micro-batch
# rereads only the buckets of the files it touched.
LINE_LOG_BUCKETS = 256


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return (out or work_folder(spark, name)).rstrip("/")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Append one micro-batch's rows under ``batch_id=<id>`` with a fresh attempt id, then commit the attempt."""
    attempt = uuid.uuid4().hex
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .withColumn("attempt", F.lit(attempt))
        .write.mode("append")
        .partitionBy("batch_id", *partition_by)
        .parquet(path)
    )
    df.sparkSession.createDataFrame([(int(batch_id), attempt)], "batch_id bigint, attempt string").write.mode("append").parquet(
        f"{path}_commits"
    )


def read_committed(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of one committed attempt per batch (the smallest attempt id), or None before the first commit."""
    if not path_exists(spark, f"{path}_commits"):
        return None
    chosen = spark.read.parquet(f"{path}_commits").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(path).join(broadcast_if_small(chosen), ["batch_id", "attempt"]).drop("attempt")


def _log_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    log = read_committed(spark, path)
    return None if log is None else log.where(F.col("batch_id") < batch_id)


def _run_folder(out: str, name: str) -> str:
    """A fresh folder for a table rebuilt by this run."""
    return f"{out}/runs/{uuid.uuid4().hex[:12]}/{name}"


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``log`` from the largest batch_id of their key (the key's current version)."""
    newest = log.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, [*keys, "batch_id"]).drop("batch_id")


def _fixed_table(spark: SparkSession, path: str, build) -> DataFrame:
    """A table computed once before the stream starts and reused on every restart."""
    if not path_exists(spark, path):
        build().write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- scoring streams


def _models(spark: SparkSession, folder: str) -> list[Broadcast]:
    return scoring.tree_blocks(read_table(spark, folder, "tree_nodes").where(F.col("model_id").isNotNull()))


def _scored(requests: DataFrame, trees: list[Broadcast]) -> DataFrame:
    return scoring.score_status(scoring.score_with(requests, trees))


def stream_score_requests(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """request_id, model_id, prediction, status of every request, scored once per request_id as requests stream in.

    Retries are dropped by a stateful dedup on request_id (kept without a time
    bound, since a retry may come arbitrarily late); every micro-batch is scored
    with the broadcast models; the Parquet file sink, partitioned by status,
    writes predictions and rejected requests exactly once.
    """
    out = _out(spark, out, "stream-scores")
    trees = _models(spark, folder)
    requests = stream_table(spark, folder, "score_requests", max_files_per_trigger).dropDuplicates(["request_id"])
    scored = _scored(requests, trees).select("request_id", "model_id", F.col("prediction").cast("int"), "status")
    run_available(scored.writeStream.format("parquet").partitionBy("status").outputMode("append"), f"{out}/_progress/scores", f"{out}/scores")
    return spark.read.parquet(f"{out}/scores").select("request_id", "model_id", "prediction", "status")


def stream_prediction_counts(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """model_id, window_start, prediction, n: ok predictions per UTC hour of request time.

    A request counts when it arrives at most 24 hours after its hour ends. That depends on
    the request alone, so files may be read late, backfilled or out of order: no watermark
    drops their rows, and request ids are remembered without a time bound. Requests that
    come too late to count are not remembered. Each micro-batch adds its counts as a
    delta; the table is the sum of the deltas.
    """
    out = _out(spark, out, "stream-counts")
    trees = _models(spark, folder)
    start = hour_start_utc(F.col("requested_at"))
    in_time = F.col("received_at") <= start + F.expr(f"INTERVAL {COUNT_LATENESS_HOURS + 1} HOURS")
    requests = stream_table(spark, folder, "score_requests", max_files_per_trigger).where(in_time).dropDuplicates(["request_id"])
    scored = _scored(requests, trees).where(F.col("status") == "ok").select("model_id", "prediction", "requested_at")
    deltas = f"{out}/deltas"

    def add_counts(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("model_id", start.alias("window_start"), F.col("prediction").cast("int").alias("prediction")).agg(
            F.count("*").alias("n")
        )
        write_batch(counts, deltas, batch_id)

    run_available(scored.writeStream.foreachBatch(add_counts), f"{out}/_progress/counts")
    log = read_committed(spark, deltas)
    if log is None:
        return spark.createDataFrame([], "model_id bigint, window_start timestamp, prediction int, n bigint")
    return (
        log.groupBy("model_id", "window_start", "prediction")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def stream_accuracy_monitor(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """model_id, day, n_requests, n_rejected, n_labelled, n_correct, accuracy from two streams.

    Requests are scored as they arrive and outcomes kept as they arrive, each in
    its own exactly-once file sink, so neither stream holds state and nothing is
    dropped for being late. After each run the daily table is computed from the
    two: an outcome counts when it was labelled at most 14 days after its request,
    and the latest counted one is the truth, as in the batch monitor.
    """
    out = _out(spark, out, "stream-monitor")
    scored = _scored(stream_table(spark, folder, "score_requests", max_files_per_trigger), _models(spark, folder)).select(
        "request_id", "model_id", "requested_at", F.col("prediction").cast("int"), "status"
    )
    run_available(scored.writeStream.format("parquet").outputMode("append"), f"{out}/_progress/requests", f"{out}/requests")
    labelled = stream_table(spark, folder, "outcomes", max_files_per_trigger).where(F.col("label").isNotNull())
    run_available(labelled.writeStream.format("parquet").outputMode("append"), f"{out}/_progress/outcomes", f"{out}/outcomes")

    requests = spark.read.schema(scored.schema).parquet(f"{out}/requests").dropDuplicates(["request_id"])
    in_time = F.expr(f"labelled_at <= requested_at + INTERVAL {OUTCOME_WINDOW_DAYS} DAYS")
    counted = (
        spark.read.schema(labelled.schema)
        .parquet(f"{out}/outcomes")
        .dropDuplicates(["outcome_id"])
        .join(requests.select("request_id", "requested_at"), "request_id")
        .where(in_time)
    )
    daily = outcomes.accuracy_monitor_daily(outcomes.scored_with_truth(requests, outcomes.latest_outcome(counted)))
    daily_path = _run_folder(out, "daily")
    daily.write.parquet(daily_path)
    return spark.read.parquet(daily_path)


# ---------------------------------------------------------------- curation streams


def _widths(spark: SparkSession, folder: str, out: str, widths: DataFrame | None) -> DataFrame:
    """Dataset widths fixed before the stream starts: as given, or as the batch curation computes them over the table."""
    examples = read_table(spark, folder, "examples")
    return _fixed_table(spark, f"{out}/widths", lambda: widths if widths is not None else curate.dataset_widths(curate.latest_versions(examples)))


def stream_curate_examples(
    spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None, widths: DataFrame | None = None
) -> DataFrame:
    """dataset, row_key, example_id, status, label, n_features of the current version of every row, as examples stream in.

    Each micro-batch writes the latest version per (dataset, row_key) it holds
    to a versions log; the keyed table is the latest version over the log
    (observed_at, then example_id), so repeats and replays change nothing.
    After each run the clean and quarantined tables are published under ``out``.
    ``widths`` (dataset, width) fixes the widths; by default they come from the
    examples table as it stands when the stream first starts.
    """
    out = _out(spark, out, "stream-curate")
    widths = _widths(spark, folder, out, widths)
    versions = f"{out}/versions"

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(curate.latest_versions(batch), versions, batch_id)

    run_available(stream_table(spark, folder, "examples", max_files_per_trigger).writeStream.foreachBatch(merge), f"{out}/_progress/versions")
    current = curate.latest_versions(read_committed(spark, versions).drop("batch_id"))
    table = cut_lineage(
        curate.classify_rows(current, widths).withColumn("n_features", F.when(F.col("features").isNotNull(), F.size("features")).cast("int"))
    )
    clean = table.where(F.col("status") == curate.STATUS_CLEAN)
    published = _run_folder(out, "")
    clean.select("dataset", "row_key", "features", F.col("label").cast("int")).write.partitionBy("dataset").parquet(f"{published}clean")
    table.where(F.col("status") != curate.STATUS_CLEAN).select(
        "dataset", "row_key", "example_id", "features", "label", F.col("status").alias("reason")
    ).write.parquet(f"{published}quarantine")
    return table.select("dataset", "row_key", "example_id", "status", F.col("label").cast("int"), "n_features")


def stream_class_histogram(
    spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None, edges: DataFrame | None = None
) -> DataFrame:
    """dataset, feature, bin, label, n: class counts per equal-width bin, kept current as examples stream in.

    Edges are fixed before the stream starts (equal-width over the clean rows)
    and give each dataset's width. A micro-batch finds, for the keys it
    touches, the stored version and the new winner; when they differ it emits
    -1 for the old row's bins (if it was clean) and +1 for the new one's. The
    histogram is the sum of these deltas, so a replaced version stops counting.
    ``edges`` (dataset, feature, bin, upper_edge) fixes the edges; by default
    they come from the examples table as it stands when the stream first starts.
    """
    out = _out(spark, out, "stream-histogram")
    examples = read_table(spark, folder, "examples")
    given = edges
    edges = _fixed_table(
        spark, f"{out}/edges", lambda: given if given is not None else binning.uniform_bin_edges(curate.clean_examples(examples))
    )
    widths = cut_lineage(edges.groupBy("dataset").agg((F.max("feature") + 1).cast("int").alias("width")))
    edge_arr = cut_lineage(binning.edge_arrays(edges))
    edge_side = broadcast_if_small(edge_arr)
    versions, deltas = f"{out}/versions", f"{out}/deltas"
    keys = ["dataset", "row_key"]

    def contributions(rows: DataFrame, sign: int) -> DataFrame:
        clean = curate.classify_rows(rows, widths).where(F.col("status") == curate.STATUS_CLEAN)
        binned = clean.join(edge_side, "dataset").select(
            "dataset",
            F.col("label").cast("int").alias("label"),
            F.posexplode(F.transform("features", lambda x, i: binning.bin_of(x, F.get(F.col("edges"), i)))).alias("feature", "bin"),
        )
        return binned.select("dataset", F.col("feature").cast("int"), F.col("bin").cast("int"), "label", F.lit(sign).alias("d"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        winners = cut_lineage(curate.latest_versions(batch))
        before = _log_before(spark_, versions, batch_id)
        if before is None:
            stored = winners.where(F.lit(False))
        else:
            stored = curate.latest_versions(before.drop("batch_id").join(winners.select(*keys), keys, "left_semi"))
        new = curate.latest_versions(stored.unionByName(winners))
        changed = new.join(stored.select(*keys, F.col("example_id").alias("_old")), keys, "left").where(
            F.col("_old").isNull() | (F.col("_old") != F.col("example_id"))
        )
        replaced = stored.join(changed.select(*keys), keys, "left_semi")
        delta = (
            contributions(changed.drop("_old"), 1)
            .unionByName(contributions(replaced, -1))
            .groupBy("dataset", "feature", "bin", "label")
            .agg(F.sum("d").cast("bigint").alias("n"))
            .where(F.col("n") != 0)
        )
        write_batch(delta, deltas, batch_id)
        write_batch(winners, versions, batch_id)
        winners.unpersist()

    run_available(stream_table(spark, folder, "examples", max_files_per_trigger).writeStream.foreachBatch(merge), f"{out}/_progress/histogram")
    log = read_committed(spark, deltas)
    if log is None:
        return spark.createDataFrame([], "dataset string, feature int, bin int, label int, n bigint")
    return (
        log.groupBy("dataset", "feature", "bin", "label")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .where(F.col("n") > 0)
    )


# ---------------------------------------------------------------- CSV stream


def stream_load_labeled_csv(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """file_name, ok, n_rows, n_features, first_bad_line of every file, as raw lines stream in.

    Each micro-batch appends its lines to a line log bucketed by file, then
    re-parses every file it touched from all of that file's logged lines
    (reading only those buckets) and writes the files' report rows and
    prepared rows under its batch_id. A file's current outcome is the one from
    the last batch that touched it, so a file that grows is re-judged, and a
    replayed batch replaces its own rows: no file is reported twice and no
    prepared row is written twice. The prepared rows of each file's current
    outcome are written to a fresh folder under ``out``/runs after each run.
    """
    out = _out(spark, out, "stream-csv")
    lines_log, reports, prepared_log = f"{out}/lines", f"{out}/reports", f"{out}/prepared"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        lines = batch.select("file_name", "line_no", "line", F.pmod(F.xxhash64("file_name"), F.lit(LINE_LOG_BUCKETS)).alias("file_bucket"))
        write_batch(lines, lines_log, batch_id, ("file_bucket",))
        touched = cut_lineage(lines.select("file_name", "file_bucket").distinct())
        buckets = [int(r[0]) for r in touched.select("file_bucket").distinct().collect()]
        history = (
            read_committed(spark_, lines_log)
            .where((F.col("batch_id") <= batch_id) & F.col("file_bucket").isin(buckets))
            .join(touched.select("file_name"), "file_name", "left_semi")
        )
        report, prepared = csv_lines.parse_labeled_lines(history.select("file_name", "line_no", "line"))
        write_batch(report, reports, batch_id)
        write_batch(prepared, prepared_log, batch_id)
        touched.unpersist()

    run_available(stream_table(spark, folder, "raw_lines", max_files_per_trigger).writeStream.foreachBatch(ingest), f"{out}/_progress/lines")
    report_log = read_committed(spark, reports)
    if report_log is None:
        return spark.createDataFrame([], "file_name string, ok boolean, n_rows bigint, n_features int, first_bad_line bigint")
    current = latest_per_key(report_log, ["file_name"])
    last = report_log.groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
    prepared = read_committed(spark, prepared_log)
    if prepared is not None:
        prepared.join(last, ["file_name", "batch_id"]).drop("batch_id").write.parquet(_run_folder(out, "prepared"))
    return current.select(*csv_lines.REPORT_COLUMNS)
