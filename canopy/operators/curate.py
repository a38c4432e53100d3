"""Curation of loaded examples: latest version per row, dataset width, quarantine reasons.

One shuffle on (dataset, row_key) picks the latest version of each row; exact
re-deliveries of an example_id are identical, so the same pick collapses them.
The dataset width is a small per-dataset aggregate joined back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.columns import bad_value
from canopy.plans.session import dealt

STATUS_CLEAN = "clean"


def latest_versions(examples: DataFrame) -> DataFrame:
    """One row per (dataset, row_key): the version with the latest observed_at, ties to the larger example_id.

    ``dataset`` is never null. Saying so here gives the rows and the widths
    computed from them the same plan, so that they share one scan and one shuffle.
    """
    ordering = F.struct("observed_at", "example_id")
    payload = F.struct("example_id", "features", "label", "observed_at", "loaded_at")
    return (
        dealt(examples.where(F.col("dataset").isNotNull()), "dataset", "row_key")
        .groupBy("dataset", "row_key")
        .agg(F.max_by(payload, ordering).alias("v"))
        .select("dataset", "row_key", "v.*")
    )


def dataset_widths(kept: DataFrame) -> DataFrame:
    """Most frequent non-null features length per dataset, the smaller on ties."""
    return (
        kept.where(F.col("features").isNotNull())
        .groupBy("dataset", F.size("features").alias("w"))
        .agg(F.count("*").alias("c"))
        .groupBy("dataset")
        .agg(F.min_by("w", F.struct(-F.col("c"), F.col("w"))).alias("width"))
    )


def classify_rows(kept: DataFrame, widths: DataFrame) -> DataFrame:
    """Attach width and status ('clean' or the first quarantine reason) to kept rows."""
    status = (
        F.when(F.col("label").isNull(), "null_label")
        .when(F.col("features").isNull(), "null_features")
        .when(F.col("width").isNull() | (F.size("features") != F.col("width")), "bad_width")
        .when(bad_value(F.col("features")), "bad_value")
        .otherwise(STATUS_CLEAN)
    )
    # One row per dataset: rows stay where they are instead of being shuffled by dataset.
    return kept.join(F.broadcast(widths), "dataset", "left").withColumn("status", status)


def curate(examples: DataFrame) -> DataFrame:
    """All kept rows with status, label, features and n_features."""
    kept = latest_versions(examples)
    return classify_rows(kept, dataset_widths(kept)).withColumn(
        "n_features", F.when(F.col("features").isNotNull(), F.size("features")).cast("int")
    )


def clean_examples(examples: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The published clean table: dataset, row_key, features, label (plus ``extra`` version columns)."""
    return curate(examples).where(F.col("status") == STATUS_CLEAN).select(
        "dataset", "row_key", "features", F.col("label").cast("int").alias("label"), *extra
    )


def write_curated(examples: DataFrame, out: str) -> DataFrame:
    """Write the ``clean`` (by dataset), ``quarantine`` and ``report`` tables under ``out``; returns the report.

    The three are written from one computation of the curated rows.
    """
    cur = curate(examples).persist(StorageLevel.DISK_ONLY)
    cur.where(F.col("status") == STATUS_CLEAN).select("dataset", "row_key", "features", "label").write.partitionBy("dataset").parquet(f"{out}/clean")
    cur.where(F.col("status") != STATUS_CLEAN).select(
        "dataset", "row_key", "example_id", "features", "label", F.col("status").alias("reason")
    ).write.parquet(f"{out}/quarantine")
    report = cur.select("dataset", "row_key", "example_id", "status", F.col("label").cast("int"), "n_features")
    report.write.parquet(f"{out}/report")
    cur.unpersist()
    return examples.sparkSession.read.schema(report.schema).parquet(f"{out}/report")


def validate_examples(examples: DataFrame) -> DataFrame:
    """Per dataset: row count, width range and counts of null and non-finite inputs; fit_ok when fittable."""
    rows = examples.dropDuplicates(["example_id"])
    has_feat = F.col("features").isNotNull()
    agg = rows.groupBy("dataset").agg(
        F.count("*").alias("n_rows"),
        F.min(F.when(has_feat, F.size("features"))).cast("int").alias("min_width"),
        F.max(F.when(has_feat, F.size("features"))).cast("int").alias("max_width"),
        F.count_if(~has_feat).alias("n_null_features"),
        F.count_if(F.col("label").isNull()).alias("n_null_label"),
        F.count_if(has_feat & bad_value(F.col("features"))).alias("n_bad_value"),
    )
    ok = (
        (F.col("n_rows") > 0)
        & F.col("min_width").isNotNull()
        & (F.col("min_width") == F.col("max_width"))
        & (F.col("min_width") >= 1)
        & (F.col("n_null_features") == 0)
        & (F.col("n_null_label") == 0)
        & (F.col("n_bad_value") == 0)
    )
    return agg.withColumn("fit_ok", F.coalesce(ok, F.lit(False)))
