"""Class statistics over grouped labelled rows: impurity, majority label, node statistics, profiles.

Every aggregate takes grouping columns and an optional weight column, so the
same code serves a per-dataset report and a per-(tree, node) training step.
Class counts are computed with one partial+final hash aggregate on
(keys, label); the per-group reduction is a second, much smaller aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.columns import WIDE, day_utc, gini_from_sums


def class_counts(rows: DataFrame, keys: Sequence[str], weight: str | None = None) -> DataFrame:
    """keys..., label, c: weighted row count per class."""
    w = F.col(weight) if weight else F.lit(1)
    return rows.groupBy(*keys, "label").agg(F.sum(w).cast("bigint").alias("c"))


def reduce_class_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys..., n, s2, label (majority, smallest on ties), n_label, n_classes, gini."""
    out = counts.groupBy(*keys).agg(
        F.sum("c").cast("bigint").alias("n"),
        F.sum((F.col("c").cast(WIDE) * F.col("c").cast(WIDE)).cast(WIDE)).alias("s2"),
        F.min_by(F.struct("label", "c"), F.struct(-F.col("c"), F.col("label"))).alias("_maj"),
        F.count("*").cast("int").alias("n_classes"),
    )
    return out.select(
        *keys,
        "n",
        "s2",
        F.col("_maj.label").alias("label"),
        F.col("_maj.c").alias("n_label"),
        "n_classes",
        gini_from_sums(F.col("n"), F.col("s2")).alias("gini"),
    )


def group_stats(rows: DataFrame, keys: Sequence[str], weight: str | None = None) -> DataFrame:
    return reduce_class_counts(class_counts(rows, keys, weight), keys)


def gini_impurity(clean: DataFrame, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    return group_stats(clean, keys).select(*keys, "n", "gini")


def majority_label(clean: DataFrame, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    return group_stats(clean, keys).select(*keys, "label", "n_label", "n")


def node_stats(clean: DataFrame, max_depth: int = 7, min_samples_leaf: int = 2, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """Root statistics of each group and whether the root must stay a leaf."""
    st = group_stats(clean, keys)
    leaf = (F.col("n_classes") == 1) | (F.col("n") < 2 * min_samples_leaf) | F.lit(max_depth == 0)
    return st.select(
        *keys,
        F.col("n").alias("sample_count"),
        "gini",
        "label",
        "n_classes",
        leaf.alias("is_leaf"),
    )


def table_profile(clean: DataFrame) -> DataFrame:
    return clean.groupBy("dataset").agg(
        F.count("*").alias("n_rows"),
        F.max(F.size("features")).cast("int").alias("n_features"),
        F.count_distinct("label").cast("int").alias("n_classes"),
    )


def encode_labels(clean: DataFrame, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """keys..., label, code, n_rows: code is the label's 0-based rank among the group's distinct labels, ascending.

    Counts per (group, label) are tiny; the rank is a window over them only.
    """
    keys = list(keys)
    counts = clean.groupBy(*keys, "label").agg(F.count("*").alias("n_rows"))
    w = Window.partitionBy(*keys).orderBy("label")
    return counts.select(*keys, F.col("label").cast("int"), (F.row_number().over(w) - 1).cast("int").alias("code"), "n_rows")


def explode_features(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """keep..., feature, value (double): one row per array element."""
    return df.select(*keep, F.posexplode("features").alias("feature", "_v")).select(
        *keep, F.col("feature").cast("int").alias("feature"), F.col("_v").cast("double").alias("value")
    )


def feature_profile(clean: DataFrame) -> DataFrame:
    """Per (dataset, feature): count, min, max, mean and exact distinct count of the clean values."""
    long = explode_features(clean, ["dataset"])
    return long.groupBy("dataset", "feature").agg(
        F.count("*").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.count_distinct("value").alias("n_distinct"),
    )


# A sketch keeps up to this many (as a power of two) distinct hashes: exact below, 0.8% standard error above.
DISTINCT_SKETCH_BITS = 14


def approx_feature_distinct(clean: DataFrame) -> DataFrame:
    """Distinct values per (dataset, feature), within 5% of the exact count, from one theta sketch per group in one pass."""
    sketch = F.theta_sketch_agg("value", DISTINCT_SKETCH_BITS)
    return explode_features(clean, ["dataset"]).groupBy("dataset", "feature").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("approx_distinct"))


def class_distribution_daily(curated_with_time: DataFrame) -> DataFrame:
    """Per (dataset, UTC day of observed_at, label): count, share of the day and the day's Gini."""
    days = curated_with_time.withColumn("day", day_utc(F.col("observed_at")))
    counts = days.groupBy("dataset", "day", "label").agg(F.count("*").alias("n"))
    per_day = reduce_class_counts(counts.withColumnRenamed("n", "c"), ["dataset", "day"]).select(
        "dataset", "day", F.col("n").alias("day_n"), F.col("gini").alias("day_gini")
    )
    return counts.join(per_day, ["dataset", "day"]).select(
        "dataset",
        "day",
        "label",
        "n",
        (F.col("n").cast("double") / F.col("day_n").cast("double")).alias("share"),
        "day_gini",
    )
