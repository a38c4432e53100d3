"""Named batch jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``examples``, ``raw_lines``, ``models``, ``tree_nodes``, ``score_requests``,
``outcomes``, ``run_configs``) and returns its result as a DataFrame. Jobs that
publish tables write them to ``out``, by default a fresh folder under the
session's checkpoint dir. Published folders are never replaced: a job fails
rather than delete an existing table, so give each run its own ``out``. The
keyed tables of ``merge_outcomes`` and ``upsert_predictions`` are the exception:
further runs with the same ``out`` merge into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import binning, curate, drift, models, outcomes, review, sampling, scoring, splits, stats
from canopy.plans import diagnosis, evaluation, fitting, retraining, uploads
from canopy.sources import csv_lines
from canopy.plans.session import broadcast_if_small, cut_lineage, work_folder
from canopy.sources.tables import path_exists, read_table

DEFAULT_DATASET = "cell_nuclei"
SCORED_DATASET = "terrain_cover"


def _write(df: DataFrame, out: str | None, name: str, partition_by: str | None = None) -> DataFrame:
    """Writes ``df`` as table ``name`` of ``out`` and returns the written table."""
    path = f"{(out or work_folder(df.sparkSession, name)).rstrip('/')}/{name}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The clean labelled rows of every dataset: dataset, row_key, features, label."""
    return curate.clean_examples(read_table(spark, folder, "examples"))


# ---------------------------------------------------------------- curation


def curate_examples(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per (dataset, row_key): latest version, its status ('clean' or a quarantine reason), label, n_features.

    Publishes ``clean`` (partitioned by dataset), ``quarantine`` and this report. They depend
    on the input alone, so a rerun into another folder gives the same tables.
    """
    return curate.write_curated(read_table(spark, folder, "examples"), (out or work_folder(spark, "curated")).rstrip("/"))


def validate_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: row count, width range, null and non-finite counts, and whether it can be fitted."""
    return curate.validate_examples(read_table(spark, folder, "examples"))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: clean rows, common width and distinct classes."""
    return stats.table_profile(clean_rows(spark, folder))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and feature: count, min, max, mean and distinct values of the clean values."""
    return stats.feature_profile(clean_rows(spark, folder))


def approx_feature_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and feature: distinct clean values estimated by a theta sketch, exact for small numbers."""
    return stats.approx_feature_distinct(clean_rows(spark, folder))


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and label: its code 0..K-1 in ascending numeric order and its row count."""
    return stats.encode_labels(clean_rows(spark, folder))


def gini_impurity(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: clean rows and Gini impurity of their labels."""
    return stats.gini_impurity(clean_rows(spark, folder))


def majority_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: most frequent label (smallest on ties), its count and the dataset's rows."""
    return stats.majority_label(clean_rows(spark, folder))


def node_stats(spark: SparkSession, folder: str, max_depth: int = 7, min_samples_leaf: int = 2) -> DataFrame:
    """Per dataset: the root node's count, impurity, majority label, classes and whether it must stay a leaf."""
    return stats.node_stats(clean_rows(spark, folder), max_depth, min_samples_leaf)


def class_distribution_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, UTC day of observation and label: rows, share of the day and the day's impurity."""
    ex = read_table(spark, folder, "examples")
    return stats.class_distribution_daily(curate.clean_examples(ex, extra=("observed_at",)))


# ---------------------------------------------------------------- sampling


def train_test_split(spark: SparkSession, folder: str, ratio: float = 0.2, seed: int = 42, out: str | None = None) -> DataFrame:
    """Per dataset, exactly floor(n * ratio) clean rows marked as test by a keyed hash; writes train and test tables."""
    split = sampling.train_test_split(clean_rows(spark, folder), ratio, seed)
    train = _write(split.where(~F.col("is_test")).drop("is_test"), out, "train", "dataset").withColumn("is_test", F.lit(False))
    test = _write(split.where(F.col("is_test")).drop("is_test"), out, "test", "dataset").withColumn("is_test", F.lit(True))
    return train.unionByName(test).select("dataset", "row_key", "is_test")


def cap_rows(spark: SparkSession, folder: str, max_rows: int = 1000, seed: int = 42) -> DataFrame:
    """Per dataset, at most ``max_rows`` clean rows drawn uniformly without replacement."""
    return sampling.cap_rows(clean_rows(spark, folder), max_rows, seed).select("dataset", "row_key", "label")


def bootstrap_sample(spark: SparkSession, folder: str, n_trees: int = 10, seed: int = 42) -> DataFrame:
    """Per dataset and tree, integer weights of exactly N draws with replacement from the N clean rows."""
    w = sampling.bootstrap_weights(clean_rows(spark, folder).select("dataset", "row_key"), n_trees, seed)
    return w.select("dataset", "tree_id", "row_key", "weight")


# ---------------------------------------------------------------- split search and bins


def exact_split_candidates(spark: SparkSession, folder: str, min_samples_leaf: int = 1) -> DataFrame:
    """Every exact midpoint candidate of each dataset's root, with side counts and Gini gain."""
    return splits.exact_split_candidates(clean_rows(spark, folder), min_samples_leaf)


def best_split_per_feature(spark: SparkSession, folder: str, min_samples_leaf: int = 1) -> DataFrame:
    """Best exact root threshold of every feature of each dataset."""
    return splits.best_split_per_feature(clean_rows(spark, folder), min_samples_leaf)


def best_split(spark: SparkSession, folder: str, min_samples_leaf: int = 1) -> DataFrame:
    """The best exact root split of each dataset (zero gain allowed)."""
    return splits.best_split(clean_rows(spark, folder), min_samples_leaf)


def uniform_bin_edges(spark: SparkSession, folder: str, n_bins: int = binning.N_BINS) -> DataFrame:
    """Equal-width upper bin edges per dataset and feature."""
    return binning.uniform_bin_edges(clean_rows(spark, folder), n_bins)


def quantile_bin_edges(spark: SparkSession, folder: str, n_bins: int = binning.N_BINS) -> DataFrame:
    """Equal-frequency upper bin edges per dataset and feature, by linear interpolation."""
    return binning.quantile_bin_edges(clean_rows(spark, folder), n_bins)


def approx_quantile_bin_edges(spark: SparkSession, folder: str, n_bins: int = binning.N_BINS, rel_error: float = 0.001) -> DataFrame:
    """Approximate equal-frequency edges from one quantile sketch per dataset and feature."""
    return binning.approx_quantile_bin_edges(clean_rows(spark, folder), n_bins, rel_error)


def assign_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width bin of every clean value."""
    return binning.assign_bins(clean_rows(spark, folder))


def class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per dataset, feature, equal-width bin and label."""
    return binning.class_histogram(clean_rows(spark, folder))


def histogram_split_candidates(spark: SparkSession, folder: str, min_samples_leaf: int = 1) -> DataFrame:
    """Every equal-width bin-edge candidate of each dataset's root, with side counts and Gini gain."""
    return binning.histogram_split_candidates(clean_rows(spark, folder), min_samples_leaf)


def best_histogram_split(spark: SparkSession, folder: str, min_samples_leaf: int = 1) -> DataFrame:
    """The best equal-width bin-edge root split of each dataset."""
    return binning.best_histogram_split(clean_rows(spark, folder), min_samples_leaf)


def quantile_best_split(spark: SparkSession, folder: str, min_samples_leaf: int = 1) -> DataFrame:
    """The best root split over equal-frequency edges (last edge excluded) of each dataset."""
    return binning.quantile_best_split(clean_rows(spark, folder), min_samples_leaf)


def approx_best_split(spark: SparkSession, folder: str, min_samples_leaf: int = 1) -> DataFrame:
    """The best root split over sketch-based approximate equal-frequency edges of each dataset."""
    return binning.approx_best_split(clean_rows(spark, folder), min_samples_leaf)


# ---------------------------------------------------------------- fitting


def _fit(spark, folder, out, dataset, **params) -> DataFrame:
    rows = clean_rows(spark, folder).where(F.col("dataset") == dataset)
    return _write(fitting.fit_model(rows, **params), out, "nodes")


def fit_tree_exact(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET, max_depth: int = 7, min_samples_leaf: int = 2, out: str | None = None) -> DataFrame:
    """Node table of one exact CART tree grown on the dataset's clean rows."""
    return _fit(spark, folder, out, dataset, max_depth=max_depth, min_samples_leaf=min_samples_leaf)


def fit_tree_histogram(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET, max_depth: int = 7, min_samples_leaf: int = 2, out: str | None = None) -> DataFrame:
    """Node table of one tree whose thresholds are 32 equal-width bin edges."""
    return _fit(spark, folder, out, dataset, split_method="histogram", max_depth=max_depth, min_samples_leaf=min_samples_leaf)


def fit_tree_subspace(
    spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET, max_depth: int = 7, min_samples_leaf: int = 2, k: str = "sqrt", seed: int = 42, out: str | None = None
) -> DataFrame:
    """Node table of one exact tree drawing k features per node (default floor(sqrt(F)))."""
    return _fit(spark, folder, out, dataset, max_depth=max_depth, min_samples_leaf=min_samples_leaf, feature_subset=str(k), seed=seed)


def fit_bagging(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET, n_trees: int = 10, max_depth: int = 7, min_samples_leaf: int = 2, seed: int = 42, out: str | None = None) -> DataFrame:
    """Node tables of a bootstrap ensemble of exact trees using all features."""
    return _fit(spark, folder, out, dataset, model_kind="bagging", n_trees=n_trees, max_depth=max_depth, min_samples_leaf=min_samples_leaf, seed=seed)


def fit_forest_exact(
    spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET, n_trees: int = 10, max_depth: int = 7, min_samples_leaf: int = 2, k: str = "sqrt", seed: int = 42, out: str | None = None
) -> DataFrame:
    """Node tables of a random forest: bootstrap samples and k features per node, exact thresholds."""
    return _fit(
        spark, folder, out, dataset, model_kind="forest", n_trees=n_trees, max_depth=max_depth, min_samples_leaf=min_samples_leaf, feature_subset=str(k), seed=seed
    )


def fit_forest_histogram(
    spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET, n_trees: int = 10, max_depth: int = 7, min_samples_leaf: int = 2, k: str = "sqrt", seed: int = 42, out: str | None = None
) -> DataFrame:
    """Node tables of a random forest with 32 equal-width bin edges computed once from the training rows."""
    return _fit(
        spark,
        folder,
        out,
        dataset,
        model_kind="forest",
        split_method="histogram",
        n_trees=n_trees,
        max_depth=max_depth,
        min_samples_leaf=min_samples_leaf,
        feature_subset=str(k),
        seed=seed,
    )


def fit_tree_per_dataset(spark: SparkSession, folder: str, max_depth: int = 7, min_samples_leaf: int = 2, out: str | None = None) -> DataFrame:
    """Node tables of one exact tree per dataset, all grown in the same passes and written partitioned by dataset."""
    return _write(fitting.fit_per_dataset(clean_rows(spark, folder), max_depth, min_samples_leaf), out, "nodes", "dataset")


# ---------------------------------------------------------------- evaluation


def holdout_report(
    spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET, max_depth: int = 7, min_samples_leaf: int = 2, ratio: float = 0.2, seed: int = 42, out: str | None = None
) -> DataFrame:
    """Split, fit one exact tree on the train rows, score the test rows: sizes, node count and accuracy."""
    report, nodes, predictions = evaluation.holdout_report(clean_rows(spark, folder), dataset, max_depth, min_samples_leaf, ratio, seed)
    _write(nodes, out, "nodes")
    _write(predictions, out, "test_predictions")
    return report


def compare_models(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Holdout accuracy of tree, bagging and forest, exact and binned, on one shared split."""
    return evaluation.compare_models(clean_rows(spark, folder), dataset)


def forest_size_sweep(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Holdout accuracy of forests of 1, 5, 10, 20 and 50 trees, all prefixes of one forest."""
    return evaluation.forest_size_sweep(clean_rows(spark, folder), dataset)


def depth_sweep(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Training and holdout accuracy of exact trees for depth limits 1 to 10."""
    return evaluation.depth_sweep(clean_rows(spark, folder), dataset)


def dataset_benchmark_suite(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every benchmark configuration validated, split, fitted and scored; invalid ones are reported, not fitted."""
    report, nodes = evaluation.benchmark_suite(clean_rows(spark, folder), read_table(spark, folder, "run_configs"))
    _write(nodes, out, "nodes", "config_id")
    return _write(report, out, "report")


def out_of_bag_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per forest of the benchmark grid: its accuracy on all clean rows, each scored by the trees that did not train on it."""
    return evaluation.out_of_bag_accuracy(clean_rows(spark, folder), read_table(spark, folder, "run_configs"))


def train_and_publish_model(
    spark: SparkSession,
    folder: str,
    dataset: str = DEFAULT_DATASET,
    model_kind: str = "forest",
    split_method: str = "exact",
    n_trees: int = 10,
    max_depth: int = 7,
    min_samples_leaf: int = 2,
    feature_subset: str = "sqrt",
    seed: int = 42,
    out: str | None = None,
) -> DataFrame:
    """Fit, check and register a model: stores its node and scoring tables and appends the registry row.

    The registry is the ``models`` table plus rows appended under ``out``, so
    a second run with the same ``out`` registers a second model id.
    """
    params = (dataset, model_kind, split_method, n_trees, max_depth, min_samples_leaf, feature_subset, seed)
    return _publish(clean_rows(spark, folder), read_table(spark, folder, "models"), out, *params)


def _publish(clean: DataFrame, registry: DataFrame, out: str | None, *params) -> DataFrame:
    """Fits a model with ``params`` of ``publish_model`` and appends its tables and registry row under ``out``."""
    spark = clean.sparkSession
    out = (out or work_folder(spark, "published")).rstrip("/")
    # A run that ended early may have stored nodes without registering their model.
    for stored in ("registry", "tree_nodes"):
        if path_exists(spark, f"{out}/{stored}"):
            appended = spark.read.parquet(f"{out}/{stored}")
            registry = registry.select("model_id").unionByName(appended.select("model_id").distinct())
    row, nodes, table = evaluation.publish_model(clean, registry, *params)
    row = cut_lineage(row)
    # Node and scoring tables carry the new model_id, so appending keeps every published model.
    nodes.write.mode("append").parquet(f"{out}/tree_nodes")
    table.write.mode("append").parquet(f"{out}/scoring_tables")
    row.write.mode("append").parquet(f"{out}/registry")
    return row


def tune_and_publish_model(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET, folds: int = 5, seed: int = 42, out: str | None = None) -> DataFrame:
    """Cross-validates the dataset's configurations of the benchmark grid, then fits the best on all clean rows and registers it."""
    clean, configs = clean_rows(spark, folder), read_table(spark, folder, "run_configs")
    report = cut_lineage(evaluation.cross_validation(clean, configs, dataset, folds, seed))
    best = configs.join(report.where("is_winner and n_rows > 0").select("config_id"), "config_id").first()
    if best is not None:
        names = ("dataset", "model_kind", "split_method", "n_trees", "max_depth", "min_samples_leaf", "feature_subset", "seed", "n_bins")
        _publish(clean, read_table(spark, folder, "models"), out, *(best[name] for name in names))
    return report


def retrain_from_outcomes(spark: SparkSession, folder: str, cutoff: str = "2026-03-02T00:00:00Z", out: str | None = None) -> DataFrame:
    """Refits every active model with the served requests whose class is known, and promotes refits that do better on newer ones.

    Publishes the promoted refits' ``tree_nodes`` and the ``models`` registry, in which they replace the models they beat.
    """
    tables = (read_table(spark, folder, name) for name in ("examples", "models", "tree_nodes", "score_requests", "outcomes"))
    report, registry, nodes = retraining.retrain_from_outcomes(*tables, cutoff)
    out = out or work_folder(spark, "retrained")
    _write(nodes, out, "tree_nodes")
    _write(registry, out, "models")
    return report


def backtest_by_week(spark: SparkSession, folder: str, max_depth: int = 7, min_samples_leaf: int = 2) -> DataFrame:
    """Per dataset and week: how well a tree of everything loaded before the week predicts the rows that the week brings."""
    return retraining.backtest_by_week(read_table(spark, folder, "examples"), max_depth, min_samples_leaf)


def prediction_agreement(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Disagreements and accuracies of the dataset's active forest (a) and active tree (b) on its clean rows."""
    m = read_table(spark, folder, "models")
    rows = clean_rows(spark, folder).where(F.col("dataset") == dataset)
    return evaluation.prediction_agreement(
        rows, scoring.active_model(m, dataset, "forest"), scoring.active_model(m, dataset, "tree"), read_table(spark, folder, "tree_nodes")
    )


# ---------------------------------------------------------------- model tables


def validate_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered model: trees and nodes found, and whether its node table is structurally sound."""
    return models.validate_model_table(read_table(spark, folder, "models"), read_table(spark, folder, "tree_nodes"))


def export_scoring_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every model's trees concatenated with start offsets, diagnostics dropped."""
    return _write(scoring.scoring_table(read_table(spark, folder, "tree_nodes")), out, "scoring_table")


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered model: trees, nodes, leaves and deepest stored level."""
    return models.model_summary(read_table(spark, folder, "models"), read_table(spark, folder, "tree_nodes"))


def split_feature_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and feature: inner nodes splitting on it and the training rows reaching them."""
    return models.split_feature_usage(read_table(spark, folder, "tree_nodes"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and feature: how much its splits lower Gini impurity, and its share of the model's sum."""
    return models.feature_importance(read_table(spark, folder, "tree_nodes"))


def prune_trees(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Node tables of all active single-tree models, pruned against the current clean rows of their datasets."""
    active = read_table(spark, folder, "models").where("status = 'active' and model_kind = 'tree'")
    return _write(models.prune_trees(clean_rows(spark, folder), active, read_table(spark, folder, "tree_nodes")), out, "nodes")


# ---------------------------------------------------------------- scoring


def _active(spark, folder, kind, dataset=SCORED_DATASET):
    return scoring.active_model(read_table(spark, folder, "models"), dataset, kind)


def predict_tree(spark: SparkSession, folder: str, dataset: str = SCORED_DATASET) -> DataFrame:
    """Predictions of the dataset's active tree for the requests sent to it."""
    return scoring.predict_tree(read_table(spark, folder, "score_requests"), _active(spark, folder, "tree", dataset), read_table(spark, folder, "tree_nodes"))


def predict_forest(spark: SparkSession, folder: str, dataset: str = SCORED_DATASET) -> DataFrame:
    """Majority-vote predictions of the dataset's active forest for the requests sent to it."""
    return scoring.predict_forest(read_table(spark, folder, "score_requests"), _active(spark, folder, "forest", dataset), read_table(spark, folder, "tree_nodes"))


def forest_votes(spark: SparkSession, folder: str, dataset: str = SCORED_DATASET) -> DataFrame:
    """Per request to the dataset's active forest and label: trees voting for it."""
    return scoring.forest_votes(read_table(spark, folder, "score_requests"), _active(spark, folder, "forest", dataset), read_table(spark, folder, "tree_nodes"))


def leaf_assignment(spark: SparkSession, folder: str, dataset: str = SCORED_DATASET) -> DataFrame:
    """Per request to the dataset's active forest and tree: the leaf reached, its depth and label."""
    return scoring.leaf_assignment(read_table(spark, folder, "score_requests"), _active(spark, folder, "forest", dataset), read_table(spark, folder, "tree_nodes"))


def batch_scores(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """request_id, model_id, prediction, status (and ``extra`` request columns) of every distinct request."""
    return scoring.batch_score(read_table(spark, folder, "score_requests"), read_table(spark, folder, "tree_nodes"), extra)


def batch_score_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every request scored with the model it names; predictions and rejected requests are written apart."""
    scores = batch_scores(spark, folder)
    ok = _write(scores.where(F.col("status") == "ok"), out, "predictions")
    return ok.unionByName(_write(scores.where(F.col("status") != "ok"), out, "rejected"))


def upsert_predictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Latest ok prediction per (model_id, row_key), merged into the keyed table under ``out``.

    The table is stored as the versions that were the latest of their key when they
    came; an older or repeated request adds none, and readers take the latest.
    """
    path = f"{(out or work_folder(spark, 'keyed-predictions')).rstrip('/')}/predictions"
    new = latest_predictions(batch_scores(spark, folder, ("row_key", "requested_at")).where((F.col("status") == "ok") & F.col("row_key").isNotNull()))
    if path_exists(spark, path):
        order = F.struct("requested_at", "request_id")
        stored = latest_predictions(spark.read.parquet(path)).select("model_id", "row_key", order.alias("_stored"))
        new = new.join(stored, ["model_id", "row_key"], "left").where(F.col("_stored").isNull() | (order > F.col("_stored"))).drop("_stored")
    new.write.mode("append").parquet(path)
    return latest_predictions(spark.read.parquet(path))


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """The prediction of the latest request (ties: larger request_id) per (model_id, row_key)."""
    win = F.max_by(F.struct("request_id", "requested_at", "prediction"), F.struct("requested_at", "request_id"))
    return predictions.groupBy("model_id", "row_key").agg(win.alias("w")).select(
        "model_id", "row_key", "w.request_id", "w.requested_at", F.col("w.prediction").cast("int").alias("prediction")
    )


def node_occupancy(spark: SparkSession, folder: str, dataset: str = SCORED_DATASET) -> DataFrame:
    """Current clean rows routed through the dataset's active forest: rows, impurity and label per node."""
    rows = clean_rows(spark, folder).where(F.col("dataset") == dataset)
    return models.node_occupancy(rows, _active(spark, folder, "forest", dataset), read_table(spark, folder, "tree_nodes"))


def request_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per active model, week and feature: how far the requested values are from the dataset's clean rows."""
    active = read_table(spark, folder, "models").where("status = 'active'")
    return drift.request_drift(read_table(spark, folder, "score_requests"), active, clean_rows(spark, folder))


# ---------------------------------------------------------------- outcomes and serving quality


def merge_outcomes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current true class per request: latest labelled outcome, orphans ignored, merged into the table under ``out``.

    The table keeps every labelled outcome once, by outcome_id, so batches may come in
    any order or twice, and an outcome counts as soon as its request is known.
    """
    path = f"{(out or work_folder(spark, 'keyed-outcomes')).rstrip('/')}/outcomes"
    new = read_table(spark, folder, "outcomes").where(F.col("label").isNotNull())
    if path_exists(spark, path):
        new = new.join(spark.read.parquet(path).select("outcome_id"), "outcome_id", "left_anti")
    new.write.mode("append").parquet(path)
    return outcomes.merge_outcomes(spark.read.parquet(path), read_table(spark, folder, "score_requests"))


def _scored_with_truth(spark, folder, extra: tuple[str, ...] = ()) -> DataFrame:
    truth = outcomes.merge_outcomes(read_table(spark, folder, "outcomes"), read_table(spark, folder, "score_requests"))
    return outcomes.scored_with_truth(batch_scores(spark, folder, extra), truth)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered model: labelled ok requests, correct ones and accuracy."""
    return outcomes.accuracy(read_table(spark, folder, "models"), _scored_with_truth(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, true class and predicted class: labelled ok requests."""
    return outcomes.confusion_matrix(_scored_with_truth(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and class: support, precision, recall and F1 on labelled ok requests, and the model's mean F1."""
    return outcomes.classification_report(_scored_with_truth(spark, folder))


def accuracy_monitor_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and UTC day of request: requests, rejected, labelled, correct and accuracy."""
    return outcomes.accuracy_monitor_daily(_scored_with_truth(spark, folder, ("requested_at",)))


def per_tree_accuracy(spark: SparkSession, folder: str, dataset: str = SCORED_DATASET) -> DataFrame:
    """Accuracy of every tree of the dataset's active forest on its labelled ok requests."""
    req = read_table(spark, folder, "score_requests")
    nodes = read_table(spark, folder, "tree_nodes")
    model = _active(spark, folder, "forest", dataset)
    scored = scoring.score_status(scoring.predict_with_model(req, model, nodes).withColumn("known", F.lit(True)))
    truth = outcomes.merge_outcomes(read_table(spark, folder, "outcomes"), req)
    trees = nodes.join(F.broadcast(model.select("model_id")), "model_id", "left_semi")
    return outcomes.per_tree_accuracy(outcomes.scored_with_truth(scored, truth), trees)


# ---------------------------------------------------------------- review of predictions, labels and features


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per scored request and feature that decided it: its value and the range in which the prediction stays."""
    return review.explain_predictions(read_table(spark, folder, "score_requests"), read_table(spark, folder, "tree_nodes"))


def triage_predictions(spark: SparkSession, folder: str, target: float = 0.85, out: str | None = None) -> DataFrame:
    """Accepts predictions whose vote is as clear as those of which the ``target`` share proved right; the others need a review.

    Publishes ``review_queue``: the requests to review whose class is not known yet.
    """
    requests = read_table(spark, folder, "score_requests")
    truth = outcomes.merge_outcomes(read_table(spark, folder, "outcomes"), requests)
    decided = cut_lineage(review.triage_predictions(requests, read_table(spark, folder, "tree_nodes"), truth, target))
    _write(decided.where("decision = 'review' and not has_truth").drop("has_truth"), out, "review_queue")
    return decided.drop("has_truth")


def find_weak_segments(spark: SparkSession, folder: str, max_depth: int = 3, min_samples_leaf: int = 20) -> DataFrame:
    """Per active model: kinds of requests, told by ranges of features, with its error rate on each."""
    examples, registry, nodes, requests, truths = (read_table(spark, folder, t) for t in ("examples", "models", "tree_nodes", "score_requests", "outcomes"))
    active = registry.where("status = 'active'")
    return diagnosis.find_weak_segments(retraining.served_feedback(examples, active, nodes, requests, truths), max_depth, min_samples_leaf)


def find_suspect_labels(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean rows whose label differs from what trees of other rows predict, written as ``suspect_labels`` for people to check."""
    clean = curate.clean_examples(read_table(spark, folder, "examples"), ("example_id",))
    return _write(diagnosis.find_suspect_labels(clean), out, "suspect_labels")


def select_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per dataset and feature: whether it helps to tell the classes apart; writes the clean rows with these features only."""
    clean = clean_rows(spark, folder)
    selection = cut_lineage(diagnosis.select_features(clean))
    _write(diagnosis.with_selected_features(clean, selection), out, "selected", "dataset")
    return selection


# ---------------------------------------------------------------- CSV


def load_labeled_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per received file: ok, data rows, features and first bad line; writes the prepared rows of ok files."""
    report, prepared = csv_lines.parse_labeled_lines(read_table(spark, folder, "raw_lines"))
    _write(prepared, out, "prepared")
    return _write(report, out, "file_report")


def score_csv_uploads(spark: SparkSession, folder: str, max_depth: int = 7, min_samples_leaf: int = 2, out: str | None = None) -> DataFrame:
    """Predictions for every row of the received files, by a tree fitted to their dataset; rejected files are written with their reason."""
    predictions, rejected = uploads.score_uploads(clean_rows(spark, folder), read_table(spark, folder, "raw_lines"), max_depth, min_samples_leaf)
    _write(rejected, out, "rejected_files")
    return _write(predictions, out, "predictions")


def filter_well_formed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with their file's expected field count, fields trimmed."""
    return csv_lines.filter_well_formed_lines(read_table(spark, folder, "raw_lines"))


def export_labeled_csv(
    spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET, max_rows: int | None = None, digits: int | None = None, seed: int = 42, out: str | None = None
) -> DataFrame:
    """row_key, line of the dataset's clean rows as headerless CSV with encoded labels, also written as text files."""
    rows = clean_rows(spark, folder).where(F.col("dataset") == dataset)
    codes = stats.encode_labels(rows).select("dataset", "label", "code")
    if max_rows is not None:
        rows = sampling.cap_rows(rows, max_rows, seed)
    coded = rows.join(broadcast_if_small(codes), ["dataset", "label"])
    lines = coded.select("row_key", csv_lines.format_line("features", "code", digits).alias("line"))
    csv_lines.write_lines(lines, f"{(out or work_folder(spark, 'csv')).rstrip('/')}/csv")
    return lines
