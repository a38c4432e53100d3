"""Fit jobs: single trees, bagging and random forests, exact or binned, over many groups at once.

A fit is described per group by a parameter table, so one level-wise pass can
grow trees for one dataset, for every dataset, or for every benchmark
configuration together. Forests train each tree on integer bootstrap weights
(rows drawn k times carry weight k), which is the same as duplicating rows. An
example is stored once with the weights of all its trees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.operators.binning import N_BINS, uniform_bin_edges
from canopy.operators.sampling import bootstrap_members
from canopy.operators.training import grow
from canopy.plans.session import broadcast_if_small, cut_data, cut_lineage

KINDS = ("tree", "bagging", "forest")
METHODS = ("exact", "histogram")


def subset_size(feature_subset: Column, n_features: Column, kind: Column) -> Column:
    """Features per node: 'all' -> F; 'sqrt' -> max(1, floor(sqrt(F))); an integer k -> k (k >= F means all).

    Bagging always uses all features. A forest with no stated subset uses
    'sqrt'; a tree uses all features.
    """
    sqrt_k = F.greatest(F.lit(1), F.floor(F.sqrt(n_features.cast("double"))).cast("int"))
    as_int = feature_subset.try_cast("int")
    return (
        F.when(kind == "bagging", n_features)
        .when(feature_subset == "all", n_features)
        .when(feature_subset == "sqrt", sqrt_k)
        .when(as_int.isNotNull() & (as_int > 0), F.least(as_int, n_features))
        .when(kind == "forest", sqrt_k)
        .otherwise(n_features)
    )


def valid_config(model_kind: Column, n_trees: Column, max_depth: Column, min_leaf: Column, feature_subset: Column) -> Column:
    """A configuration can be fitted: depth >= 0, leaf >= 1, trees >= 1, a tree has one tree, a known subset rule."""
    as_int = feature_subset.try_cast("int")
    subset_ok = feature_subset.isin("all", "sqrt") | (as_int.isNotNull() & (as_int > 0))
    return F.coalesce(
        (max_depth >= 0)
        & (min_leaf >= 1)
        & (n_trees >= 1)
        & ((model_kind != "tree") | (n_trees == 1))
        & model_kind.isin(*KINDS)
        & subset_ok,
        F.lit(False),
    )


def fit_groups(
    clean: DataFrame,
    specs: DataFrame,
    keys: Sequence[str] = ("fit_id",),
    n_bins: int = N_BINS,
) -> DataFrame:
    """Fit one model per row of ``specs`` on the clean rows that share its keys, all in the same level-wise passes.

    ``clean``: keys..., row_key, features, label (rows of each group).
    ``specs``: keys..., model_kind, split_method, n_trees, max_depth, min_samples_leaf, feature_subset, seed
    and optionally n_bins (else ``n_bins``).
    Returns keys..., tree_id, node_id, ... (the node table of every tree).
    """
    keys = list(keys)
    if "n_bins" not in specs.columns:
        specs = specs.withColumn("n_bins", F.lit(n_bins))
    # The rows feed widths, bin edges, bootstrap draws and the training table: compute them once.
    clean = cut_data(clean.select(*keys, "row_key", "features", "label"))
    widths = clean.groupBy(*keys).agg(F.max(F.size("features")).cast("int").alias("n_features"))
    specs = specs.join(widths, keys)
    params = cut_lineage(
        specs.select(
            *keys,
            "model_kind",
            F.col("n_trees").cast("int").alias("n_trees"),
            F.col("max_depth").alias("max_depth"),
            F.col("min_samples_leaf").alias("min_leaf"),
            "n_features",
            subset_size(F.col("feature_subset"), F.col("n_features"), F.col("model_kind")).alias("k"),
            F.col("seed").cast("bigint").alias("seed"),
            F.col("split_method").alias("method"),
            F.col("n_bins").cast("int").alias("n_bins"),
        )
    )
    bagged, binned = F.col("model_kind") != "tree", F.col("method") == "histogram"
    found = params.agg(F.count("*").alias("n"), F.count_if(bagged).alias("bagged"), F.count_if(binned).alias("binned")).first()
    n_groups = found["n"]
    # Each kind of fit adds its stages only where a group needs them.
    parts = []
    if found["bagged"] < n_groups or not n_groups:
        members = clean if not found["bagged"] else clean.join(broadcast_if_small(params.where(~bagged).select(*keys), n_groups), keys)
        once = F.array(F.lit(0)).alias("trees"), F.array(F.lit(1).cast("bigint")).alias("weights")
        parts.append(members.select(*keys, "features", "label", *once))
    if found["bagged"]:
        members = clean.join(broadcast_if_small(params.where(bagged).select(*keys, "n_trees", "seed"), n_groups), keys)
        parts.append(bootstrap_members(members, n_trees="n_trees", seed="seed", keys=keys).select(*keys, "features", "label", "trees", "weights"))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    edges = None
    if found["binned"]:
        hist = params.where(binned).select(*keys, "n_bins")
        edges = uniform_bin_edges(clean.join(broadcast_if_small(hist, n_groups), keys), F.col("n_bins"), keys)
    nodes = grow(rows, keys, params, edges)
    params.unpersist()
    clean.unpersist()
    return nodes


def single_spec(
    spark,
    model_kind: str = "tree",
    split_method: str = "exact",
    n_trees: int = 1,
    max_depth: int = 7,
    min_samples_leaf: int = 2,
    feature_subset: str = "all",
    seed: int = 42,
    fit_id: str = "fit",
) -> DataFrame:
    return spark.createDataFrame(
        [(fit_id, model_kind, split_method, n_trees, max_depth, min_samples_leaf, feature_subset, seed)],
        "fit_id string, model_kind string, split_method string, n_trees int, max_depth int, min_samples_leaf int, feature_subset string, seed bigint",
    )


def check_params(model_kind: str, split_method: str, n_trees: int, max_depth: int, min_samples_leaf: int, feature_subset: str) -> None:
    """Raise ValueError for parameters no fit accepts."""
    if max_depth < 0:
        raise ValueError("max_depth must be >= 0")
    if min_samples_leaf < 1:
        raise ValueError("min_samples_leaf must be >= 1")
    if n_trees < 1:
        raise ValueError("n_trees must be >= 1")
    if model_kind not in KINDS:
        raise ValueError(f"model_kind must be one of {KINDS}")
    if model_kind == "tree" and n_trees != 1:
        raise ValueError("a tree has exactly one tree")
    if split_method not in METHODS:
        raise ValueError(f"split_method must be one of {METHODS}")
    fs = str(feature_subset)
    if fs not in ("all", "sqrt") and not (fs.strip().lstrip("+").isdigit() and int(fs) > 0):
        raise ValueError("feature_subset must be 'all', 'sqrt' or a positive integer")


def fit_model(
    clean: DataFrame,
    model_kind: str = "tree",
    split_method: str = "exact",
    n_trees: int = 1,
    max_depth: int = 7,
    min_samples_leaf: int = 2,
    feature_subset: str = "all",
    seed: int = 42,
) -> DataFrame:
    """Node table of one model fitted on all of ``clean`` (tree_id, node_id, ...)."""
    check_params(model_kind, split_method, n_trees, max_depth, min_samples_leaf, feature_subset)
    spark = clean.sparkSession
    spec = single_spec(spark, model_kind, split_method, n_trees, max_depth, min_samples_leaf, feature_subset, seed)
    rows = clean.withColumn("fit_id", F.lit("fit"))
    return fit_groups(rows, spec, ["fit_id"]).drop("fit_id")


def fit_per_dataset(clean: DataFrame, max_depth: int = 7, min_samples_leaf: int = 2) -> DataFrame:
    """One exact tree per dataset, all grown in the same level-wise passes."""
    datasets = clean.select("dataset").distinct()
    specs = datasets.select(
        "dataset",
        F.lit("tree").alias("model_kind"),
        F.lit("exact").alias("split_method"),
        F.lit(1).alias("n_trees"),
        F.lit(max_depth).alias("max_depth"),
        F.lit(min_samples_leaf).alias("min_samples_leaf"),
        F.lit("all").alias("feature_subset"),
        F.lit(42).cast("bigint").alias("seed"),
    )
    return fit_groups(clean, specs, ["dataset"])
