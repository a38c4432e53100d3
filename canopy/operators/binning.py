"""Bin edges, bin assignment, class histograms and binned split search.

Edge tables are tiny (groups x features x bins) and are attached to rows as
one array of edge arrays per group, so binning is a projection with no shuffle.
A value's bin is the first bin whose upper edge is >= the value, clamped to
the last bin.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from canopy.functions.columns import value_chunk
from canopy.operators.ranking import chunked_cumsum
from canopy.operators.splits import best_per, root_inputs, split_candidates
from canopy.operators.stats import explode_features
from canopy.plans.session import broadcast_if_small, cut_with, dealt

N_BINS = 32
MIN_RANGE = 1e-12
WIDENED_RANGE = 1e-3
# Up to this many edges are sent to every task, which then finds bins in arrays.
SENT_MAX_EDGES = 1 << 22


def uniform_bin_edges(rows: DataFrame, n_bins=N_BINS, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """keys..., feature, bin, upper_edge: equal-width upper edges from each feature's min and max.

    ``n_bins`` is a number, or a Column holding each group's bin count.
    """
    keys = list(keys)
    nb = n_bins if isinstance(n_bins, Column) else F.lit(int(n_bins))
    mm = explode_features(rows.withColumn("_nb", nb), [*keys, "_nb"]).groupBy(*keys, "feature").agg(
        F.min("value").alias("m"), F.max("value").alias("mx"), F.first("_nb").alias("_nb")
    )
    r = F.col("mx") - F.col("m")
    mm = mm.withColumn("r", F.when(r < MIN_RANGE, F.lit(WIDENED_RANGE)).otherwise(r))
    return mm.select(
        *keys, "feature", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("bin"), "m", "r", "_nb"
    ).select(
        *keys,
        "feature",
        "bin",
        (F.col("m") + F.col("r") / F.col("_nb").cast("double") * (F.col("bin") + 1)).alias("upper_edge"),
    )


def edge_arrays(edges: DataFrame, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """keys..., edges ARRAY<ARRAY<DOUBLE>>: per group, one ascending edge array per feature, by feature index."""
    keys = list(keys)
    per_feature = edges.groupBy(*keys, "feature").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("bin", "upper_edge"))), lambda s: s["upper_edge"]).alias("e")
    )
    return per_feature.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("feature", "e"))), lambda s: s["e"]).alias("edges")
    )


def bin_of(value, edges_of_feature):
    """First bin whose upper edge is >= value, or the last bin (compared in double)."""
    v = value.cast("double")
    return F.least(F.size(F.filter(edges_of_feature, lambda e: e < v)), F.size(edges_of_feature) - 1)


def uniform_bin_of(value, edges_of_feature):
    """``bin_of`` for equal-width edges: the bin is computed, then held against its own edge and the one below.

    Rounding can put a value one bin off. Where neither that bin nor its neighbours fit,
    as with edges too close to tell apart, all edges are compared.
    """
    v, edges = value.cast("double"), edges_of_feature
    last, first_edge = F.size(edges) - 1, F.get(edges, F.lit(0))
    steps = F.try_divide((v - first_edge) * last, F.get(edges, last) - first_edge)
    guess = F.greatest(F.lit(0), F.least(last, F.ceil(steps))).cast("int")

    def fits(b):
        return ((b == last) | (F.get(edges, b) >= v)) & ((b == 0) | (F.get(edges, b - 1) < v))

    def corrected(b):
        near = F.when(fits(b), b).when((b > 0) & fits(b - 1), b - 1).when((b < last) & fits(b + 1), b + 1)
        return near.otherwise(bin_of(value, edges))

    # The one-element array keeps the guess from being computed again at every use.
    return F.get(F.transform(F.array(guess), corrected), F.lit(0))


def _bins(features: pa.ListArray, group: np.ndarray, edges: dict[int, list[np.ndarray]]) -> pa.ListArray:
    """``bin_of`` of all ``features``, by the edges of each row's ``group``."""
    offsets, values = features.offsets, features.values
    first, width = offsets.to_numpy()[:-1].astype(np.int64), np.diff(offsets.to_numpy())
    known = values.to_numpy(zero_copy_only=False).astype(np.float64)
    bins = np.zeros(len(known), dtype=np.int32)
    order = np.argsort(group, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        for feature, own in enumerate(edges.get(int(group[rows[0]]), []) if len(rows) else []):
            at = first[rows[width[rows] > feature]] + feature
            bins[at] = np.minimum(np.searchsorted(own, known[at]), len(own) - 1)
    if values.null_count:
        bins[values.is_null().to_numpy(zero_copy_only=False)] = 0
    return pa.ListArray.from_arrays(offsets, pa.array(bins), mask=features.is_null() if features.null_count else None)


def with_edge_bins(rows: DataFrame, edge_arr: DataFrame, keys: Sequence[str], how: str = "inner", find_bin=uniform_bin_of) -> DataFrame:
    """Adds ``bins ARRAY<INT>`` to each row from its group's arrays of ``edges``; rows of other groups are dropped, or have no use for it."""
    keys = list(keys)
    n_edges = F.sum(F.aggregate("edges", F.lit(0).cast("bigint"), lambda n, own: n + F.size(own)))
    numbered, facts = cut_with(edge_arr.select(*keys, "edges", F.monotonically_increasing_id().alias("_group")), n_edges.alias("n_edges"))
    if (facts["n_edges"] or 0) > SENT_MAX_EDGES:
        bins = F.transform("features", lambda x, i: find_bin(x, F.get(F.col("edges"), i)))
        return rows.join(broadcast_if_small(numbered.drop("_group"), facts["_n_rows"]), keys, how).withColumn("bins", bins).drop("edges")

    edges = {r["_group"]: [np.array(own) for own in r["edges"]] for r in numbered.select("_group", "edges").collect()}
    sent = rows.sparkSession.sparkContext.broadcast(edges)
    schema = StructType([*rows.schema.fields, StructField("bins", ArrayType(IntegerType()))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[name] for name in schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, _bins(batch["features"], batch["_group"].to_numpy(), sent.value)], names=schema.names)

    grouped = rows.join(F.broadcast(numbered.select(*keys, "_group")), keys, how)
    return grouped.select(*rows.columns, F.coalesce("_group", F.lit(-1)).alias("_group")).mapInArrow(add, schema)


def with_bins(rows: DataFrame, edges: DataFrame, keys: Sequence[str] = ("dataset",), find_bin=uniform_bin_of) -> DataFrame:
    """Adds ``bins ARRAY<INT>`` to each row from its group's edges (groups x features x bins)."""
    return with_edge_bins(rows, edge_arrays(edges, keys), keys, find_bin=find_bin)


def assign_bins(clean: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    edges = uniform_bin_edges(clean, n_bins)
    binned = with_bins(clean, edges)
    return binned.select("dataset", "row_key", F.posexplode("bins").alias("feature", "bin")).select(
        "dataset", "row_key", F.col("feature").cast("int"), F.col("bin").cast("int")
    )


def class_histogram(clean: DataFrame, n_bins: int = N_BINS, edges: DataFrame | None = None) -> DataFrame:
    edges = uniform_bin_edges(clean, n_bins) if edges is None else edges
    binned = with_bins(clean, edges)
    return (
        binned.select("dataset", "label", F.posexplode("bins").alias("feature", "bin"))
        .groupBy("dataset", F.col("feature").cast("int").alias("feature"), F.col("bin").cast("int").alias("bin"), "label")
        .agg(F.count("*").alias("n"))
    )


def binned_root_candidates(clean: DataFrame, edges: DataFrame, min_leaf: int, only_best: bool = False, find_bin=uniform_bin_of) -> DataFrame:
    """Sparse candidates at occupied bins of each dataset's root: value = bin id."""
    binned = with_bins(clean, edges, find_bin=find_bin)
    long = binned.select("dataset", "label", F.posexplode("bins").alias("feature", "_b")).select(
        "dataset", F.col("feature").cast("int").alias("feature"), F.col("_b").cast("double").alias("value"), "label", F.lit(1).cast("bigint").alias("w")
    )
    _, nodes = root_inputs(clean, min_leaf)
    return split_candidates(long, ["dataset"], nodes, only_best=only_best).withColumn("bin", F.col("value").cast("int"))


HIST_COLUMNS = ["feature", "bin", "threshold", "n_left", "n_right", "gain"]


def attach_edge(c: DataFrame, edges: DataFrame) -> DataFrame:
    return c.join(broadcast_if_small(edges.withColumnRenamed("upper_edge", "threshold")), ["dataset", "feature", "bin"])


def histogram_split_candidates(clean: DataFrame, min_leaf: int = 1, n_bins: int = N_BINS) -> DataFrame:
    """Every bin b = 0..B-1 whose left side (bins <= b) and right side both hold min_leaf rows.

    An empty bin has the left set of the occupied bin below it, so each sparse
    candidate covers the bins up to the next occupied one.
    """
    edges = uniform_bin_edges(clean, n_bins)
    sparse = binned_root_candidates(clean, edges, min_leaf)
    upto = F.coalesce(F.col("next_value").cast("int"), F.lit(n_bins)) - 1
    dense = sparse.select("dataset", "feature", F.explode(F.sequence(F.col("bin"), upto)).alias("bin"), "n_left", "n_right", "gain")
    return attach_edge(dense, edges).select("dataset", *HIST_COLUMNS)


def best_histogram_split(clean: DataFrame, min_leaf: int = 1, n_bins: int = N_BINS) -> DataFrame:
    edges = uniform_bin_edges(clean, n_bins)
    c = binned_root_candidates(clean, edges, min_leaf, only_best=True)
    best = best_per(c, ["dataset"], ["feature", "bin", "n_left", "n_right", "gain"], ["feature", "bin"])
    return attach_edge(best, edges).select("dataset", *HIST_COLUMNS)


def quantile_bin_edges(rows: DataFrame, n_bins: int = N_BINS, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """Equal-frequency upper edges by linear interpolation of the sorted values (repeats kept).

    Running counts over distinct values are chunked; each needed order
    statistic finds its chunk from a chunk-level table and then its value
    within that chunk, both by a 'last value so far' window, so no partition
    holds more than one chunk of distinct values.
    """
    keys = list(keys)
    part = [*keys, "feature"]
    counts = explode_features(rows, keys).groupBy(*part, "value").agg(F.count("*").alias("cnt"))
    counts = dealt(counts.withColumn("_chunk", value_chunk(F.col("value"))), *part, "_chunk")
    run = chunked_cumsum(counts, part, "value", "_chunk", ["cnt"], with_total=True)
    run = run.withColumn("start", F.col("cnt_cum") - F.col("cnt"))

    sizes = run.groupBy(*part).agg(F.first("cnt_tot").alias("n"))
    q = (F.col("bin") + 1).cast("double") / F.lit(float(n_bins))
    marks = sizes.select(*part, "n", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    marks = marks.withColumn("h", q * (F.col("n") - 1).cast("double"))
    marks = marks.select(
        *part, "bin", "h", F.explode(F.array(F.floor("h").cast("bigint"), F.ceil("h").cast("bigint"))).alias("r")
    ).distinct()

    chunk_starts = run.groupBy(*part, "_chunk").agg(F.min("start").alias("r"))
    both = chunk_starts.select(*part, "r", "_chunk", F.lit(0).alias("_t"), F.lit(None).cast("int").alias("bin"), F.lit(None).cast("double").alias("h")).unionByName(
        marks.select(*part, "r", F.lit(None).cast("bigint").alias("_chunk"), F.lit(1).alias("_t"), "bin", "h")
    )
    w = Window.partitionBy(*part).orderBy("r", "_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = both.withColumn("_chunk", F.last("_chunk", ignorenulls=True).over(w)).where(F.col("_t") == 1)

    vals = run.select(*part, "_chunk", F.col("start").alias("r"), F.lit(0).alias("_t"), "value", F.lit(None).cast("int").alias("bin"), F.lit(None).cast("double").alias("h"))
    both = vals.unionByName(marks.select(*part, "_chunk", "r", "_t", F.lit(None).cast("double").alias("value"), "bin", "h"))
    w2 = Window.partitionBy(*part, "_chunk").orderBy("r", "_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    resolved = both.withColumn("value", F.last("value", ignorenulls=True).over(w2)).where(F.col("_t") == 1)

    lo = F.floor("h").cast("bigint")
    per_bin = resolved.groupBy(*part, "bin", "h").agg(
        F.max(F.when(F.col("r") == lo, F.col("value"))).alias("v_lo"),
        F.max(F.when(F.col("r") == F.ceil("h").cast("bigint"), F.col("value"))).alias("v_hi"),
    )
    frac = F.col("h") - F.floor("h").cast("double")
    return per_bin.select(
        *part, "bin", (F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))).alias("upper_edge")
    )


def approx_quantile_bin_edges(rows: DataFrame, n_bins: int = N_BINS, rel_error: float = 0.001, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """Edges from one quantile sketch per (group, feature): bounded memory, one pass, no sort."""
    keys = list(keys)
    accuracy = max(1, int(round(1.0 / rel_error)))
    qs = [(b + 1) / n_bins for b in range(n_bins)]
    sk = explode_features(rows, keys).groupBy(*keys, "feature").agg(
        F.percentile_approx("value", qs, accuracy).alias("q")
    )
    return sk.select(*keys, "feature", F.posexplode("q").alias("bin", "upper_edge")).select(
        *keys, "feature", F.col("bin").cast("int"), F.col("upper_edge").cast("double")
    )


def best_split_over_edges(clean: DataFrame, edges: DataFrame, min_leaf: int) -> DataFrame:
    """Best root split when candidates are the given edges; lowest feature, then bin, on ties.

    The last edge is no candidate: every value lies at or below its bin, which leaves no row on the right.
    """
    c = binned_root_candidates(clean, edges, min_leaf, only_best=True, find_bin=bin_of)
    best = best_per(c, ["dataset"], ["feature", "bin", "n_left", "n_right", "gain"], ["feature", "bin"])
    return attach_edge(best, edges).select("dataset", *HIST_COLUMNS)


def quantile_best_split(clean: DataFrame, min_leaf: int = 1, n_bins: int = N_BINS) -> DataFrame:
    return best_split_over_edges(clean, quantile_bin_edges(clean, n_bins), min_leaf)


def approx_best_split(clean: DataFrame, min_leaf: int = 1, n_bins: int = N_BINS, rel_error: float = 0.001) -> DataFrame:
    return best_split_over_edges(clean, approx_quantile_bin_edges(clean, n_bins, rel_error), min_leaf)
