"""Distributed ranks and running sums that never put a whole group into one task.

``rank_within`` gives each row its 0-based rank by a 60-bit hash within its
group: rows are bucketed by the leading hash bits, bucket sizes become offsets
with a window over a table of at most 2**bits rows per group, and rows are
ranked within (group, bucket).

``chunked_cumsum`` computes running sums ordered by a value inside a partition
key. Values are cut into order-preserving chunks of bounded size, the window
runs within (key, chunk), and chunk totals of earlier chunks are added back.
The answer does not depend on where the cuts fall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.hashing import HASH_BITS

# 2**20 buckets per group: a group of 10**11 rows ranks about 10**5 rows per window task,
# and the offsets window of a group holds at most 2**20 bucket counts.
RANK_BUCKET_BITS = 20


def rank_within(df: DataFrame, keys: Sequence[str], hash_col: str, tie_col: str, bits: int = RANK_BUCKET_BITS) -> DataFrame:
    """Adds ``_rank`` (0-based, by hash then tie_col) and ``_n`` (group size) to every row."""
    b = df.withColumn("_bucket", F.shiftright(F.col(hash_col), HASH_BITS - bits))
    counts = b.groupBy(*keys, "_bucket").agg(F.count("*").alias("_bc"))
    wk = Window.partitionBy(*keys)
    offsets = counts.select(
        *keys,
        "_bucket",
        F.coalesce(
            F.sum("_bc").over(wk.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
        F.sum("_bc").over(wk).alias("_n"),
    )
    w = Window.partitionBy(*keys, "_bucket").orderBy(hash_col, tie_col)
    return (
        b.join(offsets, [*keys, "_bucket"])
        .withColumn("_rank", F.col("_off") + F.row_number().over(w) - 1)
        .drop("_bucket", "_off")
    )


def chunked_cumsum(
    df: DataFrame,
    part: Sequence[str],
    order: str,
    chunk: str,
    sums: Sequence[str],
    with_next: bool = False,
    with_total: bool = False,
) -> DataFrame:
    """Adds ``<s>_cum`` (inclusive running sum over ``order`` within ``part``) for each s in sums.

    With ``with_next``, ``_next`` is the next larger ``order`` value in the same
    part (null for the last); with ``with_total``, ``<s>_tot`` is the part total.
    ``order`` values must be unique within a part, and ``chunk`` must be a
    non-decreasing function of ``order``.
    """
    wl = Window.partitionBy(*part, chunk).orderBy(order)
    run = wl.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_cols = [F.sum(s).over(run).alias(f"{s}_lc") for s in sums]
    if with_next:
        local_cols.append(F.lead(order).over(wl).alias("_lnext"))
    local = df.select("*", *local_cols)

    ct = df.groupBy(*part, chunk).agg(*[F.sum(s).alias(f"{s}_ct") for s in sums], F.min(order).alias("_cmin"))
    wc = Window.partitionBy(*part).orderBy(chunk)
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    ct_cols = [F.coalesce(F.sum(f"{s}_ct").over(before), F.lit(0)).alias(f"{s}_off") for s in sums]
    if with_next:
        ct_cols.append(F.lead("_cmin").over(wc).alias("_cnext"))
    if with_total:
        ct_cols.extend(F.sum(f"{s}_ct").over(Window.partitionBy(*part)).alias(f"{s}_tot") for s in sums)
    offsets = ct.select(*part, chunk, *ct_cols)

    out = local.join(offsets, [*part, chunk])
    for s in sums:
        out = out.withColumn(f"{s}_cum", F.col(f"{s}_off") + F.col(f"{s}_lc")).drop(f"{s}_off", f"{s}_lc")
    if with_next:
        out = out.withColumn("_next", F.coalesce("_lnext", "_cnext")).drop("_lnext", "_cnext")
    return out
