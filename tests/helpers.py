"""Small builders shared by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

ROWS_SCHEMA = "row_key string, features array<float>, label int"


def labelled(spark, xs, ys, dataset="d"):
    """Rows of one dataset from feature tuples (or scalars) and labels; keys are zero-padded positions."""
    rows = []
    for i, (x, y) in enumerate(zip(xs, ys)):
        feats = [float(v) for v in (x if isinstance(x, (list, tuple)) else [x])]
        rows.append((f"r{i:05d}", feats, int(y)))
    return spark.createDataFrame(rows, ROWS_SCHEMA).withColumn("dataset", F.lit(dataset))


def node_rows(nodes):
    """Node table as sorted plain tuples (tree_id, node_id, depth, feature, threshold, left, right, label, gini, count)."""
    cols = ["tree_id", "node_id", "depth", "feature", "threshold", "left_child", "right_child", "label", "gini", "sample_count"]
    return sorted(tuple(r[c] for c in cols) for r in nodes.select(*cols).collect())
