"""Fitting and scoring a table of your own: ``features`` ARRAY<FLOAT> and ``label`` INT, one row per example."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.scoring import score_rows
from canopy.plans.fitting import fit_model


def fit(rows: DataFrame, row_key: str | None = None, **params) -> DataFrame:
    """Node table of a tree or forest fitted on ``rows``; ``params`` are those of ``fit_model`` (model_kind, n_trees, max_depth...).

    ``row_key`` names the column that identifies a row in bootstrap samples; by default
    a row is known by its content.
    """
    key = F.col(row_key).cast("string") if row_key else F.sha2(F.to_json(F.struct("features", "label")), 256)
    return fit_model(rows.select(key.alias("row_key"), "features", "label"), **params)


def predict(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` (a table or a stream) with ``prediction``: the majority vote of the trees, null where the features are too short."""
    scored = score_rows(rows.withColumn("_model", F.lit(1)), nodes.withColumn("_model", F.lit(1)), ["_model"])
    return scored.select(*rows.columns, F.col("prediction").cast("int").alias("prediction"))
