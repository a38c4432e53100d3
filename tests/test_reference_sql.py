"""Every batch job with a reference SQL statement agrees with it, on the small tables and on the odd ones."""

from __future__ import annotations

import os

import pytest

from canopy.plans import jobs, reference_sql
from tests.sql_compare import compare

# Jobs whose inputs the odd tables stress most: curation, sampling, split search and scoring with nulls and repeats.
ODD_CHECKED = ["curate_examples", "validate_examples", "train_test_split", "bootstrap_sample", "best_split", "best_histogram_split",
               "batch_score_requests", "merge_outcomes", "accuracy_monitor_daily", "validate_model_table",
               "load_labeled_csv", "filter_well_formed_lines", "node_occupancy", "request_drift",
               "explain_predictions", "triage_predictions"]


@pytest.mark.parametrize("name", sorted(reference_sql.STATEMENTS))
def test_small_tables(spark, small_tables, name):
    diff = compare(getattr(jobs, name)(spark, small_tables), small_tables, reference_sql.STATEMENTS[name])
    assert diff is None, diff


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_odd_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    diff = compare(getattr(jobs, name)(spark, folder), folder, reference_sql.STATEMENTS[name])
    assert diff is None, diff
