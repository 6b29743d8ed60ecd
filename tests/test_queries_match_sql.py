"""Tests that each query with reference SQL returns the same rows as that SQL in DuckDB."""

import importlib

import pytest

from tests.support import assert_results_equal, connect_duckdb
from wavewarden.queries.catalog import discover_queries

CASES = {
    name: (query, sql)
    for name, query in discover_queries().items()
    if (
        sql := vars(importlib.import_module(f"{query.__module__}_sql")).get(
            f"{name.upper()}_SQL"
        )
    )
}

# One query for each OrderedGroups usage pattern in the library.
ORDERED_QUERIES = (
    "series_profile",
    "sampling_gaps",
    "chronological_merge",
    "tag_anomalies",
    "scale_features_train_fit",
    "normal_training_sequences",
    "sequence_census",
    "roc_auc",
    "threshold_sweep",
    "per_series_thresholds",
    "drift_by_series",
    "daily_drift_backfill",
    "request_drift",
    "message_lateness_audit",
)


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    query, sql = CASES[name]
    actual = query(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    # Features need a looser tolerance: they are accurate to 1e-6, and frames store them as float32.
    has_features = {"rolling_zscore", "feature_min", "frame"} & set(actual.columns)
    assert_results_equal(actual, expected, absolute=1e-6 if has_features else 1e-9)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, medium_data, name):
    assert_query_matches_sql(spark, name, medium_data)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_query_matches_reference_sql_when_groups_span_partitions(
    spark, small_data, tiny_segments, name
):
    assert_query_matches_sql(spark, name, small_data)
