"""Tests for the network, model bundles, and the queries that score with a saved model."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest

from tests import plain_network
from tests.support import assert_results_equal, connect_duckdb, table
from wavewarden.model.bundle import (
    Bundle,
    BundleError,
    load_tensors,
    save_latest_tensors,
)
from wavewarden.operators.readings import union_series
from wavewarden.queries import feed
from wavewarden.queries.features_sql import BUILD_SEQUENCES_SQL
from wavewarden.queries.inputs import read_model_tables, load_served_model

FRAME = [[0.5] * 7] * 12


@pytest.fixture(scope="module")
def served(spark, small_data):
    return load_served_model(spark, small_data)


@pytest.fixture(scope="module")
def history(small_data, served):
    """All sequences built by the reference SQL, with errors from the reference network."""
    sequences = connect_duckdb(small_data).sql(BUILD_SEQUENCES_SQL).to_arrow_table()
    errors = plain_network.errors(served, sequences["frame"].to_pylist())
    return sequences.append_column("error", [errors])


@pytest.fixture(scope="module")
def valid_requests(medium_data):
    requests = connect_duckdb(medium_data).sql(
        "SELECT request_id, frame FROM predict_requests ORDER BY 1"
    )
    return {
        request_id: frame
        for request_id, frame in requests.fetchall()
        if [len(step or []) for step in frame or []] == [7] * 12
        and np.isfinite(np.array(frame, "f8")).all()
    }


def test_bundle_round_trips_with_either_save_method(
    spark, small_data, served, tmp_path
):
    (configs, weights), model_dir = read_model_tables(spark, small_data), str(tmp_path)
    served.save(spark, model_dir)
    assert_results_equal(load_tensors(spark, model_dir)[1], served.tensor_table(), 0, 0)
    save_latest_tensors(configs, weights, model_dir)
    assert Bundle.load(spark, model_dir).weights.tobytes() == served.weights.tobytes()
    save_latest_tensors(
        configs, weights.filter("tensor_name != 'output_layer.bias'"), model_dir
    )
    with pytest.raises(BundleError, match="do not fit"):
        load_tensors(spark, model_dir)


def test_hourly_request_totals(spark, medium_data, served, valid_requests):
    errors = plain_network.errors(served, list(valid_requests.values()))
    expected = connect_duckdb(medium_data).sql(
        """SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
                  count(*) - count(error) AS n_rejected,
                  count(*) FILTER (error > $threshold) AS n_anomalies,
                  avg(error) AS mean_error, max(error) AS max_error
           FROM (SELECT DISTINCT request_id, received_at FROM predict_requests)
           LEFT JOIN (SELECT unnest($ids) AS request_id, unnest($errors) AS error)
           USING (request_id) GROUP BY ALL""",
        params={
            "threshold": served.threshold,
            "ids": [*valid_requests],
            "errors": errors.tolist(),
        },
    )
    actual = feed.stream_score_requests(spark, medium_data)
    assert_results_equal(actual, expected.to_arrow_table(), relative=1e-5)
