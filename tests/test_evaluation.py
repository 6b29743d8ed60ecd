"""Tests for thresholds and metrics: hand-computed cases and approximation error bounds."""

import math

import numpy as np
import pytest

from tests.support import assert_results_equal, at_minute, table, collect_sorted_rows
from wavewarden.operators import alerts, evaluation

ERROR_LABEL_PAIRS = [(1, 0), (2, 0), (3, 0), (3, 1), (4, 0), (5, 1), (6, 0), (8, 1)]


def make_scores_df(spark, splits=("val", "test"), **runs):
    rows = [
        (
            run_id,
            "plant",
            "a",
            split,
            at_minute(minute),
            None if error is None else float(error),
            int(label),
        )
        for run_id, pairs in runs.items()
        for split in splits
        for minute, (error, label) in enumerate(pairs)
    ]
    return table(spark, "past_scores", rows)


@pytest.fixture
def scores(spark):
    return make_scores_df(
        spark, run=[*ERROR_LABEL_PAIRS, (None, 0), (math.nan, 1), (math.inf, 0)]
    )


@pytest.fixture(scope="module")
def large_runs():
    rng = np.random.default_rng(3)
    labels = rng.random(20_000) < 0.1
    skewed_errors = rng.lognormal(labels * 2.0, 4)
    return {
        "skewed": (skewed_errors, labels),
        "tied": (
            np.where(rng.random(20_000) < 0.6, 1.0, np.round(skewed_errors)),
            labels,
        ),
        "narrow": (1 + skewed_errors.argsort().argsort() * 1e-12, labels),
    }


@pytest.fixture
def large_scores(spark, large_runs):
    return make_scores_df(
        spark,
        ["val"],
        **{run_id: zip(*arrays) for run_id, arrays in large_runs.items()},
    )


def test_threshold_and_metrics(scores):
    thresholds_df = evaluation.percentile_threshold(scores)
    (actual,) = collect_sorted_rows(
        evaluation.classification_metrics(scores, thresholds_df)
    )
    assert actual == pytest.approx(("run", 5.6, 1, 1, 2, 4, 0.5, 1 / 3, 0.4))


def test_error_equal_to_threshold_is_not_flagged(spark):
    scores_df = make_scores_df(spark, run=[(0.1 * k, 0) for k in range(21)])
    flags_df = evaluation.flag_anomalies(
        scores_df, evaluation.percentile_threshold(scores_df)
    )
    assert collect_sorted_rows(
        flags_df.filter("is_anomaly = 1"), "reconstruction_error", "threshold"
    ) == [(2, 1.9)]


def test_roc_auc_gives_ties_half_weight(spark):
    scores_df = make_scores_df(
        spark, ["test"], a=ERROR_LABEL_PAIRS, b=[(1, 0), (1, 1)], c=[(1, 0)]
    )
    actual = collect_sorted_rows(evaluation.roc_auc(scores_df), "run_id", "roc_auc")
    assert actual == [("a", pytest.approx(23 / 30)), ("b", 0.5), ("c", None)]


def test_best_threshold_selects_first_max_f1_or_defaults_to_zero(spark):
    scores_df = make_scores_df(
        spark, a=ERROR_LABEL_PAIRS, b=[(1, 1), (2, 0)], c=[(4, 1)]
    )
    assert evaluation.threshold_sweep(scores_df).count() == 3 * 98
    actual = collect_sorted_rows(
        evaluation.best_threshold(scores_df),
        "run_id",
        "percentile",
        "threshold",
        "val_f1",
    )
    assert actual == [
        pytest.approx(("a", 57.5, 4.025, 2 / 3)),
        ("b", None, 0, 0),
        ("c", None, 0, 0),
    ]


def test_policies_without_validation_scores_have_null_metrics(spark):
    saved_thresholds_df = table(
        spark, "run_id string, threshold double", [("run", 4.5)]
    )
    comparison_df = evaluation.compare_policies(
        make_scores_df(spark, ["test"], run=ERROR_LABEL_PAIRS), saved_thresholds_df
    )
    assert collect_sorted_rows(
        comparison_df, "policy", "threshold", "n_test", "recall"
    ) == [
        ("best_f1", None, 8, None),
        ("p95", None, 8, None),
        ("saved", 4.5, 8, 2 / 3),
    ]


def test_percentile_must_be_multiple_of_one_tenth(scores):
    with pytest.raises(ValueError, match="multiples of 0.1"):
        evaluation.percentile_threshold(scores, 99.99)


def test_approx_threshold_is_within_rank_tolerance(large_scores, large_runs):
    actual = collect_sorted_rows(evaluation.approx_percentile_threshold(large_scores))
    assert len(actual) == len(large_runs)
    for run_id, n_normal, threshold in actual:
        errors, labels = large_runs[run_id]
        assert n_normal == (~labels).sum()
        assert_near_quantile(threshold, errors[~labels], 0.95)


def test_approx_threshold_sweep_has_exact_metrics(large_scores, large_runs):
    actual = collect_sorted_rows(evaluation.approx_threshold_sweep(large_scores))
    assert len(actual) == 98 * len(large_runs)
    for run_id, percentile, n_val, threshold, precision, recall, _ in actual:
        errors, labels = large_runs[run_id]
        assert_near_quantile(threshold, errors, percentile / 100)
        flagged_labels = labels[errors > threshold]
        assert (n_val, precision) == pytest.approx((len(errors), flagged_labels.mean()))
        assert recall == pytest.approx(flagged_labels.sum() / labels.sum())


def test_approx_roc_auc_is_within_tolerance_for_skewed_and_tied_errors(
    spark, large_scores
):
    scores_df = large_scores.union(
        make_scores_df(
            spark, normal=[(1, 0)], anomalous=[(1, 1)], few=ERROR_LABEL_PAIRS
        )
    )
    assert_results_equal(
        evaluation.approx_roc_auc(scores_df),
        evaluation.roc_auc(scores_df),
        absolute=0.0025,
    )


def assert_near_quantile(value: float, errors: np.ndarray, quantile: float) -> None:
    assert np.quantile(errors, quantile - 0.001, method="lower") <= value
    assert value <= np.quantile(errors, quantile + 0.001, method="higher")


def test_alert_episode_spans_partitions_of_long_series(spark, tiny_segments):
    pairs = [
        (2 if minute == 7 or 100 <= minute < 900 else 1, minute == 500)
        for minute in range(1000)
    ]
    thresholds_df = table(spark, "run_id string, threshold double", [("run", 1.0)])
    episodes_df = alerts.alert_episodes(make_scores_df(spark, run=pairs), thresholds_df)
    assert collect_sorted_rows(
        episodes_df, "first_ts", "last_ts", "n_instants", "is_true_alert"
    ) == [
        (at_minute(7), at_minute(7), 1, False),
        (at_minute(100), at_minute(899), 800, True),
    ]


def test_overlapping_incidents_are_evaluated_independently(spark, tiny_segments):
    alert_minutes = {40, 41, 300, 650}
    rows = [
        ("plant", "a", at_minute(minute), int(minute in alert_minutes))
        for minute in range(700)
    ]
    schema = "category string, series_name string, end_ts timestamp, is_anomaly int"
    bounds = [(0, 39), (40, 40), (40.5, 600), (42, 299), (100, 699), (800, 900)]
    incidents = [
        ("plant", "a", at_minute(start), at_minute(end))
        for start, end in [*bounds * 2, (9, 1)]
    ]
    actual_df = alerts.incident_detection_delay(
        table(spark, schema, rows), table(spark, "label_windows", incidents)
    )
    expected = []
    for start, end in bounds:
        incident_minutes = [minute for minute in range(700) if start <= minute <= end]
        delays = [
            60 * (minute - start)
            for minute in incident_minutes
            if minute in alert_minutes
        ]
        expected.append(
            (
                at_minute(start),
                len(incident_minutes),
                len(delays),
                min(delays, default=None),
            )
        )
    assert (
        collect_sorted_rows(
            actual_df, "window_start", "n_sequences", "n_flagged", "delay_seconds"
        )
        == expected
    )
