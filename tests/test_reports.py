"""Hand-computed test cases for score, run, drift and lateness reports."""

import math

import pytest

from tests.support import at_minute, table, collect_sorted_rows
from wavewarden.operators import alerts, evaluation, runs
from wavewarden.operators.messages import lateness_audit
from wavewarden.schema import FEATURES


@pytest.fixture(scope="module")
def scores(spark):
    """Return scores whose normal-class val errors (1, 3 and 11) give a run threshold of 10.2."""
    error_label_pairs = {
        ("plant", "a", "val"): [(1, 0), (3, 0), (9, 1)],
        ("plant", "b", "val"): [(11, 0), (math.nan, 0)],
        ("plant", "a", "test"): [(2, 1), (4, 0), (12, 1)],
        ("plant", "b", "test"): [(12, 0), (12, 1)],
        ("road", "c", "test"): [(4, 0), (math.inf, 1)],
    }
    rows = [
        ("run", *key, at_minute(minute), float(error), label)
        for key, pairs in error_label_pairs.items()
        for minute, (error, label) in enumerate(pairs)
    ]
    return table(spark, "past_scores", rows)


@pytest.fixture(scope="module")
def run_metrics(spark):
    entries = [
        ("x", "val_loss", 1, 0.5),
        ("x", "val_loss", 2, 0.1),
        ("x", "train_loss", 2, 0.2),
        ("x", "val_loss", 3, 0.3),
        ("x", "val_loss", 2, 0.3),
        ("x", "val_loss", 3, math.nan),
        ("x", "test_f1", 0, 0.9),
        ("x", "test_f1", 0, 0.7),
        ("y", "val_loss", 1, 0.3),
        ("z", "val_loss", 1, 0.4),
    ]
    return table(
        spark,
        "run_metrics",
        [(*entry, at_minute(n)) for n, entry in enumerate(entries)],
    )


def make_identical_features(spark, samples: dict[tuple[str, str], list[float]]):
    """Create seven identical feature columns from samples keyed by `(series_name, split)`."""
    rows = [
        ("plant", *key, *[x] * len(FEATURES))
        for key, values in samples.items()
        for x in values
    ]
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return table(
        spark,
        f"category string, series_name string, split string, {feature_schema}",
        rows,
    )


def test_error_by_class(scores):
    assert collect_sorted_rows(evaluation.error_by_class(scores)) == [
        ("run", "test", 3, 3, 20 / 3, 26 / 3, 46 / 6),
        ("run", "val", 3, 1, 5, 9, 6),
    ]


def test_error_histogram(scores):
    bins_df = evaluation.error_histogram(scores).filter("split = 'val'")
    non_empty_bins = collect_sorted_rows(
        bins_df.filter("n_sequences > 0"), "label", "bin", "bin_low", "density"
    )
    expected = [
        (0, 1, 1, 8 / 3),
        (0, 17, 3, 8 / 3),
        (0, 80, 10.875, 8 / 3),
        (1, 41, 9, 80),
    ]
    assert bins_df.count() == 160 and non_empty_bins == [
        pytest.approx(row) for row in expected
    ]


def test_precision_recall_curve(scores):
    assert collect_sorted_rows(evaluation.precision_recall_curve(scores)) == [
        ("run", 2, 2, 3, 2 / 5, 2 / 3, 1),
        ("run", 4, 2, 1, 2 / 3, 2 / 3, 1 / 3),
        ("run", 12, 0, 0, 0, 0, 0),
    ]


def test_metrics_by_category(scores):
    actual = collect_sorted_rows(
        evaluation.metrics_by_category(scores, evaluation.percentile_threshold(scores))
    )
    assert actual[0][2:] == pytest.approx((5, 2 / 3, 2 / 3, 2 / 3, 0.5))
    assert actual[1] == ("run", "road", 1, 0, 0, 0, None)


def test_per_series_thresholds(scores):
    assert [
        row[2:] for row in collect_sorted_rows(evaluation.per_series_thresholds(scores))
    ] == [
        ("a", 2, pytest.approx(2.9), 1, 1, 1),
        ("b", 1, 11, 1, 1, 0),
        ("c", 0, pytest.approx(10.2), 0, 0, 0),
    ]


def test_top_anomalous_series(scores):
    assert collect_sorted_rows(
        alerts.top_anomalous_series(scores.filter("split = 'test'"))
    ) == [
        ("run", "plant", 1, "a", 12, at_minute(2), 1),
        ("run", "plant", 2, "b", 12, at_minute(0), 0),
        ("run", "road", 1, "c", 4, at_minute(0), 0),
    ]


def test_loss_curves_use_latest_finite_values(run_metrics):
    assert collect_sorted_rows(runs.compute_loss_curves(run_metrics))[:3] == [
        ("x", 1, None, 0.5, True),
        ("x", 2, 0.2, 0.3, True),
        ("x", 3, None, 0.3, False),
    ]


def test_best_epoch_breaks_ties_by_earliest_epoch(run_metrics):
    best_epochs = collect_sorted_rows(runs.find_best_epochs(run_metrics))
    assert best_epochs[:2] == [("x", 3, 2, 0.3, 0.2), ("y", 1, 1, 0.3, None)]


def test_compare_runs_assigns_same_rank_to_ties(spark, run_metrics):
    params = [
        ("x", "lr", "1e-03"),
        ("x", "hidden_size", "64"),
        ("w", "n_layers", "two"),
    ]
    assert collect_sorted_rows(
        runs.compare_runs(table(spark, "run_params", params), run_metrics)
    ) == [
        ("w", None, None, None, None, None, None, None, None),
        ("x", 64, None, 0.001, 0.3, None, 0.7, None, 1),
        ("y", None, None, None, 0.3, None, None, None, 1),
        ("z", None, None, None, 0.4, None, None, None, 3),
    ]


def test_lateness_audit(spark):
    arrivals = [("a", 100), ("a", 90), ("b", 89), ("b", 35), ("b", 34), ("a", 101)]
    rows = [
        (offset, at_minute(minute), category)
        for offset, (category, minute) in enumerate(arrivals)
    ]
    audit_df = lateness_audit(
        table(spark, "msg_offset long, ts timestamp, category string", rows)
    )
    assert collect_sorted_rows(audit_df) == [
        ("a", 3, 1, 0, 0, 600),
        ("b", 3, 3, 3, 1, 66 * 60),
    ]
