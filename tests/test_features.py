"""Hand-computed test cases for anomaly tags, features, scaling, splits and sequences."""

import math

import pytest

from tests.support import collect_column, at_minute, series, table, collect_sorted_rows
from wavewarden.operators.features import SeriesFeatures, feature_ranges
from wavewarden.operators.labels import label_windows_per_category, tag_anomalies
from wavewarden.operators.timeline import chronological_split, pivot_split_counts
from wavewarden.schema import FEATURES


def windows(spark, *bounds):
    rows = [
        (
            "plant",
            "a",
            *(None if minute is None else at_minute(minute) for minute in pair),
        )
        for pair in bounds
    ]
    return table(spark, "label_windows", rows)


def make_sequential_features(
    spark, anomaly_flags: list[int], splits: list[str] | None = None
):
    splits = splits or ["train"] * len(anomaly_flags)
    rows = [
        ("plant", "a", pos, at_minute(pos), flag, split)
        for pos, (flag, split) in enumerate(zip(anomaly_flags, splits), 1)
    ]
    schema = (
        "category string, series_name string, pos long, ts timestamp, is_anomaly int"
    )
    df = table(spark, f"{schema}, split string", rows)
    return df.selectExpr("*", *[f"double(pos) AS {name}" for name in FEATURES])


@pytest.mark.parametrize(
    ("bounds", "expected"),
    [
        ([(5, 15), (10, 20), (10, 20)], [0, 1, 1, 1, 1, 0]),
        ([(0, 20), (5, 6)], [1, 1, 1, 1, 1, 0]),
        ([(10, 10), (20, 5), (None, 25), (0, None)], [0, 0, 1, 0, 0, 0]),
        ([(-1e7, 1e9)], [1] * 6),
        ([], [0] * 6),
    ],
)
def test_tagging_uses_inclusive_bounds_without_duplicating_rows(
    spark, bounds, expected
):
    readings_df = table(spark, "readings", series("a", range(6)))
    labels_df = windows(spark, *bounds)
    assert (
        collect_column(tag_anomalies(readings_df, labels_df), "is_anomaly", "ts")
        == expected
    )
    assert (
        collect_column(chronological_split(readings_df, labels_df), "is_anomaly")
        == expected
    )


def test_new_labels_overwrite_existing_tags(spark):
    tagged_df = tag_anomalies(
        table(spark, "readings", series("a", [1, 2])), windows(spark, (0, 0))
    )
    for tag_fn in (tag_anomalies, chronological_split):
        assert collect_column(
            tag_fn(tagged_df, windows(spark, (5, 5))), "is_anomaly", "ts"
        ) == [0, 1]


def test_tagging_preserves_invalid_rows_and_matches_keys_exactly(spark):
    rows = [
        ("plant", "A", at_minute(0), 1.0),
        ("plant", "a", at_minute(0), None),
        ("plant", "a", None, math.inf),
        ("plant", "a ", at_minute(0), 1.0),
        ("road", "a", at_minute(0), 1.0),
    ]
    tagged_df = tag_anomalies(table(spark, "readings", rows), windows(spark, (0, 5)))
    assert collect_sorted_rows(tagged_df) == [
        (*row, flag) for row, flag in zip(rows, [0, 1, 0, 0, 0])
    ]


def test_unscaled_features(spark):
    invalid_rows = [("plant", "a", at_minute(1), math.nan), ("plant", "a", None, 5.0)]
    readings_df = table(spark, "readings", series("a", [10, 20, 30, 20]) + invalid_rows)
    expected = [
        (1, 10, 10, 0, 0, 0, 10, 10),
        (2, 20, 15, 7.071068, 0.707107, 10, 10, 10),
        (3, 30, 20, 10, 1, 10, 20, 10),
        (4, 20, 20, 8.164966, 0, -10, 30, 20),
    ]
    actual = collect_sorted_rows(
        SeriesFeatures(readings_df).unscaled(), "pos", *FEATURES
    )
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]


def test_lag_is_null_when_series_is_too_short(spark):
    readings_df = table(spark, "readings", series("one", [7]) + series("two", [10, 20]))
    actual = collect_sorted_rows(
        SeriesFeatures(readings_df).unscaled(), "series_name", "lag_1", "lag_2"
    )
    assert actual == [("one", None, None), ("two", 10, None), ("two", 10, None)]


def test_constant_series_scales_to_exact_zeros(spark):
    features_df = SeriesFeatures(
        table(spark, "readings", series("a", [0.1 + 3e9] * 40))
    ).scaled()
    assert set(collect_sorted_rows(features_df, *FEATURES)) == {(0.0,) * 7}


def test_rolling_std_is_numerically_stable_for_large_values(spark):
    readings_df = table(spark, "readings", series("a", [4e15, 4e15 + 1, 4e15 + 2]))
    assert (
        collect_column(SeriesFeatures(readings_df).unscaled(), "rolling_std")[-1] == 1.0
    )


def test_scaling_fit_on_train_split_does_not_clip(spark):
    readings_df = table(spark, "readings", series("a", range(10)) + series("b", [4]))
    scaled_df = SeriesFeatures(readings_df).scaled(fit_split="train")
    assert collect_column(scaled_df.filter("series_name = 'a'"), "value") == [
        i / 6 for i in range(10)
    ]
    assert collect_sorted_rows(scaled_df.filter("series_name = 'b'"), *FEATURES) == [
        (None,) * 7
    ]


def test_split_boundaries_use_floating_point_arithmetic(spark):
    split_sizes = {1: (0, 0, 1), 10: (7, 1, 2), 20: (14, 3, 3), 90: (62, 14, 14)}
    rows = [
        row for n in split_sizes for row in series("a", range(n), category=f"{n:02}")
    ]
    readings_df = table(spark, "readings", rows)
    expected = [(f"{n:02}", *counts) for n, counts in split_sizes.items()]
    counts_df = (
        chronological_split(readings_df)
        .groupBy("category")
        .pivot("split")
        .count()
        .fillna(0)
    )
    assert (
        collect_sorted_rows(counts_df, "category", "train", "val", "test") == expected
    )
    assert collect_sorted_rows(pivot_split_counts(readings_df)) == expected


def test_reports_include_total_rows_for_empty_input(spark):
    assert collect_sorted_rows(label_windows_per_category(windows(spark))) == [
        (None, 0)
    ]
    ranges_df = feature_ranges(SeriesFeatures(table(spark, "readings", [])).scaled())
    assert collect_sorted_rows(ranges_df) == [
        (name, "all", 0, None, None) for name in sorted(FEATURES)
    ]
