"""Hand-computed test cases for profiling, series selection and data quality checks."""

import math

import pytest

from tests.support import connect_duckdb, at_minute, series, table, collect_sorted_rows
from wavewarden.operators import labels, profile, readings
from wavewarden.queries import profiling
from wavewarden.queries.profiling_sql import SAMPLING_GAPS_SQL


def test_sampling_interval_is_median_gap(spark):
    rows = [("plant", "a", at_minute(minute), 1.005) for minute in (0, 5, 10, 20, 40)]
    rows += [
        ("plant", "overnight", at_minute(60 * hour), x)
        for hour, x in ((23, 1e300), (25, 0.0))
    ]
    rows += [("plant", "timeless", None, math.nan)]
    actual_df = profile.series_profile(table(spark, "readings", rows))
    assert collect_sorted_rows(
        actual_df, "series_name", "duration_days", "sampling_seconds", "value_max"
    ) == [
        ("a", 0, 450, 1.0),
        ("overnight", 0, 7200, 1e300),
        ("timeless", None, None, None),
    ]


def test_profile_from_gaps_matches_series_profile(spark, tiny_segments):
    data = series("long", range(400)) + series("twice", range(4)) * 2
    data = table(spark, "readings", [*data, ("plant", "long", None, 1.0)])
    label_rows = [
        ("plant", "long", at_minute(minute), at_minute(minute + 3))
        for minute in range(-3, 2000, 5)
    ]
    tagged_df = labels.tag_with_gaps(
        data, table(spark, "label_windows", label_rows), "waited"
    )
    gap_counts_df = tagged_df.filter("series_name = 'long'").groupBy("waited").count()
    assert collect_sorted_rows(gap_counts_df) == [(300_000_000, 399), (None, 2)]
    actual_df = profile.profile_from_gaps(tagged_df, "waited")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        profile.series_profile(data)
    )


def test_duplicate_timestamps_count_as_gaps_only_in_profile(spark):
    duplicated_df = table(
        spark, "readings", series("a", range(4)) * 2 + series("0", [1])
    )
    assert collect_sorted_rows(
        profile.count_series_by_sampling_interval(duplicated_df)
    ) == [(0, 1)]
    assert collect_sorted_rows(profile.check_sampling_consistency(duplicated_df)) == [
        ("plant", 300, 1)
    ]


def test_uniformly_sampled_categories_require_five_minute_interval(spark):
    rows = series("a", range(3), "steady") + series("b", [1], "steady")
    rows += series("a", range(3), "mixed") + series("b", range(3), "mixed", every=10)
    rows += series("a", [1], "unknown")
    assert collect_sorted_rows(
        profile.find_uniformly_sampled_categories(table(spark, "readings", rows))
    ) == [("steady",)]


def test_approx_profile_is_within_tolerance_of_exact(spark, medium_data):
    gaps = connect_duckdb(medium_data).sql(f"""
        SELECT category, series_name, count(DISTINCT ts),
               list(gap_seconds ORDER BY gap_seconds) FILTER (pos > 1)
        FROM ({SAMPLING_GAPS_SQL}) GROUP BY ALL""")
    exact_by_series = {row[:2]: row[2:] for row in gaps.fetchall()}
    approx_rows = collect_sorted_rows(
        profiling.approx_series_profile(spark, medium_data)
    )
    assert {row[:2] for row in approx_rows} >= exact_by_series.keys()
    for category, name, _, n_timestamps, median in approx_rows:
        n_distinct, sorted_gaps = exact_by_series.get((category, name), (0, None))
        assert n_timestamps == n_distinct
        if sorted_gaps is None:
            assert median is None
        else:
            last_index = len(sorted_gaps) - 1
            assert (
                sorted_gaps[math.floor(0.49 * last_index)]
                <= median
                <= sorted_gaps[math.ceil(0.51 * last_index)]
            )


def test_explicit_series_selection_overrides_default(spark):
    union_df = readings.union_series(
        table(spark, "readings", series("b", [1, 2]) + series("a", [3, 4])),
        table(spark, "readings", series("c", [5])),
    )
    assert collect_sorted_rows(
        readings.get_series_readings(union_df), "series_name", "pos"
    ) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(
        readings.get_series_readings(union_df, [("plant", "c")]), "value"
    ) == [(5,)]


def test_preview_sorts_null_timestamps_and_values_last(spark):
    rows = [
        ("p", "a", None, 1.0),
        ("p", "a", at_minute(0), -math.inf),
        ("p", "a", at_minute(0), 2.0),
    ]
    assert collect_sorted_rows(
        readings.preview_readings(table(spark, "readings", rows), 5)
    ) == [
        (1, "p", "a", at_minute(0), 2.0),
        (2, "p", "a", at_minute(0), None),
        (3, "p", "a", None, 1.0),
    ]
