"""Tests that range-partitioned groups match plain window functions and avoid task skew."""

import bisect
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_results_equal, table, collect_sorted_rows
from wavewarden.operators import ordering
from wavewarden.operators.ordering import OrderedGroups, count_below, with_row_number

pytestmark = pytest.mark.usefixtures("tiny_segments")

REFERENCE_WINDOW_SPEC = "PARTITION BY name ORDER BY at"


@pytest.fixture
def rows(spark):
    rng = random.Random(5)
    group_sizes = {"long": 3000, "middling": 400, "short": 9, "single": 1, None: 300}
    data = [
        (name, i, rng.randint(-5, 9), int(not 1000 < i < 1500 and rng.random() < 0.7))
        for name, size in group_sizes.items()
        for i in range(size)
    ]
    rng.shuffle(data)
    return table(
        spark, "name string, at int, x int, counted int", [*data, ("long", None, 3, 1)]
    )


def max_partition_rows(df) -> int:
    return df.groupBy("name", "_part").count().agg(F.max("count")).first()[0]


def test_running_aggregates_span_partitions(rows):
    actual_df = OrderedGroups.balanced(rows, ["name"], ["at"]).running(
        {"s": "x"}, {"m": "x * at"}
    )
    expected_df = rows.selectExpr(
        "name",
        "at",
        f"sum(x) OVER ({REFERENCE_WINDOW_SPEC}) AS s",
        "sum(x) OVER (PARTITION BY name) AS s_total",
        f"max(x * at) OVER ({REFERENCE_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m",
    )
    assert_results_equal(actual_df.select(*expected_df.columns), expected_df)
    assert max_partition_rows(actual_df.filter("name = 'long'")) < 100


@pytest.mark.parametrize("lookback", [1, 11, 70])
def test_lookback_spans_partitions_and_skips_uncounted_rows(rows, lookback):
    groups = OrderedGroups.balanced(rows, ["name"], ["at"])
    actual_df = groups.running({"pos": "counted"}, lookback=lookback).filter(
        "counted = 1"
    )
    actual_df = actual_df.selectExpr(
        "*", f"lag(at, {lookback}) {groups.over()} AS earlier"
    )
    actual_df = groups.with_aggregates(
        groups.drop_borrowed(actual_df), {"low": "min(x * earlier)"}
    )
    expected_df = (
        rows.filter("counted = 1")
        .selectExpr(
            "*", f"lag(at, {lookback}) OVER ({REFERENCE_WINDOW_SPEC}) AS earlier"
        )
        .selectExpr(
            "name",
            "at",
            f"row_number() OVER ({REFERENCE_WINDOW_SPEC}) AS pos",
            "earlier",
            "min(x * earlier) OVER (PARTITION BY name) AS low",
        )
    )
    assert_results_equal(actual_df.select(*expected_df.columns), expected_df)


def test_duplicate_rows_are_distributed_across_partitions(spark):
    data = [("a", 500)] * 2000 + [("a", i) for i in range(1000)]
    df = table(spark, "name string, at int", data)
    actual_df = OrderedGroups.balanced(df, ["name"], ["at"]).running({"pos": "1"})
    assert collect_sorted_rows(actual_df, "pos", "at") == list(
        enumerate(sorted(sort_key for _, sort_key in data), 1)
    )
    assert max_partition_rows(actual_df) < 100


def test_segment_size_grows_to_bound_segment_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_MAX_SEGMENTS", 200)
    groups = OrderedGroups.balanced(spark.range(20_000), [], ["id"])
    assert groups.cut_rows.select("_segment").distinct().count() < 300
    assert groups.running({"pos": "1"}).filter("pos = id + 1").count() == 20_000


def test_large_group_partitions_stay_bounded_when_boundaries_are_downsampled(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "_MAX_SEGMENTS", 600)
    monkeypatch.setattr(ordering, "_MAX_TASK_ROWS", 1000)
    df = spark.range(60_000).selectExpr("string(id % 20) AS name", "id div 20 AS at")
    actual_df = OrderedGroups.balanced(df, ["name"], ["at"]).running({"pos": "1"})
    assert max_partition_rows(actual_df) < 1500
    assert actual_df.filter("pos = at + 1").count() == 60_000


def test_boundaries_for_wide_sort_keys_respect_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_MAX_CUT_BYTES", 50_000)
    df = spark.range(5000).selectExpr("lpad(id, 1000, '0') AS wide")
    groups = OrderedGroups.balanced(df, [], ["wide"])
    assert 20 < groups.cut_rows.select("_segment").distinct().count() < 80


def test_row_number_without_partition_key(spark):
    df = spark.range(2000).selectExpr("id * 7919 % 2000 AS at")
    assert collect_sorted_rows(with_row_number(df, [], ["at"], "seq")) == [
        (i, i + 1) for i in range(2000)
    ]


def test_row_number_handles_empty_input(rows):
    assert with_row_number(rows.limit(0), ["name"], ["at"], "pos").count() == 0


@pytest.mark.parametrize("length", [0, 1, 7, 8])
def test_count_below_matches_bisect_left(spark, length):
    bounds = sorted([2, 2, 4, 6, 8, 10, 12, 14][:length])
    df = table(spark, "bounds array<int>, x int", [(bounds, x) for x in range(16)])
    actual = collect_sorted_rows(
        count_below(df, "bounds", "x", 8, "below"), "x", "below"
    )
    assert actual == [(x, bisect.bisect_left(bounds, x)) for x in range(16)]
