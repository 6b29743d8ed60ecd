"""Profiling of time series: row counts, time ranges and sampling intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    percentile_approx,
    when,
)

from wavewarden.functions.numbers import finite_or_null, round_half_up
from wavewarden.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    whole_days_between,
)
from wavewarden.operators.ordering import OrderedGroups
from wavewarden.schema import SERIES_KEYS

EXPECTED_INTERVAL_SECONDS = 300
_MEDIAN_ACCURACY = 1000


def sampling_gaps(readings: DataFrame) -> DataFrame:
    """Compute the seconds since the previous reading in each series, skipping null timestamps."""
    return _with_gaps(
        readings.select(*SERIES_KEYS, "ts").filter("ts IS NOT NULL")
    ).select(
        *SERIES_KEYS, "pos", "ts", (col("gap") / MICROS_PER_SECOND).alias("gap_seconds")
    )


def series_profile(readings: DataFrame) -> DataFrame:
    """Compute the row count, time range, exact median gap and finite-value stats per series."""
    return profile_from_gaps(
        _with_gaps(readings.select(*SERIES_KEYS, "ts", "value")), "gap"
    )


def profile_from_gaps(readings: DataFrame, gap_col: str) -> DataFrame:
    """Compute `series_profile` from `gap_col` (in microseconds) without sorting the readings."""
    value = finite_or_null("value").alias("value")
    gap_stats = (
        readings.select(*SERIES_KEYS, "ts", value, col(gap_col).alias("gap"))
        .groupBy(*SERIES_KEYS, "gap")
        .agg(
            count("gap").alias("n_gaps"),
            count("*").alias("n_points"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("value").alias("value_sum"),
            count("value").alias("n_values"),
        )
    )
    mean_sql = (
        "if(min(low) = max(high), min(low), try_divide(sum(value_sum), sum(n_values)))"
    )
    return (
        _rank_gaps(gap_stats)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("n_points").alias("n_points"),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            whole_days_between(F.min("start_ts"), F.max("end_ts")).alias(
                "duration_days"
            ),
            _median_gap(),
            round_half_up(F.min("low"), 2).alias("value_min"),
            round_half_up(F.max("high"), 2).alias("value_max"),
            round_half_up(expr(mean_sql), 2).alias("value_mean"),
        )
    )


def approx_series_profile(readings: DataFrame) -> DataFrame:
    """Count rows and distinct timestamps per series; estimate the median gap in bounded memory."""
    median_gap = percentile_approx("gap", 0.5, _MEDIAN_ACCURACY)
    return (
        _with_gaps(readings.select(*SERIES_KEYS, "ts"))
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_points"),
            expr("count(ts) - count_if(gap = 0) AS n_timestamps"),
            (median_gap / MICROS_PER_SECOND).alias("sampling_seconds"),
        )
    )


def compute_sampling_intervals(
    readings: DataFrame, distinct_times: bool = False
) -> DataFrame:
    """Compute the exact median gap of each series that has a non-null timestamp.

    The result is null for series with fewer than two timestamps. Duplicate timestamps count as
    gaps of 0 unless `distinct_times` is set.
    """
    gap_filter = col("gap") > 0 if distinct_times else col("gap") >= 0
    gap_counts = (
        _with_gaps(readings.select(*SERIES_KEYS, "ts").filter("ts IS NOT NULL"))
        .groupBy(*SERIES_KEYS, "gap")
        .agg(count_if(gap_filter).alias("n_gaps"))
    )
    return _rank_gaps(gap_counts).groupBy(*SERIES_KEYS).agg(_median_gap())


def count_series_by_sampling_interval(readings: DataFrame) -> DataFrame:
    """Count the series sampled at each interval."""
    return (
        compute_sampling_intervals(readings)
        .filter("sampling_seconds IS NOT NULL")
        .groupBy("sampling_seconds")
        .agg(count("*").alias("n_series"))
    )


def check_sampling_consistency(readings: DataFrame) -> DataFrame:
    """Count the distinct sampling intervals per category.

    Also returns the first non-null interval in series name order.
    """
    sort_key = when(col("sampling_seconds").isNotNull(), col("series_name"))
    return (
        compute_sampling_intervals(readings, distinct_times=True)
        .groupBy("category")
        .agg(
            min_by("sampling_seconds", sort_key).alias("sampling_seconds"),
            count_distinct("sampling_seconds").alias("n_unique_rates"),
        )
    )


def find_uniformly_sampled_categories(
    readings: DataFrame, interval_seconds: float = EXPECTED_INTERVAL_SECONDS
) -> DataFrame:
    """Return the categories whose series are all sampled every `interval_seconds`.

    A shared interval ensures that sequences span equal durations.
    """
    return (
        check_sampling_consistency(readings)
        .filter(
            (col("n_unique_rates") == 1) & (col("sampling_seconds") == interval_seconds)
        )
        .select("category")
    )


def summarize_categories(readings: DataFrame) -> DataFrame:
    """Return the series count, point count and time range of each category."""
    return (
        _summarize_series(readings)
        .groupBy("category")
        .agg(
            count("*").alias("n_series"),
            F.sum("n_points").alias("n_points"),
            F.min("start_ts").alias("earliest"),
            F.max("end_ts").alias("latest"),
        )
    )


def summarize_dataset(readings: DataFrame) -> DataFrame:
    """Return the total series and point counts, and the range of series lengths and durations."""
    duration_days = whole_days_between("start_ts", "end_ts")
    return _summarize_series(readings).agg(
        count("*").alias("n_series"),
        coalesce(F.sum("n_points"), lit(0)).alias("n_points"),
        F.min("n_points").alias("min_points"),
        F.max("n_points").alias("max_points"),
        F.min(duration_days).alias("min_duration_days"),
        F.max(duration_days).alias("max_duration_days"),
    )


def _summarize_series(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n_points"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
    )


def _with_gaps(readings: DataFrame) -> DataFrame:
    """Add `pos` (row number) and `gap` (microseconds since the previous timestamp) per series."""
    return (
        OrderedGroups.balanced(readings, SERIES_KEYS, ["ts"])
        .running({"pos": "1"}, {"previous_ts": "ts"})
        .withColumn("gap", micros_between("previous_ts", "ts"))
    )


def _rank_gaps(gap_counts: DataFrame) -> DataFrame:
    # No skew handling is needed: distinct gaps sum to at most the series' time span, so there are
    # fewer than sqrt(2 * span) of them (8 million for a year in microseconds) at any row count.
    return OrderedGroups(gap_counts, SERIES_KEYS, ["gap"]).running({"rank": "n_gaps"})


def _median_gap() -> Column:
    lower_median = "min(if(n_gaps > 0 AND 2 * rank >= rank_total, gap, NULL))"
    upper_median = "min(if(n_gaps > 0 AND 2 * rank > rank_total, gap, NULL))"
    return expr(
        f"({lower_median} + {upper_median}) / {2 * MICROS_PER_SECOND} AS sampling_seconds"
    )
