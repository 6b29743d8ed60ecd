"""Operators that filter, union, deduplicate and order readings."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
)

from wavewarden.functions.numbers import finite_or_null
from wavewarden.operators.ordering import with_row_number
from wavewarden.operators.timeline import filter_valid_readings
from wavewarden.schema import POINT_COLUMNS, SERIES_KEYS
from wavewarden.scratch import broadcast_if_small, materialize
from wavewarden.session import compute_num_partitions

SeriesSelection = DataFrame | Sequence[tuple[str, str]]


def select_categories(rows: DataFrame, categories: Sequence[str] | None) -> DataFrame:
    """Filter rows to the given categories, or return all rows if `categories` is None."""
    return (
        rows if categories is None else rows.filter(col("category").isin(*categories))
    )


def select_split(rows: DataFrame, *splits: str) -> DataFrame:
    return rows.filter(col("split").isin(*splits))


def select_series(rows: DataFrame, series: SeriesSelection) -> DataFrame:
    """Filter readings, label windows or features to the given `(category, series_name)` pairs."""
    if not isinstance(series, DataFrame):
        series = rows.sparkSession.createDataFrame(
            series, "category string, series_name string"
        )
    return rows.join(broadcast_if_small(materialize(series)), SERIES_KEYS, "left_semi")


def union_series(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames of readings by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def repartition_by_time_range(readings: DataFrame) -> DataFrame:
    """Range-partition readings by timestamp, running an eager count to bound the partition size.

    Grouping by series and timestamp then needs no further shuffle, and each partition spans only
    a few days.
    """
    n_partitions = compute_num_partitions(readings.sparkSession, readings.count())
    return readings.repartitionByRange(n_partitions, "ts", *SERIES_KEYS)


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the minimum finite value (null if none).

    Null timestamps are dropped, and the result is partitioned by `repartition_by_time_range`.
    """
    return (
        repartition_by_time_range(readings.filter("ts IS NOT NULL"))
        .groupBy(*SERIES_KEYS, "ts")
        .agg(F.min(finite_or_null("value")).alias("value"))
    )


def chronological_merge(readings: DataFrame) -> DataFrame:
    """Merge all series into one timeline, with a consecutive row number `seq` starting at 1."""
    return add_row_number_by_time(readings, []).select(
        "seq", "ts", *SERIES_KEYS, "value"
    )


def add_row_number_by_time(readings: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add a row number `seq` within `partition_cols`, ordered by timestamp, series and value.

    Null timestamps are dropped. Non-finite values become null, and null values sort last.
    """
    df = readings.filter("ts IS NOT NULL").select(
        *SERIES_KEYS, "ts", finite_or_null("value").alias("value")
    )
    sort_cols = [
        "ts",
        *[name for name in SERIES_KEYS if name not in partition_cols],
        "_no_value",
        "value",
    ]
    df = df.withColumn("_no_value", col("value").isNull())
    return with_row_number(df, partition_cols, sort_cols, "seq").drop("_no_value")


def preview_readings(readings: DataFrame, n: int = 3) -> DataFrame:
    """Return the first `n` readings, ordered by series and timestamp."""
    sort_cols = [*SERIES_KEYS, "_no_ts", "ts", "_no_value", "value"]
    return (
        readings.withColumn("value", finite_or_null("value"))
        .withColumns({"_no_ts": col("ts").isNull(), "_no_value": col("value").isNull()})
        .orderBy(*sort_cols)
        .limit(n)
        .select(posexplode(sort_array(collect_list(struct(*sort_cols)))))
        .selectExpr("pos + 1 AS seq", *[f"col.{name}" for name in POINT_COLUMNS])
    )


def select_representative_series(readings: DataFrame) -> DataFrame:
    """Return the series with the most valid readings in each category, breaking ties by name."""
    return (
        filter_valid_readings(readings)
        .groupBy(*SERIES_KEYS)
        .count()
        .groupBy("category")
        .agg(expr("min_by(series_name, struct(-count, series_name)) AS series_name"))
    )


def get_series_readings(
    readings: DataFrame, series: SeriesSelection | None = None
) -> DataFrame:
    """Return the valid readings of the given series, numbered in time order.

    `series` defaults to the result of `select_representative_series`.
    """
    series = select_representative_series(readings) if series is None else series
    selected_readings = select_series(filter_valid_readings(readings), series)
    return with_row_number(
        selected_readings, SERIES_KEYS, ["ts", "value"], "pos"
    ).select(*SERIES_KEYS, "pos", "ts", "value")
