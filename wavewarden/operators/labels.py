"""Tag readings using labelled anomaly windows and report label statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, when

from wavewarden.functions.times import micros_between
from wavewarden.operators.ordering import OrderedGroups
from wavewarden.operators.totals import sum_per_category
from wavewarden.schema import SERIES_KEYS


def filter_valid_windows(label_windows: DataFrame) -> DataFrame:
    """Keep label windows with non-null bounds and `window_start <= window_end`."""
    return label_windows.filter("window_start <= window_end")


def with_window_starts(readings: DataFrame, label_windows: DataFrame) -> DataFrame:
    """Union the readings (`_is_reading` 1) with a marker row per window start (`_is_reading` 0).

    When sorted by `ts` and `_is_reading`, a reading is inside a label window if and only if its
    `ts` is at or before the maximum preceding `window_end`. This replaces a range join with one
    sort, whose cost is independent of the windows' length, density and overlap.
    """
    start_markers = filter_valid_windows(label_windows).selectExpr(
        *SERIES_KEYS, "window_start AS ts", "window_end", "0 AS _is_reading"
    )
    readings = readings.drop("is_anomaly").withColumn("_is_reading", lit(1))
    return readings.unionByName(start_markers, allowMissingColumns=True)


def is_anomaly(max_window_end: str) -> Column:
    return expr(f"if(ts <= {max_window_end}, 1, 0) AS is_anomaly")


def tag_anomalies(readings: DataFrame, label_windows: DataFrame) -> DataFrame:
    """Set `is_anomaly` to 1 for readings in any label window of their series, bounds inclusive."""
    return tag_with_gaps(readings, label_windows, "_gap").drop("_gap")


def tag_with_gaps(
    readings: DataFrame, label_windows: DataFrame, gap_col: str
) -> DataFrame:
    """Tag anomalies and add `gap_col`, the microseconds since the previous reading, in one sort."""
    df = with_window_starts(readings, label_windows)
    maxima = {
        "labelled_until": "window_end",
        "previous_ts": "if(_is_reading = 1, ts, NULL)",
    }
    return (
        OrderedGroups.balanced(df, SERIES_KEYS, ["ts", "_is_reading"])
        .running(maxima=maxima)
        .filter("_is_reading = 1")
        .select(
            *readings.drop("is_anomaly").columns,
            is_anomaly("labelled_until"),
            micros_between("previous_ts", "ts").alias(gap_col),
        )
    )


def label_windows_per_category(label_windows: DataFrame) -> DataFrame:
    """Count label windows per category, valid or not, with the total under a null category."""
    return sum_per_category(label_windows, n_windows=lit(1))


def label_balance(tagged_readings: DataFrame) -> DataFrame:
    """Count normal and anomalous points per category and overall, ranked by anomaly rate."""
    is_total = col("category").isNull()
    rank_window = Window.partitionBy(is_total).orderBy(desc("anomaly_rate"), "category")
    return (
        sum_per_category(
            tagged_readings, n_points=lit(1), n_anomalies=col("is_anomaly")
        )
        .selectExpr(
            "category",
            "n_points",
            "n_points - n_anomalies AS n_normal",
            "n_anomalies",
            "try_divide(100 * (n_points - n_anomalies), n_points) AS normal_rate",
            "try_divide(100 * n_anomalies, n_points) AS anomaly_rate",
        )
        .withColumn("rate_rank", when(~is_total, row_number().over(rank_window)))
    )
