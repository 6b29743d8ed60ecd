"""Time ordering and chronological train/val/test splits of the valid readings in each series."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wavewarden.functions.columns import with_sql
from wavewarden.functions.numbers import is_finite, percentage
from wavewarden.operators.labels import is_anomaly, with_window_starts
from wavewarden.operators.ordering import OrderedGroups
from wavewarden.schema import SERIES_KEYS


@dataclass(frozen=True)
class SplitRatios:
    """Fractions of each series assigned to `train` and then `val`; the remainder is `test`."""

    train: float = 0.70
    val: float = 0.15

    def last_positions(self, count_col: str) -> tuple[str, str]:
        """Return SQL expressions for the last row positions of the train and val splits.

        The arithmetic uses doubles, so 70% of 90 points floors to 62, not 63.
        """
        return (
            f"floor({count_col} * {self.train}D)",
            f"floor({count_col} * {self.train + self.val}D)",
        )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null timestamp and a finite value, keeping duplicates."""
    return readings.filter(is_valid_reading())


def is_valid_reading() -> Column:
    return col("ts").isNotNull() & col("value").isNotNull() & is_finite("value")


class Timeline:
    """Valid readings, numbered within each series by timestamp and then value.

    `rows` includes `pos`, `n_points` and `split`, plus `is_anomaly` if `label_windows` is given,
    all computed with a single shuffle. Additional window functions that use `groups.over()` reuse
    that shuffle and can access up to `lookback` preceding rows.
    """

    def __init__(
        self,
        readings: DataFrame,
        label_windows: DataFrame | None = None,
        shares: SplitRatios = SplitRatios(),
        lookback: int = 0,
    ):
        rows = filter_valid_readings(readings)
        pos_increment = "1"
        max_exprs = {}
        if label_windows is not None:
            # Window start rows have a null value, so they sort before readings with the same `ts`.
            rows = with_window_starts(rows, label_windows)
            pos_increment = "_is_reading"
            max_exprs = {"labelled_until": "window_end"}
        self.groups = OrderedGroups.balanced(rows, SERIES_KEYS, ["ts", "value"])
        rows = self.groups.running({"pos": pos_increment}, max_exprs, lookback)
        if label_windows is not None:
            rows = rows.filter("_is_reading = 1").select(
                "*", is_anomaly("labelled_until")
            )
        train_end, val_end = shares.last_positions("pos_total")
        split_sql = (
            f"if(pos <= {train_end}, 'train', if(pos <= {val_end}, 'val', 'test'))"
        )
        self.rows = with_sql(rows, n_points="pos_total", split=split_sql)

    @property
    def tags(self) -> list[str]:
        return [name for name in ("is_anomaly", "split") if name in self.rows.columns]


def chronological_split(
    readings: DataFrame,
    label_windows: DataFrame | None = None,
    shares: SplitRatios = SplitRatios(),
) -> DataFrame:
    """Return valid readings with `pos` and `split`, assigned in time order to avoid leakage."""
    timeline = Timeline(readings, label_windows, shares)
    return timeline.rows.select(*SERIES_KEYS, "pos", "ts", "value", *timeline.tags)


def summarize_splits(points: DataFrame) -> DataFrame:
    """Return the point count, series count and anomaly rate per split.

    `points` must already have the `split` and `is_anomaly` columns.
    """
    return (
        points.groupBy(*SERIES_KEYS, "split")
        .agg(count("*").alias("n_points"), F.sum("is_anomaly").alias("n_anomalies"))
        .groupBy("split")
        .agg(
            F.sum("n_points").alias("n_points"),
            count("*").alias("n_series"),
            F.sum("n_anomalies").alias("n_anomalies"),
        )
        .withColumn("anomaly_rate", percentage("n_anomalies", "n_points"))
    )


def pivot_split_counts(
    readings: DataFrame, shares: SplitRatios = SplitRatios()
) -> DataFrame:
    """Count points per category and split, using series lengths to avoid a sort."""
    train_end, val_end = shares.last_positions("count")
    return (
        filter_valid_readings(readings)
        .groupBy(*SERIES_KEYS)
        .count()
        .groupBy("category")
        .agg(
            expr(f"sum({train_end}) AS n_train"),
            expr(f"sum({val_end} - {train_end}) AS n_val"),
            expr(f"sum(count - {val_end}) AS n_test"),
        )
    )
