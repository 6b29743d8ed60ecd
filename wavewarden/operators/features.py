"""Compute the model's seven features per reading and min-max scale them per series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wavewarden.functions.columns import with_sql
from wavewarden.functions.numbers import round_half_up
from wavewarden.operators.timeline import SplitRatios, Timeline
from wavewarden.operators.totals import feature_names
from wavewarden.schema import FEATURES, SERIES_KEYS, WINDOW_SIZE

LAGS = (1, 2)

# Added to the standard deviation so that a constant window's z-score is 0 rather than undefined.
_ZSCORE_EPSILON = 1e-8
_FEATURE_RANGE_SQL = (
    "struct('{0}' AS feature, {0}_min AS feature_min, {0}_max AS feature_max)"
)
_SCALER_SQL = f"array({', '.join(map(_FEATURE_RANGE_SQL.format, FEATURES))})"


class SeriesFeatures:
    """Rolling features of valid readings, over a trailing window of up to `window_size` rows.

    Tagging, feature computation, scaling and split assignment share a single shuffle of the
    readings. `rows` holds the unscaled features along with all `Timeline` columns.
    """

    def __init__(
        self,
        readings: DataFrame,
        label_windows: DataFrame | None = None,
        split_ratios: SplitRatios = SplitRatios(),
        window_size: int = WINDOW_SIZE,
    ):
        timeline = Timeline(
            readings, label_windows, split_ratios, lookback=max(window_size - 1, *LAGS)
        )
        self._groups = timeline.groups
        self._tags = timeline.tags
        features = _with_features(timeline.rows, self._groups.over(), window_size)
        self.rows = self._groups.drop_borrowed(features)

    def unscaled(self) -> DataFrame:
        return self.rows.select(*SERIES_KEYS, "pos", "ts", *FEATURES)

    def scalers(self, fit_split: str | None = None) -> DataFrame:
        """Fit `feature_min` and `feature_max` per series and feature, on one split or all rows."""
        range_aggs = [
            expr(f"{sql} AS {name}") for name, sql in _ranges(fit_split).items()
        ]
        return (
            self.rows.groupBy(*SERIES_KEYS)
            .agg(*range_aggs)
            .selectExpr(*SERIES_KEYS, f"inline({_SCALER_SQL})")
        )

    def scaled(self, fit_split: str | None = None) -> DataFrame:
        """Return scaled features. Use `fit_split="train"` to avoid leakage from val or test."""
        return self.scaled_with_scaler(fit_split).drop("raw_value", "scaler")

    def scaled_with_scaler(self, fit_split: str | None = None) -> DataFrame:
        """Like `scaled`, with `raw_value` on every row and `scaler` on each series' first row.

        This produces the features, tagged readings and scalers in a single pass.
        """
        df = self._groups.with_aggregates(self.rows, _ranges(fit_split))
        df = min_max_scale(with_sql(df, raw_value="value"))
        scaler_sql = f"if(pos = 1, {_SCALER_SQL}, NULL) AS scaler"
        return df.selectExpr(
            *SERIES_KEYS, "pos", "ts", *FEATURES, *self._tags, "raw_value", scaler_sql
        )


def extract_scalers(features: DataFrame) -> DataFrame:
    """Explode the `scaler` column into the format returned by `SeriesFeatures.scalers`."""
    return features.selectExpr(*SERIES_KEYS, "inline(scaler)")


def pivot_scalers(scalers: DataFrame) -> DataFrame:
    """Pivot saved scalers to one row per series, dropping series with a missing feature range."""
    bounds = [
        expr(f"max(if(feature = '{name}', feature_{bound}, NULL)) AS {name}_{bound}")
        for name in FEATURES
        for bound in ("min", "max")
    ]
    return scalers.groupBy(*SERIES_KEYS).agg(*bounds).dropna()


def min_max_scale(df: DataFrame) -> DataFrame:
    """Scale each feature from [`<feature>_min`, `<feature>_max`] to [0, 1], without clipping."""
    scale_template = "({0} - {0}_min) / if({0}_max > {0}_min, {0}_max - {0}_min, 1)"
    return with_sql(df, **{name: scale_template.format(name) for name in FEATURES})


def feature_ranges(features: DataFrame) -> DataFrame:
    """Compute each feature's count, min and max per split, and overall as split `all`."""
    summary_aggs = [
        expr(
            f"struct(count({name}) AS n, min({name}) AS low, max({name}) AS high) AS {name}"
        )
        for name in FEATURES
    ]
    split_stats = (
        features.groupBy("split")
        .agg(*summary_aggs)
        .unpivot("split", FEATURES, "feature", "summary")
        .selectExpr("feature", "explode(array(split, 'all')) AS split", "summary.*")
    )
    default_rows = feature_names(features.sparkSession).selectExpr(
        "feature", "'all' AS split", "0 AS n"
    )
    return (
        split_stats.unionByName(default_rows, allowMissingColumns=True)
        .groupBy("feature", "split")
        .agg(
            F.sum("n").alias("n_values"),
            round_half_up(F.min("low"), 4).alias("feature_min"),
            round_half_up(F.max("high"), 4).alias("feature_max"),
        )
    )


def _with_features(df: DataFrame, over_clause: str, window_size: int) -> DataFrame:
    lag_exprs = {
        f"_back{k}": f"lag(value, {k}) {over_clause}"
        for k in {*range(1, window_size), *LAGS}
    }
    # Center the moments on the current value. This preserves precision for values in the billions
    # and gives exact zeros for constant windows, where scaling would amplify any noise to [0, 1].
    deltas = ["0D", *[f"coalesce(_back{k} - value, 0)" for k in range(1, window_size)]]
    n = f"least(pos, {window_size})"
    moment_exprs = {
        "_shift": f"({' + '.join(deltas)}) / {n}",
        "_squares": " + ".join(f"{delta} * {delta}" for delta in deltas),
    }
    stddev_sql = (
        f"sqrt(greatest(_squares - {n} * _shift * _shift, 0) / greatest({n} - 1, 1))"
    )
    feature_exprs = {
        "rolling_mean": "value + _shift",
        "rolling_std": stddev_sql,
        "rolling_zscore": f"(0 - _shift) / ({stddev_sql} + {_ZSCORE_EPSILON})",
        "rate_of_change": "coalesce(value - _back1, 0)",
    }
    for lag in LAGS:
        # Backfill leading rows with the first value, unless the series is too short for the lag.
        lag_cols_sql = ", ".join(f"_back{k}" for k in range(lag, 0, -1))
        feature_exprs[f"lag_{lag}"] = (
            f"if(n_points > {lag}, coalesce({lag_cols_sql}, value), NULL)"
        )
    for exprs in (lag_exprs, moment_exprs, feature_exprs):
        df = with_sql(df, **exprs)
    return df.drop(*lag_exprs, *moment_exprs)


def _ranges(fit_split: str | None) -> dict[str, str]:
    aggregates = {}
    for name in FEATURES:
        value_sql = f"if(split = '{fit_split}', {name}, NULL)" if fit_split else name
        aggregates |= {
            f"{name}_min": f"min({value_sql})",
            f"{name}_max": f"max({value_sql})",
        }
    return aggregates
