"""DuckDB SQL for the intermediate tables that several queries share."""

from wavewarden.schema import FEATURES

SERIES_KEYS = "category, series_name"
FEATURE_COLUMNS = ", ".join(FEATURES)
FEATURE_NAMES = f"(SELECT unnest({FEATURES}) AS feature)"


def labelled_readings_sql(
    readings: str = "readings", windows: str = "label_windows"
) -> str:
    return f"""(
    SELECT {SERIES_KEYS}, ts, value,
           EXISTS (SELECT 1 FROM {windows} w
                   WHERE w.category = r.category AND w.series_name = r.series_name
                     AND r.ts BETWEEN w.window_start AND w.window_end)::INT AS is_anomaly
    FROM {readings} r)"""


def timeline_sql(readings: str = "readings") -> str:
    return f"""(
    SELECT *, CASE WHEN pos <= floor(n * 0.7::DOUBLE) THEN 'train'
                   WHEN pos <= floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY {SERIES_KEYS} ORDER BY ts, value) AS pos,
                 count(*) OVER (PARTITION BY {SERIES_KEYS}) AS n
          FROM {readings} WHERE ts IS NOT NULL AND isfinite(value)))"""


def unscaled(readings: str = "readings") -> str:
    return f"""(
    SELECT *, (value - rolling_mean) / (rolling_std + 1e-8) AS rolling_zscore
    FROM (SELECT *,
                 if(min(value) OVER f = max(value) OVER f, value, favg(value) OVER f)
                     AS rolling_mean,
                 if(min(value) OVER f = max(value) OVER f, 0, stddev_samp(value) OVER f)
                     AS rolling_std,
                 coalesce(value - lag(value) OVER s, 0) AS rate_of_change,
                 if(n > 1, coalesce(lag(value, 1) OVER s, first(value) OVER s), NULL) AS lag_1,
                 if(n > 2, coalesce(lag(value, 2) OVER s, first(value) OVER s), NULL) AS lag_2
          FROM {timeline_sql(readings)}
          WINDOW s AS (PARTITION BY {SERIES_KEYS} ORDER BY pos),
                 f AS (PARTITION BY {SERIES_KEYS} ORDER BY pos ROWS 11 PRECEDING)))"""


def scaled(readings: str = "readings", fitted_on: str = "true") -> str:
    min_expr, max_expr = (
        f"{agg}(if({fitted_on}, {{0}}, NULL)) OVER s" for agg in ("min", "max")
    )
    column_template = f"({{0}} - {min_expr}) / if({max_expr} = {min_expr}, 1, {max_expr} - {min_expr}) AS {{0}}"
    return f"""(
    SELECT * REPLACE ({", ".join(column_template.format(name) for name in FEATURES)})
    FROM {unscaled(readings)} WINDOW s AS (PARTITION BY {SERIES_KEYS}))"""


def unpivot_features_sql(features: str) -> str:
    return f"""(
    SELECT * FROM {features} UNPIVOT INCLUDE NULLS (x FOR feature IN ({FEATURE_COLUMNS})))"""


def distances_sql(samples: str, group_keys: str) -> str:
    """Build SQL for drift metrics. `samples` must contain `group_keys`, `x` and `is_baseline`."""
    return f"""(
    SELECT *, wasserstein / greatest(baseline_std, 0.001) AS drift_score
    FROM (SELECT {group_keys},
                 count(*) FILTER (is_baseline) AS n_baseline,
                 count(*) FILTER (NOT is_baseline) AS n_current,
                 avg(x) FILTER (is_baseline) AS baseline_mean,
                 avg(x) FILTER (NOT is_baseline) AS current_mean,
                 stddev_pop(x) FILTER (is_baseline) AS baseline_std,
                 count(*) FILTER (NOT is_baseline AND x NOT BETWEEN 0 AND 1) AS n_out_of_range,
                 sum(height * width) AS wasserstein,
                 max(height) AS ks
          FROM (SELECT *, coalesce(lead(x) OVER o - x, 0) AS width,
                       abs(sum(is_baseline::INT) OVER o / nullif(sum(is_baseline::INT) OVER g, 0)
                           - sum(1 - is_baseline::INT) OVER o
                             / nullif(sum(1 - is_baseline::INT) OVER g, 0)) AS height
                FROM {samples}
                WINDOW g AS (PARTITION BY {group_keys}), o AS (PARTITION BY {group_keys} ORDER BY x))
          GROUP BY {group_keys}))"""


def percentage_sql(numerator: str, denominator: str) -> str:
    return (
        f"(20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0) / 100"
    )
