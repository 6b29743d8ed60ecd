"""DuckDB reference SQL for the `drift` queries."""

from wavewarden.queries.inputs_sql import (
    FEATURE_NAMES,
    SERIES_KEYS,
    distances_sql,
    unpivot_features_sql,
    scaled,
)
from wavewarden.schema import FEATURES

_UNPIVOTED_FEATURES = f"""(
    SELECT {SERIES_KEYS}, ts, feature, x, split = 'train' AS is_baseline
    FROM {unpivot_features_sql(scaled())} WHERE split != 'val' AND x IS NOT NULL)"""
_SAMPLES = f"(SELECT * REPLACE (round(x, 9) AS x) FROM {_UNPIVOTED_FEATURES})"

DRIFT_REPORT_SQL = f"""
SELECT feature, coalesce(n_baseline, 0) AS n_baseline, coalesce(n_current, 0) AS n_current,
       baseline_mean, current_mean, baseline_std, wasserstein, ks, drift_score,
       (drift_score >= 0.1) IS TRUE AS drifted,
       (ks > 1.358 * sqrt((n_baseline + n_current) / (n_baseline * n_current))) IS TRUE
           AS ks_drifted
FROM {FEATURE_NAMES} LEFT JOIN {distances_sql(_SAMPLES, "feature")} USING (feature)"""

MONITOR_DRIFT_SQL = f"""
SELECT (SELECT count(*) FROM readings WHERE ts IS NOT NULL AND isfinite(value)) AS n_feature_rows,
       7 AS n_features, (count(*) FILTER (drifted))::INT AS n_drifted,
       coalesce(string_agg(feature, ',' ORDER BY list_position({FEATURES}, feature))
                FILTER (drifted), '') AS drifted_features,
       n_drifted / 7 AS drift_share, n_drifted / 7 > 0.5 AS retrain
FROM ({DRIFT_REPORT_SQL})"""

DRIFT_HISTOGRAMS_SQL = f"""
SELECT *, n_baseline / nullif(sum(n_baseline) OVER (PARTITION BY feature), 0) AS baseline_share,
       n_current / nullif(sum(n_current) OVER (PARTITION BY feature), 0) AS current_share
FROM (SELECT feature, bin::INT AS bin, (bin - 1) / 20 AS bin_low,
             count(*) FILTER (is_baseline) AS n_baseline,
             count(*) FILTER (NOT is_baseline) AS n_current
      FROM (SELECT feature, unnest(range(1, 21)) AS bin FROM {FEATURE_NAMES})
      LEFT JOIN (SELECT *, least(floor(x * 20 + 1e-9) + 1, 20) AS bin FROM {_UNPIVOTED_FEATURES})
      USING (feature, bin)
      GROUP BY ALL)"""

DRIFT_BY_SERIES_SQL = f"""
SELECT {SERIES_KEYS}, feature, n_baseline, n_current, drift_score, drift_score >= 0.1 AS drifted,
       sum(drifted::INT) OVER (PARTITION BY {SERIES_KEYS}) >= 4 AS series_drifted
FROM {distances_sql(_SAMPLES, f"{SERIES_KEYS}, feature")} WHERE n_baseline > 0 AND n_current > 0"""

DAILY_DRIFT_BACKFILL_SQL = f"""
WITH samples AS MATERIALIZED {_SAMPLES},
daily AS (
    SELECT feature, x, is_baseline,
           unnest(if(is_baseline,
                     (SELECT list(DISTINCT ts::DATE) FROM samples WHERE NOT is_baseline),
                     [ts::DATE])) AS check_date
    FROM samples)
SELECT check_date, feature, n_current, drift_score, drift_score >= 0.1 AS drifted,
       sum(drifted::INT) OVER (PARTITION BY check_date) >= 4 AS retrain
FROM {distances_sql("daily", "check_date, feature")} WHERE n_baseline > 0 AND n_current > 0"""

REQUEST_DRIFT_SQL = f"""
WITH newest AS (
    SELECT DISTINCT request_id, frame[12] AS step FROM predict_requests
    WHERE len(frame) = 12 AND len([step FOR step IN frame IF len(step) = 7]) = 12
      AND len([cell FOR cell IN flatten(frame) IF isfinite(cell)]) = 84),
samples AS (
    SELECT feature, x, is_baseline FROM {_SAMPLES} WHERE is_baseline
    UNION ALL SELECT unnest({FEATURES}), round(unnest(step), 9), false FROM newest)
SELECT feature, coalesce(n_baseline, 0) AS n_baseline, coalesce(n_current, 0) AS n_current,
       coalesce(n_out_of_range, 0) AS n_out_of_range, drift_score,
       (drift_score >= 0.1) IS TRUE AS drifted
FROM {FEATURE_NAMES} LEFT JOIN {distances_sql("samples", "feature")} USING (feature)"""
