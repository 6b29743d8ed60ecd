"""DuckDB SQL equivalents of the `features` queries."""

from wavewarden.queries.inputs_sql import (
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    SERIES_KEYS,
    unpivot_features_sql,
    percentage_sql,
    scaled,
    labelled_readings_sql,
    timeline_sql,
    unscaled,
)
from wavewarden.queries.loading_sql import (
    INGEST_SERIES_FOLDER_SQL,
    READ_LABEL_FILES_SQL,
    READ_SERIES_FILES_SQL,
)

_STORED_COLUMNS = f"{SERIES_KEYS}, pos, ts, {FEATURE_COLUMNS}, is_anomaly, split"
_FEATURE_VECTOR = f"[{FEATURE_COLUMNS}]::FLOAT[]"

ROLLING_FEATURES_SQL = (
    f"SELECT {SERIES_KEYS}, pos, ts, {FEATURE_COLUMNS} FROM {unscaled()}"
)

FIT_SERIES_SCALERS_SQL = f"""
SELECT {SERIES_KEYS}, feature, min(x) AS feature_min, max(x) AS feature_max
FROM {unpivot_features_sql(unscaled())} GROUP BY ALL"""

SCALE_FEATURES_TRAIN_FIT_SQL = f"""
SELECT {SERIES_KEYS}, pos, ts, {FEATURE_COLUMNS}, split FROM {scaled(fitted_on="split = 'train'")}"""

FEATURE_RANGES_SQL = f"""
WITH cells AS (
    SELECT feature, unnest([split, 'all']) AS split, x FROM {unpivot_features_sql(scaled())}
    UNION ALL SELECT feature, 'all', NULL FROM {FEATURE_NAMES})
SELECT feature, split, count(x) AS n_values,
       floor(min(x) * 10000 + 0.5) / 10000 AS feature_min,
       floor(max(x) * 10000 + 0.5) / 10000 AS feature_max
FROM cells GROUP BY ALL"""

BUILD_FEATURE_STORE_SQL = (
    f"SELECT {_STORED_COLUMNS} FROM {scaled(labelled_readings_sql())}"
)

READ_FEATURE_SPLIT_SQL = f"{BUILD_FEATURE_STORE_SQL} WHERE split = 'val'"

FILES_TO_FEATURE_STORE_SQL = f"""
SELECT {_STORED_COLUMNS} FROM {scaled(f"({INGEST_SERIES_FOLDER_SQL})")}"""

REFRESH_FEATURE_STORE_SQL = f"""
WITH points AS (
    SELECT * FROM ({READ_SERIES_FILES_SQL}) WHERE ts IS NOT NULL AND value IS NOT NULL),
intervals AS ({READ_LABEL_FILES_SQL}),
all_readings AS (
    SELECT * FROM readings ANTI JOIN points USING ({SERIES_KEYS}, ts)
    UNION ALL BY NAME SELECT * FROM points),
all_windows AS (SELECT * FROM label_windows UNION ALL BY NAME SELECT * FROM intervals),
touched AS (SELECT {SERIES_KEYS}, true AS hit FROM points UNION SELECT {SERIES_KEYS}, true FROM intervals)
SELECT {_STORED_COLUMNS}, hit IS TRUE AS refreshed
FROM {scaled(labelled_readings_sql("all_readings", "all_windows"))} LEFT JOIN touched USING ({SERIES_KEYS})"""

CHRONOLOGICAL_SPLIT_SQL = (
    f"SELECT {SERIES_KEYS}, pos, ts, value, split FROM {timeline_sql()}"
)

SPLIT_SUMMARY_SQL = f"""
SELECT split, count(*) AS n_points, count(DISTINCT ({SERIES_KEYS})) AS n_series,
       sum(is_anomaly)::BIGINT AS n_anomalies,
       {percentage_sql("n_anomalies", "n_points")} AS anomaly_rate
FROM {timeline_sql(labelled_readings_sql())} GROUP BY split"""

SPLIT_PIVOT_SQL = f"""
SELECT category, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'val') AS n_val, count(*) FILTER (split = 'test') AS n_test
FROM {timeline_sql()} GROUP BY category"""

BUILD_SEQUENCES_SQL = f"""
SELECT {SERIES_KEYS}, pos AS end_pos, split, min(ts) OVER f AS start_ts, ts AS end_ts,
       list({_FEATURE_VECTOR}) OVER f AS frame, max(is_anomaly) OVER f AS label
FROM ({BUILD_FEATURE_STORE_SQL})
WINDOW f AS (PARTITION BY {SERIES_KEYS}, split ORDER BY pos ROWS 11 PRECEDING)
QUALIFY count(*) OVER f = 12"""

NORMAL_TRAINING_SEQUENCES_SQL = f"""
SELECT {SERIES_KEYS}, min(pos) OVER f AS start_pos, pos AS end_pos, ts AS end_ts,
       pos - min(pos) OVER f = 11 AS contiguous, list({_FEATURE_VECTOR}) OVER f AS frame
FROM ({BUILD_FEATURE_STORE_SQL})
WHERE split = 'train' AND is_anomaly = 0
WINDOW f AS (PARTITION BY {SERIES_KEYS} ORDER BY pos ROWS 11 PRECEDING)
QUALIFY count(*) OVER f = 12"""

SEQUENCE_CENSUS_SQL = f"""
SELECT {SERIES_KEYS}, count(*) AS n_points, count(*) FILTER (pos >= 12) AS n_windows,
       count(*) FILTER (pos >= 12 AND label = 1) AS n_anomaly_windows,
       {percentage_sql("n_anomaly_windows", "n_windows")} AS anomaly_rate
FROM (SELECT *, max(is_anomaly) OVER (PARTITION BY {SERIES_KEYS} ORDER BY pos ROWS 11 PRECEDING) AS label
      FROM {timeline_sql(labelled_readings_sql())})
GROUP BY {SERIES_KEYS}"""

SEQUENCE_CENSUS_ROLLUP_SQL = f"""
SELECT *, {percentage_sql("n_anomaly_windows", "n_windows")} AS anomaly_rate
FROM (SELECT category, coalesce(sum(n_windows), 0)::BIGINT AS n_windows,
             coalesce(sum(n_anomaly_windows), 0)::BIGINT AS n_anomaly_windows
      FROM ({SEQUENCE_CENSUS_SQL}) GROUP BY ROLLUP (category))"""
