"""DuckDB SQL equivalents of the `profiling` queries."""

from wavewarden.queries.inputs_sql import (
    SERIES_KEYS,
    labelled_readings_sql,
    timeline_sql,
)

_CLEANED_READINGS = (
    "(SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM readings)"
)
_GAP_MICROS = (
    f"epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY {SERIES_KEYS} ORDER BY ts))"
)
_DURATION_DAYS = "(epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000"

SERIES_PROFILE_SQL = f"""
SELECT {SERIES_KEYS}, count(*) AS n_points, min(ts) AS start_ts, max(ts) AS end_ts,
       {_DURATION_DAYS} AS duration_days, median(gap) / 1e6 AS sampling_seconds,
       floor(min(value) * 100 + 0.5) / 100 AS value_min,
       floor(max(value) * 100 + 0.5) / 100 AS value_max,
       floor(avg(value) * 100 + 0.5) / 100 AS value_mean
FROM (SELECT *, {_GAP_MICROS} AS gap FROM {_CLEANED_READINGS}) GROUP BY ALL"""

SAMPLING_RATE_COUNTS_SQL = f"""
SELECT sampling_seconds, count(*) AS n_series
FROM ({SERIES_PROFILE_SQL}) WHERE sampling_seconds IS NOT NULL GROUP BY ALL"""

CORPUS_EXTENT_SQL = f"""
SELECT count(*) AS n_series, coalesce(sum(n), 0)::BIGINT AS n_points,
       min(n) AS min_points, max(n) AS max_points,
       min(n_days) AS min_duration_days, max(n_days) AS max_duration_days
FROM (SELECT count(*) AS n, {_DURATION_DAYS} AS n_days FROM readings GROUP BY {SERIES_KEYS})"""

SAMPLING_GAPS_SQL = f"""
SELECT {SERIES_KEYS}, row_number() OVER (PARTITION BY {SERIES_KEYS} ORDER BY ts) AS pos, ts,
       ({_GAP_MICROS}) / 1e6 AS gap_seconds
FROM readings WHERE ts IS NOT NULL"""

SAMPLING_CONSISTENCY_SQL = f"""
WITH times AS (SELECT DISTINCT {SERIES_KEYS}, ts FROM readings WHERE ts IS NOT NULL),
intervals AS (
    SELECT {SERIES_KEYS}, median(gap) / 1e6 AS gap
    FROM (SELECT *, {_GAP_MICROS} AS gap FROM times) GROUP BY ALL)
SELECT category, arg_min(gap, series_name) AS sampling_seconds,
       count(DISTINCT gap) AS n_unique_rates
FROM intervals GROUP BY category"""

SELECT_STEADY_CATEGORIES_SQL = f"""
SELECT category,
       category IN (SELECT category FROM ({SAMPLING_CONSISTENCY_SQL})
                    WHERE n_unique_rates = 1 AND sampling_seconds = 300) AS selected,
       count(DISTINCT series_name) AS n_series, count(*) AS n_points,
       sum(is_anomaly)::BIGINT AS n_anomalies
FROM {labelled_readings_sql()} GROUP BY category"""

DEDUPE_READINGS_SQL = f"""
SELECT {SERIES_KEYS}, ts, min(value) AS value FROM {_CLEANED_READINGS} WHERE ts IS NOT NULL GROUP BY ALL"""

CHRONOLOGICAL_MERGE_SQL = f"""
SELECT row_number() OVER (ORDER BY ts, {SERIES_KEYS}, value NULLS LAST) AS seq, ts, {SERIES_KEYS}, value
FROM {_CLEANED_READINGS} WHERE ts IS NOT NULL"""

PREVIEW_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY {SERIES_KEYS}, ts NULLS LAST, value NULLS LAST)::INT AS seq,
       {SERIES_KEYS}, ts, value
FROM {_CLEANED_READINGS} QUALIFY seq <= 3"""

READING_QUALITY_CHECKS_SQL = f"""
WITH instants AS (
    SELECT count(*) AS n, count(DISTINCT value) AS n_values
    FROM {_CLEANED_READINGS} WHERE ts IS NOT NULL GROUP BY {SERIES_KEYS}, ts),
checks (check_name, n_checked, n_failed) AS (
    SELECT 'null_ts', count(*), count(*) - count(ts) FROM readings
    UNION ALL SELECT 'null_value', count(*), count(*) - count(value) FROM readings
    UNION ALL SELECT 'non_finite_value', count(*), count(*) FILTER (NOT isfinite(value))
              FROM readings
    UNION ALL SELECT 'repeated_timestamp', count(*), count(ts) - (SELECT count(*) FROM instants)
              FROM readings
    UNION ALL SELECT 'conflicting_values', count(*),
                     (SELECT count(*) FROM instants WHERE n_values > 1)
              FROM readings
    UNION ALL SELECT 'invalid_label_window', count(*),
                     count(*) FILTER ((window_start <= window_end) IS NOT TRUE)
              FROM label_windows
    UNION ALL SELECT 'unknown_label_series', count(*),
                     (SELECT count(*) FROM label_windows ANTI JOIN readings USING ({SERIES_KEYS}))
              FROM label_windows)
SELECT *, n_failed = 0 AS passed FROM checks"""

LABEL_WINDOWS_PER_CATEGORY_SQL = """
SELECT category, count(*) AS n_windows FROM label_windows GROUP BY ROLLUP (category)"""

TAG_ANOMALIES_SQL = f"SELECT * FROM {labelled_readings_sql()}"

LABEL_BALANCE_SQL = f"""
SELECT *, if(category IS NULL, NULL, row_number() OVER (
              PARTITION BY category IS NULL ORDER BY anomaly_rate DESC, category))::INT AS rate_rank
FROM (SELECT category, count(*) AS n_points,
             count(*) FILTER (is_anomaly = 0) AS n_normal,
             count(*) FILTER (is_anomaly = 1) AS n_anomalies,
             100 * n_normal / nullif(n_points, 0) AS normal_rate,
             100 * n_anomalies / nullif(n_points, 0) AS anomaly_rate
      FROM {labelled_readings_sql()} GROUP BY ROLLUP (category))"""

_REPRESENTATIVES = f"""(
    SELECT DISTINCT ON (category) {SERIES_KEYS} FROM {timeline_sql()}
    ORDER BY category, n DESC, series_name)"""

REPRESENTATIVE_SERIES_SQL = f"""
SELECT {SERIES_KEYS}, pos, ts, value FROM {timeline_sql()} SEMI JOIN {_REPRESENTATIVES} USING ({SERIES_KEYS})"""

REPRESENTATIVE_LABEL_WINDOWS_SQL = f"""
SELECT {SERIES_KEYS}, window_start, window_end
FROM label_windows SEMI JOIN {_REPRESENTATIVES} USING ({SERIES_KEYS})"""
