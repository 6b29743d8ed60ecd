"""DuckDB SQL equivalents of the `feed` queries."""

from wavewarden.queries.inputs_sql import (
    FEATURE_COLUMNS,
    SERIES_KEYS,
    distances_sql,
    timeline_sql,
    unscaled,
)
from wavewarden.schema import STREAMED_CATEGORIES

_ISO_TIMESTAMP_PATTERN = (
    r"'^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?$'"
)

_MESSAGES = f"""(
    SELECT msg_offset, arrived_at,
           try_cast(regexp_extract(body ->> 'timestamp', {_ISO_TIMESTAMP_PATTERN}) AS TIMESTAMP)
               - to_minutes(coalesce(try_cast(zone.sign || '1' AS INT), 0) * (
                   60 * coalesce(try_cast(zone.hours AS INT), 0)
                   + coalesce(try_cast(zone.minutes AS INT), 0))) AS ts,
           if(isfinite(number), number, NULL) AS value,
           if(json_type(body, 'category') = 'VARCHAR', body ->> 'category', NULL) AS category,
           if(json_type(body, 'series_name') = 'VARCHAR', body ->> 'series_name', NULL)
               AS series_name
    FROM (SELECT *,
                 regexp_extract(body ->> 'timestamp', 'T.*([+-])(..):?(..)?$',
                                ['sign', 'hours', 'minutes']) AS zone,
                 if(json_type(body, 'value') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
                    try_cast(body ->> 'value' AS DOUBLE), NULL) AS number
          FROM (SELECT *, try_cast(try(decode(payload)) AS JSON) AS body FROM topic_messages)))"""

_POINTS = f"""(
    SELECT * FROM {_MESSAGES}
    WHERE ts IS NOT NULL AND value IS NOT NULL AND category IS NOT NULL
      AND series_name IS NOT NULL)"""

_TIME_BUCKET = "time_bucket(INTERVAL 5 MINUTES, ts)"


def _sliding_stats_sql(points: str, predicate: str = "true") -> str:
    return f"""
    SELECT series_name, category, window_start, window_start + INTERVAL 60 MINUTES AS window_end,
           count(x) AS n_values, avg(x) AS rolling_mean,
           if(count(x) > 1 AND min(x) = max(x), 0, stddev_samp(x)) AS rolling_std
    FROM (SELECT *, if(isfinite(value), value, NULL) AS x,
                 {_TIME_BUCKET} - to_minutes(unnest(range(0, 60, 5))) AS window_start
          FROM {points} WHERE ts IS NOT NULL)
    WHERE {predicate}
    GROUP BY series_name, category, window_start"""


DECODE_MESSAGES_SQL = f"SELECT msg_offset, ts, value, {SERIES_KEYS} FROM {_MESSAGES}"

MESSAGE_LATENESS_AUDIT_SQL = f"""
SELECT category, count(*) AS n_messages, count(*) FILTER (lateness > 0) AS n_out_of_order,
       count(*) FILTER (lateness > 600) AS n_late,
       count(*) FILTER ({_TIME_BUCKET} + INTERVAL 60 MINUTES <= front - INTERVAL 10 MINUTES) AS n_lost,
       max(lateness) AS max_lateness_seconds
FROM (SELECT *, max(ts) OVER earlier AS front,
             greatest(epoch_us(front) - epoch_us(ts), 0) / 1e6 AS lateness
      FROM {_MESSAGES} WHERE ts IS NOT NULL
      WINDOW earlier AS (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY category"""

SLIDING_STATS_BACKFILL_SQL = _sliding_stats_sql("readings")

REPLAY_TO_SLIDING_STATS_SQL = _sliding_stats_sql(
    "readings", f"category IN {STREAMED_CATEGORIES}"
)

STREAM_SLIDING_STATS_SQL = _sliding_stats_sql(_MESSAGES)

STREAM_CLOSED_WINDOWS_SQL = f"""
SELECT * FROM ({STREAM_SLIDING_STATS_SQL})
WHERE window_end <= (SELECT max(ts) FROM {_MESSAGES}) - INTERVAL 10 MINUTES"""

_MESSAGES_WITH_WATERMARK = f"""(
    WITH arrivals AS (
        SELECT *, time_bucket(INTERVAL 12 HOURS, arrived_at) AS delivery FROM {_MESSAGES}),
    cutoffs AS (
        SELECT delivery, max(max(ts)) OVER earlier - INTERVAL 10 MINUTES AS cutoff
        FROM arrivals GROUP BY delivery
        WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT * FROM arrivals JOIN cutoffs USING (delivery))"""

STREAM_STATS_RESTART_SQL = _sliding_stats_sql(
    _MESSAGES_WITH_WATERMARK,
    "cutoff IS NULL OR window_start + INTERVAL 60 MINUTES > cutoff",
)

STREAM_INGEST_READINGS_SQL = f"""
SELECT {SERIES_KEYS}, ts, arg_max(value, msg_offset) AS value, max(msg_offset) AS msg_offset
FROM {_POINTS} GROUP BY ALL"""

STREAM_ROLLING_FEATURES_SQL = f"""
SELECT {SERIES_KEYS}, pos, ts, {FEATURE_COLUMNS} FROM {unscaled(_POINTS)}"""

STREAM_VALUE_DRIFT_SQL = f"""
WITH samples AS (
    SELECT {SERIES_KEYS}, value AS x, true AS is_baseline FROM {timeline_sql()} WHERE split = 'train'
    UNION ALL SELECT {SERIES_KEYS}, value, false FROM {_POINTS})
SELECT {SERIES_KEYS}, n_baseline, n_current AS n_live, drift_score, drift_score >= 0.1 AS drifted
FROM {distances_sql("samples", SERIES_KEYS)} WHERE n_current > 0"""
