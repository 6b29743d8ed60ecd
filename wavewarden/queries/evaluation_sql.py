"""DuckDB SQL equivalents of the `evaluation` queries."""

from wavewarden.queries.inputs_sql import SERIES_KEYS

_SCORES = "(SELECT * FROM past_scores WHERE isfinite(error))"
_VAL = f"(SELECT * FROM {_SCORES} WHERE split = 'val')"
_TEST = f"(SELECT * FROM {_SCORES} WHERE split = 'test')"

_CONFUSION_COUNTS = """
    count(*) FILTER (error > threshold AND label = 1) AS tp,
    count(*) FILTER (error > threshold AND label = 0) AS fp,
    count(*) FILTER (error <= threshold AND label = 1) AS fn,
    count(*) FILTER (error <= threshold AND label = 0) AS tn"""
_PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0)"
_RECALL = "coalesce(tp / nullif(tp + fn, 0), 0)"
_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
_METRICS = f'{_PRECISION} AS "precision", {_RECALL} AS recall, {_F1} AS f1'


def _percentiles_sql(scores: str, group_keys: str, permille_levels: str) -> str:
    return f"""(
    SELECT {group_keys}, n, level / 10 AS percentile,
           low + (coalesce(high, low) - low) * (place % 1000 / 1000) AS threshold
    FROM (SELECT {group_keys}, n, level, level * (n - 1) AS place,
                 errors[place // 1000 + 1] AS low, errors[place // 1000 + 2] AS high
          FROM (SELECT *, unnest({permille_levels}) AS level
                FROM (SELECT {group_keys}, count(*) AS n, list(error ORDER BY error) AS errors
                      FROM {scores} GROUP BY ALL))))"""


def _roc_auc_sql(scores: str, group_keys: str) -> str:
    """Build SQL for ROC AUC per group from the Mann-Whitney U statistic, averaging tied ranks."""
    return f"""(
    SELECT {group_keys}, count(*) FILTER (label = 1) AS n_anomalous,
           count(*) FILTER (label = 0) AS n_normal,
           (sum(label * mean_rank) - n_anomalous * (n_anomalous + 1) / 2)
               / nullif(n_anomalous * n_normal, 0) AS roc_auc
    FROM (SELECT *, (rank() OVER o + count(*) OVER o) / 2 AS mean_rank
          FROM {scores} WINDOW o AS (PARTITION BY {group_keys} ORDER BY error))
    GROUP BY {group_keys})"""


ERROR_BY_CLASS_SQL = f"""
SELECT run_id, split, count(*) FILTER (label = 0) AS n_normal,
       count(*) FILTER (label = 1) AS n_anomalous, avg(error) FILTER (label = 0) AS normal_error,
       avg(error) FILTER (label = 1) AS anomalous_error, avg(error) AS loss
FROM {_SCORES} GROUP BY ALL"""

ERROR_HISTOGRAM_SQL = f"""
WITH spans AS (
    SELECT run_id, split, label, count(*) AS n, min(error) = max(error) AS flat,
           if(flat, min(error) - 0.5, min(error)) AS low,
           if(flat, 1, max(error) - min(error)) / 80 AS width
    FROM {_SCORES} GROUP BY run_id, split, label),
counts AS (
    SELECT run_id, split, label, count(*) AS n_sequences,
           if(flat, 41, least(floor((error - low) / width) + 1, 80)) AS bin
    FROM {_SCORES} JOIN spans USING (run_id, split, label) GROUP BY ALL)
SELECT run_id, split, label, bin::INT AS bin, low + (bin - 1) * width AS bin_low,
       low + bin * width AS bin_high, coalesce(n_sequences, 0) AS n_sequences,
       coalesce(n_sequences, 0) / n / width AS density
FROM (SELECT *, unnest(range(1, 81)) AS bin FROM spans)
LEFT JOIN counts USING (run_id, split, label, bin)"""

_NORMAL_VAL = f"(SELECT * FROM {_VAL} WHERE label = 0)"

PERCENTILE_THRESHOLD_SQL = f"""
SELECT run_id, n AS n_normal, threshold FROM {_percentiles_sql(_NORMAL_VAL, "run_id", "[950]")}"""

FLAG_ANOMALIES_SQL = f"""
SELECT run_id, {SERIES_KEYS}, end_ts, round(error, 8) AS reconstruction_error,
       round(t.threshold, 8) AS threshold, (error > t.threshold)::INT AS is_anomaly
FROM {_TEST} LEFT JOIN ({PERCENTILE_THRESHOLD_SQL}) t USING (run_id)"""

CLASSIFICATION_METRICS_SQL = f"""
SELECT run_id, threshold, {_CONFUSION_COUNTS}, {_METRICS}
FROM ({PERCENTILE_THRESHOLD_SQL}) LEFT JOIN {_TEST} USING (run_id) GROUP BY run_id, threshold"""

ROC_AUC_SQL = f"SELECT * FROM {_roc_auc_sql(_SCORES, 'run_id, split')}"

THRESHOLD_SWEEP_SQL = f"""
SELECT run_id, percentile, threshold, {_METRICS}
FROM (SELECT run_id, percentile, threshold, {_CONFUSION_COUNTS}
      FROM {_percentiles_sql(_VAL, "run_id", "range(500, 990, 5)")} JOIN {_VAL} USING (run_id)
      GROUP BY ALL)"""

BEST_THRESHOLD_SQL = f"""
WITH chosen AS (
    SELECT run_id, if(f1 > 0, percentile, NULL) AS percentile,
           if(f1 > 0, threshold, 0) AS threshold, f1 AS val_f1
    FROM (SELECT DISTINCT ON (run_id) * FROM ({THRESHOLD_SWEEP_SQL})
          ORDER BY run_id, f1 DESC, percentile))
SELECT run_id, percentile, threshold, val_f1, {_PRECISION} AS test_precision,
       {_RECALL} AS test_recall, {_F1} AS test_f1
FROM (SELECT chosen.*, {_CONFUSION_COUNTS} FROM chosen LEFT JOIN {_TEST} USING (run_id) GROUP BY ALL)"""

PRECISION_RECALL_CURVE_SQL = f"""
SELECT run_id, threshold, tp, fp, {_PRECISION} AS "precision", {_RECALL} AS recall,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_alarm_rate
FROM (SELECT DISTINCT run_id, error AS threshold,
             sum(label) OVER o AS fn, sum(1 - label) OVER o AS tn,
             (sum(label) OVER g - fn)::BIGINT AS tp, (sum(1 - label) OVER g - tn)::BIGINT AS fp
      FROM {_TEST}
      WINDOW g AS (PARTITION BY run_id), o AS (PARTITION BY run_id ORDER BY error))"""

METRICS_BY_CATEGORY_SQL = f"""
SELECT run_id, category, n_test, if(threshold IS NULL, NULL, {_PRECISION}) AS "precision",
       if(threshold IS NULL, NULL, {_RECALL}) AS recall, if(threshold IS NULL, NULL, {_F1}) AS f1,
       roc_auc
FROM (SELECT run_id, category, threshold, count(*) AS n_test, {_CONFUSION_COUNTS}
      FROM {_TEST} LEFT JOIN ({PERCENTILE_THRESHOLD_SQL}) USING (run_id) GROUP BY ALL)
JOIN {_roc_auc_sql(_TEST, "run_id, category")} USING (run_id, category)"""

PER_SERIES_THRESHOLDS_SQL = f"""
WITH judged AS (
    SELECT run_id, {SERIES_KEYS}, coalesce(own.n, 0) AS n_normal,
           coalesce(own.threshold, overall.threshold) AS threshold,
           if(split = 'test', error, NULL) AS error, label
    FROM {_SCORES}
    LEFT JOIN {_percentiles_sql(_NORMAL_VAL, f"run_id, {SERIES_KEYS}", "[950]")} own USING (run_id, {SERIES_KEYS})
    LEFT JOIN ({PERCENTILE_THRESHOLD_SQL}) overall USING (run_id))
SELECT run_id, {SERIES_KEYS}, n_normal, threshold, if(threshold IS NULL, NULL, tp) AS tp,
       if(threshold IS NULL, NULL, fp) AS fp, if(threshold IS NULL, NULL, fn) AS fn
FROM (SELECT run_id, {SERIES_KEYS}, n_normal, threshold, {_CONFUSION_COUNTS} FROM judged GROUP BY ALL)"""

ALERT_EPISODES_SQL = f"""
WITH instants AS (
    SELECT run_id, {SERIES_KEYS}, end_ts, max(error) AS error, max(label) AS label,
           row_number() OVER (PARTITION BY run_id, {SERIES_KEYS} ORDER BY end_ts) AS place
    FROM {_TEST} GROUP BY run_id, {SERIES_KEYS}, end_ts),
flagged AS (
    SELECT *, place - row_number() OVER (PARTITION BY run_id, {SERIES_KEYS} ORDER BY end_ts) AS episode
    FROM instants JOIN ({PERCENTILE_THRESHOLD_SQL}) USING (run_id) WHERE error > threshold)
SELECT run_id, {SERIES_KEYS}, min(end_ts) AS first_ts, max(end_ts) AS last_ts, count(*) AS n_instants,
       max(error) AS peak_error, max(label) = 1 AS is_true_alert
FROM flagged GROUP BY run_id, {SERIES_KEYS}, episode"""

TOP_ANOMALOUS_SERIES_SQL = f"""
SELECT run_id, category,
       row_number() OVER (PARTITION BY run_id, category ORDER BY error DESC, series_name)::INT
           AS place,
       series_name, error AS peak_error, end_ts AS peak_ts, label
FROM (SELECT DISTINCT ON (run_id, {SERIES_KEYS}) * FROM {_TEST}
      ORDER BY run_id, {SERIES_KEYS}, error DESC, end_ts, label DESC)
QUALIFY place <= 10"""

_LATEST_METRICS = """(
    SELECT DISTINCT ON (run_id, metric_name, step) * FROM run_metrics WHERE isfinite(metric_value)
    ORDER BY run_id, metric_name, step, logged_at DESC, metric_value DESC)"""

LOSS_CURVES_SQL = f"""
WITH epochs AS (
    SELECT run_id, step AS epoch,
           max(metric_value) FILTER (metric_name = 'train_loss') AS train_loss,
           max(metric_value) FILTER (metric_name = 'val_loss') AS val_loss
    FROM {_LATEST_METRICS} WHERE metric_name IN ('train_loss', 'val_loss') GROUP BY ALL)
SELECT *, val_loss IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM epochs earlier
              WHERE earlier.run_id = e.run_id AND earlier.epoch < e.epoch
                AND earlier.val_loss <= e.val_loss) AS improved
FROM epochs e"""

BEST_EPOCH_PER_RUN_SQL = f"""
WITH latest AS {_LATEST_METRICS},
best AS (
    SELECT run_id, count(*) AS n_epochs, first(step ORDER BY metric_value, step) AS best_epoch,
           min(metric_value) AS best_val_loss
    FROM latest WHERE metric_name = 'val_loss' GROUP BY run_id)
SELECT best.*, metric_value AS train_loss
FROM best LEFT JOIN latest
  ON latest.run_id = best.run_id AND step = best_epoch AND metric_name = 'train_loss'"""

_LATEST_METRIC_VALUE = "first(metric_value ORDER BY logged_at DESC, metric_value DESC)"

COMPARE_RUNS_SQL = rf"""
WITH settings AS (
    SELECT run_id, max(whole) FILTER (param_name = 'hidden_size') AS hidden_size,
           max(whole) FILTER (param_name = 'n_layers') AS n_layers,
           max(number) FILTER (param_name = 'lr' AND isfinite(number)) AS lr
    FROM (SELECT *, try_cast(regexp_extract(param_value, '^[+-]?\d+$') AS INT) AS whole,
                 try_cast(param_value AS DOUBLE) AS number
          FROM run_params)
    GROUP BY run_id),
results AS (
    SELECT run_id,
           {_LATEST_METRIC_VALUE} FILTER (isfinite(metric_value) AND metric_name = 'threshold') AS threshold,
           {_LATEST_METRIC_VALUE} FILTER (isfinite(metric_value) AND metric_name = 'test_f1') AS test_f1,
           {_LATEST_METRIC_VALUE} FILTER (isfinite(metric_value) AND metric_name = 'test_roc_auc')
               AS test_roc_auc
    FROM run_metrics GROUP BY run_id)
SELECT run_id, hidden_size, n_layers, lr, best_val_loss, threshold, test_f1, test_roc_auc,
       if(best_val_loss IS NULL, NULL, rank() OVER (ORDER BY best_val_loss NULLS LAST)) AS loss_rank
FROM settings FULL JOIN results USING (run_id)
LEFT JOIN ({BEST_EPOCH_PER_RUN_SQL}) USING (run_id)"""

LOG_RUN_EVALUATION_SQL = f"""
WITH evaluated AS (
    SELECT run_id, threshold, "precision" AS test_precision, recall AS test_recall, f1 AS test_f1
    FROM ({CLASSIFICATION_METRICS_SQL})
    UNION ALL BY NAME
    SELECT run_id, roc_auc AS test_roc_auc FROM ({ROC_AUC_SQL}) WHERE split = 'test'
    UNION ALL BY NAME
    SELECT run_id, threshold AS optimized_threshold, test_precision AS optimized_test_precision,
           test_recall AS optimized_test_recall, test_f1 AS optimized_test_f1
    FROM ({BEST_THRESHOLD_SQL}))
SELECT run_id, metric_name, step, metric_value, false AS appended FROM run_metrics
UNION ALL
SELECT run_id, metric_name, 0, metric_value, true
FROM (UNPIVOT evaluated ON COLUMNS(* EXCLUDE run_id) INTO NAME metric_name VALUE metric_value)"""
