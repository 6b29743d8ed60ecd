"""Anomaly thresholds and evaluation metrics for model runs.

`scores` has one row per run and sequence: `run_id`, the series keys, `split`, `end_ts`, `error`
and `label`. Non-finite errors are ignored. A sequence is flagged when its error is strictly
greater than the threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    percentile_approx,
)

from wavewarden.functions.columns import double_array_sql
from wavewarden.functions.numbers import safe_divide
from wavewarden.operators import curves
from wavewarden.operators.curves import ALERT_PERCENTILE, METRICS, SWEEP_PERCENTILES
from wavewarden.operators.ordering import OrderedGroups, count_below
from wavewarden.operators.readings import select_split
from wavewarden.schema import SERIES_KEYS
from wavewarden.scratch import broadcast_if_small, materialize

RUN_KEYS = ["run_id"]
RUN_SPLIT_KEYS = ["run_id", "split"]
POLICIES = ("p95", "best_f1")

_SKETCH_ACCURACY = 10_000
_ROC_BINS = 256
# Each group's quantiles take up to 2 kB, so use a lower broadcast row limit than the default.
_MAX_BROADCAST_SKETCHES = 20_000


def error_by_class(scores: DataFrame) -> DataFrame:
    """Compute the mean error of normal, anomalous and all sequences per run and split."""
    return (
        curves.to_class_counts(scores)
        .groupBy(*RUN_SPLIT_KEYS)
        .agg(
            F.sum("n_normal").alias("n_normal"),
            F.sum("n_anomalous").alias("n_anomalous"),
            expr("avg(if(label = 0, error, NULL)) AS normal_error"),
            expr("avg(if(label = 1, error, NULL)) AS anomalous_error"),
            avg("error").alias("loss"),
        )
    )


def error_histogram(scores: DataFrame, bins: int = 80) -> DataFrame:
    """Compute error densities per run, split and label, in equal-width bins over each range."""
    group_cols = [*RUN_SPLIT_KEYS, "label"]
    errors = curves.to_class_counts(scores).select(*group_cols, "error")
    bin_specs = (
        errors.groupBy(*group_cols)
        .agg(F.min("error").alias("low"), F.max("error").alias("high"))
        .selectExpr(
            *group_cols,
            "low = high AS flat",
            "if(low = high, low - 0.5D, low) AS start",
            f"if(low = high, 1, high - low) / {bins} AS width",
        )
    )
    bin_offset_sql = "floor(try_divide(error - start, width))"
    bin_sql = f"int(if(flat, {bins // 2}, least({bin_offset_sql}, {bins - 1}))) + 1"
    return (
        errors.join(broadcast_if_small(materialize(bin_specs)), group_cols)
        .groupBy(*group_cols, "start", "width", expr(bin_sql).alias("bin"))
        .count()
        .groupBy(*group_cols, "start", "width")
        .agg(
            expr("map_from_entries(collect_list(struct(bin, count))) AS counts"),
            F.sum("count").alias("total"),
        )
        .withColumn("bin", expr(f"explode(sequence(1, {bins}))"))
        .selectExpr(
            *group_cols,
            "bin",
            "start + (bin - 1) * width AS bin_low",
            "start + bin * width AS bin_high",
            "coalesce(counts[bin], 0) AS n_sequences",
            "try_divide(coalesce(counts[bin], 0) / total, width) AS density",
        )
    )


def percentile_threshold(
    scores: DataFrame,
    percentile: float = ALERT_PERCENTILE,
    group_cols: list[str] = RUN_KEYS,
) -> DataFrame:
    """Compute the threshold as an exact, interpolated percentile of normal validation errors."""
    return curves.normal_error_percentile(
        curves.error_curve(_normal_validation_scores(scores), group_cols),
        group_cols,
        percentile,
    )


def flag_anomalies(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Flag test sequences above their run's threshold, comparing values before rounding."""
    return _with_threshold(
        curves.to_class_counts(select_split(scores, "test")), thresholds
    ).selectExpr(
        *RUN_KEYS,
        *SERIES_KEYS,
        "end_ts",
        "round(error, 8) AS reconstruction_error",
        "round(threshold, 8) AS threshold",
        "int(error > threshold) AS is_anomaly",
    )


def classification_metrics(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add test confusion matrix counts, precision, recall and F1 to each row of `thresholds`."""
    test_counts = curves.to_class_counts(select_split(scores, "test"))
    return curves.metrics_at_thresholds(
        thresholds.drop("n_normal"), test_counts, RUN_KEYS
    ).drop("n")


def roc_auc(scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per run and split, or null if either class is missing."""
    return curves.roc_auc_by_group(
        curves.error_curve(scores, RUN_SPLIT_KEYS), RUN_SPLIT_KEYS
    )


def loss_and_roc_auc(scores: DataFrame) -> DataFrame:
    """Compute the mean error and exact ROC AUC per run and split."""
    n_sequences_sql = "sum(n_anomalous + n_normal)"
    return (
        curves.error_curve(scores, RUN_SPLIT_KEYS)
        .groupBy(*RUN_SPLIT_KEYS)
        .agg(
            expr(f"{n_sequences_sql} AS n_sequences"),
            expr(f"sum(error * (n_anomalous + n_normal)) / {n_sequences_sql} AS loss"),
            curves.roc_auc(),
        )
    )


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute validation metrics at percentiles 50 through 98.5 of all validation errors."""
    return curves.sweep_percentile_thresholds(
        curves.error_curve(select_split(scores, "val"), RUN_KEYS), RUN_KEYS
    )


def best_threshold(scores: DataFrame) -> DataFrame:
    """Return the threshold with the best validation F1, along with its test metrics."""
    best_thresholds = curves.best_f1(threshold_sweep(scores), RUN_KEYS)
    test_metrics = classification_metrics(scores, best_thresholds)
    return test_metrics.selectExpr(
        *best_thresholds.columns, *[f"{name} AS test_{name}" for name in METRICS]
    )


def precision_recall_curve(scores: DataFrame) -> DataFrame:
    """Compute the full test precision-recall and ROC curves, with one point per distinct error."""
    points = curves.error_curve(select_split(scores, "test"), RUN_KEYS).selectExpr(
        *RUN_KEYS,
        "error AS threshold",
        "anomalous_total - anomalous AS tp",
        "normal_total - normal AS fp",
        "anomalous AS fn",
        "normal_total",
    )
    false_alarm_rate = safe_divide(col("fp"), col("normal_total")).alias(
        "false_alarm_rate"
    )
    return curves.with_metrics(points).select(
        *RUN_KEYS, "threshold", "tp", "fp", "precision", "recall", false_alarm_rate
    )


def metrics_by_category(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute test metrics per category using the run-level threshold."""
    group_cols = [*RUN_KEYS, "category"]
    counts = (
        _with_threshold(
            curves.error_curve(select_split(scores, "test"), group_cols), thresholds
        )
        .groupBy(*group_cols, "threshold")
        .agg(
            expr("sum(n_anomalous + n_normal) AS n_test"),
            *curves.confusion_matrix_aggs(),
            curves.roc_auc(),
        )
    )
    return curves.with_metrics(counts).selectExpr(
        *group_cols, "n_test", *_null_if_no_threshold(METRICS), "roc_auc"
    )


def per_series_thresholds(
    scores: DataFrame, percentile: float = ALERT_PERCENTILE
) -> DataFrame:
    """Compute per-series thresholds and test TP/FP/FN, falling back to the run-level threshold."""
    group_cols = [*RUN_KEYS, *SERIES_KEYS]
    series_thresholds = percentile_threshold(
        scores, percentile, group_cols
    ).withColumnRenamed("threshold", "own")
    return (
        _with_threshold(
            curves.to_class_counts(scores), percentile_threshold(scores, percentile)
        )
        .join(
            broadcast_if_small(
                materialize(series_thresholds.withColumnRenamed("n_normal", "n"))
            ),
            group_cols,
            "left",
        )
        .withColumn("threshold", coalesce("own", "threshold"))
        .withColumn("error", expr("if(split = 'test', error, NULL)"))
        .groupBy(*group_cols, "n", "threshold")
        .agg(*curves.confusion_matrix_aggs())
        .selectExpr(
            *group_cols,
            "coalesce(n, 0) AS n_normal",
            "threshold",
            *_null_if_no_threshold(["tp", "fp", "fn"]),
        )
    )


def policy_thresholds(curve: DataFrame) -> DataFrame:
    """Compute each run's threshold for both `POLICIES` from its error curve by run and split."""
    val_curve = select_split(curve, "val")
    p95 = curves.normal_error_percentile(val_curve, RUN_KEYS).selectExpr(
        *RUN_KEYS, "'p95' AS policy", "threshold"
    )
    best_f1 = curves.best_f1(
        curves.sweep_percentile_thresholds(val_curve, RUN_KEYS), RUN_KEYS
    )
    return p95.unionByName(
        best_f1.selectExpr(*RUN_KEYS, "'best_f1' AS policy", "threshold")
    )


def compare_policies(scores: DataFrame, saved_thresholds: DataFrame) -> DataFrame:
    """Compute test metrics for each run's saved threshold and for both `POLICIES`."""
    curve = materialize(curves.error_curve(scores, RUN_SPLIT_KEYS))
    thresholds = (
        saved_thresholds.selectExpr(*RUN_KEYS, f"explode(array{POLICIES}) AS policy")
        .join(policy_thresholds(curve), [*RUN_KEYS, "policy"], "left")
        .unionByName(
            saved_thresholds.selectExpr(*RUN_KEYS, "'saved' AS policy", "threshold")
        )
    )
    test_metrics = curves.metrics_at_thresholds(
        thresholds, select_split(curve, "test"), RUN_KEYS
    )
    return test_metrics.selectExpr(
        *RUN_KEYS, "policy", "threshold", "n AS n_test", *_null_if_no_threshold(METRICS)
    )


def summary_metrics(scores: DataFrame) -> DataFrame:
    """Return both thresholds and their test metrics per run, using the run log's metric names."""
    curve = materialize(curves.error_curve(scores, RUN_SPLIT_KEYS))
    test_curve = select_split(curve, "test")
    map_entries_sql = ", ".join(
        ["'threshold', threshold", *[f"'test_{name}', {name}" for name in METRICS]]
    )
    return (
        curves.metrics_at_thresholds(policy_thresholds(curve), test_curve, RUN_KEYS)
        .selectExpr(*RUN_KEYS, "policy", f"explode(map({map_entries_sql}))")
        .selectExpr(
            *RUN_KEYS, "concat(if(policy = 'best_f1', 'optimized_', ''), key)", "value"
        )
        .union(
            curves.roc_auc_by_group(test_curve, RUN_KEYS).selectExpr(
                *RUN_KEYS, "'test_roc_auc'", "roc_auc"
            )
        )
        .toDF(*RUN_KEYS, "metric_name", "metric_value")
        .filter("metric_value IS NOT NULL")
    )


def approx_percentile_threshold(
    scores: DataFrame, percentile: float = ALERT_PERCENTILE
) -> DataFrame:
    """Estimate `percentile_threshold` in one pass with a mergeable sketch (rank error ~0.0001)."""
    threshold = percentile_approx("error", percentile / 100, _SKETCH_ACCURACY)
    return (
        curves.to_class_counts(_normal_validation_scores(scores))
        .groupBy(*RUN_KEYS)
        .agg(count("*").alias("n_normal"), threshold.alias("threshold"))
    )


def approx_threshold_sweep(scores: DataFrame) -> DataFrame:
    """Like `threshold_sweep`, with approximate thresholds and exact metrics.

    Only counts are shuffled.
    """
    val_counts = curves.to_class_counts(select_split(scores, "val"))
    sketches = _approx_quantiles(
        val_counts, RUN_KEYS, "error", [p / 100 for p in SWEEP_PERCENTILES]
    )
    binned = _assign_bins(val_counts, sketches, RUN_KEYS, len(SWEEP_PERCENTILES))
    # A row in bin k exceeds the first k thresholds, so it is flagged at indices 0 through k - 1.
    bin_counts = curves.sum_class_counts(binned, *RUN_KEYS, expr("bin - 1 AS place"))
    descending_window = Window.partitionBy(*RUN_KEYS).orderBy(desc("place"))
    counts = (
        sketches.selectExpr(
            *RUN_KEYS, "n AS n_val", "posexplode(quantiles) AS (place, threshold)"
        )
        .join(bin_counts, [*RUN_KEYS, "place"], "full")
        .fillna(0, ["n_anomalous", "n_normal"])
        .withColumn("tp", F.sum("n_anomalous").over(descending_window))
        .withColumn("fp", F.sum("n_normal").over(descending_window))
        .withColumn(
            "fn", F.sum("n_anomalous").over(Window.partitionBy(*RUN_KEYS)) - col("tp")
        )
        .filter("place >= 0")
        .withColumn("percentile", expr(f"{double_array_sql(SWEEP_PERCENTILES)}[place]"))
    )
    return curves.with_metrics(counts).select(
        *RUN_KEYS, "percentile", "n_val", "threshold", *METRICS
    )


def approx_roc_auc(scores: DataFrame) -> DataFrame:
    """Estimate `roc_auc` to within 0.0025 by binning at the quantiles of the anomalous errors.

    Errors equal to a quantile get their own bin, where weighting ties by 0.5 is exact. Every other
    bin holds at most about 1/256 of the anomalies, and each pair within it is off by at most 0.5.
    """
    class_counts = curves.to_class_counts(scores)
    probabilities = [k / _ROC_BINS for k in range(1, _ROC_BINS)]
    sketches = _approx_quantiles(
        class_counts, RUN_SPLIT_KEYS, "if(label = 1, error, NULL)", probabilities
    )
    bin_rank = expr("2 * bin + if(get(quantiles, bin) = error, 1, 0) AS error")
    bin_counts = curves.sum_class_counts(
        _assign_bins(class_counts, sketches, RUN_SPLIT_KEYS, len(probabilities)),
        *RUN_SPLIT_KEYS,
        bin_rank,
    )
    return curves.roc_auc_by_group(
        curves.with_cumulative_counts(
            OrderedGroups(bin_counts, RUN_SPLIT_KEYS, ["error"])
        ),
        RUN_SPLIT_KEYS,
    )


def _normal_validation_scores(scores: DataFrame) -> DataFrame:
    return scores.filter("split = 'val' AND label = 0")


def _with_threshold(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    thresholds = materialize(thresholds.select(*RUN_KEYS, "threshold"))
    return df.join(broadcast_if_small(thresholds), RUN_KEYS, "left")


def _null_if_no_threshold(col_names: list[str]) -> list[str]:
    return [f"if(threshold IS NULL, NULL, {name}) AS {name}" for name in col_names]


def _approx_quantiles(
    class_counts: DataFrame,
    group_cols: list[str],
    value_sql: str,
    probabilities: list[float],
) -> DataFrame:
    quantiles_sql = f"percentile_approx({value_sql}, {double_array_sql(probabilities)}, {_SKETCH_ACCURACY})"
    return materialize(
        class_counts.groupBy(*group_cols).agg(
            count("*").alias("n"), expr(quantiles_sql).alias("quantiles")
        )
    )


def _assign_bins(
    class_counts: DataFrame, sketches: DataFrame, join_keys: list[str], n_quantiles: int
) -> DataFrame:
    joined = class_counts.join(
        broadcast_if_small(sketches, _MAX_BROADCAST_SKETCHES), join_keys
    )
    return count_below(joined, "quantiles", "error", n_quantiles, "bin")
