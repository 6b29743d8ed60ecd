"""Error curves: cumulative class counts for exact percentiles, threshold sweeps and ROC AUC.

Scores are rows with an `error` and a `label`. *Class counts* have `n_anomalous` and `n_normal`
instead of the label, so one row can represent many scores. Functions take their grouping columns
as `group_cols`, and none of them holds a group's errors in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wavewarden.functions.numbers import is_finite, safe_divide
from wavewarden.operators.ordering import OrderedGroups
from wavewarden.scratch import broadcast_if_small, materialize

ALERT_PERCENTILE = 95.0
SWEEP_PERCENTILES = tuple(half_pct / 2 for half_pct in range(100, 198))
METRICS = ["precision", "recall", "f1"]


def to_class_counts(scores: DataFrame) -> DataFrame:
    """Keep scores with a finite error and add per-row class counts derived from the label."""
    return scores.filter(is_finite("error")).selectExpr(
        "*", "label AS n_anomalous", "1 - label AS n_normal"
    )


def sum_class_counts(class_counts: DataFrame, *group_cols: str | Column) -> DataFrame:
    return class_counts.groupBy(*group_cols).agg(
        F.sum("n_anomalous").alias("n_anomalous"), F.sum("n_normal").alias("n_normal")
    )


def error_curve(scores: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return class counts per group and distinct error, with cumulative counts and group totals.

    `anomalous` and `normal` count the scores at or below the error; the totals are
    `anomalous_total` and `normal_total`.
    """
    class_counts = to_class_counts(scores)
    error_counts = sum_class_counts(class_counts, *group_cols, "error")
    return with_cumulative_counts(
        OrderedGroups.balanced(error_counts, group_cols, ["error"], like=class_counts)
    )


def with_cumulative_counts(class_counts: OrderedGroups) -> DataFrame:
    return class_counts.running(
        sums={"anomalous": "n_anomalous", "normal": "n_normal"},
        maxima={
            "previous_error": "error",
            "previous_normal": "if(n_normal > 0, error, NULL)",
        },
    )


def normal_error_percentile(
    curve: DataFrame, group_cols: list[str], percentile: float = ALERT_PERCENTILE
) -> DataFrame:
    """Return the interpolated percentile of each group's normal errors as `threshold`."""
    ranks = curve.selectExpr(
        *group_cols,
        "error",
        "previous_normal AS _previous",
        "normal - n_normal AS _below",
        "normal AS _through",
        "normal_total AS _n",
    )
    return _select_percentile_rows(ranks, [percentile]).selectExpr(
        *group_cols, "_n AS n_normal", "threshold"
    )


def sweep_percentile_thresholds(
    curve: DataFrame,
    group_cols: list[str],
    percentiles: Sequence[float] = SWEEP_PERCENTILES,
) -> DataFrame:
    """Compute precision, recall and F1 using each percentile of a group's errors as the threshold.

    The curve row for a percentile also provides the counts above it, so no join is needed.
    """
    ranks = curve.selectExpr(
        "*",
        "previous_error AS _previous",
        "anomalous + normal - n_anomalous - n_normal AS _below",
        "anomalous + normal AS _through",
        "anomalous_total + normal_total AS _n",
    )
    counts = (
        _select_percentile_rows(ranks, percentiles)
        .withColumn("fn", expr("anomalous - if(error > threshold, n_anomalous, 0)"))
        .withColumn(
            "fp", expr("normal_total - normal + if(error > threshold, n_normal, 0)")
        )
        .withColumn("tp", expr("anomalous_total - fn"))
    )
    return with_metrics(counts).select(*group_cols, "percentile", "threshold", *METRICS)


def best_f1(sweep_results: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the lowest percentile with the highest F1, or a threshold of 0 if no F1 is above 0."""
    best = expr(
        "min_by(struct(percentile, threshold, f1), struct(-f1, percentile)) AS best"
    )
    return (
        sweep_results.groupBy(*group_cols)
        .agg(best)
        .selectExpr(
            *group_cols,
            "if(best.f1 > 0, best.percentile, NULL) AS percentile",
            "if(best.f1 > 0, best.threshold, 0) AS threshold",
            "best.f1 AS val_f1",
        )
    )


def roc_auc_by_group(curve: DataFrame, group_cols: list[str]) -> DataFrame:
    return curve.groupBy(*group_cols).agg(
        F.sum("n_anomalous").alias("n_anomalous"),
        F.sum("n_normal").alias("n_normal"),
        roc_auc(),
    )


def roc_auc() -> Column:
    """Return an aggregate expression for the ROC AUC of an error curve.

    This is the fraction of (anomalous, normal) pairs ranked correctly, with ties counting as half.
    """
    concordant = "sum(n_anomalous * (normal - n_normal / 2))"
    return expr(
        f"try_divide({concordant}, double(sum(n_anomalous)) * sum(n_normal)) AS roc_auc"
    )


def confusion_matrix_aggs() -> list[Column]:
    """Return confusion matrix aggregates over class counts, flagging `error > threshold`."""
    return [
        expr("sum(if(error > threshold, n_anomalous, 0)) AS tp"),
        expr("sum(if(error > threshold, n_normal, 0)) AS fp"),
        expr("sum(if(error <= threshold, n_anomalous, 0)) AS fn"),
        expr("sum(if(error <= threshold, n_normal, 0)) AS tn"),
    ]


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 from `tp`, `fp` and `fn`; each is 0 on a zero denominator."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return counts.withColumns(
        {
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def metrics_at_thresholds(
    thresholds: DataFrame, class_counts: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Add the confusion matrix and metrics to each threshold, using its group's class counts."""
    thresholds = materialize(thresholds)
    counts = (
        class_counts.select(*group_cols, "error", "n_anomalous", "n_normal")
        .join(broadcast_if_small(thresholds), group_cols)
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy(*thresholds.columns)
        .agg(
            expr("coalesce(sum(n_anomalous + n_normal), 0) AS n"),
            *confusion_matrix_aggs(),
        )
    )
    return with_metrics(counts)


def _select_percentile_rows(
    ranks: DataFrame, percentiles: Sequence[float]
) -> DataFrame:
    """Select the row containing the upper interpolation bound of each percentile.

    Ranks are scaled by 1000 to use integer arithmetic, so that whole ranks compare exactly.
    """
    levels = [round(percentile * 10) for percentile in percentiles]
    if any(
        not 0 <= level <= 1000 or level / 10 != p
        for level, p in zip(levels, percentiles)
    ):
        raise ValueError("percentiles must be multiples of 0.1 between 0 and 100")
    lower_rank = "1000 * (_below - 1)"
    upper_rank = "1000 * (_through - 1)"
    target_rank = "_level * (_n - 1)"
    max_index = "greatest(_n - 1, 1)"
    interpolated = (
        f"_previous + (error - _previous) * (({target_rank} - {lower_rank}) / 1000)"
    )
    return (
        ranks.filter(
            f"_below = 0 OR ({upper_rank}) div {max_index} > ({lower_rank}) div {max_index}"
        )
        .withColumn("_level", expr(f"explode(array({', '.join(map(str, levels))}))"))
        .filter(f"{target_rank} > {lower_rank} AND {target_rank} <= {upper_rank}")
        .selectExpr(
            "*",
            "_level / 10 AS percentile",
            f"if({target_rank} >= 1000 * _below, error, {interpolated}) AS threshold",
        )
    )
