"""Queries on recorded scores and the training run log."""

from pyspark.sql import DataFrame, SparkSession

from wavewarden.operators import alerts, evaluation, runs
from wavewarden.operators.readings import select_split
from wavewarden.plans.serving import log_evaluation
from wavewarden.scratch import new_scratch_path
from wavewarden.sources.run_log import RunLog
from wavewarden.sources.tables import read_table, read_tables


def error_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean error of normal and anomalous sequences per run and split."""
    return evaluation.error_by_class(_read_scores(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 80-bin error density histogram per run, split and class."""
    return evaluation.error_histogram(_read_scores(spark, data_dir))


def percentile_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's threshold as the exact 95th percentile of its normal validation errors."""
    return evaluation.percentile_threshold(_read_scores(spark, data_dir))


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all test sequences, flagging those whose error exceeds their run's threshold."""
    return evaluation.flag_anomalies(*_load_scores_and_thresholds(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test precision, recall and F1 at each run's threshold."""
    return evaluation.classification_metrics(
        *_load_scores_and_thresholds(spark, data_dir)
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and split."""
    return evaluation.roc_auc(_read_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics at 98 candidate thresholds per run."""
    return evaluation.threshold_sweep(_read_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes validation F1 for each run, with its test metrics."""
    return evaluation.best_threshold(_read_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full precision-recall and ROC curves on the test split."""
    return evaluation.precision_recall_curve(_read_scores(spark, data_dir))


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics per run and category."""
    return evaluation.metrics_by_category(*_load_scores_and_thresholds(spark, data_dir))


def per_series_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a threshold per run and series, and the resulting alerts on the test split."""
    return evaluation.per_series_thresholds(_read_scores(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive flagged test sequences into alert episodes."""
    scores, thresholds = _load_scores_and_thresholds(spark, data_dir)
    return alerts.alert_episodes(select_split(scores, "test"), thresholds)


def top_anomalous_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series with the highest test error per run and category."""
    return alerts.top_anomalous_series(
        select_split(_read_scores(spark, data_dir), "test")
    )


def approx_percentile_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's percentile threshold in bounded memory."""
    return evaluation.approx_percentile_threshold(_read_scores(spark, data_dir))


def approx_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact validation metrics at 98 approximate percentiles per run."""
    return evaluation.approx_threshold_sweep(_read_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC per run and split without sorting the errors."""
    return evaluation.approx_roc_auc(_read_scores(spark, data_dir))


def loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and validation loss per epoch for each logged run."""
    return runs.compute_loss_curves(read_table(spark, data_dir, "run_metrics"))


def best_epoch_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch with the lowest validation loss for each logged run."""
    return runs.find_best_epochs(read_table(spark, data_dir, "run_metrics"))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged runs with their hyperparameters and metrics, ranked by validation loss."""
    return runs.compare_runs(*read_tables(spark, data_dir, "run_params", "run_metrics"))


def log_run_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the thresholds and test metrics of the recorded scores and return the updated run log."""
    run_log = RunLog(spark, new_scratch_path(spark, "log"))
    run_log.append_metrics("import", read_table(spark, data_dir, "run_metrics"))
    log_evaluation(_read_scores(spark, data_dir), run_log, "evaluation")
    return run_log.metrics().selectExpr(
        "run_id",
        "metric_name",
        "step",
        "metric_value",
        "entry = 'evaluation' AS appended",
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_scores")


def _load_scores_and_thresholds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scores = _read_scores(spark, data_dir)
    return scores, evaluation.percentile_threshold(scores)
