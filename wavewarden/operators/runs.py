"""Reports on the training run log, where later entries override earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from wavewarden.functions.numbers import is_finite, parse_decimal, parse_whole
from wavewarden.operators.ordering import OrderedGroups
from wavewarden.scratch import materialize

_LOSS_METRICS = ("train_loss", "val_loss")
_SUMMARY_METRICS = ("threshold", "test_f1", "test_roc_auc")
_PARAM_PARSERS = {
    "hidden_size": parse_whole,
    "n_layers": parse_whole,
    "lr": parse_decimal,
}


def compute_loss_curves(run_metrics: DataFrame) -> DataFrame:
    """Return the train and validation loss per run and epoch.

    `improved` flags epochs whose validation loss is lower than in all earlier epochs.
    """
    epoch_losses = (
        _get_latest_metrics_per_step(run_metrics)
        .selectExpr(
            "run_id",
            "step",
            *[f"{name}.metric_value AS {name}" for name in _LOSS_METRICS],
        )
        .dropna("all", subset=_LOSS_METRICS)
    )
    improved_sql = (
        "val_loss IS NOT NULL AND (val_loss < -best) IS NOT FALSE AS improved"
    )
    return (
        OrderedGroups.balanced(epoch_losses, ["run_id"], ["step"], like=run_metrics)
        .running(maxima={"best": "-val_loss"})
        .selectExpr("run_id", "step AS epoch", *_LOSS_METRICS, improved_sql)
    )


def find_best_epochs(run_metrics: DataFrame) -> DataFrame:
    """Return the epoch with the lowest validation loss per run, taking the earliest on ties."""
    return (
        _summarize_runs(run_metrics)
        .filter("n_epochs > 0")
        .select("run_id", "n_epochs", "best_epoch", "best_val_loss", "train_loss")
    )


def compare_runs(run_params: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Return each run's hyperparameters and latest metrics, ranked by best validation loss."""
    hyperparams = run_params.groupBy("run_id").agg(
        *[
            F.max(when(col("param_name") == name, parse(col("param_value")))).alias(
                name
            )
            for name, parse in _PARAM_PARSERS.items()
        ]
    )
    metrics = _summarize_runs(run_metrics).select(
        "run_id", "best_val_loss", *_SUMMARY_METRICS
    )
    runs = materialize(hyperparams.join(metrics, "run_id", "full"))
    runs_with_loss = runs.filter("best_val_loss IS NOT NULL")
    loss_counts = runs_with_loss.groupBy("best_val_loss").count()
    loss_ranks = (
        OrderedGroups.balanced(loss_counts, [], ["best_val_loss"], like=runs_with_loss)
        .running({"n_runs": "count"})
        .selectExpr("best_val_loss", "n_runs - count + 1 AS loss_rank")
    )
    return runs.join(loss_ranks, "best_val_loss", "left").select(
        *runs.columns, "loss_rank"
    )


def _get_latest_metrics_per_step(run_metrics: DataFrame) -> DataFrame:
    log_entry = when(is_finite("metric_value"), struct("logged_at", "metric_value"))
    return (
        run_metrics.withColumn("logged", log_entry)
        .groupBy("run_id", "step")
        .agg(
            *[
                expr(f"max(if(metric_name = '{name}', logged, NULL)) AS {name}")
                for name in (*_LOSS_METRICS, *_SUMMARY_METRICS)
            ]
        )
    )


def _summarize_runs(run_metrics: DataFrame) -> DataFrame:
    epoch_struct = """struct(
        val_loss.metric_value AS best_val_loss,
        step AS best_epoch,
        train_loss.metric_value AS train_loss)"""
    return (
        _get_latest_metrics_per_step(run_metrics)
        .groupBy("run_id")
        .agg(
            count("val_loss").alias("n_epochs"),
            expr(f"min(if(val_loss IS NULL, NULL, {epoch_struct})) AS best"),
            *[expr(f"max({name}).metric_value AS {name}") for name in _SUMMARY_METRICS],
        )
        .select("run_id", "n_epochs", "best.*", *_SUMMARY_METRICS)
    )
