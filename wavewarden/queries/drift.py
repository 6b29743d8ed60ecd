"""Queries and jobs that measure drift."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wavewarden.operators import drift
from wavewarden.operators.readings import select_split
from wavewarden.plans import monitoring
from wavewarden.queries.inputs import create_populated_store, build_unlabelled_features
from wavewarden.schema import FEATURES, SERIES_KEYS
from wavewarden.scratch import new_scratch_path, materialize_to_parquet
from wavewarden.sources.tables import read_table


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report comparing each feature between the train and test splits."""
    store = create_populated_store(spark, data_dir)
    return monitoring.write_drift_report(store, new_scratch_path(spark, "report"))


def monitor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run today's drift check and return the result added to the audit table."""
    store = create_populated_store(spark, data_dir)
    today = datetime.now(UTC).date()
    return monitoring.monitor_drift(store, new_scratch_path(spark, "monitoring"), today)


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test histograms for each feature, using shared bins."""
    return drift.drift_histograms(build_unlabelled_features(spark, data_dir))


def drift_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the train and test splits of each series."""
    return drift.drift_by_series(
        _materialize_train_test_features(spark, data_dir, *SERIES_KEYS)
    )


def daily_drift_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the daily drift of test rows against the training baseline."""
    output_dir = new_scratch_path(spark, "monitoring")
    return monitoring.backfill_daily_drift(
        _materialize_train_test_features(spark, data_dir, "ts"), output_dir
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between prediction request inputs and the training data."""
    requests = read_table(spark, data_dir, "predict_requests")
    return drift.request_drift(
        _materialize_train_test_features(spark, data_dir), requests
    )


def preset_drift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a drift test per feature, selecting the test and its threshold based on the sample."""
    return drift.preset_drift_tests(_materialize_train_test_features(spark, data_dir))


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drift between the train and test splits using quantile sketches."""
    return drift.approx_feature_drift(build_unlabelled_features(spark, data_dir))


def _materialize_train_test_features(
    spark: SparkSession, data_dir: str, *kept: str
) -> DataFrame:
    """Materialize the train and test features for operators that read them more than once.

    `kept` lists additional columns to include.
    """
    features = select_split(build_unlabelled_features(spark, data_dir), "train", "test")
    return materialize_to_parquet(features.select(*kept, "split", *FEATURES))
