"""Feature, split and sequence queries, and the jobs that persist their results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wavewarden.operators import features, sequences, timeline
from wavewarden.operators.features import SeriesFeatures
from wavewarden.plans import features as jobs
from wavewarden.queries.inputs import (
    create_empty_store,
    build_labelled_features,
    load_readings_and_labels,
    unpack_landing_folder,
    create_populated_store,
    build_unlabelled_features,
)
from wavewarden.schema import SERIES_KEYS
from wavewarden.scratch import (
    broadcast_if_small,
    new_scratch_path,
    materialize_to_parquet,
)
from wavewarden.sources import landing
from wavewarden.sources.stored import save_parquet
from wavewarden.sources.tables import read_table, read_tables


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven unscaled features for each valid reading."""
    return SeriesFeatures(read_table(spark, data_dir, "readings")).unscaled()


def fit_series_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return min-max scalers for each series and feature."""
    scalers = SeriesFeatures(read_table(spark, data_dir, "readings")).scalers()
    return save_parquet(scalers, new_scratch_path(spark, "scalers"))


def scale_features_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scalers on the train split only, save them and return the scaled features."""
    series = SeriesFeatures(read_table(spark, data_dir, "readings"))
    scaled = materialize_to_parquet(
        series.scaled_with_scaler(fit_split="train").drop("raw_value")
    )
    save_parquet(features.extract_scalers(scaled), new_scratch_path(spark, "scalers"))
    return scaled.drop("scaler")


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max of each scaled feature, per split and overall."""
    return features.feature_ranges(build_unlabelled_features(spark, data_dir))


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature store from the readings and return its feature table."""
    store = create_empty_store(spark)
    jobs.build_feature_store(store, *load_readings_and_labels(spark, data_dir))
    return store.read_features()


def files_to_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature store from the landing folder and return its feature table."""
    store = create_empty_store(spark)
    jobs.files_to_feature_store(
        store,
        unpack_landing_folder(spark, data_dir, "series_files"),
        unpack_landing_folder(spark, data_dir, "label_files"),
    )
    return store.read_features()


def refresh_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming files to the store and return all features, flagging refreshed series."""
    store = create_empty_store(spark)
    jobs.replace_tables(store, *load_readings_and_labels(spark, data_dir))
    series_files, label_files = read_tables(
        spark, data_dir, "series_files", "label_files"
    )
    refreshed_keys = jobs.refresh_feature_store(
        store,
        landing.parse_series_files(series_files),
        landing.label_windows(landing.parse_label_entries(label_files)),
    )
    refreshed_keys = broadcast_if_small(
        refreshed_keys.withColumn("refreshed", lit(True))
    )
    return (
        store.read_features()
        .join(refreshed_keys, SERIES_KEYS, "left")
        .fillna({"refreshed": False})
    )


def read_feature_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature store from the readings and read `val` without scanning other splits."""
    return create_populated_store(spark, data_dir).read_split("val")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid readings chronologically into 70% train, 15% val and 15% test."""
    return timeline.chronological_split(read_table(spark, data_dir, "readings"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point count, series count and anomaly rate for each split."""
    return timeline.summarize_splits(
        timeline.chronological_split(*load_readings_and_labels(spark, data_dir))
    )


def split_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point counts per category, pivoted by split."""
    return timeline.pivot_split_counts(read_table(spark, data_dir, "readings"))


def build_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled 12-step sequences for all splits."""
    return sequences.build_sequences(build_labelled_features(spark, data_dir))


def normal_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's training sequences from non-anomalous rows in the train split."""
    normal_rows = materialize_to_parquet(
        sequences.normal_training_rows(build_labelled_features(spark, data_dir))
    )
    return sequences.normal_training_sequences(normal_rows)


def sequence_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and anomalous sequences per series."""
    return sequences.sequence_census(*load_readings_and_labels(spark, data_dir))


def sequence_census_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and anomalous sequences per category and overall."""
    return sequences.sequence_census_rollup(sequence_census(spark, data_dir))
