"""Shared query inputs: features, feature stores, landing folders and the served model."""

import re

from pyspark.sql import DataFrame, SparkSession

from wavewarden.model.bundle import Bundle, get_latest_bundle
from wavewarden.operators.features import SeriesFeatures
from wavewarden.plans.features import replace_features
from wavewarden.scratch import new_scratch_path
from wavewarden.sources.archives import unpack_archive
from wavewarden.sources.feature_store import FeatureStore
from wavewarden.sources.files import AtomicFile
from wavewarden.sources.tables import read_table, read_tables


def load_readings_and_labels(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "readings", "label_windows")


def build_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return SeriesFeatures(*load_readings_and_labels(spark, data_dir)).scaled()


def build_unlabelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return SeriesFeatures(read_table(spark, data_dir, "readings")).scaled()


def get_scratch_database(spark: SparkSession) -> str:
    """Get or create a per-application database to avoid overwriting other applications' tables."""
    db_name = "scratch_" + re.sub(r"\W", "_", spark.sparkContext.applicationId)
    location = AtomicFile(spark, new_scratch_path(spark, "database"))
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
        [db_name, location.qualified],
    )
    return db_name


def create_empty_store(spark: SparkSession) -> FeatureStore:
    return FeatureStore(
        spark, new_scratch_path(spark, "store"), get_scratch_database(spark)
    )


def create_populated_store(spark: SparkSession, data_dir: str) -> FeatureStore:
    store = create_empty_store(spark)
    replace_features(store, *load_readings_and_labels(spark, data_dir))
    return store


def unpack_landing_folder(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Unpack the `series_files` or `label_files` table to a scratch folder and return its path."""
    return unpack_archive(
        read_table(spark, data_dir, table_name), new_scratch_path(spark, table_name)
    )


def read_model_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "model_configs", "model_weights")


def load_served_model(spark: SparkSession, data_dir: str) -> Bundle:
    return get_latest_bundle(*read_model_tables(spark, data_dir))


def export_served_model(spark: SparkSession, data_dir: str) -> str:
    model_dir = new_scratch_path(spark, "model")
    load_served_model(spark, data_dir).save(spark, model_dir)
    return model_dir
