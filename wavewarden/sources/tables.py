"""Input table schemas and readers. Timestamps are stored without a time zone and read as UTC."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wavewarden.session import configure_session

SCHEMAS = {
    "readings": "category string, series_name string, ts timestamp, value double",
    "label_windows": (
        "category string, series_name string, window_start timestamp, window_end timestamp"
    ),
    "series_files": "file_path string, content string",
    "label_files": "file_path string, content string",
    "topic_messages": "msg_offset bigint, arrived_at timestamp, msg_key binary, payload binary",
    "predict_requests": "request_id bigint, received_at timestamp, frame array<array<double>>",
    "model_configs": (
        "run_id string, saved_at timestamp, n_features int, hidden_size int, n_layers int, "
        "dropout double, window_size int, feature_cols array<string>, threshold double"
    ),
    "model_weights": "run_id string, tensor_name string, shape array<int>, weights array<float>",
    "past_scores": (
        "run_id string, category string, series_name string, split string, end_ts timestamp, "
        "error double, label int"
    ),
    "run_params": "run_id string, param_name string, param_value string",
    "run_metrics": (
        "run_id string, metric_name string, step int, metric_value double, logged_at timestamp"
    ),
}


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder using the schema of table `name`."""
    return configure_session(spark).read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_with_schema(spark, f"{folder}/{name}.parquet", name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def stream_with_schema(
    spark: SparkSession, folder: str, name: str, /, **options
) -> DataFrame:
    """Stream Parquet files as they arrive in `folder`, using the schema of table `name`."""
    return (
        configure_session(spark)
        .readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(folder)
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` as a stream. The table must already exist."""
    schema = read_table(spark, folder, name).schema
    # The file stream source rejects a single file path, but accepts a glob that matches it.
    return spark.readStream.schema(schema).parquet(f"{folder}/{{{name}}}.parquet")


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: list[dict]
) -> DataFrame:
    """Create a small DataFrame of results or settings without launching Python tasks."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)
