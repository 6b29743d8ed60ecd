"""Test helpers for building small DataFrames and comparing results."""

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wavewarden.sources.tables import SCHEMAS, create_local_dataframe

START = datetime(2025, 3, 1, tzinfo=UTC)


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def table(spark, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is an input table name or a DDL string."""
    schema = SCHEMAS.get(schema, schema)
    columns = create_local_dataframe(spark, schema, []).columns
    return create_local_dataframe(
        spark, schema, [dict(zip(columns, row, strict=True)) for row in rows]
    )


def series(name: str, values, category: str = "plant", every: float = 5) -> list[tuple]:
    return [
        (category, name, at_minute(every * i), float(value))
        for i, value in enumerate(values)
    ]


def records(
    spark, messages: list, first_offset: int = 0, arrived: float = 0
) -> DataFrame:
    """Create topic messages from raw payloads or `(series_name, minute, value)` tuples."""

    def to_payload(message):
        if not isinstance(message, tuple):
            return message
        name, minute, value = message
        timestamp = at_minute(minute).replace(tzinfo=None).isoformat()
        fields = {
            "timestamp": timestamp,
            "value": value,
            "category": "plant",
            "series_name": name,
        }
        return json.dumps(fields).encode()

    rows = [
        (offset, at_minute(arrived), b"key", to_payload(m))
        for offset, m in enumerate(messages, first_offset)
    ]
    return table(spark, "topic_messages", rows)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps in UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [
        (
            c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        ).to_pylist()
        for c in arrow_table.select(columns or arrow_table.column_names).columns
    ]
    return sorted(zip(*column_values), key=_sort_key)


def collect_column(df: DataFrame, column: str, order_by: str = "pos") -> list:
    return [value for _, value in collect_sorted_rows(df, order_by, column)]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            connection.read_parquet(path).create_view(name)
    return connection


def assert_results_equal(
    actual, expected, absolute: float = 1e-9, relative: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        while pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        expected_col = expected_col.cast(actual_col.type)
        assert actual_col.is_null() == expected_col.is_null(), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, relative, absolute, err_msg=name
            )
        else:
            assert actual_col == expected_col, name


@contextmanager
def measured(spark) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the Spark stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if (stage := tracker.getStageInfo(stage_id)) and stage.numCompletedTasks:
            stages.append(jvm_sc.statusStore().lastStageAttempt(stage_id))


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 0, [_sort_key(item) for item in value]
    if value is None:
        return 2, 0
    return (1, 0) if value != value else (0, value)
