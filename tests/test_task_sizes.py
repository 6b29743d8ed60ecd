"""Tests that larger inputs increase the task count rather than the rows per task."""

import pytest

from tests.support import measured, records, collect_sorted_rows
from wavewarden.operators.messages import sliding_stats
from wavewarden.operators.ordering import SEGMENT_ROWS_SETTING
from wavewarden.plans.ingest import ReadingStore
from wavewarden.scratch import materialize_to_parquet
from wavewarden.session import TASK_ROWS_SETTING, overriding
from wavewarden.streaming.drift import ValueDriftWatch

N_ROWS, TASK_ROWS = 12_000, 400


@pytest.fixture
def readings(spark):
    """One series of five-minute readings spanning the Unix epoch, with a low task size setting."""
    df = spark.range(N_ROWS).selectExpr(
        "'plant' AS category",
        "'pump' AS series_name",
        f"timestamp_seconds(300 * (id - {N_ROWS // 2})) AS ts",
        "double(id) AS value",
    )
    with overriding(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
        yield materialize_to_parquet(df)


def max_rows_per_task(stages: list) -> float:
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)


def test_sliding_windows_are_grouped_in_small_tasks(spark, readings):
    with measured(spark) as stages:
        actual = sliding_stats(readings).toArrow().sort_by("window_start")
    window_values = [
        range(max(start, 0), min(start + 12, N_ROWS)) for start in range(-11, N_ROWS)
    ]
    assert actual["n_values"].to_pylist() == [len(values) for values in window_values]
    assert actual["rolling_mean"].to_pylist() == [
        sum(values) / len(values) for values in window_values
    ]
    assert max_rows_per_task(stages) < 2 * TASK_ROWS


def test_readings_are_loaded_and_merged_in_small_tasks(spark, readings, tmp_path):
    store = ReadingStore(spark, str(tmp_path))
    delivery = readings.filter("value >= 100").replace(200.0, -1.0, "value")
    with measured(spark) as stages:
        store.load(readings.filter(f"value < {N_ROWS - 50}"))
        store.merge(delivery, "late")
    outcomes = dict(store.outcomes("late").groupBy("outcome").count().collect())
    assert outcomes == {"inserted": 50, "updated": 1, "kept": N_ROWS - 51}
    assert max_rows_per_task(stages) < 2 * TASK_ROWS


def test_training_values_are_counted_in_small_tasks(spark, readings, tmp_path):
    alternating_df = readings.withColumn("value", readings.value % 2)
    with overriding(spark, {SEGMENT_ROWS_SETTING: "24"}), measured(spark) as stages:
        monitor = ValueDriftWatch(alternating_df, str(tmp_path))
    assert max_rows_per_task(stages) < 2 * TASK_ROWS
    monitor.process(records(spark, [("pump", 0, 1.0)]), 0)
    assert collect_sorted_rows(monitor.drift.read()) == [
        ("plant", "pump", 8400, 1, 1.0, True)
    ]
