"""Tests that streaming matches batch results across micro-batch splits, restarts and replays."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import plain_network
from tests.support import (
    assert_results_equal,
    connect_duckdb,
    at_minute,
    records,
    series,
    table,
    collect_sorted_rows,
)
from wavewarden.operators.features import SeriesFeatures
from wavewarden.operators.messages import decode_messages
from wavewarden.operators.updates import compute_window_updates
from wavewarden.plans.publishing import replay_readings
from wavewarden.queries import feed as queries
from wavewarden.queries.features_sql import FIT_SERIES_SCALERS_SQL
from wavewarden.queries.feed_sql import STREAM_ROLLING_FEATURES_SQL
from wavewarden.queries.inputs import load_served_model
from wavewarden.queries.inputs_sql import unpivot_features_sql
from wavewarden.schema import FEATURES
from wavewarden.sources.topics import FolderTopic, SourceSettings
from wavewarden.streaming import windows
from wavewarden.streaming.catch_up import CatchUpJob
from wavewarden.streaming.drift import ValueDriftWatch
from wavewarden.streaming.features import LiveFeatures
from wavewarden.streaming.ingest import FeedIngest
from wavewarden.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    AppendTable,
    MergeTable,
    UpsertTable,
    keep_latest_by,
)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def make_readings_df(spark, points):
    return table(
        spark,
        "readings",
        [("plant", n, at_minute(minute), float(v)) for n, minute, v in points],
    )


def add_arrival_jitter(points):
    """Reorder the points to simulate arrival delays of up to nine minutes."""
    rng = random.Random(4)
    return sorted(points, key=lambda point: point[1] + rng.uniform(0, 9))


def test_late_message_updates_only_open_windows(spark, topic, output, checkpoint):
    updates = AppendTable(spark, output, windows.WINDOW_STATS_SCHEMA)
    deliveries = (
        topic.append(records(spark, [("a", minute, 1)])) for minute in (120, 90, 30)
    )
    n_dropped = windows.run_stats_per_delivery(
        spark, deliveries, topic, updates.write, checkpoint
    )
    batch_counts = collect_sorted_rows(
        updates.read_batches().groupBy("batch_id").count()
    )
    assert [count for _, count in batch_counts] == [12, 8]
    assert n_dropped == 4 + 12


def test_update_feed_matches_stream_with_one_batch_per_trigger(
    spark, topic, output, checkpoint
):
    base = 1e9
    triggers = [
        [("a", 120, base + 1), ("a", 121, None), ("flat", 120, 0.1), (None, 119, None)],
        [
            ("a", 121, base + 2),
            ("a", 90, base + 4),
            ("flat", 122, 0.1),
            ("flat", 127, 0.1),
        ],
        [("a", 30, 7), (None, 119, 2), ("a", 200, 1)],
    ]
    sink = AppendTable(spark, output, windows.WINDOW_STATS_SCHEMA)
    deliveries = (
        topic.append(records(spark, batch, arrived=i / 2))
        for i, batch in enumerate(triggers)
    )
    windows.run_stats_per_delivery(spark, deliveries, topic, sink.write, checkpoint)

    updates = compute_window_updates(decode_messages(spark.read.parquet(topic.path)))
    # After each batch, the stream runs a no-data micro-batch that advances the watermark.
    expected = sink.read_batches().selectExpr(
        "* EXCEPT (batch_id)", "ceil(batch_id / 2) AS n"
    )
    assert_results_equal(
        updates.drop("trigger_at").withColumnRenamed("batch_id", "n"), expected, 1e-6, 0
    )
    last_window = updates.filter(
        f"series_name = 'flat' AND window_start = '{at_minute(120)}'"
    )
    assert collect_sorted_rows(
        last_window, "trigger_at", "n_values", "rolling_mean", "rolling_std"
    ) == [
        (at_minute(0.5), 1, 0.1, None),
        (at_minute(1), 3, 0.1, 0),
    ]


def test_recorded_feed_triggers_every_thirty_seconds(spark, small_data):
    updates = queries.stream_update_feed(spark, small_data).toArrow()
    keys = ["series_name", "category", "window_start", "trigger_at"]
    assert len(updates.group_by(keys).aggregate([])) == len(updates)
    trigger_times = updates["trigger_at"].unique().to_pylist()
    assert len(trigger_times) > 100 and {time.second for time in trigger_times} == {
        0,
        30,
    }


def test_pre_epoch_events_are_not_late_and_state_uses_rocksdb(
    spark, topic, output, checkpoint
):
    topic.append(records(spark, [("a", -60 * 365 * 1440, 1)]))
    sink = windows.create_window_stats_table(spark, output)
    query = windows.start_sliding_stats(
        topic.read(spark), sink.write, checkpoint, AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    assert [
        start.year for (start,) in collect_sorted_rows(sink.read(), "window_start")
    ] == [1965] * 12
    assert "rocksdbPutCount" in query.recentProgress[0].stateOperators[0].customMetrics


def test_catch_up_respects_batch_size_across_restarts(spark, topic, output, checkpoint):
    def run_catch_up(start: str) -> None:
        job.start(SourceSettings(start, batch_size=3), checkpoint).awaitTermination()

    job = CatchUpJob(spark, topic, output)
    topic.append(records(spark, [("old", 0, 1)]))
    run_catch_up("latest")
    # The malformed message is synthetic test data.
    topic.append(records(spark, [("a", 9, 1), b"cut", ("a", 7, None), ("a", 1, 1)], 50))
    topic.append(
        records(spark, [("a", 2, 1), ("a", 3, 1), ("a", 3, 1), ("a", 4, 1)], 10)
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.progress, "write", lambda *_: 1 / 0)
        run_catch_up("latest")
    run_catch_up("earliest")

    assert collect_sorted_rows(job.progress.read_batches()) == [
        (10, 12, 3, 3, at_minute(3), 5, 0),
        (13, 51, 3, 2, at_minute(9), 2, 1),
        (52, 53, 2, 1, at_minute(7), 0, 2),
    ]
    assert job.messages.read().count() == 8


def test_catch_up_on_recorded_feed(spark, small_data):
    rows = collect_sorted_rows(queries.decode_messages(spark, small_data))
    batch_size = math.ceil(len(rows) / 4)
    expected = [
        (
            batch_id,
            batch[0][0],
            batch[-1][0],
            len(batch),
            sum(None not in row for row in batch),
        )
        + (
            max(row[1] for row in batch if row[1]),
            len(rows[(batch_id + 1) * batch_size :]),
        )
        for batch_id in range(4)
        for batch in [rows[batch_id * batch_size : (batch_id + 1) * batch_size]]
    ]
    assert collect_sorted_rows(queries.stream_catch_up(spark, small_data)) == expected


def test_replay_limits_messages_per_slice(spark, topic, output, checkpoint):
    updates = AppendTable(spark, output, windows.WINDOW_STATS_SCHEMA)
    readings = make_readings_df(spark, [(name, 0, 1) for name in "abc"])
    replay_readings(
        readings, topic, updates.write, checkpoint, 1, None, slice_messages=2
    )
    assert collect_sorted_rows(
        updates.read_batches().groupBy("batch_id").count(), "count"
    ) == [(12,), (24,)]


def test_console_feed_runs_with_processing_time_trigger(spark, topic, checkpoint):
    topic.append(records(spark, [("a", 0, 1)]))
    query = windows.start_console_feed(
        topic.read(spark), checkpoint, "200 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.recentProgress[0].sink.numOutputRows == 12


def test_closed_windows_are_appended_once(spark, topic, output, checkpoint):
    for messages, n_closed in (
        ([("a", 0, 1), ("a", 30, 1)], 4),
        ([], 4),
        ([("a", 35, 1)], 5),
    ):
        topic.append(records(spark, messages))
        query = windows.start_closed_windows(
            topic.read(spark), output, checkpoint, AVAILABLE_NOW_TRIGGER
        )
        query.awaitTermination()
        closed_windows = collect_sorted_rows(spark.read.parquet(output), "window_end")
        assert closed_windows == [(at_minute(5 * k),) for k in range(1, n_closed + 1)]


def test_replay_behind_watermark_fails(spark, topic, output, checkpoint):
    sink = windows.create_window_stats_table(spark, output).write
    replay_readings(
        make_readings_df(spark, [("a", 500, 1)]), topic, sink, checkpoint, 1, None
    )
    with pytest.raises(RuntimeError, match="came too late"):
        replay_readings(
            make_readings_df(spark, [("a", 0, 1)]), topic, sink, checkpoint, 1, None
        )


def test_merge_table_handles_replays_and_compaction(spark, output):
    schema = "name string, value int"
    sink = MergeTable(spark, output, schema, keep_latest_by(["name"]), compact_every=2)
    assert sink.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        rows = [(None, batch_id), (f"only in {batch_id}", batch_id)]
        sink.write(table(spark, schema, rows), batch_id)
    assert collect_sorted_rows(sink.read()) == [
        *[(f"only in {k}", k) for k in range(5)],
        (None, 4),
    ]
    assert not any("batch_id=3" in path for path in sink.read().inputFiles())
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        sink.write(table(spark, schema, []), 0)


def test_upsert_table_compaction_rewrites_only_affected_partitions(spark, output):
    schema = "name string, ts timestamp, value int"
    sink = UpsertTable(spark, output, schema, ["name"], "ts", compact_every=2)

    def upsert(batch_id: int, day: int) -> set[str]:
        sink.write(
            table(spark, schema, [("a", at_minute(1440 * day), batch_id)]), batch_id
        )
        return {path for path in sink.read().inputFiles() if "day=2025-03-01" in path}

    upsert(0, day=0)
    first_day_files = upsert(1, day=1)
    assert (
        first_day_files
        and upsert(2, day=1) == upsert(3, day=2) == upsert(4, day=2) == first_day_files
    )
    assert [value for _, value in collect_sorted_rows(sink.read(), "ts", "value")] == [
        0,
        2,
        4,
    ]


def test_batch_retry_after_write_is_idempotent(spark, topic, output, checkpoint):
    sink = windows.create_window_stats_table(spark, output)

    def write_then_fail(batch_df, batch_id):
        sink.write(batch_df, batch_id)
        raise InterruptedError

    topic.append(records(spark, [("a", 0, 1)]))
    with pytest.raises(StreamingQueryException):
        windows.run_stats_per_delivery(
            spark, [None], topic, write_then_fail, checkpoint
        )
    topic.append(records(spark, [("a", 1, 3)]))
    windows.run_stats_per_delivery(spark, [None], topic, sink.write, checkpoint)
    assert collect_sorted_rows(sink.read(), "n_values", "rolling_mean") == [(2, 2)] * 12


def test_ingest_keeps_highest_offset_regardless_of_batch_order(spark, output):
    job = FeedIngest(spark, output)
    # The malformed messages are synthetic test data.
    newer = records(spark, [("a", 0, 2), b"not json", ("a", 5, None)], first_offset=10)
    older = records(spark, [("a", 0, 1), ("a", -90_000, 7)])
    for batch_id, batch in ((0, newer), (0, newer), (1, older)):
        job.process(batch, batch_id)
    assert collect_sorted_rows(job.readings.read(), "value", "msg_offset") == [
        (2, 10),
        (7, 1),
    ]
    quarantined = collect_sorted_rows(job.quarantine.read(), "msg_offset", "reason")
    assert quarantined == [(11, "unreadable_payload"), (12, "bad_value")]


def test_live_features_equal_batch_features_across_restarts(
    spark, topic, output, checkpoint
):
    points = [("a", minute, math.sin(minute)) for minute in range(60)] + [
        ("a", 20, -3),
        ("a", 20, -3),
    ]
    points += [
        ("slow", 0, 1),
        ("slow", 25, 2),
        ("slow", 59, 4),
        ("pair", 1, 5),
        ("pair", 2, 6),
    ]
    arrivals = add_arrival_jitter(points)
    for batch in (arrivals[:30], arrivals[30:50], [*arrivals[50:], ("a", 3, 99)]):
        topic.append(records(spark, batch))
        job = LiveFeatures(spark, output, checkpoint)
        job.start(topic.read(spark), AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert 0 < job.features.read().count() < len(points)
    job.flush()
    job.flush()

    assert_results_equal(
        job.features.read(), SeriesFeatures(make_readings_df(spark, points)).unscaled()
    )
    assert collect_sorted_rows(job.rejects.read(), "reason") == [("late",)]
    assert job.carried.read().count() < 30


def test_watermark_is_per_series_and_only_changed_state_is_written(
    spark, output, checkpoint
):
    def process_batch(batch_id: int, points: list, arrival_minute: int) -> list[str]:
        job.process(records(spark, points, arrived=arrival_minute), batch_id)
        written_series = (
            job.carried.read_batches([2 * batch_id]).select("series_name").distinct()
        )
        return [name for (name,) in collect_sorted_rows(written_series)]

    job = LiveFeatures(spark, output, checkpoint)
    first_batch = [("a", minute, minute) for minute in (0, 1, 7, 8)] + [
        ("wrong clock", 10**7, 1)
    ]
    assert process_batch(0, first_batch, arrival_minute=8) == ["a", "wrong clock"]
    assert process_batch(1, [("a", 3, 3)], arrival_minute=9) == ["a"]
    assert job.features.read().isEmpty()
    assert process_batch(2, [("b", 30, 1)], arrival_minute=30) == ["a", "b"]
    assert collect_sorted_rows(job.features.read(), "pos", "value") == list(
        enumerate([0, 1, 3, 7, 8], 1)
    )
    assert job.rejects.read().isEmpty()


def test_recorded_feed_scores_match_reference(spark, small_data):
    expected = connect_duckdb(small_data).sql(f"""
        WITH steps AS (
            SELECT category, series_name, pos, ts,
                   list((x - feature_min) / coalesce(nullif(feature_max - feature_min, 0), 1)
                        ORDER BY list_position({FEATURES}, feature)) AS step
            FROM {unpivot_features_sql(f"({STREAM_ROLLING_FEATURES_SQL})")}
            JOIN ({FIT_SERIES_SCALERS_SQL}) USING (category, series_name, feature)
            GROUP BY ALL HAVING count(feature_min) = 7)
        SELECT category, series_name, pos AS end_pos, ts AS end_ts,
               list(step) OVER (PARTITION BY category, series_name ORDER BY pos ROWS 11 PRECEDING)
        FROM steps QUALIFY pos >= 12""")
    expected = expected.to_arrow_table()
    bundle = load_served_model(spark, small_data)
    errors = plain_network.errors(bundle, expected[4].to_pylist())
    expected = expected.set_column(4, "error", [errors])
    expected = expected.append_column("is_anomaly", [errors > bundle.threshold])
    assert_results_equal(
        queries.stream_score_messages(spark, small_data), expected, relative=1e-5
    )


def test_value_drift_accumulates_across_batches(spark, output):
    monitor = ValueDriftWatch(table(spark, "readings", series("a", [0, 2, 50])), output)
    first_batch = [("a", 0, 1), ("new", 0, 1)]
    second_batch = [("a", 5, 3)]
    for batch_id, batch in ((0, first_batch), (1, second_batch), (1, second_batch)):
        monitor.process(records(spark, batch), batch_id)
    assert collect_sorted_rows(monitor.drift.read()) == [
        ("plant", "a", 2, 2, 1.0, True),
        ("plant", "new", 0, 1, None, None),
    ]


def test_drift_score_handles_extreme_live_value(spark, output):
    monitor = ValueDriftWatch(table(spark, "readings", series("a", [0, 2, 50])), output)
    monitor.process(records(spark, [("a", 0, 1e200)]), 0)
    assert collect_sorted_rows(monitor.drift.read(), "drift_score", "drifted") == [
        (pytest.approx(1e200), True)
    ]
