"""Tests for message encoding, decoding and publishing. The malformed payloads are synthetic."""

import json
import math
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tests.support import (
    assert_results_equal,
    connect_duckdb,
    at_minute,
    records,
    series,
    table,
    collect_sorted_rows,
)
from wavewarden.operators.messages import (
    decode_messages,
    encode_messages,
    sliding_stats,
)
from wavewarden.plans.publishing import publish_readings
from wavewarden.queries import feed
from wavewarden.schema import POINT_COLUMNS, STREAMED_CATEGORIES
from wavewarden.sources.topics import (
    FolderTopic,
    KafkaTopic,
    SourceSettings,
    open_topic,
)
from wavewarden.streaming.ingest import FeedIngest

NULL_FIELDS = (None, None, None, None)


def test_fields_are_decoded_independently(spark):
    fractional_ts = at_minute(0) + timedelta(microseconds=123456)
    cases = {
        b'{"value": 3, "timestamp": "2025-03-01T02:00:00+02:00"}': (
            at_minute(0),
            3.0,
            None,
            None,
        ),
        b'{"timestamp": "2025-03-01T00:00:00.1234567Z", "value": NaN}': (
            fractional_ts,
            *NULL_FIELDS[1:],
        ),
        b'{"timestamp": "2025-02-30T00:00:00", "category": "\\u00e9"}': (
            None,
            None,
            "é",
            None,
        ),
        b'{"timestamp": 17, "value": "4", "category": 5, "series_name": ""}': (
            *NULL_FIELDS[1:],
            "",
        ),
        b'{"timestamp": "2025-03-01", "Value": 1, "relay": {"value": 2}}': NULL_FIELDS,
        b'{"value": 1, "category": "cut': NULL_FIELDS,
        b'{"value": 1} and more': NULL_FIELDS,
        b'{"value": 1}, {"value": 2}': NULL_FIELDS,
        b'{"value": 1, "category":"a"}] junk': NULL_FIELDS,
        b'{"value": 1},{"timestamp":"0"}]': NULL_FIELDS,
        b'{"timestamp": "2025-03-01T00:05"}': (at_minute(5), *NULL_FIELDS[1:]),
        b'{"timestamp": "2025-03-01T01:05+01:00"}': (at_minute(5), *NULL_FIELDS[1:]),
        b'[{"value": 1}]': NULL_FIELDS,
        b"null": NULL_FIELDS,
        b"{'value': 1}": NULL_FIELDS,
        b'{"value": 1, "category": "\xff"}': NULL_FIELDS,
        b"": NULL_FIELDS,
        None: NULL_FIELDS,
    }
    decoded_df = decode_messages(records(spark, list(cases)))
    actual = collect_sorted_rows(
        decoded_df, "msg_offset", "ts", "value", "category", "series_name"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_encode_decode_round_trip(spark):
    rows = [
        ("a", '温度 "east", \\', at_minute(0) + timedelta(microseconds=1), 0.1 + 0.2),
        ("b", "tiny", at_minute(1), 5e-324),
        ("c", "missing", at_minute(2), None),
    ]
    payloads_df = encode_messages(table(spark, "readings", rows)).select("payload")
    assert collect_sorted_rows(decode_messages(payloads_df), *POINT_COLUMNS) == rows


def test_point_falls_in_twelve_half_open_windows(spark):
    rows = series("a", [1, 3], every=60) + [("plant", "a", at_minute(0), math.nan)]
    actual = collect_sorted_rows(
        sliding_stats(table(spark, "readings", rows)), "window_start", "rolling_mean"
    )
    assert actual == [
        (at_minute(minute), 1 if minute <= 0 else 3) for minute in range(-55, 65, 5)
    ]


def test_published_messages(spark, medium_data):
    published = feed.publish_readings(spark, medium_data).toArrow()
    expected = connect_duckdb(medium_data).sql(f"""
        SELECT series_name AS msg_key,
               row_number() OVER (PARTITION BY series_name ORDER BY ts, category, x) AS seq,
               category, ts, x AS value
        FROM (SELECT *, if(isfinite(value), value, NULL) AS x FROM readings)
        WHERE ts IS NOT NULL AND category IN {STREAMED_CATEGORIES}""")
    assert_results_equal(
        published.drop_columns("payload"), expected.to_arrow_table(), 0, 0
    )
    for key, _, category, ts, value, payload in collect_sorted_rows(published):
        fields = json.loads(payload)
        assert list(fields) == ["timestamp", "value", "category", "series_name"]
        assert datetime.fromisoformat(fields.pop("timestamp")) == ts.replace(
            tzinfo=None
        )
        assert list(fields.values()) == [value, category, key]


def test_folder_publish_orders_messages_per_key(spark, tmp_path, tiny_segments):
    readings_df = table(
        spark, "readings", series("long", range(500))[::-1] + series("short", [1])
    )
    assert publish_readings(readings_df, FolderTopic(str(tmp_path)), ["plant"]) == 501
    written_rows = pq.read_table(sorted(tmp_path.glob("part-*"))).to_pylist()
    assert [row["seq"] for row in written_rows if row["msg_key"] == b"long"] == list(
        range(1, 501)
    )
    offsets = [row["msg_offset"] for row in written_rows]
    assert offsets == sorted(set(offsets))


def test_later_correction_overwrites_earlier_reading(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for rows in (
        series("a", [1, 2, 3]) + series("b", [4, 5, 6]),
        series("a", [0, 0, 99])[2:],
    ):
        publish_readings(table(spark, "readings", rows), topic, None)
    published_df = spark.read.parquet(topic.path)
    job = FeedIngest(spark, str(tmp_path / "landed"))
    job.process(published_df, 0)
    assert published_df.select("msg_offset").distinct().count() == 7
    assert [
        value for (value,) in collect_sorted_rows(job.readings.read(), "value")
    ] == [1, 2, 4, 5, 6, 99]


def test_kafka_publish_orders_messages_per_key_in_bounded_batches(spark, monkeypatch):
    batches = []
    monkeypatch.setattr(
        KafkaTopic, "send", lambda _, batch_df: batches.append(batch_df.collect())
    )
    readings_df = table(
        spark, "readings", series("a", range(10))[::-1] + series("b", [0])
    )
    publish_readings(
        readings_df, KafkaTopic("unused", "readings", messages_per_wave=4), None
    )
    sent_values = [
        [json.loads(m.value)["value"] for m in batch if m.key == "a"]
        for batch in batches
    ]
    assert sent_values == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]


def test_open_topic_parses_kafka_and_folder_addresses():
    assert open_topic("kafka://one:9092,two:9092/feed") == KafkaTopic(
        "one:9092,two:9092", "feed"
    )
    assert open_topic("data/feed") == FolderTopic("data/feed")


def test_source_settings_map_to_kafka_options():
    topic = KafkaTopic("one:9092", "feed")
    ssl_options = {"kafka.security.protocol": "SSL"}
    assert topic.source_options(SourceSettings())["startingOffsets"] == "latest"
    assert topic.source_options(
        SourceSettings("17", 500, ssl_options)
    ) == ssl_options | {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "feed",
        "startingOffsets": '{"feed": {"0": 17}}',
        "maxOffsetsPerTrigger": "500",
    }
