"""Sliding-window statistics of the live feed."""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, unix_micros
from pyspark.sql.streaming import StreamingQuery

from wavewarden.functions.columns import with_sql
from wavewarden.functions.times import MICROS_PER_MINUTE
from wavewarden.operators.messages import (
    LATENESS_MINUTES,
    decode_messages,
    sliding_stats,
)
from wavewarden.schema import SERIES_KEYS
from wavewarden.session import overriding
from wavewarden.sources.topics import FolderTopic, Topic
from wavewarden.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    DEFAULT_TRIGGER,
    UpsertTable,
    start,
)

WINDOW_STATS_SCHEMA = (
    "series_name string, category string, window_start timestamp, window_end timestamp, "
    "n_values bigint, rolling_mean double, rolling_std double"
)

BatchSink = Callable[[DataFrame, int], None]

# Spark's initial watermark is the Unix epoch. Timestamps are shifted past it by whole days, which
# preserves window alignment.
_EPOCH_SHIFT = "INTERVAL 730500 DAYS"
# A short run ends before Spark's background snapshot, so each restart would otherwise replay the
# entire state changelog, including entries for windows that closed long ago.
_SNAPSHOT_EACH_BATCH = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true",
}


def create_window_stats_table(spark: SparkSession, path: str) -> UpsertTable:
    """Create an upsert table that holds the latest statistics for each window."""
    return UpsertTable(spark, path, WINDOW_STATS_SCHEMA, SERIES_KEYS, "window_start")


def compute_live_window_stats(
    records: DataFrame,
    lateness_minutes: int = LATENESS_MINUTES,
    windows_per_state: int = 1,
) -> DataFrame:
    """Compute sliding-window statistics on a stream, with state bounded by the allowed lateness."""
    points = decode_messages(records.select("payload")).drop("payload")
    shifted = with_sql(points, ts=f"ts + {_EPOCH_SHIFT}")
    shifted = shifted.withWatermark("ts", f"{lateness_minutes} minutes")
    stats = sliding_stats(shifted, windows_per_state=windows_per_state)
    bounds = {
        name: f"{name} - {_EPOCH_SHIFT}" for name in ("window_start", "window_end")
    }
    return with_sql(stats, **bounds)


def start_sliding_stats(
    records: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    windows_per_state: int = 1,
) -> StreamingQuery:
    """Pass the windows updated in each trigger to `sink`, such as a table's `write` method."""
    stats = compute_live_window_stats(records, windows_per_state=windows_per_state)
    writer = stats.writeStream.outputMode("update")
    return start(writer.foreachBatch(sink), checkpoint, trigger)


def start_console_feed(
    records: DataFrame,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    num_rows: int = 10,
) -> StreamingQuery:
    """Print up to `num_rows` of the windows updated in each trigger."""
    writer = compute_live_window_stats(records).writeStream.outputMode("update")
    console_writer = writer.format("console").options(numRows=num_rows, truncate=False)
    return start(console_writer, checkpoint, trigger)


def start_closed_windows(
    records: DataFrame, path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append each window to a Parquet directory once, after the watermark finalizes it."""
    writer = compute_live_window_stats(records).writeStream.outputMode("append")
    return start(writer.format("parquet").option("path", path), checkpoint, trigger)


def run_stats_per_delivery(
    spark: SparkSession,
    deliveries: Iterable,
    topic: Topic,
    sink: BatchSink,
    checkpoint: str,
    windows_per_state: int = 1,
) -> int:
    """Run the statistics as a scheduled job, resuming from the checkpoint after each delivery.

    Returns the number of late window updates dropped by the watermark.
    """
    n_dropped = 0
    for _ in deliveries:
        with overriding(spark, _SNAPSHOT_EACH_BATCH):
            records = topic.read(spark)
            query = start_sliding_stats(
                records, sink, checkpoint, AVAILABLE_NOW_TRIGGER, windows_per_state
            )
            query.awaitTermination()
        for progress in query.recentProgress:
            n_dropped += sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
    return n_dropped


def replay_by_arrival_time(
    records: DataFrame, topic: FolderTopic, minutes: int
) -> Iterator[None]:
    """Replay a recorded feed into a topic, yielding after each `arrived_at` interval."""
    interval_micros = minutes * MICROS_PER_MINUTE
    arrival_micros = unix_micros("arrived_at")
    for (start_micros,) in sorted(
        records.select(arrival_micros - pmod(arrival_micros, interval_micros))
        .distinct()
        .collect()
    ):
        bounds = f"timestamp_micros({start_micros}) AND timestamp_micros({start_micros + interval_micros - 1})"
        topic.append(records.filter(f"arrived_at BETWEEN {bounds}"))
        yield
