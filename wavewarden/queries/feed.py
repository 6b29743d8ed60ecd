"""Live feed queries. Each streaming query consumes the recorded feed and returns its output."""

import math

from pyspark.sql import DataFrame, SparkSession

from wavewarden.operators import messages
from wavewarden.operators.features import SeriesFeatures
from wavewarden.operators.updates import compute_window_updates
from wavewarden.plans import publishing
from wavewarden.queries.inputs import export_served_model
from wavewarden.scratch import new_scratch_path, materialize_to_parquet
from wavewarden.sources.stored import save_parquet
from wavewarden.sources.tables import SCHEMAS, read_table, stream_table
from wavewarden.sources.topics import EARLIEST, FolderTopic, SourceSettings
from wavewarden.streaming import windows
from wavewarden.streaming.catch_up import CatchUpJob
from wavewarden.streaming.drift import ValueDriftWatch
from wavewarden.streaming.features import LiveFeatures, LiveScores
from wavewarden.streaming.ingest import FeedIngest
from wavewarden.streaming.requests import RequestScorer
from wavewarden.streaming.sinks import AVAILABLE_NOW_TRIGGER

_HALF_DAY_MINUTES = 720
_REPLAY_SLICES = 3
_REPLAY_WINDOWS_PER_STATE = 6
_CATCH_UP_BATCHES = 4
_CATCH_UP_MESSAGES = 5_000_000


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each feed message into typed columns, with nulls for unparseable fields."""
    records = read_table(spark, data_dir, "topic_messages").select(
        "msg_offset", "payload"
    )
    return messages.decode_messages(records).drop("payload")


def message_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late and out-of-order messages per category."""
    decoded = decode_messages(spark, data_dir).select("msg_offset", "ts", "category")
    return messages.lateness_audit(materialize_to_parquet(decoded))


def sliding_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stream's sliding-window statistics from all stored readings."""
    return messages.sliding_stats(read_table(spark, data_dir, "readings"))


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish readings in the streamed categories to a topic and return the decoded messages."""
    topic = _create_empty_topic(spark)
    publishing.publish_readings(read_table(spark, data_dir, "readings"), topic)
    records = spark.read.schema(f"{SCHEMAS['topic_messages']}, seq bigint").parquet(
        topic.path
    )
    return messages.decode_messages(records).selectExpr(
        "string(msg_key) AS msg_key",
        "seq",
        "category",
        "ts",
        "value",
        "string(payload) AS payload",
    )


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the latest statistics for each sliding window."""
    table = windows.create_window_stats_table(spark, new_scratch_path(spark, "windows"))
    stream = _read_message_stream(spark, data_dir)
    windows.start_sliding_stats(
        stream, table.write, _checkpoint(spark), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return table.read()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the sliding windows finalized by the watermark."""
    output_dir = new_scratch_path(spark, "windows")
    stream = _read_message_stream(spark, data_dir)
    windows.start_closed_windows(
        stream, output_dir, _checkpoint(spark), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return spark.read.schema(windows.WINDOW_STATS_SCHEMA).parquet(output_dir)


def stream_stats_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window statistics, restarting the job for every 12 hours of the feed."""
    table = windows.create_window_stats_table(spark, new_scratch_path(spark, "windows"))
    topic = _create_empty_topic(spark)
    records = read_table(spark, data_dir, "topic_messages")
    batches = windows.replay_by_arrival_time(records, topic, _HALF_DAY_MINUTES)
    windows.run_stats_per_delivery(
        spark, batches, topic, table.write, _checkpoint(spark)
    )
    return table.read()


def stream_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the window updates the streaming job would emit on each 30-second trigger."""
    records = read_table(spark, data_dir, "topic_messages").select(
        "arrived_at", "payload"
    )
    return compute_window_updates(messages.decode_messages(records))


def stream_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog in four micro-batches (more if large) and return the progress log."""
    n_messages = max(read_table(spark, data_dir, "topic_messages").count(), 1)
    batch_size = min(math.ceil(n_messages / _CATCH_UP_BATCHES), _CATCH_UP_MESSAGES)
    topic = FolderTopic(f"{data_dir}/topic_messages.parquet")
    job = CatchUpJob(spark, topic, new_scratch_path(spark, "caught_up"))
    job.start(
        SourceSettings(EARLIEST, batch_size), _checkpoint(spark)
    ).awaitTermination()
    return job.progress.read_batches().selectExpr("batch_id", "* EXCEPT (batch_id)")


def replay_to_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored readings through the streaming job and return sliding-window statistics."""
    topic = _create_empty_topic(spark)
    table = windows.create_window_stats_table(spark, new_scratch_path(spark, "windows"))
    readings = read_table(spark, data_dir, "readings")
    publishing.replay_readings(
        readings,
        topic,
        table.write,
        _checkpoint(spark),
        _REPLAY_SLICES,
        windows_per_state=_REPLAY_WINDOWS_PER_STATE,
    )
    return table.read()


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the resulting readings table."""
    job = FeedIngest(spark, new_scratch_path(spark, "landed"))
    job.start(
        _read_message_stream(spark, data_dir), _checkpoint(spark), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return job.readings.read()


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unscaled features for each streamed reading."""
    job = LiveFeatures(spark, new_scratch_path(spark, "live"), _checkpoint(spark))
    job.start(
        _read_message_stream(spark, data_dir), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    job.flush()
    return job.features.read()


def stream_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's error and anomaly flag per streamed sequence of a known series."""
    scalers_dir = new_scratch_path(spark, "scalers")
    model_dir = export_served_model(spark, data_dir)
    save_parquet(
        SeriesFeatures(read_table(spark, data_dir, "readings")).scalers(), scalers_dir
    )
    job = LiveScores(
        spark,
        model_dir,
        scalers_dir,
        new_scratch_path(spark, "live"),
        _checkpoint(spark),
    )
    job.start(
        _read_message_stream(spark, data_dir), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    job.flush()
    return job.scores.read()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prediction requests and return hourly request, rejection and alert counts."""
    job = RequestScorer(
        spark, export_served_model(spark, data_dir), new_scratch_path(spark, "live")
    )
    requests = stream_table(spark, data_dir, "predict_requests")
    job.start(requests, _checkpoint(spark), AVAILABLE_NOW_TRIGGER).awaitTermination()
    return job.hourly()


def stream_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the streamed and training values of each series."""
    job = ValueDriftWatch(
        read_table(spark, data_dir, "readings"), new_scratch_path(spark, "live")
    )
    job.start(
        _read_message_stream(spark, data_dir), _checkpoint(spark), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return job.drift.read()


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def _checkpoint(spark: SparkSession) -> str:
    return new_scratch_path(spark, "checkpoint")


def _create_empty_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(new_scratch_path(spark, "topic"))
