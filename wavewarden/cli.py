"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, is_dataclass
from datetime import date
from types import NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from wavewarden.model import scoring
from wavewarden.model.bundle import Bundle
from wavewarden.model.training import TrainingSettings
from wavewarden.plans import features, ingest, monitoring, publishing, serving, training
from wavewarden.plans.training import ModelFolder
from wavewarden.queries.catalog import discover_queries
from wavewarden.schema import STREAMED_CATEGORIES, TRAINING_CATEGORIES
from wavewarden.session import create_session
from wavewarden.sources.feature_store import FeatureStore
from wavewarden.sources.landing import read_series_files
from wavewarden.sources.run_log import RunLog
from wavewarden.sources.stored import save_parquet
from wavewarden.sources.tables import read_with_schema, stream_with_schema
from wavewarden.sources.topics import LATEST, FolderTopic, SourceSettings, open_topic
from wavewarden.streaming import windows
from wavewarden.streaming.catch_up import CatchUpJob
from wavewarden.streaming.drift import ValueDriftWatch
from wavewarden.streaming.features import LiveFeatures, LiveScores, OrderedFeed
from wavewarden.streaming.ingest import FeedIngest
from wavewarden.streaming.requests import RequestScorer
from wavewarden.streaming.sinks import AVAILABLE_NOW_TRIGGER, DEFAULT_TRIGGER

_COMMANDS: list[Callable] = []


@dataclass(frozen=True)
class Feed:
    """Options shared by commands that consume the feed; `source_options` are `name=value` pairs."""

    topic: str
    checkpoint: str
    trigger: str = DEFAULT_TRIGGER
    start: str = LATEST
    batch_size: int | None = None
    source_options: tuple = ()

    def settings(self) -> SourceSettings:
        is_folder = isinstance(open_topic(self.topic), FolderTopic)
        if is_folder and self.batch_size and self.trigger != AVAILABLE_NOW_TRIGGER:
            raise SystemExit(
                f"for a folder, --batch-size needs --trigger {AVAILABLE_NOW_TRIGGER}; "
                "on a timer, limit batches with --source-options maxFilesPerTrigger=<n>"
            )
        return SourceSettings(
            self.start, self.batch_size, _parse_key_value_options(self.source_options)
        )

    def records(self, spark: SparkSession) -> DataFrame:
        return open_topic(self.topic).consume(spark, self.settings(), self.checkpoint)


def command(function: Callable) -> Callable:
    _COMMANDS.append(function)
    return function


@command
def query(spark, name: str, data: str, output: str | None = None):
    """Run a query on a folder of tables and show the result, or save it to <output>/<name>."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data)
    if output is None:
        result.show(truncate=False)
    else:
        save_parquet(result, f"{output}/{name}")


@command
def ingest_files(
    spark,
    series: str,
    labels: str,
    output: str,
    categories: tuple = TRAINING_CATEGORIES,
):
    """Load series and label files; save tagged points, their profile and their labels."""
    ingest.ingest_series_folder(spark, series, labels, output, categories)


@command
def load_readings(spark, readings: str, store: str):
    """Initialize a store of readings, deduplicated by series and timestamp."""
    ingest.ReadingStore(spark, store).load(
        read_with_schema(spark, readings, "readings")
    )


@command
def merge_files(spark, series: str, store: str, delivery: str):
    """Upsert a named delivery of series files into the stored readings."""
    ingest.ReadingStore(spark, store).merge(read_series_files(spark, series), delivery)


@command
def build_store(
    spark, readings: str, label_windows: str, store: str, no_export: bool = False
):
    """Build the feature store from tables of readings and labelled intervals."""
    features.build_feature_store(
        FeatureStore(spark, store),
        read_with_schema(spark, readings, "readings"),
        read_with_schema(spark, label_windows, "label_windows"),
        export=not no_export,
    )


@command
def files_to_store(
    spark, series: str, labels: str, store: str, categories: tuple = TRAINING_CATEGORIES
):
    """Build the feature store from folders of series and label files."""
    features.files_to_feature_store(
        FeatureStore(spark, store), series, labels, categories
    )


@command
def refresh_store(spark, series: str, labels: str, store: str):
    """Update the feature store from a delivery of series and label files."""
    feature_store = FeatureStore(spark, store)
    features.refresh_feature_store(
        feature_store, *ingest.load_delivery(spark, series, labels, store)
    )


@command
def compact_store(spark, store: str):
    """Compact the incremental layers that refreshes have added to the feature store."""
    features.compact_feature_store(FeatureStore(spark, store))


@command
def read_split(spark, store: str, split: str, output: str, normal_only: bool = False):
    """Save one split of the stored features to <output>/<split>."""
    split_df = FeatureStore(spark, store).read_split(split, normal_only=normal_only)
    save_parquet(split_df, f"{output}/{split}")


@command
def query_store(spark, store: str, sql: str):
    """Run SQL on the raw_series, label_windows, features and scalers tables and show the result."""
    FeatureStore(spark, store).sql(sql).show(truncate=False)


@command
def train(spark, store: str, models: str, settings: TrainingSettings):
    """Train a model, evaluate it, and serve it with its best-F1 threshold."""
    training.train_and_evaluate(
        FeatureStore(spark, store), ModelFolder(spark, models), settings
    )


@command
def retrain(spark, store: str, models: str, settings: TrainingSettings):
    """Train a model, serve it with its 95th-percentile threshold, and report drift."""
    training.retrain(FeatureStore(spark, store), ModelFolder(spark, models), settings)


@command
def retrain_on_drift(
    spark,
    store: str,
    models: str,
    reports: str,
    run_date: date,
    settings: TrainingSettings,
):
    """Check drift, and retrain only if most features drifted."""
    training.retrain_on_drift(
        FeatureStore(spark, store),
        ModelFolder(spark, models),
        reports,
        run_date,
        settings,
    ).show()


@command
def recalibrate(spark, store: str, model: str, output: str, policy: str = "p95"):
    """Save a copy of a model with its threshold recalibrated on current validation data."""
    serving.recalibrate(
        FeatureStore(spark, store).read_features(), model, output, policy
    ).show()


@command
def fine_tune(spark, store: str, model: str, output: str, updates: int = 5):
    """Save a copy of a model fine-tuned on the current normal data."""
    serving.fine_tune(
        FeatureStore(spark, store).read_features(), model, output, updates
    ).show()


@command
def score_requests(spark, requests: str, model: str, output: str):
    """Score a table of prediction requests."""
    serving.score_requests(
        read_with_schema(spark, requests, "predict_requests"), model, output
    )


@command
def score_history(spark, store: str, model: str, output: str):
    """Score every sequence in the feature store."""
    serving.score_history(FeatureStore(spark, store).read_features(), model, output)


@command
def explain_alerts(spark, store: str, model: str, output: str):
    """Save each alert's error breakdown by feature and time step to <output>/explanations."""
    features_df = FeatureStore(spark, store).read_features()
    bundle = Bundle.load(spark, model)
    save_parquet(scoring.explain_alerts(features_df, bundle), f"{output}/explanations")


@command
def log_evaluation(spark, scores: str, log: str, entry: str):
    """Append the thresholds and test metrics of recorded scores to a run log."""
    serving.log_evaluation(
        read_with_schema(spark, scores, "past_scores"), RunLog(spark, log), entry
    )


@command
def drift_report(spark, store: str, reports: str):
    """Compare each feature between the train and test splits."""
    monitoring.write_drift_report(FeatureStore(spark, store), reports).show()


@command
def monitor(spark, store: str, reports: str, run_date: date):
    """Measure drift and record the result for the run date."""
    monitoring.monitor_drift(FeatureStore(spark, store), reports, run_date).show(
        truncate=False
    )


@command
def backfill_drift(spark, store: str, reports: str, dates: tuple | None = None):
    """Compare each day of test data, or the given days, with the training baseline."""
    days = dates and [date.fromisoformat(day) for day in dates]
    monitoring.backfill_daily_drift(
        FeatureStore(spark, store).read_features(), reports, days
    )


@command
def publish(
    spark,
    readings: str,
    topic: str,
    categories: tuple = STREAMED_CATEGORIES,
    topic_options: tuple = (),
):
    """Publish stored readings to a topic: a folder, or kafka://<servers>/<name>."""
    target_topic = open_topic(topic, _parse_key_value_options(topic_options))
    publishing.publish_readings(
        read_with_schema(spark, readings, "readings"), target_topic, categories
    )


@command
def replay(
    spark,
    readings: str,
    topic: str,
    output: str,
    checkpoint: str,
    slice_messages: int = publishing.MESSAGES_PER_SLICE,
    topic_options: tuple = (),
):
    """Backfill sliding-window statistics by replaying stored readings through a topic."""
    publishing.replay_readings(
        read_with_schema(spark, readings, "readings"),
        open_topic(topic, _parse_key_value_options(topic_options)),
        windows.create_window_stats_table(spark, output).write,
        checkpoint,
        n_slices=1,
        slice_messages=slice_messages,
    )


@command
def catch_up(
    spark,
    topic: str,
    output: str,
    checkpoint: str,
    start: str = LATEST,
    batch_size: int = publishing.MESSAGES_PER_SLICE,
    source_options: tuple = (),
):
    """Decode the backlog starting at earliest, latest or an offset, and log progress per batch."""
    source_settings = SourceSettings(
        start, batch_size, _parse_key_value_options(source_options)
    )
    CatchUpJob(spark, open_topic(topic), output).start(
        source_settings, checkpoint
    ).awaitTermination()


@command
def stream_stats(spark, feed: Feed, output: str | None = None):
    """Maintain the feed's sliding-window statistics in a table, or print updates to the console."""
    records = feed.records(spark)
    if output is None:
        windows.start_console_feed(
            records, feed.checkpoint, feed.trigger
        ).awaitTermination()
    else:
        sink = windows.create_window_stats_table(spark, output).write
        windows.start_sliding_stats(
            records, sink, feed.checkpoint, feed.trigger
        ).awaitTermination()


@command
def stream_closed_windows(spark, feed: Feed, output: str):
    """Append each sliding window once it is finalized."""
    records = feed.records(spark)
    windows.start_closed_windows(
        records, output, feed.checkpoint, feed.trigger
    ).awaitTermination()


@command
def stream_ingest(spark, feed: Feed, output: str):
    """Ingest the feed into a readings table and quarantine invalid messages."""
    _consume(spark, FeedIngest(spark, output), feed)


@command
def stream_features(spark, feed: Feed, output: str, flush: bool = False):
    """Compute the model's features on the feed."""
    _consume(spark, LiveFeatures(spark, output, feed.checkpoint), feed, flush)


@command
def stream_scores(
    spark, feed: Feed, model: str, scalers: str, output: str, flush: bool = False
):
    """Detect anomalies on the feed."""
    _consume(
        spark, LiveScores(spark, model, scalers, output, feed.checkpoint), feed, flush
    )


@command
def stream_requests(
    spark,
    requests: str,
    model: str,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
):
    """Score prediction requests as they arrive in a folder."""
    request_stream = stream_with_schema(spark, requests, "predict_requests")
    RequestScorer(spark, model, output).start(
        request_stream, checkpoint, trigger
    ).awaitTermination()


@command
def stream_drift(spark, feed: Feed, readings: str, output: str):
    """Monitor the feed for series that have drifted from their training values."""
    _consume(
        spark,
        ValueDriftWatch(read_with_schema(spark, readings, "readings"), output),
        feed,
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "wavewarden", description="Anomaly detection jobs on Spark."
    )
    run_command(parser, _COMMANDS, argv)


def run_command(
    parser: argparse.ArgumentParser,
    functions: Iterable[Callable],
    argv: Sequence[str] | None,
) -> None:
    """Register each function as a subcommand, then run the selected one with a Spark session."""
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in functions:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wavewarden").setLevel(logging.INFO)
    _call_with_options(options["function"], options | {"spark": create_session()})


def _consume(
    spark: SparkSession,
    job: FeedIngest | OrderedFeed | ValueDriftWatch,
    feed: Feed,
    flush: bool = False,
) -> None:
    if isinstance(job, OrderedFeed):
        job.start(feed.records(spark), feed.trigger).awaitTermination()
    else:
        job.start(feed.records(spark), feed.checkpoint, feed.trigger).awaitTermination()
    if flush:
        job.flush()


def _parse_key_value_options(options: Sequence[str]) -> dict[str, str]:
    if not all("=" in option for option in options):
        raise SystemExit("options of a source or topic must be written as name=value")
    return dict(option.split("=", 1) for option in options)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = parameter.annotation
        default = parameter.default
        if is_dataclass(param_type):
            _add_options(parser, param_type)
        elif name != "spark":
            if isinstance(param_type, UnionType):
                (param_type,) = set(get_args(param_type)) - {NoneType}
            kwargs = {
                bool: {"action": "store_true"},
                tuple: {"nargs": "+"},
                date: {"type": date.fromisoformat},
            }.get(param_type, {"type": param_type})
            if default is parameter.empty:
                kwargs["required"] = True
            else:
                kwargs |= {"default": default, "help": "default: %(default)s"}
            parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _call_with_options(function: Callable, options: dict):
    def resolve_argument(name: str, param_type: type):
        return (
            _call_with_options(param_type, options)
            if is_dataclass(param_type)
            else options[name]
        )

    parameters = inspect.signature(function).parameters
    return function(
        **{name: resolve_argument(name, p.annotation) for name, p in parameters.items()}
    )
