"""Jobs that publish stored readings to the streaming topic."""

import logging
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from wavewarden.operators.messages import encode_messages
from wavewarden.operators.readings import (
    chronological_merge,
    add_row_number_by_time,
    select_categories,
)
from wavewarden.schema import STREAMED_CATEGORIES
from wavewarden.scratch import materialize_to_parquet
from wavewarden.session import task_count
from wavewarden.sources.topics import Topic
from wavewarden.streaming.windows import BatchSink, run_stats_per_delivery

logger = logging.getLogger(__name__)

MESSAGES_PER_SLICE = 5_000_000


def publish_readings(
    readings: DataFrame,
    topic: Topic,
    categories: Sequence[str] | None = STREAMED_CATEGORIES,
) -> int:
    """Bulk-publish readings in time order, keyed by series name, and return the message count."""
    points = select_categories(readings, categories).filter("ts IS NOT NULL")
    numbered_points = add_row_number_by_time(points, ["series_name"])
    topic.publish(
        _sort_and_encode_messages(numbered_points, "ts", "series_name", "seq")
    )
    n_messages = points.count()
    logger.info("published %d messages", n_messages)
    return n_messages


def replay_readings(
    readings: DataFrame,
    topic: Topic,
    sink: BatchSink,
    checkpoint_dir: str,
    n_slices: int,
    categories: Sequence[str] | None = STREAMED_CATEGORIES,
    slice_messages: int = MESSAGES_PER_SLICE,
    windows_per_state: int = 1,
) -> None:
    """Backfill the sliding window statistics through the streaming job, in global time order.

    Tasks publish in parallel, so ordering is only guaranteed between slices. Each slice is consumed
    as one micro-batch, so no message is older than those in earlier batches. `n_slices` is
    increased if needed to limit each slice to `slice_messages` messages.

    Setting `windows_per_state` above 1 produces the same statistics faster. Leave it at 1 if the
    live job will resume from this checkpoint.
    """
    timeline = materialize_to_parquet(
        chronological_merge(select_categories(readings, categories))
    )
    n_messages = timeline.count()
    n_slices = max(n_slices, math.ceil(n_messages / slice_messages))
    slices = _publish_slices(timeline, topic, n_messages, n_slices)
    n_dropped = run_stats_per_delivery(
        readings.sparkSession, slices, topic, sink, checkpoint_dir, windows_per_state
    )
    if n_dropped:
        raise RuntimeError(
            f"{n_dropped} updates came too late: {checkpoint_dir} has seen newer data"
        )


def _publish_slices(
    timeline: DataFrame, topic: Topic, n_messages: int, n_slices: int
) -> Iterator[None]:
    for index in range(n_slices):
        lower_bound = index * n_messages // n_slices
        upper_bound = (index + 1) * n_messages // n_slices
        slice_points = timeline.filter(f"seq > {lower_bound} AND seq <= {upper_bound}")
        topic.publish(_sort_and_encode_messages(slice_points, "seq"))
        yield


def _sort_and_encode_messages(points: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort the points before encoding them, to avoid shuffling the encoded payloads."""
    partitioned_points = points.repartitionByRange(
        task_count(points.sparkSession), *sort_cols
    )
    return encode_messages(partitioned_points.sortWithinPartitions(*sort_cols))
