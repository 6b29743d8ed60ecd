"""Compute the model's row-based features and scores on the live feed.

Streaming queries do not support row-based window frames, and per-key state would put a hot series'
whole batch in one task. These jobs instead keep each series' recent points in a small state table
and run the batch operators on those plus the new points. Results match the batch pipeline by
construction, and long series are split across tasks in the same way. Each micro-batch processes
only the series it can affect.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number
from pyspark.sql.streaming import StreamingQuery

from wavewarden.functions.times import MICROS_PER_MINUTE
from wavewarden.model.bundle import Bundle
from wavewarden.model.scoring import require_feature_order, score_frames
from wavewarden.operators.features import (
    LAGS,
    SeriesFeatures,
    min_max_scale,
    pivot_scalers,
)
from wavewarden.operators.messages import LATENESS_MINUTES
from wavewarden.operators.sequences import frame_over, in_blocks
from wavewarden.schema import FEATURES, POINT_COLUMNS, SERIES_KEYS, WINDOW_SIZE
from wavewarden.scratch import broadcast_if_small, cached, materialize
from wavewarden.sources.files import AtomicFile
from wavewarden.sources.tables import SCHEMAS
from wavewarden.streaming.clustering import (
    SERIES_BUCKET,
    cluster_by_series,
    make_series_filter,
)
from wavewarden.streaming.ingest import Quarantine, decode_and_validate_messages
from wavewarden.streaming.sinks import DEFAULT_TRIGGER, AppendTable, MergeTable, start

# Emitted points have a `pos`. Buffered points have `due`, their deadline in arrival time.
_STATE_SCHEMA = f"{SCHEMAS['readings']}, pos bigint, due bigint, {SERIES_BUCKET} int"


class OrderedFeed(ABC):
    """Orders live points by event time within each series and passes their features to `emit`.

    A point is buffered until its series' event time has advanced by the allowed lateness, or until
    the broker's clock is that far past both its event time and its arrival time. An idle series
    therefore does not stall, and a bad timestamp in one series cannot advance another's watermark.
    Invalid messages and points older than their series' last emitted point go to `rejects`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        history: int,
        lateness_minutes: int = LATENESS_MINUTES,
    ):
        self._spark, self._checkpoint = spark, checkpoint
        self._history = history
        self._lateness = lateness_minutes * MICROS_PER_MINUTE
        self.rejects = Quarantine(spark, f"{output}/rejects")
        self.carried = MergeTable(
            spark, f"{checkpoint}/carried", _STATE_SCHEMA, _get_latest_state
        )
        self._clock = AtomicFile(spark, f"{checkpoint}/clock.json")

    @abstractmethod
    def emit(self, features: DataFrame, step: int) -> None:
        """Write the results for rows marked `is_new`; the other rows are lookback history."""

    def screen(self, messages: DataFrame) -> DataFrame:
        """Validation hook that lets subclasses set a rejection `reason` on additional messages."""
        return messages

    def start(
        self, records: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self.process)
        return start(writer, f"{self._checkpoint}/stream", trigger)

    def process(self, records: DataFrame, batch_id: int) -> None:
        # Batches use even step numbers; odd ones are reserved for a flush after any batch.
        step = 2 * batch_id
        if step <= self.carried.last_batch:
            return
        with cached(self.screen(decode_and_validate_messages(records))) as messages:
            prev_clock = (
                self._clock.read_json()["micros"] if self._clock.exists() else 0
            )
            clock = max(
                prev_clock,
                messages.selectExpr("max(unix_micros(arrived_at))").first()[0] or 0,
            )
            timed_out = self.carried.read_unmerged().filter(
                f"due >= {prev_clock} AND due < {clock}"
            )
            active_series = messages.filter("reason IS NULL").select(*SERIES_KEYS)
            series_filter = make_series_filter(
                active_series.union(timed_out.select(*SERIES_KEYS))
            )
            with cached(self.carried.read_part(series_filter)) as carried:
                self._advance(carried, messages, clock, step)
        self._clock.write_json({"micros": clock})

    def flush(self) -> None:
        """Emit the remaining buffered points. Call after the feed ends and the query is stopped."""
        if self.carried.last_batch % 2 == 0:
            with cached(self.carried.read()) as carried:
                points = carried.select(*POINT_COLUMNS, "due").join(
                    _summarize_series_state(carried), SERIES_KEYS, "left"
                )
                self._release(points, "true", self.carried.last_batch + 1)

    def _advance(
        self, carried: DataFrame, messages: DataFrame, clock: int, step: int
    ) -> None:
        summary = _summarize_series_state(carried)
        reason = expr("coalesce(reason, if((ts, value) < last, 'late', NULL))")
        validated = messages.join(summary, SERIES_KEYS, "left").withColumn(
            "reason", reason
        )
        new_points = self.rejects.set_aside(validated, step).selectExpr(
            *POINT_COLUMNS,
            f"unix_micros(greatest(ts, arrived_at)) + {self._lateness} AS due",
            f"unix_micros(ts) - {self._lateness} AS settles",
        )
        points = carried.select(*POINT_COLUMNS, "due").unionByName(
            new_points, allowMissingColumns=True
        )
        watermark_expr = (
            f"max(if(due < {clock}, unix_micros(ts) + 1, settles)) AS horizon"
        )
        watermarks = broadcast_if_small(
            points.groupBy(*SERIES_KEYS).agg(expr(watermark_expr))
        )
        # A series' first points also stay buffered until there are enough to compute lag features.
        ready_expr = f"(unix_micros(ts) < horizon AND n_points > {max(LAGS)}) IS TRUE"
        self._release(
            points.join(summary, SERIES_KEYS, "left").join(watermarks, SERIES_KEYS),
            ready_expr,
            step,
        )

    def _release(self, points: DataFrame, ready_expr: str, step: int) -> None:
        features = (
            SeriesFeatures(points)
            .rows.withColumn("pos", expr("pos + coalesce(n_forgotten, 0)"))
            .withColumn("is_new", expr("pos > coalesce(n_released, 0)"))
            .withColumn("ripe", expr(f"NOT is_new OR {ready_expr}"))
            .select(*SERIES_KEYS, "pos", "ts", *FEATURES, "is_new", "ripe", "due")
        )
        with cached(features):
            ready = features.filter("ripe").drop("ripe", "due")
            self.emit(ready, step)
            recency_rank = row_number().over(
                Window.partitionBy(*SERIES_KEYS).orderBy(desc("pos"))
            )
            history = ready.withColumn("age", recency_rank).filter(
                col("age") <= self._history
            )
            buffered = features.filter("NOT ripe").select(*POINT_COLUMNS, "due")
            next_state = history.select(*POINT_COLUMNS, "pos").unionByName(
                buffered, allowMissingColumns=True
            )
            self.carried.write(cluster_by_series(next_state), step)


class LiveFeatures(OrderedFeed):
    """Appends the unscaled features of every live point to `features`."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint, history=WINDOW_SIZE - 1)
        schema = "category string, series_name string, pos bigint, ts timestamp"
        schema += "".join(f", {name} double" for name in FEATURES)
        self.features = AppendTable(spark, f"{output}/features", schema)

    def emit(self, features: DataFrame, step: int) -> None:
        self.features.write(features.filter("is_new").drop("is_new"), step)


class LiveScores(OrderedFeed):
    """Appends the error and anomaly flag of the sequence ending at each live point to `scores`."""

    def __init__(
        self,
        spark: SparkSession,
        bundle_path: str,
        scalers_path: str,
        output: str,
        checkpoint: str,
    ):
        self._bundle = Bundle.load(spark, bundle_path)
        require_feature_order(self._bundle)
        # The oldest row of a sequence needs a full rolling window of its own.
        super().__init__(
            spark, output, checkpoint, self._bundle.window_size + WINDOW_SIZE - 2
        )
        self._ranges = broadcast_if_small(
            materialize(pivot_scalers(spark.read.parquet(scalers_path)))
        )
        schema = "category string, series_name string, end_pos bigint, end_ts timestamp"
        schema += ", error double, is_anomaly int"
        self.scores = AppendTable(spark, f"{output}/scores", schema)

    def screen(self, messages: DataFrame) -> DataFrame:
        reason = expr("coalesce(reason, if(value_min IS NULL, 'no_scaler', NULL))")
        validated = messages.join(self._ranges, SERIES_KEYS, "left").withColumn(
            "reason", reason
        )
        return validated.select(*messages.columns)

    def emit(self, features: DataFrame, step: int) -> None:
        window_size = self._bundle.window_size
        blocks, window_spec = in_blocks(
            min_max_scale(features.join(self._ranges, SERIES_KEYS)), window_size
        )
        sequences = (
            blocks.selectExpr("*", frame_over(window_spec, window_size))
            .filter("is_new AND frame[0] IS NOT NULL")
            .selectExpr(*SERIES_KEYS, "pos AS end_pos", "ts AS end_ts", "frame")
        )
        self.scores.write(score_frames(sequences, self._bundle), step)


def _get_latest_state(carried: DataFrame) -> DataFrame:
    """Return each series' rows from the latest step that updated it."""
    latest_steps = carried.groupBy(*SERIES_KEYS).agg(
        F.max("batch_id").alias("batch_id")
    )
    return carried.join(latest_steps, latest_steps.columns, "left_semi")


def _summarize_series_state(carried: DataFrame) -> DataFrame:
    """Return each series' last emitted point and its counts of emitted and evicted points."""
    return broadcast_if_small(
        carried.filter("pos IS NOT NULL")
        .groupBy(*SERIES_KEYS)
        .agg(
            expr("max((ts, value)) AS last"),
            expr("max(pos) AS n_released"),
            expr("min(pos) - 1 AS n_forgotten"),
        )
    )
