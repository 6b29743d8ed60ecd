"""Monitor the live feed for series whose values have drifted from the training distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from wavewarden.operators.distances import distances
from wavewarden.operators.drift import with_drift_score
from wavewarden.operators.messages import decode_messages
from wavewarden.operators.ordering import rows_per_segment
from wavewarden.operators.readings import select_split
from wavewarden.operators.timeline import chronological_split
from wavewarden.schema import POINT_COLUMNS, SERIES_KEYS
from wavewarden.scratch import cached, materialize_to_parquet
from wavewarden.session import compute_num_partitions
from wavewarden.streaming.clustering import (
    SERIES_BUCKET,
    cluster_by_series,
    make_series_filter,
)
from wavewarden.streaming.sinks import (
    DEFAULT_TRIGGER,
    MergeTable,
    keep_latest_by,
    start,
)

_LIVE_SCHEMA = f"category string, series_name string, value double, n_current bigint, {SERIES_BUCKET} int"
_DRIFT_SCHEMA = (
    "category string, series_name string, n_baseline bigint, n_live bigint, drift_score double, "
    "drifted boolean"
)
_SEGMENTS_PER_CHUNK = 16


class ValueDriftWatch:
    """Upserts the distance between each series' live and training distributions into `drift`.

    The distance is exact, so a batch reads all values of the series it updates, but no others. If
    most series emit continuously, use a trigger interval of minutes or hours.
    """

    def __init__(self, readings: DataFrame, output: str):
        spark = readings.sparkSession
        self._baseline = materialize_to_parquet(
            cluster_by_series(_count_training_values(readings))
        )
        self._live = MergeTable(
            spark, f"{output}/live_values", _LIVE_SCHEMA, _merge_counts
        )
        self.drift = MergeTable(
            spark, f"{output}/drift", _DRIFT_SCHEMA, keep_latest_by(SERIES_KEYS)
        )

    def start(
        self, records: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        return start(
            records.writeStream.foreachBatch(self.process), checkpoint, trigger
        )

    def process(self, records: DataFrame, batch_id: int) -> None:
        points = decode_messages(records.select("payload")).dropna(subset=POINT_COLUMNS)
        batch_counts = points.groupBy(*SERIES_KEYS, "value").agg(
            count("*").alias("n_current")
        )
        self._live.write(cluster_by_series(batch_counts), batch_id)
        series_filter = make_series_filter(self._live.read_batches([batch_id]))
        live_counts = self._live.read_part(series_filter)
        counts = series_filter(self._baseline).unionByName(
            live_counts, allowMissingColumns=True
        )
        with cached(counts.fillna(0)) as counts:
            drift_scores = with_drift_score(distances(counts, SERIES_KEYS)).selectExpr(
                *SERIES_KEYS,
                "n_baseline",
                "n_current AS n_live",
                "drift_score",
                "drifted",
            )
            self.drift.write(drift_scores, batch_id)


def _count_training_values(readings: DataFrame) -> DataFrame:
    """Count each training value per series chunk, so long series are spread across partitions."""
    chunk_id = expr(f"pos div {_SEGMENTS_PER_CHUNK * rows_per_segment(readings)}")
    return (
        select_split(chronological_split(readings), "train")
        .withColumn("stretch", chunk_id)
        .repartition(
            compute_num_partitions(readings.sparkSession, readings.count()),
            *SERIES_KEYS,
            "stretch",
        )
        .groupBy(*SERIES_KEYS, "stretch", "value")
        .agg(count("*").alias("n_baseline"))
        .drop("stretch")
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    by_value = counts.groupBy(*SERIES_KEYS, SERIES_BUCKET, "value")
    return by_value.agg(F.sum("n_current").alias("n_current"))
