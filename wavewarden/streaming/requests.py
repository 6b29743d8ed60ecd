"""Score a stream of prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, flatten
from pyspark.sql.streaming import StreamingQuery

from wavewarden.functions.frames import ACCEPTED
from wavewarden.model.bundle import Bundle
from wavewarden.model.scoring import distinct_requests, score_frames
from wavewarden.streaming.sinks import DEFAULT_TRIGGER, AppendTable, MergeTable, start

_RESPONSE_SCHEMA = "request_id bigint, received_at timestamp, status string, error double, is_anomaly int"
_TOTALS_SCHEMA = (
    "hour_start timestamp, n_requests bigint, n_rejected bigint, n_anomalies bigint, "
    "error_sum double, max_error double, batches array<bigint>"
)
_HOUR_START = "date_trunc('hour', received_at) AS hour_start"


class RequestScorer:
    """Appends each request's prediction or rejection to `answers` once, and keeps hourly totals.

    Requests are deduplicated against the stored responses for the same hour; the hourly totals list
    which batches to read. Unlike watermark-based deduplication, this never drops a late request.
    """

    def __init__(self, spark: SparkSession, bundle_path: str, output: str):
        self._bundle = Bundle.load(spark, bundle_path)
        self.answers = AppendTable(spark, f"{output}/answers", _RESPONSE_SCHEMA)
        self._totals = MergeTable(
            spark, f"{output}/hourly", _TOTALS_SCHEMA, _merge_totals
        )

    def start(
        self, requests: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        return start(
            requests.writeStream.foreachBatch(self.process), checkpoint, trigger
        )

    def process(self, requests: DataFrame, batch_id: int) -> None:
        matching_totals = self._totals.read().join(
            requests.selectExpr(_HOUR_START).distinct(), "hour_start", "left_semi"
        )
        prior_batches = matching_totals.selectExpr("explode(batches) AS id").filter(
            f"id < {batch_id}"
        )
        responses = self.answers.read_batches(
            [row.id for row in prior_batches.distinct().collect()]
        )
        new_requests = distinct_requests(requests, self._bundle).join(
            responses, "request_id", "left_anti"
        )
        self.answers.write(score_frames(new_requests, self._bundle), batch_id)
        request_metrics = self.answers.read_batches([batch_id]).selectExpr(
            _HOUR_START,
            "1 AS n_requests",
            f"int(status != '{ACCEPTED}') AS n_rejected",
            "coalesce(is_anomaly, 0) AS n_anomalies",
            "error AS error_sum",
            "error AS max_error",
            "array(batch_id) AS batches",
        )
        self._totals.write(_merge_totals(request_metrics), batch_id)

    def hourly(self) -> DataFrame:
        """Return request, rejection and anomaly counts and error statistics per clock hour."""
        return self._totals.read().selectExpr(
            "hour_start",
            "n_requests",
            "n_rejected",
            "n_anomalies",
            "try_divide(error_sum, n_requests - n_rejected) AS mean_error",
            "max_error",
        )


def _merge_totals(totals: DataFrame) -> DataFrame:
    sum_cols = ("n_requests", "n_rejected", "n_anomalies", "error_sum")
    return totals.groupBy("hour_start").agg(
        *[F.sum(name).alias(name) for name in sum_cols],
        F.max("max_error").alias("max_error"),
        flatten(collect_set("batches")).alias("batches"),
    )
