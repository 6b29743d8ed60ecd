"""Process a topic's backlog and record the progress of each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wavewarden.operators.messages import decode_messages
from wavewarden.schema import POINT_COLUMNS
from wavewarden.sources.tables import SCHEMAS, create_local_dataframe
from wavewarden.sources.topics import SourceSettings, Topic
from wavewarden.streaming.sinks import AVAILABLE_NOW_TRIGGER, AppendTable, start

_PROGRESS_SCHEMA = (
    "first_offset bigint, last_offset bigint, n_messages bigint, n_points bigint, "
    "latest_ts timestamp, n_waiting bigint"
)


class CatchUpJob:
    """Appends every decoded message to `messages` and one row per batch to `progress`.

    `n_points` counts the messages with all four fields set. `n_waiting` is the backlog remaining
    after the batch, as of job start. It is null for Kafka, where offsets are per partition.
    """

    def __init__(self, spark: SparkSession, topic: Topic, output: str):
        self._spark = spark
        self._topic = topic
        self._n_waiting = None
        schema = f"msg_offset bigint, {SCHEMAS['readings']}"
        self.messages = AppendTable(spark, f"{output}/messages", schema)
        self.progress = AppendTable(spark, f"{output}/progress", _PROGRESS_SCHEMA)

    def start(
        self,
        source: SourceSettings,
        checkpoint: str,
        trigger: str = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        records, self._n_waiting = (
            self._topic.consume(self._spark, source, checkpoint),
            None,
        )
        return start(
            records.writeStream.foreachBatch(self.process), checkpoint, trigger
        )

    def process(self, records: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(records.select("msg_offset", "payload")).drop(
            "payload"
        )
        self.messages.write(decoded, batch_id)
        summary = self.messages.read_batches([batch_id]).selectExpr(
            "min(msg_offset) AS first_offset",
            "max(msg_offset) AS last_offset",
            "count(*) AS n_messages",
            f"count({', '.join(POINT_COLUMNS)}) AS n_points",
            "max(ts) AS latest_ts",
        )
        (row,) = summary.toArrow().to_pylist()
        if not row["n_messages"]:
            return
        # Decrement the cached backlog count, and recount only once it is exhausted.
        if self._n_waiting is not None and self._n_waiting >= row["n_messages"]:
            self._n_waiting -= row["n_messages"]
        else:
            self._n_waiting = self._topic.count_after(self._spark, row["last_offset"])
        row["n_waiting"] = self._n_waiting
        self.progress.write(
            create_local_dataframe(self._spark, _PROGRESS_SCHEMA, [row]), batch_id
        )
