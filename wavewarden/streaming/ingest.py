"""Ingest the live feed into a readings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wavewarden.operators.messages import decode_messages, reject_reason
from wavewarden.schema import POINT_COLUMNS, SERIES_KEYS
from wavewarden.scratch import cached
from wavewarden.sources.tables import SCHEMAS
from wavewarden.streaming.sinks import DEFAULT_TRIGGER, AppendTable, UpsertTable, start


class Quarantine(AppendTable):
    """A dead-letter table of rejected messages, with their offset, payload and rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "msg_offset bigint, payload binary, reason string"
        )

    def set_aside(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Quarantine the messages that have a rejection `reason` and return the valid ones."""
        rejected = messages.filter("reason IS NOT NULL").select(
            "msg_offset", "payload", "reason"
        )
        self.write(rejected, batch_id)
        return messages.filter("reason IS NULL")


def decode_and_validate_messages(records: DataFrame) -> DataFrame:
    """Decode messages and set a rejection `reason` on those that are not complete points."""
    return decode_messages(records.drop("msg_key")).select("*", reject_reason())


class FeedIngest:
    """Upserts points into `readings`, keeping the highest offset per series and timestamp.

    There is no watermark, so corrections are applied no matter how late they arrive.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = f"{SCHEMAS['readings']}, msg_offset bigint"
        self.readings = UpsertTable(
            spark, f"{output}/readings", schema, SERIES_KEYS, "ts", "msg_offset"
        )
        self.quarantine = Quarantine(spark, f"{output}/quarantine")

    def start(
        self, records: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        return start(
            records.writeStream.foreachBatch(self.process), checkpoint, trigger
        )

    def process(self, records: DataFrame, batch_id: int) -> None:
        with cached(decode_and_validate_messages(records)) as messages:
            points = self.quarantine.set_aside(messages, batch_id)
            self.readings.write(points.select(*POINT_COLUMNS, "msg_offset"), batch_id)
