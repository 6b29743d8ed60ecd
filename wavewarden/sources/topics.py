"""Sources and sinks for the live feed: a Kafka topic, or a folder that emulates one.

Both stream records with the `topic_messages` schema. Published messages must have a `msg_key`,
a `payload` and a `seq` that defines the order within each key.
"""

import json
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from wavewarden.operators.ordering import with_row_number
from wavewarden.scratch import materialize_to_parquet
from wavewarden.session import configure_session, task_count
from wavewarden.sources.files import AtomicFile
from wavewarden.sources.stored import save_parquet
from wavewarden.sources.tables import (
    SCHEMAS,
    create_local_dataframe,
    stream_with_schema,
)

EARLIEST, LATEST = "earliest", "latest"


@dataclass(frozen=True)
class SourceSettings:
    """Settings for consuming a topic.

    `start` is `earliest`, `latest` or the first offset to read, and is ignored once the job has a
    checkpoint. `batch_size` limits the messages per micro-batch. `options` are passed through to
    the source.
    """

    start: str = LATEST
    batch_size: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not re.fullmatch(rf"{EARLIEST}|{LATEST}|\d+", str(self.start)):
            raise ValueError(
                f"start must be {EARLIEST}, {LATEST} or an offset, not {self.start!r}"
            )
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. Supports only one publisher at a time."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream all records from the earliest offset."""
        return stream_with_schema(spark, self.path, "topic_messages")

    def consume(
        self, spark: SparkSession, settings: SourceSettings, checkpoint: str
    ) -> DataFrame:
        """Stream records for the job that uses `checkpoint`.

        Spark's file source can limit files per trigger, but not rows. If `batch_size` is set,
        unread records are first copied into suitably sized files, and only those are streamed.
        """
        position_file = AtomicFile(spark, f"{checkpoint}/source/position.json")
        if not position_file.exists():
            files_per_batch = settings.batch_size and min(
                settings.batch_size, task_count(spark)
            )
            position_file.write_json(
                {
                    "after": self._before(spark, settings),
                    "files": files_per_batch,
                    "batches": 0,
                }
            )
        position = position_file.read_json()
        if (position["files"] is None) != (settings.batch_size is None):
            raise ValueError(
                f"{checkpoint} must be used always with a batch size, or never"
            )
        if settings.batch_size is None:
            records_df = stream_with_schema(
                spark, self.path, "topic_messages", **settings.options
            )
            return _filter_after_offset(records_df, position["after"])
        unread_df = _filter_after_offset(
            self._records(spark, settings.options), position["after"]
        )
        _copy_in_batches(
            unread_df,
            settings.batch_size,
            f"{checkpoint}/source/backlog",
            position_file,
        )
        rate_limit = {"maxFilesPerTrigger": position["files"]}
        return stream_with_schema(
            spark, f"{checkpoint}/source/backlog/*", "topic_messages", **rate_limit
        )

    def count_after(self, spark: SparkSession, offset: int) -> int:
        return _filter_after_offset(self._records(spark), offset).count()

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages with offsets that increase in row order but may not be consecutive."""
        start_offset = (
            _get_max_offset(self._records(messages_df.sparkSession)) or 0
        ) + 1
        self.append(
            messages_df.selectExpr(
                f"{start_offset} + monotonically_increasing_id() AS msg_offset",
                "current_timestamp() AS arrived_at",
                "binary(msg_key) AS msg_key",
                "binary(payload) AS payload",
                "seq",
            )
        )

    def append(self, records_df: DataFrame) -> None:
        records_df.write.mode("append").parquet(self.path)

    def _records(
        self, spark: SparkSession, options: dict[str, str] | None = None
    ) -> DataFrame:
        schema = SCHEMAS["topic_messages"]
        if not AtomicFile(spark, self.path).exists():
            return create_local_dataframe(spark, schema, [])
        return (
            configure_session(spark)
            .read.schema(schema)
            .options(**options or {})
            .parquet(self.path)
        )

    def _before(self, spark: SparkSession, settings: SourceSettings) -> int | None:
        """Return the last offset a new job should skip, or None to read from the beginning."""
        if settings.start == LATEST:
            return _get_max_offset(self._records(spark, settings.options))
        return None if settings.start == EARLIEST else int(settings.start) - 1


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    messages_per_wave: int = 5_000_000
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream all records from the earliest offset."""
        return self.consume(spark, SourceSettings(EARLIEST))

    def consume(
        self,
        spark: SparkSession,
        settings: SourceSettings,
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Stream records from the topic. Spark tracks offsets in the job's checkpoint."""
        reader = (
            configure_session(spark)
            .readStream.format("kafka")
            .options(**self.source_options(settings))
        )
        records_df = reader.load().select("offset", "timestamp", "key", "value")
        return records_df.toDF("msg_offset", "arrived_at", "msg_key", "payload")

    def source_options(self, settings: SourceSettings) -> dict[str, str]:
        """Build the Kafka source options.

        A numeric `start` assumes a single-partition topic; otherwise set `startingOffsets`.
        """
        starting_offsets = settings.start
        if starting_offsets not in (EARLIEST, LATEST):
            starting_offsets = json.dumps({self.name: {"0": int(starting_offsets)}})
        options = {"subscribe": self.name, "startingOffsets": starting_offsets}
        if settings.batch_size is not None:
            options["maxOffsetsPerTrigger"] = str(settings.batch_size)
        return options | self._options | settings.options

    def count_after(self, spark: SparkSession, offset: int) -> None:
        """Return None, since a single offset cannot determine the count across partitions."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages in batches of consecutive `seq` ranges.

        Per-key ordering requires a single producer per key at a time. Batching limits both the
        load a hot key puts on that task and the data resent if the task fails.
        """
        staged_df = materialize_to_parquet(
            messages_df.select("msg_key", "seq", "payload").sortWithinPartitions("seq")
        )
        min_seq, max_seq = staged_df.selectExpr(
            "coalesce(min(seq), 1)", "coalesce(max(seq), 0)"
        ).first()
        for start_seq in range(min_seq, max_seq + 1, self.messages_per_wave):
            self.send(
                staged_df.filter(
                    col("seq").between(
                        start_seq, start_seq + self.messages_per_wave - 1
                    )
                )
                .repartition("msg_key")
                .sortWithinPartitions("seq")
                .selectExpr("msg_key AS key", "payload AS value")
            )

    def send(self, records_df: DataFrame) -> None:
        records_df.write.format("kafka").options(
            topic=self.name, **self._options
        ).save()

    @property
    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def open_topic(address: str, options: dict[str, str] | None = None) -> Topic:
    """Return a `KafkaTopic` with `options` for `kafka://<servers>/<name>`, else a `FolderTopic`."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, name, options=options or {})


def _filter_after_offset(records_df: DataFrame, offset: int | None) -> DataFrame:
    return (
        records_df if offset is None else records_df.filter(col("msg_offset") > offset)
    )


def _get_max_offset(records_df: DataFrame) -> int | None:
    return records_df.agg(F.max("msg_offset")).first()[0]


def _copy_in_batches(
    records_df: DataFrame, batch_size: int, folder: str, position_file: AtomicFile
) -> None:
    """Write each batch to a subfolder with a fixed file count, saving progress in `position_file`.

    Batches are written sequentially because the file source orders files by modification time.
    """
    position = position_file.read_json()
    if batch_size < position["files"]:
        raise ValueError(
            f"this checkpoint needs a batch size of at least {position['files']}"
        )
    numbered_df = with_row_number(records_df, [], ["msg_offset"], "n")
    numbered_df = materialize_to_parquet(
        numbered_df.withColumn("batch", expr(f"(n - 1) div {batch_size}")), "batch"
    )
    partition_id = pmod("n", lit(position["files"])).cast("int")
    for batch_id in range(-(-numbered_df.count() // batch_size)):
        batch_df = numbered_df.filter(f"batch = {batch_id}").repartitionById(
            position["files"], partition_id
        )
        saved_df = save_parquet(
            batch_df.select(*records_df.columns), f"{folder}/{position['batches']}"
        )
        position |= {
            "after": _get_max_offset(saved_df),
            "batches": position["batches"] + 1,
        }
        position_file.write_json(position)
