"""Exactly-once Parquet sinks and a helper for starting streaming queries.

Each batch is written to its own directory, so replaying it cannot duplicate rows. A table is tied
to a single checkpoint, because batch IDs restart with a new checkpoint.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, to_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wavewarden.scratch import broadcast_if_small
from wavewarden.sources.files import AtomicFile
from wavewarden.sources.stored import StoredTable, save_parquet
from wavewarden.sources.tables import create_local_dataframe
from wavewarden.streaming.clustering import SERIES_BUCKET, cluster_by_series

DEFAULT_TRIGGER = "30 seconds"
# Pass instead of an interval to process all available data and then stop.
AVAILABLE_NOW_TRIGGER = "available-now"

MergeFunction = Callable[[DataFrame], DataFrame]


def start(writer: DataStreamWriter, checkpoint: str, trigger: str) -> StreamingQuery:
    trigger_kwargs = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW_TRIGGER
        else {"processingTime": trigger}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs)
        .start()
    )


class AppendTable:
    """An append-only table partitioned by `batch_id`."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, batch_id bigint"

    def write(self, df: DataFrame, batch_id: int) -> None:
        save_parquet(df, self._folder(batch_id))

    def read(self) -> DataFrame:
        return self.read_batches().drop("batch_id")

    def read_batches(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch_id` column."""
        paths = [self._path] if batch_ids is None else [*map(self._folder, batch_ids)]
        if not paths or not AtomicFile(self._spark, self._path).exists():
            return create_local_dataframe(self._spark, self._schema, [])
        return (
            self._spark.read.schema(self._schema)
            .options(basePath=self._path)
            .parquet(*paths)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch_id={batch_id}"


class MergeTable(AppendTable):
    """A keyed merge-on-read table whose batches are combined by `merge`.

    Write cost depends on the batch size, not the table size. After every `compact_every` batches,
    those batches are compacted into a snapshot and their directories are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction,
        compact_every: int = 30,
    ):
        super().__init__(spark, path, schema)
        self._columns = StructType.fromDDL(schema).names
        self._merge = merge
        self._compact_every = compact_every
        self._contents = AtomicFile(spark, f"{path}/_contents.json")

    def write(self, df: DataFrame, batch_id: int) -> None:
        last_batch_id, snapshot, batch_ids = self._read_contents()
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self._path} is ahead of the checkpoint that is writing to it"
            )
        if batch_id == last_batch_id:
            # The batch is already committed, but a stateful query still needs it to be evaluated.
            df.write.format("noop").mode("append").save()
            return
        super().write(df, batch_id)
        batch_ids.append(batch_id)
        if len(batch_ids) >= self._compact_every:
            snapshot = self._compact(snapshot, batch_ids)
            batch_ids = []
        self._contents.write_json(
            {"last": batch_id, "snapshot": snapshot, "batches": batch_ids}
        )

    def read(self) -> DataFrame:
        return self.read_part(lambda df: df)

    def read_part(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply `key_filter` before merging. It must keep all or none of each key's rows."""
        return self._merge(key_filter(self.read_unmerged())).select(*self._columns)

    def read_unmerged(self) -> DataFrame:
        _, snapshot, batch_ids = self._read_contents()
        return self._rows(snapshot, batch_ids)

    @property
    def last_batch(self) -> int:
        return self._read_contents()[0]

    def _compact(self, snapshot: str | None, batch_ids: list[int]) -> str:
        """Compact the batches into a snapshot and return its name; the old one stays readable."""
        name = "b" if snapshot == "a" else "a"
        merged = self._merge(self._rows(snapshot, batch_ids))
        if SERIES_BUCKET in merged.columns:
            merged = cluster_by_series(merged)
        save_parquet(merged, self._snapshot_path(name))
        return name

    def _rows(self, snapshot: str | None, batch_ids: list[int]) -> DataFrame:
        df = self.read_batches(batch_ids)
        if snapshot is not None:
            snapshot_df = self._spark.read.schema(self._schema).parquet(
                self._snapshot_path(snapshot)
            )
            df = df.union(snapshot_df.select(*df.columns))
        return df

    def _read_contents(self) -> tuple[int, str | None, list[int]]:
        manifest = self._contents.read_json() if self._contents.exists() else {}
        return (
            manifest.get("last", -1),
            manifest.get("snapshot"),
            manifest.get("batches", []),
        )

    def _snapshot_path(self, name: str) -> str:
        return f"{self._path}/_snapshots/{name}"


class UpsertTable(MergeTable):
    """Keeps the row with the highest `version_col` per key, for tables that grow without bound.

    The snapshot is partitioned by the date of `time_col`, which is part of the key, so compaction
    rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        time_col: str,
        version_col: str = "batch_id",
        compact_every: int = 120,
    ):
        super().__init__(
            spark,
            path,
            schema,
            keep_latest_by([*keys, time_col], version_col),
            compact_every,
        )
        self._time = time_col

    def _compact(self, snapshot: str | None, batch_ids: list[int]) -> str:
        name = "by_day"
        schema = f"{self._schema}, day date"
        table = StoredTable(self._spark, self._snapshot_path(name), schema, "day")
        changes = self.read_batches(batch_ids).withColumn("day", to_date(self._time))
        affected_days = broadcast_if_small(changes.select("day").distinct())

        def upsert(snapshot_df: DataFrame) -> DataFrame:
            combined = snapshot_df.join(affected_days, "day", "left_semi").unionByName(
                changes
            )
            return self._merge(combined).hint("rebalance", "day")

        if snapshot is None:
            table.replace(changes.limit(0))
        table.rewrite_partitions(upsert)
        return name


def keep_latest_by(keys: list[str], version_col: str = "batch_id") -> MergeFunction:
    """Return an upsert merge function that keeps the row with the highest `version_col` per key."""

    def merge(df: DataFrame) -> DataFrame:
        agg_exprs = [
            max_by(name, version_col).alias(name)
            for name in df.columns
            if name not in keys
        ]
        return df.groupBy(*keys).agg(*agg_exprs)

    return merge
