"""Storage for the tables and reports written by batch jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wavewarden.schema import FEATURES
from wavewarden.session import overriding, configure_session
from wavewarden.sources.files import AtomicFile

# Feature columns have high cardinality, so dictionary encoding only adds overhead.
_PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in (*FEATURES, "raw_value")
}
# Use zstd because Snappy compresses numeric columns poorly.
_TABLE_OPTIONS = _PARQUET_OPTIONS | {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Partitioned writes sort each task's rows, which are many times larger in memory than on disk.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def save_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as Parquet and return a DataFrame that reads it back."""
    df.write.options(**_PARQUET_OPTIONS).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` as CSV with a header, preserving whitespace and timestamp precision."""
    options = {
        "header": True,
        "escape": '"',
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(**options).mode("overwrite").csv(path)


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at `path`, also registered in the catalog if `name` is set."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | tuple[str, ...] = ()
    name: str | None = None

    def exists(self) -> bool:
        return AtomicFile(self.spark, self.path).exists()

    def is_in_catalog(self) -> bool:
        return self.name is not None and self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return configure_session(self.spark).read.schema(self.schema).parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Create or replace the whole table."""
        writer = self._writer(df, "static")
        if self.name is None:
            writer.save(self.path)
            return
        if "." in self.name:
            database = self.name.rpartition(".")[0]
            self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        writer.option("path", AtomicFile(self.spark, self.path).qualified).saveAsTable(
            self.name
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._writer(df, "dynamic").save(self.path)
        if self.is_in_catalog():
            self.spark.catalog.recoverPartitions(self.name)

    def rewrite_partitions(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `transform` to the table and overwrite the partitions present in the result.

        An interrupted overwrite could lose data, so the new rows are staged first. Any incomplete
        commit from a previous run is finished before this method reads the table.
        """
        status_file = AtomicFile(self.spark, f"{self.path}/_staged/status.json")
        staging_path = f"{self.path}/_staged/rows"

        def commit_staged() -> None:
            with overriding(self.spark, _SMALL_SPLIT_SETTINGS):
                self.replace_partitions(
                    self.spark.read.schema(self.schema).parquet(staging_path)
                )
            status_file.write_json({"swapping": False})

        if status_file.exists() and status_file.read_json()["swapping"]:
            commit_staged()
        save_parquet(transform(self.read()), staging_path)
        status_file.write_json({"swapping": True})
        commit_staged()

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        return (
            df.write.format("parquet")
            .options(partitionOverwriteMode=overwrite_mode, **_TABLE_OPTIONS)
            .partitionBy(self.partition_by)
            .mode("overwrite")
        )
