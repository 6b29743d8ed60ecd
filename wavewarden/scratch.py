"""Materialize intermediate results in shared storage so they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from wavewarden.session import is_local
from wavewarden.sources.files import AtomicFile

MAX_BROADCAST_ROWS = 500_000


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, inside the folder named by `spark.checkpoint.dir`."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to avoid recomputation in plans that read them more than once."""
    spark = rows.sparkSession
    checkpoint_dir = AtomicFile(spark, _get_scratch_root(spark)).qualified
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(checkpoint_dir):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet so downstream reads can prune columns."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block, such as one streaming micro-batch."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most `max_rows` rows.

    This triggers a count, so the input should be stored or materialized. Larger inputs use a
    shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(rows) if rows.count() <= max_rows else rows


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wavewarden-", ignore_cleanup_errors=True)
