"""Cluster rows by a hash of the series key so that a batch reads only the series it needs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

from wavewarden.schema import SERIES_KEYS
from wavewarden.scratch import MAX_BROADCAST_ROWS

SERIES_BUCKET = "series_bucket"

_NUM_BUCKETS = 4096


def cluster_by_series(df: DataFrame) -> DataFrame:
    """Add `series_bucket` and sort each partition by it to enable Parquet page skipping."""
    return _with_bucket(df).sortWithinPartitions(SERIES_BUCKET)


def make_series_filter(series: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a `cluster_by_series` table to the given series."""
    series = series.select(*SERIES_KEYS).distinct()
    bucket_counts = dict(_with_bucket(series).groupBy(SERIES_BUCKET).count().collect())
    lookup = (
        broadcast(series)
        if sum(bucket_counts.values()) <= MAX_BROADCAST_ROWS
        else series
    )
    bucket_predicate = (
        f"{SERIES_BUCKET} IN ({', '.join(map(str, bucket_counts)) or 'NULL'})"
    )
    return lambda df: df.filter(bucket_predicate).join(lookup, SERIES_KEYS, "left_semi")


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(SERIES_BUCKET, pmod(F.hash(*SERIES_KEYS), lit(_NUM_BUCKETS)))
