"""Helpers for reading corpus tables, adding document keys and staging intermediate results.

Ids may be duplicated or null, so a *document* is identified by both its id and its text. Duplicate
rows count as one document and each get a result. Rows that only share an id are separate documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from wavewarden.scratch import materialize_to_parquet
from wavewarden.session import overriding, configure_session

FIRST_RANK, LAST_RANK = -(2**63), 2**63 - 1
DOCUMENT_KEYS = ["doc_rank", "row_key"]

_STAGING_CONF = {
    # Delete shuffle files once the result is written instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys even if the next step then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_corpus(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{corpus_dir}/{table_name}.parquet")


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def with_document_keys(docs: DataFrame, null_rank: int = LAST_RANK) -> DataFrame:
    """Add `DOCUMENT_KEYS`, nesting the input columns in a `row` struct to avoid name collisions.

    `doc_rank` is the id, or `null_rank` if the id is null. `row_key` is a hash of id and text.
    """
    doc_id = col("doc_id").cast("long")
    return docs.select(
        struct("*").alias("row"),
        coalesce(doc_id, lit(null_rank)).alias("doc_rank"),
        xxhash64(doc_id, text_or_empty("text")).alias("row_key"),
    )


def stage_to_scratch(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize an intermediate result in the shared scratch directory."""
    with overriding(df.sparkSession, _STAGING_CONF):
        return materialize_to_parquet(df, *partition_by)
