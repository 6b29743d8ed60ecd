"""Readers for landing folders: one CSV file per series, plus JSON documents of label windows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode_outer,
    expr,
    from_csv,
    get,
    isnull,
    lit,
    posexplode,
    split,
    when,
    xxhash64,
)

from wavewarden.functions.json_objects import parse_strict_json_object
from wavewarden.functions.numbers import parse_decimal
from wavewarden.functions.paths import (
    is_readable_at_depth,
    is_readable_path,
    is_series_path,
    relative_path_at_depth,
    relative_path,
    parse_series_path,
)
from wavewarden.functions.times import parse_file_time
from wavewarden.operators.readings import select_categories
from wavewarden.operators.totals import sum_per_category
from wavewarden.schema import LABEL_WINDOW_COLUMNS, SERIES_KEYS
from wavewarden.session import configure_session, task_count
from wavewarden.sources.archives import read_skipped_files
from wavewarden.sources.files import AtomicFile

# Read fields as strings and parse them separately, so one malformed field cannot null the other.
SERIES_FILE_SCHEMA = "timestamp string, value string"
# Keep each series' list as raw JSON at first, so no single value scales with the document size.
LABEL_DOCUMENT_SCHEMA = "map<string, string>"

_CSV_OPTIONS = {"escape": '"'}
_FILE_URI = "_metadata.file_path"
_LINES_PER_CHUNK = 1000


def build_file_catalog(files_df: DataFrame) -> DataFrame:
    """Build a catalog of series files from the relative paths in `file_path`, ignoring content."""
    return files_df.filter(is_series_path("file_path")).selectExpr(
        "file_path",
        "substring_index(file_path, '/', 1) AS category",
        "substring_index(file_path, '/', -1) AS filename",
    )


def count_files_per_category(catalog_df: DataFrame) -> DataFrame:
    return sum_per_category(catalog_df, n_files=lit(1))


def read_series_files(
    spark: SparkSession, folder: str, categories: Sequence[str] | None = None
) -> DataFrame:
    """Load one reading per line from each `<category>/<series_name>.csv`, splitting large files."""
    lines_df = (
        configure_session(spark)
        .read.schema("line string")
        .text(folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv")
        .filter(is_readable_at_depth(_FILE_URI, AtomicFile(spark, folder).uri, 2))
        .withColumn("file_path", relative_path_at_depth(_FILE_URI, 2))
        .select(*parse_series_path("file_path"), "line", "_metadata.file_block_start")
        .transform(select_categories, categories)
        .withColumn("block", xxhash64(*SERIES_KEYS, "file_block_start"))
        .mapInArrow(_drop_headers, "category string, series_name string, line string")
    )
    skipped_readings_df = parse_series_files(read_skipped_files(spark, folder))
    return _parse_lines(lines_df).union(
        select_categories(skipped_readings_df, categories)
    )


def parse_series_files(archive_df: DataFrame) -> DataFrame:
    """Parse readings like `read_series_files`, from a DataFrame with one row per file."""
    # Repartition lines before parsing so that even a single large file is parsed in parallel.
    return _parse_lines(
        archive_df.filter(is_series_path("file_path"))
        .select("content", *parse_series_path("file_path"))
        .select(*SERIES_KEYS, posexplode(split("content", "\n")).alias("n", "line"))
        .filter("n > 0")
        .repartition(
            task_count(archive_df.sparkSession),
            *SERIES_KEYS,
            expr(f"n div {_LINES_PER_CHUNK}"),
        )
    )


def read_label_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `file_path` and `content` of every document under `folder`."""
    documents_df = (
        configure_session(spark)
        .read.schema("content string")
        .text(folder, wholetext=True, recursiveFileLookup=True)
        .withColumn(
            "file_path", relative_path(_FILE_URI, AtomicFile(spark, folder).uri)
        )
        .filter(is_readable_path("file_path"))
    )
    return documents_df.unionByName(read_skipped_files(spark, folder))


def parse_label_entries(documents_df: DataFrame) -> DataFrame:
    """Return one row per start/end pair or unreadable document, with any error in `problem`.

    Documents are never marked unreadable due to size; exceeding Spark's 2 GB value limit fails
    the job instead.
    """
    parsed_json = parse_strict_json_object(
        col("content"), LABEL_DOCUMENT_SCHEMA, "seal"
    )
    chunk_id = expr(f"n div {_LINES_PER_CHUNK}")
    error_reason = (
        when(isnull("series_path"), "unreadable_document")
        .when(~is_series_path("series_path"), "not_a_series_path")
        .when(expr("window_start IS NULL OR window_end IS NULL"), "bad_bounds")
    )
    return (
        documents_df.select("file_path", explode_outer(parsed_json).alias("lists"))
        .withColumn("unreadable", isnull("lists"))
        .selectExpr(
            "file_path", "unreadable", "explode_outer(lists) AS (series_path, pairs)"
        )
        .withColumn("pairs", expr("explode(array(from_json(pairs, 'array<variant>')))"))
        .filter(
            "unreadable OR (series_path IS NOT NULL AND (pairs IS NULL OR size(pairs) > 0))"
        )
        .selectExpr("file_path", "series_path", "posexplode_outer(pairs) AS (n, pair)")
        .repartition(
            task_count(documents_df.sparkSession), "file_path", "series_path", chunk_id
        )
        .selectExpr(
            "file_path", "series_path", "try_cast(pair AS array<string>) AS pair"
        )
        .select(
            "*",
            *parse_series_path("series_path"),
            parse_file_time(get("pair", 0)).alias("window_start"),
            parse_file_time(get("pair", 1)).alias("window_end"),
        )
        .withColumn("problem", error_reason)
    )


def label_windows(entries_df: DataFrame) -> DataFrame:
    """Return usable windows from `parse_label_entries`, keeping duplicates and reversed bounds."""
    return entries_df.filter("problem IS NULL").select(*LABEL_WINDOW_COLUMNS)


def label_problems(entries_df: DataFrame) -> DataFrame:
    """Return the unreadable documents and rejected pairs from `parse_label_entries`."""
    return entries_df.select("file_path", "series_path", "pair", "problem").dropna(
        subset="problem"
    )


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop each file's header: the first line of the `block` at file offset 0.

    The CSV reader would use the first non-blank line, and the text reader has no line numbers.
    """
    previous_block = None
    for batch in filter(len, batches):
        blocks = batch["block"].to_numpy()
        is_block_start = np.append(
            blocks[0] != previous_block, blocks[1:] != blocks[:-1]
        )
        is_header = is_block_start & (batch["file_block_start"].to_numpy() == 0)
        yield batch.select([*SERIES_KEYS, "line"]).filter(~is_header)
        previous_block = blocks[-1]


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Strip the CR left by CRLF line endings, then parse each non-empty `line` into a reading."""
    line = expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    fields = from_csv(line, SERIES_FILE_SCHEMA, _CSV_OPTIONS)
    return (
        lines_df.filter(line != "")
        .select(*SERIES_KEYS, fields.alias("fields"))
        .select(
            *SERIES_KEYS,
            parse_file_time(col("fields.timestamp")).alias("ts"),
            parse_decimal(col("fields.value")).alias("value"),
        )
    )
