"""Convert between folders and archives (DataFrames with `file_path` and `content` per file).

Spark's writers cannot set file names. Its readers skip empty files and names starting with `_` or
`.`, and fail on colons. These operations therefore access the file system directly from tasks.
"""

import os
import posixpath
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wavewarden.functions.paths import is_readable_path
from wavewarden.session import task_count
from wavewarden.sources.files import AtomicFile

_ENTRY = pa.schema({"file_path": pa.string(), "n_bytes": pa.int64()})
_ENTRY_DDL = "file_path string, n_bytes bigint"
_ENTRIES_PER_BATCH = 10_000


def unpack_archive(archive_df: DataFrame, folder: str) -> str:
    """Write every file in `archive_df` under `folder` and return the folder path."""
    uri = AtomicFile(archive_df.sparkSession, folder).uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(uri)
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                if ".." in path.split("/"):
                    raise ValueError(f"{path!r} would lie outside the folder")
                fs.create_dir(posixpath.dirname(f"{root}/{path}"))
                with fs.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_path"])

    fs, root = _resolve_filesystem(uri)
    fs.create_dir(root)
    repartitioned_df = archive_df.repartition(
        task_count(archive_df.sparkSession), "file_path"
    )
    repartitioned_df.mapInArrow(write_files, "file_path string").write.format(
        "noop"
    ).mode("append").save()
    return folder


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's relative `file_path` and `n_bytes`, listing subfolders in parallel."""
    uri = AtomicFile(spark, folder).uri

    def make_lister(recursive: bool):
        def expand_folders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = _resolve_filesystem(uri)
            for batch in batches:
                yield batch.drop_null().cast(_ENTRY)
                for subfolder in batch["file_path"].filter(batch["n_bytes"].is_null()):
                    entries = (
                        {"file_path": posixpath.relpath(path, root), "n_bytes": size}
                        for path, size in _list_entries(
                            fs, f"{root}/{subfolder}", recursive
                        )
                    )
                    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
                        yield pa.RecordBatch.from_pylist(chunk, _ENTRY)

        return expand_folders

    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_path", "bigint(NULL) AS n_bytes"
    )
    return (
        root_df.mapInArrow(make_lister(recursive=False), _ENTRY_DDL)
        .repartition(task_count(spark), "file_path")
        .mapInArrow(make_lister(recursive=True), _ENTRY_DDL)
    )


def read_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return an archive of the files under `folder` that Spark's built-in readers cannot read."""
    uri = AtomicFile(spark, folder).uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(uri)
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                with fs.open_input_stream(f"{root}/{path}", compression=None) as stream:
                    content = stream.readall().decode(errors="replace")
                yield pa.record_batch({"file_path": [path], "content": [content]})

    skipped_df = list_files(spark, folder).filter(
        expr("n_bytes = 0") | ~is_readable_path("file_path")
    )
    return skipped_df.mapInArrow(read_files, "file_path string, content string")


def _list_entries(
    files: arrow_fs.FileSystem, folder: str, recursive: bool
) -> Iterator[tuple]:
    """Yield the path and size of each file in `folder`.

    Subfolders are traversed if `recursive` is set, and otherwise yielded with a size of None.
    """
    if isinstance(files, arrow_fs.LocalFileSystem):
        # Arrow loads the entire listing at once, whereas a local mount can be scanned lazily.
        entries = (
            (e.path, None if e.is_dir() else e.stat().st_size)
            for e in os.scandir(folder)
        )
    else:
        entries = (
            (e.path, e.size) for e in files.get_file_info(arrow_fs.FileSelector(folder))
        )
    for path, size in entries:
        if size is None and recursive:
            yield from _list_entries(files, path, recursive)
        else:
            yield path, size


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    fs, root = arrow_fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return fs, root.rstrip("/")
