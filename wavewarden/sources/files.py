"""Read and write small files, such as configs and markers, on any Hadoop-compatible file system."""

import json
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession


class AtomicFile:
    """A file that is read in full and replaced atomically, so readers never see a partial write."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def read_bytes(self) -> bytes:
        if not self.exists():
            raise FileNotFoundError(self.uri)
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        temp_path = self._hadoop.Path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            self._rename_over_existing(temp_path)

    def _rename_over_existing(self, temp_path) -> None:
        rename_enum = self._hadoop.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(temp_path, self._path, options)

    def read_json(self) -> dict:
        return json.loads(self.read_bytes())

    def write_json(self, content: dict) -> None:
        self.write_bytes(json.dumps(content, indent=2).encode())

    def read_parquet(self) -> pa.Table:
        return pq.ParquetFile(pa.BufferReader(self.read_bytes())).read()

    def write_parquet(self, table: pa.Table) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        self.write_bytes(buffer.getvalue().to_pybytes())
