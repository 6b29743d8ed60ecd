"""Cross-document line deduplication backed by an incremental index.

The index stores the 128-bit hash of every indexed line, with one document that contains it, in
sorted *runs*: Parquet tables bucketed and sorted by hash. Each new batch is checked against the
runs with a sort-merge anti join, which needs no shuffle or sort of the runs. New hashes become a
level 0 run, and all other occurrences go to a duplicate log (`repeats`). As in an LSM tree, a full
level is compacted into a single run on the next level.

Only lines in the duplicate log can be common, so deduplication only has to consider those. Results
do not depend on batch order or on how documents are assigned to batches.
"""

import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    size,
    split,
    struct,
)
from xxhash import xxh3_128_digest

from wavewarden.llm.batches import map_batches
from wavewarden.llm.corpus import (
    DOCUMENT_KEYS,
    FIRST_RANK,
    with_document_keys,
    stage_to_scratch,
    text_or_empty,
)
from wavewarden.scratch import new_scratch_path
from wavewarden.session import overriding, task_count
from wavewarden.sources.files import AtomicFile
from wavewarden.sources.tables import create_local_dataframe

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_OCCURRENCE_SCHEMA = "line_hash binary, doc_rank long, row_key long"
# Each bucket of a run is one sorted file, but Spark only uses that ordering with this setting.
_SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class LineIndex:
    """Line hash index stored in `folder`. The first write fixes `min_chars` and `buckets`.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys shorter than
    `min_chars` code points are not indexed, and their lines are never removed. A level is compacted
    at `fan_in` runs. Only one writer is supported at a time. Directories no longer listed in
    `index.json` are left over from compaction and can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        min_chars: int = MIN_CHARS,
        buckets: int | None = None,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = index_dir
        self._fan_in = fan_in
        self._manifest = AtomicFile(spark, f"{index_dir}/index.json")
        initial_state = {
            "min_chars": min_chars,
            "buckets": buckets or task_count(spark),
        }
        initial_state |= {"levels": [], "repeats": {}}
        self._state = (
            self._manifest.read_json() if self._manifest.exists() else initial_state
        )

    @property
    def runs_per_level(self) -> list[int]:
        return [len(level) for level in self._state["levels"]]

    def add(self, name: str, docs: DataFrame, batches: int = 1) -> None:
        """Index documents, split into `batches` that each shuffle only their own lines.

        Each batch is committed atomically. Adding the same `name` again processes only the
        batches that were not committed.
        """
        batch_col = pmod("row_key", lit(batches))
        occurrences = _line_occurrences(docs, self._state["min_chars"]).withColumn(
            "batch", batch_col
        )
        occurrences = stage_to_scratch(occurrences, "batch")
        for batch_id in range(batches):
            if (label := f"{name} {batch_id + 1}/{batches}") not in self._state[
                "repeats"
            ]:
                with overriding(self._spark, _SORTED_SCAN_CONF):
                    self._add_batch(
                        label, occurrences.filter(f"batch = {batch_id}").drop("batch")
                    )

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows whose `line_hash` is not yet indexed."""
        for run in self._runs():
            lines = lines.join(run.hint("merge"), "line_hash", "left_anti")
        return lines

    def clean(self, docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """Deduplicate lines of already indexed documents against the index. See `dedupe_lines`."""
        occurrences = self._sightings_of_repeats()
        common_lines = stage_to_scratch(
            occurrences.groupBy("line_hash")
            .agg(count("*").alias("n_documents"), F.max("doc_rank").alias("keeper"))
            .filter(f"n_documents >= {min_documents}")
        )
        removals = (
            occurrences.join(common_lines, "line_hash")
            .filter("doc_rank < keeper")
            .groupBy(*DOCUMENT_KEYS)
            .agg(collect_list("line_hash").alias("lost"))
        )
        return _remove_lines(
            with_document_keys(docs, FIRST_RANK).join(removals, DOCUMENT_KEYS, "left")
        )

    def _add_batch(self, label: str, occurrences: DataFrame) -> None:
        lines = occurrences.groupBy("line_hash").agg(
            F.max(struct(*DOCUMENT_KEYS)).alias("holder")
        )
        run = self._write_run(self.unseen(lines.select("line_hash", "holder.*")))
        log_name = f"repeats_{uuid.uuid4().hex}"
        duplicates = occurrences.join(self._read(run), occurrences.columns, "left_anti")
        duplicates.write.parquet(self._path(log_name))
        state = self._state | {
            "levels": self._levels_with(run),
            "repeats": self._state["repeats"] | {label: log_name},
        }
        self._manifest.write_json(state)
        self._state = state

    def _levels_with(self, run: str) -> list[list[str]]:
        """Return the levels after adding `run` to level 0 and compacting any full levels."""
        levels = [list(level) for level in self._state["levels"]]
        for level in levels:
            level.append(run)
            if len(level) < self._fan_in:
                return levels
            run = self._write_run(reduce(DataFrame.union, map(self._read_run, level)))
            level.clear()
        return [*levels, [run]]

    def _sightings_of_repeats(self) -> DataFrame:
        """Return the distinct (line hash, document) pairs for lines indexed more than once."""
        if not self._state["repeats"]:
            return create_local_dataframe(self._spark, _OCCURRENCE_SCHEMA, [])
        duplicates = self._read(*self._state["repeats"].values())
        hashes = duplicates.select("line_hash").distinct().hint("merge")
        first_seen = [
            run.join(hashes, "line_hash", "left_semi") for run in self._runs()
        ]
        with overriding(self._spark, _SORTED_SCAN_CONF):
            return stage_to_scratch(
                reduce(DataFrame.unionByName, first_seen, duplicates).distinct()
            )

    def _runs(self) -> list[DataFrame]:
        return [self._read_run(run) for level in self._state["levels"] for run in level]

    # Spark keeps bucketing metadata only in the catalog, so a run is registered as an external
    # table just long enough to write it or to plan a read.

    def _write_run(self, lines: DataFrame) -> str:
        run = f"run_{uuid.uuid4().hex}"
        buckets = self._state["buckets"]
        writer = lines.repartition(buckets, "line_hash").write.option(
            "path", self._path(run)
        )
        writer.bucketBy(buckets, "line_hash").sortBy("line_hash").saveAsTable(
            run, "parquet"
        )
        self._spark.sql(f"DROP TABLE {run}")
        return run

    def _read_run(self, run: str) -> DataFrame:
        table = f"run_{uuid.uuid4().hex}"
        buckets = self._state["buckets"]
        self._spark.sql(
            f"""CREATE TABLE {table} ({_OCCURRENCE_SCHEMA}) USING parquet LOCATION {{path}}
            CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {buckets:d} BUCKETS""",
            path=self._path(run),
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _read(self, *names: str) -> DataFrame:
        return self._spark.read.schema(_OCCURRENCE_SCHEMA).parquet(
            *map(self._path, names)
        )

    def _path(self, name: str) -> str:
        return AtomicFile(self._spark, f"{self._folder}/{name}").qualified


def dedupe_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
) -> DataFrame:
    """Remove lines whose key is in at least `min_documents` documents, except from the highest id.

    Returns `row` (the full input row with cleaned text), `n_lines` (before cleaning) and
    `n_dropped`. Null or empty text counts as one empty line and is left unchanged. Duplicate rows
    count as one document and are cleaned identically. Null ids rank lowest, and all texts tied for
    the highest id keep the line.
    """
    index = LineIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "lines"), min_chars
    )
    index.add("corpus", docs, batches)
    return index.clean(docs, min_documents)


def _line_keys(text: bytes) -> list[bytes]:
    return [line.strip() for line in text.lower().split(b"\n")]


def _line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per document and distinct line key of at least `min_chars` code points."""

    def hash_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = [
            [
                xxh3_128_digest(key)
                for key in dict.fromkeys(_line_keys(text))
                if len(key.decode(errors="replace")) >= min_chars
            ]
            for text in batch["text"].to_pylist()
        ]
        return batch.append_column("hashes", pa.array(hashes, pa.list_(pa.binary())))

    text = text_or_empty("row.text").cast("binary").alias("text")
    texts = with_document_keys(docs, FIRST_RANK).select(*DOCUMENT_KEYS, text)
    hashed = map_batches(
        texts, hash_lines, "hashes array<binary>, doc_rank long, row_key long"
    )
    return hashed.select(explode("hashes").alias("line_hash"), *DOCUMENT_KEYS)


def _remove_lines(docs: DataFrame) -> DataFrame:
    """Remove lines from `row.text` whose hash is listed in the `lost` column."""

    @arrow_udf("array<binary>")
    def filter_lines_udf(texts: pa.Array, removals: pa.Array) -> pa.Array:
        def filter_lines(text: bytes, hashes_to_drop: set[bytes]) -> list[bytes]:
            pairs = zip(text.split(b"\n"), _line_keys(text))
            return [
                line
                for line, key in pairs
                if xxh3_128_digest(key) not in hashes_to_drop
            ]

        pairs = zip(texts.to_pylist(), removals.to_pylist())
        lines = [
            filter_lines(text, set(hashes)) if hashes else None
            for text, hashes in pairs
        ]
        return pa.array(lines, pa.list_(pa.binary()))

    text = text_or_empty("row.text")
    filtered = docs.select(
        "row",
        filter_lines_udf(text.cast("binary"), "lost")
        .cast("array<string>")
        .alias("lines"),
        size(split(text, "\n")).cast("long").alias("n_lines"),
    )
    cleaned_text = coalesce(array_join("lines", "\n"), "row.text")
    return filtered.select(
        col("row").withField("text", cleaned_text).alias("row"),
        "n_lines",
        coalesce(col("n_lines") - array_size("lines"), lit(0)).alias("n_dropped"),
    )
