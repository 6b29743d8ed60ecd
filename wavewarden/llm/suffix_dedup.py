"""Exact substring deduplication: remove every passage that occurs earlier in the corpus.

This does not need a full suffix array. Suffixes are MSD radix-sorted only up to the minimum match
length; the groups that are still equal at that depth are the duplicates.

1. The leading digit is a suffix's *anchor* (see `suffix_sort.anchor_runs`). Unlike a leading byte
   it is evenly distributed, and adjacent suffixes share it, so dozens are shuffled as one row.
   Spark counts each anchor's bucket and drops singleton buckets, which prunes most of the text.
2. The remaining suffixes are shuffled to their buckets with their bytes, and radix-sorted on those
   bytes. Hashes are only used for partitioning; equality is always checked on the bytes.
3. In each group of equal suffixes, all but the first occurrence mark a span to remove.

The same sort also runs map-side, so a task shuffles a heavily duplicated passage only once. Skewed
buckets that are too large for a task are repartitioned by a hash of each full window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    make_valid_utf8,
    when,
    xxhash64,
)

from wavewarden.llm.batches import (
    get_bytes_and_offsets,
    map_batches,
    map_partitions,
    concat_ranges,
)
from wavewarden.llm.corpus import (
    DOCUMENT_KEYS,
    with_document_keys,
    stage_to_scratch,
    text_or_empty,
)
from wavewarden.llm.suffix_sort import (
    anchor_runs,
    cut,
    get_run_bytes,
    first_and_repeat_masks,
    mask_to_spans,
    slice_runs,
)
from wavewarden.session import task_count

MIN_BYTES = 100
BUCKET_BYTES = 2**20

_SPANS = "doc_rank long, row_key long, start long, n_windows long"
_RUNS = f"bucket long, {_SPANS}, bytes binary"
_HELD_BYTES = 2**18
_SINGLE_WINDOWS_PER_BATCH = 20_000


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove each byte covered by a substring of `min_bytes` UTF-8 bytes that also starts earlier.

    Earlier means a lower id, or a lower offset in the same text. Substrings never span documents
    and are matched against the original input. Returns `doc_id`, `n_bytes`, the maximal `removed`
    spans as `start` and `end` offsets, the `kept` bytes, and `text`, in which partially removed
    characters become U+FFFD.

    Returns one row per input row; other columns are ignored. Null text is treated as empty.
    Duplicate rows count as one document and are not deduplicated against each other. Null ids sort
    last, and texts that share an id are ordered by their hash. `bucket_bytes` limits how much a
    task sorts at once, and never changes the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    if bucket_bytes > 2**23:
        raise ValueError("bucket_bytes must be at most 2**23")
    text = text_or_empty("row.text").cast("binary").alias("text")
    texts = with_document_keys(docs).select("row.doc_id", *DOCUMENT_KEYS, text)

    candidates = texts.join(
        stage_to_scratch(_find_repeated_anchors(texts, min_bytes, bucket_bytes)),
        "row_key",
    )
    runs = map_partitions(
        candidates, partial(_dedupe_within_partition, depth=min_bytes), _RUNS
    )
    content_key = when(col("bytes").isNotNull(), coalesce("bucket", xxhash64("bytes")))
    buckets = (
        runs.withColumn("bucket", content_key.otherwise(xxhash64("row_key", "start")))
        .repartition(task_count(docs.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
    )
    repeats = map_partitions(
        buckets, partial(_find_repeats_in_buckets, depth=min_bytes), _SPANS
    )
    spans = array("doc_rank", "start", col("start") + col("n_windows") + min_bytes - 1)
    repeats = repeats.groupBy("row_key").agg(collect_set(spans).alias("spans"))

    # Both joins use the same columns and join key, so the texts are shuffled only once.
    texts_with_spans = texts.join(repeats, "row_key", "left")
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    cleaned = map_batches(
        texts_with_spans, lambda batch: list(map(_cut, batch.to_pylist())), schema
    )
    return cleaned.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_repeated_anchors(
    texts: DataFrame, depth: int, bucket_bytes: int
) -> DataFrame:
    """Return each document's `anchors` that repeat in the corpus; `crowded` lists skewed ones."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for runs in anchor_runs(*get_bytes_and_offsets(batch["text"]), depth):
                yield runs | {"row_key": batch["row_key"].take(runs["row"])}

    schema = "anchor long, row_key long, n_anchors int, n_windows int"
    # Runs are computed twice because persisting them would take 1.5 times the size of the corpus.
    runs = map_partitions(texts.select("row_key", "text"), find_anchors, schema)
    n_bytes = col("n_windows") + depth - 1
    repeated_anchors = stage_to_scratch(
        runs.groupBy("anchor")
        .agg(F.sum("n_anchors").alias("n_anchors"), F.sum(n_bytes).alias("n_bytes"))
        .filter("n_anchors > 1")
        .selectExpr("anchor", f"n_bytes > {bucket_bytes} AS is_crowded")
    )
    return (
        runs.join(repeated_anchors, "anchor")
        .groupBy("row_key")
        .agg(
            expr("collect_set(anchor) AS anchors"),
            expr("collect_set(anchor) FILTER (WHERE is_crowded) AS crowded"),
        )
    )


def _iter_candidate_runs(batch: pa.RecordBatch, depth: int) -> Iterator[pa.Table]:
    """Yield the runs whose anchor is listed in `anchors` for a batch of documents."""
    data, offsets = get_bytes_and_offsets(batch["text"])
    anchors = np.sort(batch["anchors"].flatten().to_numpy())
    for runs in anchor_runs(data, offsets, depth):
        is_candidate = (
            anchors.take(np.searchsorted(anchors, runs["anchor"]), mode="clip")
            == runs["anchor"]
        )
        rows, starts, n_windows = (
            runs[name][is_candidate] for name in ("row", "at", "n_windows")
        )
        if len(rows):
            yield pa.table(
                {"bucket": runs["anchor"][is_candidate]}
                | {name: batch[name].take(rows) for name in DOCUMENT_KEYS}
                | {"start": starts - offsets[rows], "n_windows": n_windows}
                | {"bytes": cut(data, starts, n_windows + depth - 1)}
            )


def _dedupe_within_partition(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.Table]:
    """Deduplicate windows map-side, emitting known duplicates with null `bytes`.

    Windows in skewed buckets are buffered up to a size limit to match duplicates in later batches.
    """
    buffered = []
    for batch in batches:
        skewed_anchors = np.unique(batch["crowded"].flatten().to_numpy())
        for new_runs in _iter_candidate_runs(batch, depth):
            runs = pa.concat_tables([*buffered, new_runs])
            first_mask, repeat_mask = first_and_repeat_masks(runs, depth)
            yield slice_runs(runs, *mask_to_spans(repeat_mask), None)
            unresolved = slice_runs(runs, *mask_to_spans(first_mask), depth)
            skewed_buckets = np.concatenate(
                [skewed_anchors, *[table["bucket"].to_numpy() for table in buffered]]
            )
            is_skewed = np.isin(unresolved["bucket"].to_numpy(), skewed_buckets)
            yield unresolved.filter(~is_skewed)
            buffered = [unresolved.filter(is_skewed)] if is_skewed.any() else []
            if buffered and buffered[0].nbytes > _HELD_BYTES:
                yield from _split_into_single_windows(buffered.pop(), depth)
    for runs in buffered:
        yield from _split_into_single_windows(runs, depth)


def _split_into_single_windows(runs: pa.Table, depth: int) -> Iterator[pa.Table]:
    """Yield one run per window, with a null `bucket` so that it is partitioned by content hash."""
    _, offsets = get_run_bytes(runs)
    windows = concat_ranges(offsets[:-1], runs["n_windows"].to_numpy())
    for batch_start in range(0, len(windows), _SINGLE_WINDOWS_PER_BATCH):
        starts = windows[batch_start : batch_start + _SINGLE_WINDOWS_PER_BATCH]
        window_runs = slice_runs(
            runs, starts, np.ones_like(starts), depth
        ).drop_columns("bucket")
        yield window_runs.append_column("bucket", pa.nulls(len(starts), pa.int64()))


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.Table]:
    """Yield the duplicate spans in batches of runs, which must be sorted by bucket."""
    buffered = []
    for batch in batches:
        table = pa.table(batch.columns, names=batch.column_names)
        yield table.filter(table["bytes"].is_null())
        if len(new_runs := table.drop_null()):
            runs = pa.concat_tables([*buffered, new_runs], promote_options="permissive")
            first_mask, repeat_mask = first_and_repeat_masks(runs, depth)
            yield slice_runs(runs, *mask_to_spans(repeat_mask), None)
            # The last bucket may continue in the next batch; carry over only its first occurrences.
            buckets, (_, offsets) = runs["bucket"].to_numpy(), get_run_bytes(runs)
            first_mask[: offsets[np.searchsorted(buckets, buckets[-1])]] = False
            buffered = [slice_runs(runs, *mask_to_spans(first_mask), depth)]


def _cut(document: dict) -> dict:
    """Remove `spans` from `text`, skipping spans from other ids with the same `row_key`."""
    text = document["text"]
    removed = []
    kept = []
    cursor = 0
    for doc_rank, start, end in sorted(document["spans"] or []):
        if doc_rank != document["doc_rank"]:
            continue
        if start > cursor or not removed:
            kept.append(text[cursor:start])
            removed.append({"start": start})
        removed[-1]["end"] = cursor = max(cursor, end)
    kept.append(text[cursor:])
    return document | {"n_bytes": len(text), "removed": removed, "kept": b"".join(kept)}
