"""Near-duplicate document detection using 64-bit SimHash fingerprints.

Fingerprints are split into blocks. Two that differ in at most `d` bits differ in at most `d` blocks,
so they share at least one of the join keys formed by omitting `d` blocks (Manku et al., 2007).
Candidate pairs are then verified by Hamming distance. Fingerprints are deduplicated before the join.
Buckets that are still oversized are split the same way on the bits omitted from their key, which
bounds the comparisons per fingerprint without missing any pair.
"""

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, xxhash64

from wavewarden.llm.batches import map_batches
from wavewarden.llm.components import find_connected_components
from wavewarden.llm.corpus import (
    DOCUMENT_KEYS,
    with_document_keys,
    stage_to_scratch,
    text_or_empty,
)
from wavewarden.llm.words import shingle_hashes

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Omitting two of six blocks gives 15 keys of at least 42 bits, so unrelated texts rarely collide
# in a corpus of fewer than a trillion documents.
BLOCKS = 6
# Larger buckets are split. With the defaults, two re-splits leave ten free bits: at most 1024 rows.
BUCKET_ROWS = 1024

_HASHES_PER_COUNT = 60_000
# The value of each bit in a signed 64-bit integer.
_BIT_MASKS = [2**position for position in range(63)] + [-(2**63)]
# A bucket contains the fingerprints where `fingerprint & mask == key`.
_BUCKET_KEYS = ["key", "mask"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    n_blocks: int = BLOCKS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the minimum id in the connected component.

    Produces one row per input row; other columns are ignored. Texts with no words, including nulls,
    have fingerprint zero and are matched like any other. Rows are matched by text, never by id.
    Null ids are ignored, so `component_id` is null only if every id in the group is null.
    """
    groups = stage_to_scratch(_groups(docs, shingle_words, max_distance, n_blocks))
    component_ids = stage_to_scratch(
        groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return groups.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    n_blocks: int = BLOCKS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the lowest id is kept, with null ids ordered last. Ties are broken by the lowest
    hash of the text and row, so exact duplicate rows are also reduced to one.
    """
    groups = _groups(docs, shingle_words, max_distance, n_blocks)
    canonical_keys = groups.groupBy("root").agg(
        F.min(struct(*DOCUMENT_KEYS)).alias("keeper")
    )
    keyed_docs = with_document_keys(docs).withColumn(
        "tie", xxhash64(col("row").cast("string"))
    )
    # Spark also applies this window group limit before the shuffle, so duplicate rows cause no skew.
    row_number = F.row_number().over(Window.partitionBy(*DOCUMENT_KEYS).orderBy("tie"))
    deduped = keyed_docs.withColumn("copy", row_number).filter("copy = 1")
    return deduped.join(canonical_keys.select("keeper.*"), DOCUMENT_KEYS).select(
        "row.*"
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in more than half of the shingle hashes.

    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    hashes = shingle_hashes(words, min(shingle_words, len(words)))
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    n_blocks: int,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return the pairs `a < b` of `fingerprint` values within Hamming distance `max_distance`.

    A pair appears once for each bucket it shares in `build_candidate_buckets`.
    """
    buckets = build_candidate_buckets(fingerprints, max_distance, n_blocks, bucket_rows)
    candidates = buckets.join(
        buckets.withColumnRenamed("a", "b").hint("merge"), _BUCKET_KEYS
    )
    return candidates.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )


def build_candidate_buckets(
    fingerprints: DataFrame,
    max_distance: int,
    n_blocks: int,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Bucket fingerprints `a` by `key` and `mask` so every near-duplicate pair shares a bucket.

    Each bucket has 2 to `bucket_rows` rows, or more only if all its pairs are within `max_distance`.
    """
    if not 0 <= max_distance < n_blocks <= 64:
        raise ValueError("blocks must be more than max_distance, and at most 64")
    needs_split = expr(f"count > {bucket_rows} AND bit_count(~mask) > {max_distance}")
    pending = fingerprints.selectExpr("fingerprint AS a", "0L AS mask").distinct()
    masks, finalized = [0], []
    while masks:
        rows = _split_buckets(
            pending, masks, max_distance, max_distance + 1 if finalized else n_blocks
        )
        sizes = stage_to_scratch(
            rows.groupBy(*_BUCKET_KEYS).count().filter("count > 1")
        )
        rows = stage_to_scratch(rows.join(sizes, _BUCKET_KEYS))
        finalized.append(rows.filter(~needs_split).drop("count"))
        pending = rows.filter(needs_split)
        masks = [
            mask
            for (mask,) in sizes.filter(needs_split).select("mask").distinct().collect()
        ]
    return reduce(DataFrame.union, finalized)


def _split_buckets(
    rows: DataFrame, masks: list[int], max_distance: int, n_blocks: int
) -> DataFrame:
    """Split buckets by dividing the bits outside each row's mask into `n_blocks` blocks.

    Emits one row for each way of extending the mask with all but `max_distance` of those blocks.
    """

    def refine_mask(mask: int) -> list[int]:
        free_bits = [bit for bit in _BIT_MASKS if not mask & bit]
        block_masks = [sum(free_bits[block::n_blocks]) for block in range(n_blocks)]
        return [
            mask + sum(subset)
            for subset in combinations(block_masks, n_blocks - max_distance)
        ]

    map_entries = (
        f"{mask}L, array({', '.join(f'{refined}L' for refined in refine_mask(mask))})"
        for mask in masks
    )
    exploded = rows.selectExpr(
        "a", f"explode(map({', '.join(map_entries)})[mask]) AS mask"
    )
    return exploded.selectExpr("a", "a & mask AS key", "mask")


def _groups(
    docs: DataFrame, shingle_words: int, max_distance: int, n_blocks: int
) -> DataFrame:
    """Return each row's keys, fingerprint and `root`, the minimum fingerprint in its group."""

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return batch.append_column("fingerprint", pa.array(fingerprints, pa.int64()))

    text = text_or_empty("row.text").cast("binary").alias("text")
    texts = with_document_keys(docs).select("row.doc_id", *DOCUMENT_KEYS, text)
    schema = "doc_id long, doc_rank long, row_key long, fingerprint long"
    fingerprints = stage_to_scratch(map_batches(texts, fingerprint_batch, schema))
    roots = find_connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance, n_blocks)
    )
    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))
