"""Detect benchmark contamination in documents using MinHash containment search.

An item is *contained* in a document that has a given fraction of its distinct word shingles.
Jaccard similarity is unsuitable, since it approaches zero for a short item in a long text. Instead,
each of an item's MinHash values is among a document's shingle hashes with a probability equal to
containment.

1. Bucket items by size and build bottom-k MinHash sketches. Each bucket's k is slightly more than
   the number of shingles that its largest item may miss, so there are no false negatives.
2. Scan the corpus once, keeping the shingle hashes that pass a Bloom filter of all sketches.
3. Join these hashes with the sketches, and prune pairs with too few hits for the item's size.
4. Verify the remaining pairs on the actual shingles, shingling each document only once.

Only the Bloom filter is broadcast, and its size is capped. Only candidate texts are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from wavewarden.llm.batches import lengths_to_offsets, map_batches, map_partitions
from wavewarden.llm.corpus import (
    DOCUMENT_KEYS,
    with_document_keys,
    stage_to_scratch,
    text_or_empty,
)
from wavewarden.llm.words import (
    ascii_lower,
    iter_shingles,
    shingle_hashes,
    build_shingles,
    split_words,
)
from wavewarden.scratch import broadcast_if_small
from wavewarden.session import task_count

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

_SPARE_SKETCH_VALUES = 2
# 32 MB. An overfull filter sends more false positives to the join, but never loses a match.
_MAX_FILTER_CELLS = 2**22
_FILTER_CELLS_PER_VALUE = 16
# The high bits of a hash select a cell, and the low 24 bits select four bits within it.
_FILTER_SHIFTS, _CELL_SHIFT = (0, 6, 12, 18), 24


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return each matching (`doc_id`, `item_id`) with its exact `containment` and document keys.

    ASCII letters are lowercased. Documents and items that are null or shorter than one shingle
    never match. Duplicate rows produce one pair, null ids are preserved, and other columns are
    ignored.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")

    shingles = array_distinct(
        build_shingles(split_words(ascii_lower(col("text"))), shingle_words)
    )
    all_items = benchmark.select("item_id", text_or_empty("text").alias("text"))
    all_items = all_items.withColumn("item", unhex(sha2("text", 256)))
    items = stage_to_scratch(
        all_items.drop("item_id").distinct().withColumn("shingles", shingles)
    )
    sketches = stage_to_scratch(_build_item_sketches(items, min_containment))
    candidate_docs = stage_to_scratch(
        _find_candidate_docs(docs, _build_bloom_filter(sketches), shingle_words)
    )
    candidate_pairs = (
        candidate_docs.select(
            "doc_id", *DOCUMENT_KEYS, explode(array_distinct("hashes")).alias("hash")
        )
        .join(sketches, "hash")
        .groupBy("doc_id", *DOCUMENT_KEYS, "item", "min_hits")
        .count()
        .filter("count >= min_hits")
        .select("doc_id", *DOCUMENT_KEYS, "item")
    )
    return (
        _compute_exact_containment(
            candidate_pairs.join(items.drop("shingles"), "item"),
            candidate_docs,
            shingle_words,
        )
        .join(all_items.select("item", "item_id").distinct(), "item")
        .groupBy("doc_id", "item_id", *DOCUMENT_KEYS)
        .agg(F.max("share").alias("containment"))
        .filter(col("containment") >= min_containment)
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the highest `containment` (or 0) per row.

    `best_item` is the item with that containment, with ties broken by lowest id. See
    `find_contained_items` for options and edge cases.
    """
    matches = stage_to_scratch(
        find_contained_items(docs, benchmark, **options)
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            expr("count(*) AS n_items"),
            expr("max(containment) AS containment"),
            expr(
                "min_by(item_id, (-containment, isnull(item_id), item_id)) AS best_item"
            ),
        )
    )
    joined = (
        with_document_keys(docs)
        .select("row.doc_id", *DOCUMENT_KEYS)
        .join(matches, DOCUMENT_KEYS, "left")
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(containment, 0) AS containment",
        "best_item",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows matched by `find_contained_items`, preserving all input columns."""
    matches = stage_to_scratch(
        find_contained_items(docs, benchmark, **options).select(*DOCUMENT_KEYS)
    )
    return (
        with_document_keys(docs)
        .join(broadcast_if_small(matches), DOCUMENT_KEYS, "left_anti")
        .select("row.*")
    )


def _build_item_sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """Return one row per item and sketch hash, with the minimum hits required for a match."""

    def max_misses(size: Column) -> Column:
        return size - greatest(ceil(size * min_containment - 1e-6), lit(1))

    hashes = items.select(
        "item", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    ).select("item", "size", xxhash64("shingle").alias("hash"))
    # Rank common shingles last, so a document with one is not paired with every item sharing it.
    hash_counts = hashes.groupBy("hash").agg(count("*").alias("n_items"))
    rank = row_number().over(Window.partitionBy("item").orderBy("n_items", "hash"))
    size_bucket = F.pow(2, ceil(log2("size"))).cast("long")
    sketch_size = least("size", max_misses(size_bucket) + _SPARE_SKETCH_VALUES)
    ranked = hashes.join(hash_counts, "hash").withColumn("rank", rank)
    min_hits = (sketch_size - max_misses(col("size"))).alias("min_hits")
    return ranked.filter(col("rank") <= sketch_size).select("item", "hash", min_hits)


def _build_bloom_filter(sketches: DataFrame) -> np.ndarray:
    target_cells = _FILTER_CELLS_PER_VALUE * sketches.count()
    cells = np.zeros(min(2 ** target_cells.bit_length(), _MAX_FILTER_CELLS), np.int64)
    bits = " | ".join(
        f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    cell_masks = sketches.groupBy(
        expr(f"(hash >> {_CELL_SHIFT}) & {len(cells) - 1} AS cell")
    )
    cell_masks = cell_masks.agg(expr(f"bit_or({bits}) AS bits")).toArrow()
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _find_candidate_docs(
    docs: DataFrame, bloom_filter: np.ndarray, shingle_words: int
) -> DataFrame:
    """Return distinct documents with Bloom filter hits, with their text and matching `hashes`."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_filter(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        doc_hashes = [
            shingle_hashes(text.lower().split(), shingle_words) for text in texts
        ]
        hashes = np.concatenate(doc_hashes)
        cells = broadcast_filter.value
        cell_masks = cells[(hashes >> _CELL_SHIFT) & (len(cells) - 1)]
        hits = np.flatnonzero(cell_masks)
        for shift in _FILTER_SHIFTS:
            hits = hits[(cell_masks[hits] >> ((hashes[hits] >> shift) & 63)) & 1 == 1]
        offsets = np.searchsorted(
            hits, lengths_to_offsets(np.array([len(h) for h in doc_hashes]))
        )
        matches = pa.ListArray.from_arrays(offsets, hashes[hits])
        return batch.append_column("hashes", matches).filter(
            pc.greater(matches.value_lengths(), 0)
        )

    texts = with_document_keys(docs).select(
        "row.doc_id", *DOCUMENT_KEYS, text_or_empty("row.text").alias("text")
    )
    schema = "doc_id long, doc_rank long, row_key long, text string, hashes array<long>"
    return map_batches(texts, probe_filter, schema).dropDuplicates(DOCUMENT_KEYS)


def _compute_exact_containment(
    pairs: DataFrame, candidate_docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute `share` for each pair: the fraction of the item's shingles found in the document.

    Each document's text is sorted directly before its pairs instead of being joined to each one, so
    a document containing a whole benchmark costs the sum of both sizes rather than their product.
    """

    def build_shingle_set(text: bytes) -> set[bytes]:
        return set(iter_shingles(text.lower().split(), shingle_words))

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_text, doc_set = b"", set()
        for batch in batches:
            item_mask, scores = batch["item"].is_valid(), []
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            for is_item, text in zip(item_mask.to_pylist(), texts):
                if is_item:
                    doc_set = doc_set or build_shingle_set(doc_text)
                    item_set = build_shingle_set(text)
                    scores.append(len(item_set & doc_set) / len(item_set))
                else:
                    doc_text, doc_set = text, set()
            yield batch.filter(item_mask).append_column(
                "share", pa.array(scores, pa.float64())
            )

    sorted_df = (
        pairs.unionByName(
            candidate_docs.select(*DOCUMENT_KEYS, "text"), allowMissingColumns=True
        )
        .repartition(task_count(pairs.sparkSession), *DOCUMENT_KEYS)
        .sortWithinPartitions(*DOCUMENT_KEYS, asc_nulls_first("item"))
    )
    schema = "doc_id long, doc_rank long, row_key long, item binary, share double"
    return map_partitions(sorted_df, verify_pairs, schema)
