"""Report queries that run the corpus operators on a table directory. Each takes `(spark, data_dir)`.

The tables are `documents` (doc_id, text), `benchmark` (item_id, text) and `pages` (page_id, url,
html). Rewritten texts and token ids are reported as SHA-256 digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from wavewarden.llm import quality
from wavewarden.llm.bpe import ByteBpe
from wavewarden.llm.corpus import read_corpus, stage_to_scratch
from wavewarden.llm.decontamination import contamination_report
from wavewarden.llm.digests import token_digests
from wavewarden.llm.html_extraction import extract_main_text
from wavewarden.llm.line_dedup import dedupe_lines
from wavewarden.llm.lm_scoring import score_documents
from wavewarden.llm.simhash import near_duplicate_groups
from wavewarden.llm.suffix_dedup import remove_repeats


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir, "documents")
    return token_digests(docs, ByteBpe.from_ranks()).drop("token_ids")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's 5-word shingles."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of deduplicating passages of at least 100 bytes."""
    return remove_repeats(read_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of deduplicating lines found in three or more documents."""
    return dedupe_lines(read_corpus(spark, data_dir, "documents")).selectExpr(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(row.text, ''), 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and current policies."""
    ledger = stage_to_scratch(
        quality.build_ledger(read_corpus(spark, data_dir, "documents"))
    )
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(ledger.failed_bits)).alias("base_failed"),
        quality.CURRENT_POLICY.keeps(ledger.failed_bits).alias("kept"),
        "failed_bits",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words recovered by disabling each rule in each policy version."""
    return quality.compute_ablations(
        quality.build_ledger(read_corpus(spark, data_dir, "documents"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on a 6/7 split of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_corpus(spark, data_dir, "documents"), held_out)
