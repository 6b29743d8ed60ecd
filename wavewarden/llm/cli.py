"""Corpus CLI: each command reads Parquet tables and writes one to a new `output` directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql.functions import expr

from wavewarden.cli import run_command
from wavewarden.llm import (
    bpe,
    chat,
    decontamination,
    licenses,
    line_dedup,
    lm_scoring,
    quality,
    simhash,
    suffix_dedup,
)
from wavewarden.llm.html_extraction import extract_main_text


def extract_html(spark, pages: str, output: str):
    """Extract the main text of web pages."""
    extract_main_text(spark.read.parquet(pages)).write.parquet(output)


def quality_ledger(spark, docs: str, output: str):
    """Compute document quality metrics and record which rules each document fails."""
    quality.build_ledger(spark.read.parquet(docs)).write.parquet(output)


def quality_ablations(spark, ledger: str, output: str):
    """From a stored ledger, report what each rule removes under each policy version."""
    quality.compute_ablations(spark.read.parquet(ledger)).write.parquet(output)


def filter_quality(spark, docs: str, output: str, policy: int = max(quality.POLICIES)):
    """Keep documents that pass the given version of the quality policy."""
    quality.filter_by_policy(
        spark.read.parquet(docs), quality.POLICIES[policy]
    ).write.parquet(output)


def dedupe_lines(
    spark,
    docs: str,
    index: str,
    delivery: str,
    output: str,
    batches: int = 1,
    min_documents: int = line_dedup.MIN_DOCUMENTS,
):
    """Add a named delivery to a line index, then remove its lines that are frequent so far."""
    docs_df = spark.read.parquet(docs)
    line_index = line_dedup.LineIndex(spark, index)
    line_index.add(delivery, docs_df, batches)
    line_index.clean(docs_df, min_documents).select("row.*").write.parquet(output)


def dedupe_documents(
    spark,
    docs: str,
    output: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
):
    """Keep one document from each cluster of near duplicates."""
    docs_df = spark.read.parquet(docs)
    simhash.drop_near_duplicates(docs_df, shingle_words, max_distance).write.parquet(
        output
    )


def dedupe_passages(
    spark, docs: str, output: str, min_bytes: int = suffix_dedup.MIN_BYTES
):
    """Remove duplicate passages, keeping the first occurrence in the corpus."""
    deduplicated_df = suffix_dedup.remove_repeats(spark.read.parquet(docs), min_bytes)
    deduplicated_df.drop("kept").write.parquet(output)


def decontaminate(
    spark,
    docs: str,
    benchmark: str,
    output: str,
    min_containment: float = decontamination.MIN_CONTAINMENT,
):
    """Drop documents that contain a benchmark item."""
    tables = map(spark.read.parquet, (docs, benchmark))
    clean_df = decontamination.drop_contaminated(
        *tables, min_containment=min_containment
    )
    clean_df.write.parquet(output)


def score(
    spark,
    docs: str,
    output: str,
    model: lm_scoring.ModelSettings,
    held_out: str = "false",
):
    """Train a language model, excluding rows matching SQL predicate `held_out`; score all rows."""
    scores_df = lm_scoring.score_documents(
        spark.read.parquet(docs), expr(held_out), model
    )
    scores_df.write.parquet(output)


def scan_licenses(
    spark, files: str, output: str, min_similarity: float = licenses.MIN_SIMILARITY
):
    """Detect the license that applies to each file."""
    licenses_df = licenses.scan_licenses(
        spark.read.parquet(files), min_similarity=min_similarity
    )
    licenses_df.write.parquet(output)


def encode(spark, docs: str, output: str, ranks: str | None = None):
    """Encode text as token ids with offsets."""
    bpe.encode(spark.read.parquet(docs), bpe.ByteBpe.from_ranks(ranks)).write.parquet(
        output
    )


def decode(spark, tokens: str, output: str, ranks: str | None = None):
    """Decode token ids back to text."""
    bpe.decode(spark.read.parquet(tokens), bpe.ByteBpe.from_ranks(ranks)).write.parquet(
        output
    )


def format_chats(
    spark,
    turns: str,
    output: str,
    ranks: str | None = None,
    tree_tokens: int = chat.TREE_TOKENS,
):
    """Pack conversations into token prefix trees."""
    turns_df = spark.read.parquet(turns)
    tokenizer = bpe.ByteBpe.from_ranks(ranks)
    chat.format_conversations(turns_df, tokenizer, tree_tokens).write.parquet(output)


_COMMANDS = (
    extract_html,
    quality_ledger,
    quality_ablations,
    filter_quality,
    dedupe_lines,
    dedupe_documents,
    dedupe_passages,
    decontaminate,
    score,
    scan_licenses,
    encode,
    decode,
    format_chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "wavewarden.llm", description="Corpus preparation on Spark."
    )
    run_command(parser, _COMMANDS, argv)
