"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, tokenize.

Each stage takes the previous stage's output and `sf_dir`, the input table directory. All stages
except the last preserve the input schema. See each operator for its null and duplicate handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wavewarden.llm.bpe import ByteBpe
from wavewarden.llm.corpus import read_corpus, stage_to_scratch
from wavewarden.llm.decontamination import drop_contaminated
from wavewarden.llm.digests import token_digests
from wavewarden.llm.line_dedup import dedupe_lines
from wavewarden.llm.quality import filter_by_policy
from wavewarden.llm.simhash import drop_near_duplicates
from wavewarden.session import create_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return filter_by_policy(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents, keeping every row even if its text becomes empty.

    If there is an integer `n_chars` column, it is recomputed for modified texts.
    """
    cleaned = dedupe_lines(docs)
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        n_chars = expr("if(n_dropped > 0, length(row.text), row.n_chars)")
        cleaned = cleaned.withColumn("row", col("row").withField("n_chars", n_chars))
    return cleaned.select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact and near duplicates, choosing the lowest ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and of the decoded text."""
    return token_digests(docs, ByteBpe.from_ranks())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_scratch(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the tokens")
    options = parser.parse_args()
    run(create_session(), options.data).write.parquet(options.output)
