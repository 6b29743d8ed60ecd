"""Detect each file's licence from its header or the nearest licence file in or above its folder.

Headers and licence files are converted to sparse TF-IDF vectors of unigrams and bigrams, then
joined to the templates on term. Terms used by fewer licences get higher weights. Headers are
deduplicated before scoring. Inheritance joins the ancestors of each distinct folder to the folders
that have a licence file, so the files of a large folder are never collected into one group.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    first,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    sqrt,
    unhex,
    when,
)

from wavewarden.llm.corpus import stage_to_scratch, text_or_empty
from wavewarden.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from wavewarden.llm.words import let, build_shingles
from wavewarden.session import task_count
from wavewarden.sources.tables import create_local_dataframe

MIN_SIMILARITY = 0.6
# The SPDX value for a licence that is present but could not be identified.
UNKNOWN = "NOASSERTION"
# Template vectors are broadcast. This limit is several times the size of the full SPDX list.
MAX_TEMPLATE_CHARS = 20_000_000

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
# Keywords that mark a passage as a header, regardless of its position in the file.
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|permission|distribut|released|\bCC[0 -]"
)
# A header can be a sentence, a paragraph within a comment, or a whole comment.
_PASSAGE_BREAK_PATTERNS = (r"\n|(?<=[.;])\s", r"\n[^\p{L}\p{N}\n]*\n", r"\n[ \t\r]*\n")
_TERM_PATTERN = r"\d+\.\d+|[\p{L}\p{N}]+"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each file, given its `doc_id`, `path` and `text`.

    `templates` are (licence, text) pairs. Returns `doc_id`, `path`, `license`, `basis` (`header`,
    `license_file` or `inherited`), `evidence_path` (the file that matched) and cosine `similarity`.
    The last four are null if no licence applies. An unmatched licence file gets `NOASSERTION`,
    which is inherited like any other licence. Among multiple matches in a file or folder, the
    highest matching weight is selected, with ties broken by licence name descending. "All rights
    reserved" applies only if a file has no other match.

    Returns one row per input row regardless of id; other columns are ignored. Null text is treated
    as empty. Files with a null path are excluded from inheritance. Redundant slashes are ignored.
    """
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    folder_segments = array_remove(split(regexp_replace("path", "[^/]*$", ""), "/"), "")
    staged_files = stage_to_scratch(
        files.select(
            "doc_id",
            "path",
            monotonically_increasing_id().alias("row"),
            array_join(folder_segments, "/").alias("folder"),
            is_license_file.alias("is_license_file"),
            _extract_legal_passages(text_or_empty("text"), is_license_file).alias(
                "passages"
            ),
        )
    )
    passages = staged_files.select("row", explode("passages").alias("text"))
    passages = passages.withColumn("passage", unhex(sha2("text", 256)))
    matches = stage_to_scratch(
        _match_templates(passages, templates).filter(f"similarity >= {min_similarity}")
    )
    match_expr = (
        f"struct(license != '{RIGHTS_RESERVED}' AS grants, weight, license, similarity)"
    )
    best_matches = (
        passages.join(matches, "passage")
        .groupBy("row")
        .agg(expr(f"max({match_expr}) AS own"))
    )
    unknown_expr = f"struct(false AS grants, 0D AS weight, '{UNKNOWN}' AS license, 0D AS similarity)"
    scored_files = stage_to_scratch(
        staged_files.drop("passages")
        .join(best_matches, "row", "left")
        .withColumn(
            "own", expr(f"if(is_license_file, coalesce(own, {unknown_expr}), own)")
        )
    )
    return scored_files.join(
        stage_to_scratch(_nearest_license_files(scored_files)), "folder", "left"
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(own.license, nearest.own.license) AS license",
        """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
            WHEN nearest IS NOT NULL THEN 'inherited' END AS basis""",
        "if(own IS NULL, nearest.path, path) AS evidence_path",
        "coalesce(own.similarity, nearest.own.similarity) AS similarity",
    )


def _extract_legal_passages(text: Column, is_license_file: Column) -> Column:
    """Extract passages containing legal keywords, plus the full text for licence files."""
    passages = array_distinct(
        concat(*[split(text, pattern) for pattern in _PASSAGE_BREAK_PATTERNS])
    )
    headers = F.filter(passages, lambda passage: passage.rlike(_LEGAL_KEYWORD_PATTERN))
    with_full_text = when(is_license_file, array_union(headers, array(text)))
    return with_full_text.when(text.rlike(_LEGAL_KEYWORD_PATTERN), headers)


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    text = replace(lower("text"), lit("licence"), lit("license"))
    words = regexp_extract_all(text, lit(_TERM_PATTERN), 0)
    terms = let(words, lambda words: concat(words, build_shingles(words, 2)))
    exploded = texts.select(*keys, explode(terms).alias("term"))
    return exploded.groupBy(*keys, "term").agg(expr("1 + ln(count(*)) AS tf"))


def _idf(n_licenses: int, doc_freq: Column) -> Column:
    return lit(math.log(n_licenses + 1) + 0.5) - log(doc_freq + 1)


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of `term`, licence count (`used_by`) and L2-normalised `postings`."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"templates must not exceed {MAX_TEMPLATE_CHARS} characters")
    rows = [
        {"template": template_id, "license": license_id, "text": text}
        for template_id, (license_id, text) in enumerate(templates)
    ]
    texts = create_local_dataframe(
        spark, "template int, license string, text string", rows
    ).coalesce(1)
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * _idf(len(dict(templates)), col("used_by"))
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return stage_to_scratch(
        _term_frequencies(texts, "template", "license")
        .withColumn("used_by", doc_freq)
        .withColumn("unit", weight / norm)
        .groupBy("term", "used_by")
        .agg(expr("collect_list(struct(template, license, unit)) AS postings"))
    )


def _match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the closest `license`, its `similarity` and `weight` for each distinct `passage`."""
    template_index = _build_template_index(passages.sparkSession, templates)
    distinct_passages = stage_to_scratch(
        passages.groupBy("passage").agg(first("text").alias("text"))
    )
    # Passages are small in bytes but explode into many terms, so Spark would allocate too few
    # tasks. All later grouping keys include `passage`, so the aggregations reuse this shuffle.
    distinct_passages = distinct_passages.repartition(
        task_count(passages.sparkSession), "passage"
    )
    weight = col("tf") * _idf(len(dict(templates)), coalesce("used_by", lit(0)))
    vectors = (
        _term_frequencies(distinct_passages, "passage")
        .join(broadcast(template_index.drop("postings")), "term", "left")
        .withColumn("weight", weight)
        .groupBy("passage")
        .agg(
            expr("sqrt(sum(weight * weight)) AS norm"),
            expr(
                "collect_list(struct(term, weight)) FILTER (WHERE used_by > 0) AS known"
            ),
        )
    )
    # Round so that equal vectors tie regardless of floating-point summation order.
    return (
        vectors.selectExpr("passage", "norm", "inline(known)")
        .join(broadcast(template_index), "term")
        .selectExpr("passage", "norm", "weight", "inline(postings)")
        .groupBy("passage", "template", "license")
        .agg(
            expr("round(sum(weight * unit / norm), 9) AS similarity"),
            expr("round(sum(weight * unit), 9) AS weight"),
        )
        .groupBy("passage")
        .agg(expr("max(struct(similarity, weight, license)) AS best"))
        .select("passage", "best.*")
    )


def _nearest_license_files(scored_files: DataFrame) -> DataFrame:
    """Return the path and match of the `nearest` licence file in or above each `folder`, if any."""
    licensed_folders = stage_to_scratch(
        scored_files.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(expr("max(struct(own, path)) AS file"))
    )
    ancestors_expr = (
        "transform(sequence(0, size(steps)), n -> array_join(slice(steps, 1, n), '/'))"
    )
    return (
        scored_files.select("folder")
        .filter("folder IS NOT NULL")
        .distinct()
        .selectExpr("folder", "array_remove(split(folder, '/'), '') AS steps")
        .selectExpr("folder", f"posexplode({ancestors_expr}) AS (depth, ancestor)")
        .join(licensed_folders, "ancestor")
        .groupBy("folder")
        .agg(expr("max_by(file, depth) AS nearest"))
    )
