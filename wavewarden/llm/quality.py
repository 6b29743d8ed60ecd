"""Document quality rules, recorded in a ledger of metrics and failure bitmasks.

Texts are scanned once to build the ledger. Policies, policy version comparisons and ablations
are then bitwise operations on `failed_bits` and never reread the text.
Only built-in column functions are used, and computing the metrics requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_count,
    bitwise_not,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wavewarden.llm.corpus import text_or_empty
from wavewarden.llm.words import WORD_PATTERN, let, split_words

REPEAT_WINDOW = 8

# Failure conditions. A rule's position is its bit in stored ledgers, so only append new rules.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "mostly_repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "hardly_any_letters": "100 * n_letters < 30 * word_chars",
    "some_symbols": "100 * n_symbols > 10 * n_words",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "short_lines": "n_words < 3 * n_lines",
}


def rule_bitmask(*rules: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any `fatal` rule or more than `tolerated` of the `minor` rules."""

    fatal: int
    minor: int = 0
    tolerated: int = 1

    def keeps(self, failed_bits: Column) -> Column:
        minor_failures = bit_count(failed_bits.bitwiseAND(self.minor))
        return (failed_bits.bitwiseAND(self.fatal) == 0) & (
            minor_failures <= self.tolerated
        )


_BASE_RULES = rule_bitmask("too_short", "repeated_passages")
_JUNK_RULES = rule_bitmask(
    "many_symbols", "shouting", "mostly_repeated_lines", "hardly_any_letters"
)
_MINOR_RULES = rule_bitmask(
    "some_symbols",
    "some_repeated_lines",
    "few_letters",
    "odd_word_length",
    "short_lines",
)
# Published versions are immutable, so any earlier selection can be reproduced from its ledger.
POLICIES = {
    1: QualityPolicy(_BASE_RULES),
    2: QualityPolicy(_BASE_RULES | _JUNK_RULES, _MINOR_RULES),
}
BASE_POLICY = POLICIES[1]
CURRENT_POLICY = POLICIES[2]


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the text metrics, and `failed_bits`, a bitmask of the failed rules.

    Produces one row per input row regardless of id; other columns are ignored. Null or empty text
    has all metrics equal to zero and fails only `too_short`.
    """
    return _evaluate_rules(docs, col("doc_id"))


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass `policy`, with all columns. Only each row's text is evaluated."""
    ledger = _evaluate_rules(docs, struct("*").alias("row"))
    return ledger.filter(policy.keeps(col("failed_bits"))).select("row.*")


def compute_ablations(
    ledger: DataFrame, policies: dict[int, QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure each rule's impact on each policy version. An empty ledger returns no rows.

    `n_kept` counts documents that pass the policy and `n_failed` those that fail the rule.
    `n_rescued` and `words_rescued` count the additional documents and words kept without the rule.
    `always_with` and `ever_with` are the bitwise AND and OR of `failed_bits` over the documents
    that fail the rule, or null if there are none.
    """
    failed_bits = col("failed_bits")
    rule_mask = expr("shiftleft(1L, bit)")
    patterns = ledger.groupBy(failed_bits).agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )
    policy_results = [
        struct(
            lit(version).alias("version"),
            policy.keeps(failed_bits).alias("kept"),
            policy.keeps(failed_bits.bitwiseAND(bitwise_not(rule_mask))).alias(
                "kept_without"
            ),
            (failed_bits.bitwiseAND(rule_mask) != 0).alias("failed"),
        )
        for version, policy in policies.items()
    ]
    return (
        patterns.select("*", posexplode(lit(list(RULES))).alias("bit", "rule"))
        .select("*", inline(array(*policy_results)))
        .groupBy("version", "bit", "rule")
        .agg(
            expr("sum(if(kept, n, 0)) AS n_kept"),
            expr("sum(if(failed, n, 0)) AS n_failed"),
            expr("sum(if(kept_without AND NOT kept, n, 0)) AS n_rescued"),
            expr("sum(if(kept_without AND NOT kept, words, 0)) AS words_rescued"),
            expr("bit_and(failed_bits) FILTER (WHERE failed) AS always_with"),
            expr("bit_or(failed_bits) FILTER (WHERE failed) AS ever_with"),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    text = text_or_empty("text")
    metrics = let(split_words(text), lambda words: _text_metrics(text, words))
    # The generator blocks predicate pushdown, so filtering on a rule never recomputes the metrics.
    metrics_df = docs.select(passthrough_col, inline_outer(array(metrics)))
    bit_exprs = [
        f"if({condition}, {rule_bitmask(rule)}L, 0L)"
        for rule, condition in RULES.items()
    ]
    return metrics_df.withColumn("failed_bits", expr(" | ".join(bit_exprs)))


def _text_metrics(text: Column, words: Column) -> Column:
    def compute_metrics(parts: Column) -> Column:
        n_non_letters = regexp_count(parts.rest, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]"))
        counts = {
            "n_words": size(words),
            "word_chars": parts.word_chars,
            "n_symbols": regexp_count(parts.rest, lit("[#*$%&|<>]")),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": let(
                _window_hashes(words), lambda h: _count_words_in_repeats(words, h)
            ),
            "n_lines": size(parts.lines),
            "n_letters": parts.word_chars - n_non_letters,
            "n_capitals": regexp_count(parts.rest, lit(r"\p{Lu}")),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    parts = struct(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        length(array_join(words, "")).alias("word_chars"),
        # Strip lowercase letters and spaces: they are most of the text and no regex counts them.
        regexp_replace(text, r"[\p{Ll} ]+", "").alias("rest"),
    )
    return let(parts, compute_metrics)


def _window_hashes(words: Column) -> Column:
    """Compute a 32-bit hash of each sliding window of words from the hashes of its two halves."""

    def widen_windows(hashes: Column, step: int) -> Column:
        def hash_pairs(arr: Column) -> Column:
            return zip_with(
                arr, F.slice(arr, step + 1, size(arr)), lambda a, b: F.hash(a, b)
            )

        return let(hashes, hash_pairs)

    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes, width = widen_windows(hashes, step), width + step
    return F.slice(hashes, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))


def _count_words_in_repeats(words: Column, hashes: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    `hashes` only select candidate windows; their words are then compared to rule out collisions.
    """

    def materialize_window(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(2**31 - 1).cast("int")
        window = concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )
        return struct(window.alias("words"), start.alias("start"))

    def count_covered(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    packed_hashes = transform(
        hashes, lambda h, i: shiftleft(h.cast("long"), 32).bitwiseOR(i)
    )
    candidates = _find_duplicate_entries(
        packed_hashes, lambda entry: shiftright(entry, 32)
    )
    duplicates = _find_duplicate_entries(
        transform(candidates, materialize_window), lambda entry: entry.words
    )
    has_candidates = size(array_distinct(hashes)) < size(hashes)
    return when(
        has_candidates, let(sort_array(duplicates.start), count_covered)
    ).otherwise(0)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate `key`, which must be their primary sort key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def matches_neighbor(entry: Column, i: Column) -> Column:
            prev_key = key(get(sorted_entries, i - 1))
            next_key = key(get(sorted_entries, i + 1))
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, matches_neighbor)

    return let(sort_array(entries), keep_duplicates)
