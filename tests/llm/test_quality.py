"""Tests for quality metrics, policies and ablations. The low-quality texts are synthetic."""

import re

from tests.llm.support import documents, edge_case_rows, random_text, read_stored_rows
from tests.support import table, collect_sorted_rows
from wavewarden.llm import quality, queries
from wavewarden.llm.quality import (
    POLICIES,
    build_ledger,
    filter_by_policy,
    rule_bitmask,
)

EIGHT_WORDS = "one two three four five six seven eight"


def test_metrics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "é😀\xa0x\x0b<b>": (2, 7, 2, 0, 0),
        "a\n\na\na \n\na": (4, 4, 0, 2, 0),
        "x " * 8: (8, 8, 0, 0, 0),
        "x " * 9: (9, 9, 0, 0, 9),
        f"{EIGHT_WORDS} nine and\n{EIGHT_WORDS} nine or": (20, 77, 0, 0, 18),
        f"{EIGHT_WORDS} {EIGHT_WORDS.title()}": (16, 64, 0, 0, 0),
    }
    ledger = build_ledger(documents(spark, list(enumerate(cases))))
    assert [row[1:6] for row in collect_sorted_rows(ledger)] == list(cases.values())


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    word_a, word_b = "w70601", "w210596"
    assert spark.sql("SELECT hash(?) = hash(?)", [word_a, word_b]).first()[0]
    suffix = EIGHT_WORDS.removeprefix("one ")
    texts = [
        f"{word_a} {suffix} {word_b} {suffix}",
        f"{word_a} {suffix} {word_b} {suffix} and {word_a} {suffix}",
    ]
    ledger = build_ledger(documents(spark, list(enumerate(texts))))
    assert collect_sorted_rows(ledger, "doc_id", "n_repeat_words") == [(0, 0), (1, 16)]


def test_each_failed_rule_sets_its_bit(spark):
    clean = random_text(1, 40)
    cases = {
        clean: [],
        "": ["too_short"],
        f"{clean} {clean}": ["repeated_passages"],
        clean.replace(" ", "# "): ["many_symbols", "some_symbols"],
        clean.upper(): ["shouting"],
        clean.replace(" ", "\n"): ["short_lines"],
        " ".join(map(str, range(1000, 1040))): ["hardly_any_letters", "few_letters"],
    }
    docs = documents(spark, list(enumerate(cases)))
    actual = collect_sorted_rows(build_ledger(docs), "doc_id", "failed_bits")
    assert [bits for _, bits in actual] == [
        rule_bitmask(*rules) for rules in cases.values()
    ]
    assert collect_sorted_rows(filter_by_policy(docs, POLICIES[1]), "doc_id") == [
        (0,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(filter_by_policy(docs, POLICIES[2]), "doc_id") == [
        (0,),
        (5,),
    ]


def test_ablations_match_hand_computed_values(spark):
    short = rule_bitmask("too_short")
    caps = rule_bitmask("shouting")
    two_minor = rule_bitmask("few_letters", "short_lines")
    rows = [(0, 50), (caps, 30), (caps, 40), (caps | short, 5), (two_minor, 25)]
    ledger = table(spark, "failed_bits long, n_words long", rows)
    actual = {
        (row[0], row[2]): row[3:]
        for row in collect_sorted_rows(quality.compute_ablations(ledger))
    }
    assert actual[2, "shouting"] == (1, 3, 2, 70, caps, caps | short)
    assert actual[2, "too_short"] == (1, 1, 0, 0, caps | short, caps | short)
    assert actual[2, "few_letters"] == (1, 1, 1, 25, two_minor, two_minor)
    assert actual[1, "too_short"] == (4, 1, 1, 5, caps | short, caps | short)
    assert actual[1, "many_symbols"] == (4, 0, 0, 0, None, None)
    assert quality.compute_ablations(ledger.limit(0)).count() == 0


def test_filter_preserves_valid_edge_case_rows_and_long_texts(spark):
    long_text = random_text(1, 200_000) + " " + random_text(1, 1000)
    docs = documents(spark, [*edge_case_rows(), (1, long_text)])
    assert collect_sorted_rows(filter_by_policy(docs)) == collect_sorted_rows(
        docs.where("length(text) > 9")
    )
    assert collect_sorted_rows(
        build_ledger(docs).where("doc_id = 1"), "n_repeat_words"
    ) == [(2000,)]
    assert filter_by_policy(docs.limit(0)).count() == 0


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(
    spark, small_data, capsys
):
    filter_by_policy(spark.read.parquet(f"{small_data}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("[#*$%&|<>]") == 1
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_verdicts_match_labels(spark, medium_data):
    labels = dict(read_stored_rows(medium_data, "labels", "doc_id", "quality"))
    verdicts = queries.quality_verdicts(spark, medium_data).where("NOT base_failed")
    matches = [
        kept == labels[n]
        for n, kept in collect_sorted_rows(verdicts, "doc_id", "kept")
        if n in labels
    ]
    assert sum(matches) > 0.99 * len(matches)
    report = queries.quality_ablations(spark, medium_data).where("version = 2")
    assert set(collect_sorted_rows(report, "n_kept")) == {
        (verdicts.where("kept").count(),)
    }
