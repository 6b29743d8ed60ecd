"""Tests for the HMM against path enumeration, and for scores against reference unigram counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import documents, edge_case_rows, random_text, read_stored_rows
from tests.support import table, collect_sorted_rows
from wavewarden.llm import hmm, queries
from wavewarden.llm.lm_scoring import (
    Lexicon,
    ModelSettings,
    count_words,
    score_documents,
)

SEQUENCES = [[0, 1, 2], [3], [2, 2, 0, 1, 3], [1, 0, 0]]
MODEL = hmm.Hmm.from_counts(np.random.default_rng(1).uniform(0, 9, (1 + 3 + 4, 3)))


def flat(sequences) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )


def path_probabilities(sequence: list[int]) -> dict:
    return {
        path: MODEL.initial[path[0]]
        * math.prod(MODEL.transition[state_pair] for state_pair in pairwise(path))
        * math.prod(
            MODEL.emission[symbol_state] for symbol_state in zip(sequence, path)
        )
        for path in product(range(3), repeat=len(sequence))
    }


def reference_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    tokenized = [
        (n, [*(text or "").encode().lower().split(), None]) for n, text in rows
    ]
    counts = Counter(
        token for n, tokens in tokenized if not is_held_out(n) for token in tokens
    )
    total = counts.total()
    return [
        (
            n,
            is_held_out(n),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for n, tokens in tokenized
    ]


def assert_base_scores(scores: list[tuple], expected: list[tuple]) -> None:
    def sort_key(row: tuple) -> tuple:
        return str(row[0]), row[5]

    scores, expected = sorted(scores, key=sort_key), sorted(expected, key=sort_key)
    assert [row[:5] for row in scores] == [row[:5] for row in expected]
    assert [row[5] for row in scores] == pytest.approx(
        [row[5] for row in expected], rel=1e-11
    )
    assert all(-math.inf < row[6] < 0 for row in scores)


def test_forward_algorithm_matches_path_enumeration():
    expected = [math.log10(sum(path_probabilities(s).values())) for s in SEQUENCES]
    np.testing.assert_allclose(MODEL.log10_likelihoods(*flat(SEQUENCES)), expected)


def test_expected_counts_match_path_enumeration():
    expected = np.zeros((8, 3))
    for sequence in SEQUENCES:
        path_probs = path_probabilities(sequence)
        for path, prob in path_probs.items():
            events = [
                0,
                *[1 + state for state in path[:-1]],
                *[4 + symbol for symbol in sequence],
            ]
            np.add.at(expected, (events, path + path), prob / sum(path_probs.values()))
    np.testing.assert_allclose(MODEL.expected_counts(*flat(SEQUENCES)), expected)


def test_distributed_training_matches_local_training(spark):
    long_sequence = [0, 1, 2, 3] * 600
    rows = [
        (np.array(s, hmm.SYMBOL_DTYPE).tobytes(),) for s in [*SEQUENCES, long_sequence]
    ]
    actual = hmm.fit(table(spark, "symbols binary", rows).repartition(4), MODEL, 2)

    chunks = flat([*SEQUENCES, *[long_sequence[i : i + 1024] for i in (0, 1024, 2048)]])
    expected = MODEL
    for _ in range(2):
        expected = hmm.Hmm.from_counts(expected.expected_counts(*chunks))
    for name, parameters in vars(expected).items():
        np.testing.assert_allclose(getattr(actual, name), parameters)
    assert (
        actual.log10_likelihoods(*chunks).sum() > MODEL.log10_likelihoods(*chunks).sum()
    )


def test_word_probabilities_sum_to_one_per_symbol(spark):
    vocabulary = count_words(
        documents(spark, [(1, "the " * 9 + "of " * 6 + random_text(1, 3000))])
    )
    lexicon = Lexicon.of(vocabulary, ModelSettings(symbol_words=1, common_words=50))
    words, counts = zip(*collect_sorted_rows(vocabulary, "word", "count"))
    symbols, _ = lexicon.look_up(pa.array(words))
    unknown_word_mass = lexicon.symbol_shares - np.bincount(symbols, np.add(counts, 1))
    assert unknown_word_mass.tolist() == [1] * (len(lexicon.symbol_shares) - 1) + [0]
    assert 2 <= len(lexicon.words) <= 50


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark):
    rows = [
        *edge_case_rows(),
        (1, f"The\x0bthe THE É é {random_text(1, 60_000)}"),
        (2, "x" * 999 + " the\n"),
    ]
    rows.append((3, f" the unseen {'x' * 999} {random_text(1, 30)}"))
    docs = documents(spark, rows)
    held_out = col("doc_id") == 3
    broadcast, joined = (
        collect_sorted_rows(
            score_documents(docs, held_out, ModelSettings(3, 1, 0, common_words))
        )
        for common_words in (10**6, 0)
    )
    assert_base_scores(broadcast, reference_scores(rows, lambda doc_id: doc_id == 3))
    assert [row[2:] for row in joined] == [pytest.approx(row[2:]) for row in broadcast]


def test_empty_training_set(spark):
    docs = documents(spark, [(1, "a b")])
    settings = ModelSettings(iterations=1)
    scores = collect_sorted_rows(score_documents(docs, lit(True), settings))
    assert_base_scores(scores, [(1, True, 3, 0, 0, 0.0)])
    assert score_documents(docs.limit(0), lit(False), settings).count() == 0


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, medium_data):
    rows = read_stored_rows(medium_data, "documents", "doc_id", "text")
    scores = collect_sorted_rows(queries.language_model_scores(spark, medium_data))
    assert_base_scores(
        scores, reference_scores(rows, lambda n: zlib.crc32(b"%d" % n) % 7 == 2)
    )
    gains = [(row[6] - row[5]) / row[2] for row in scores if row[1]]
    assert np.median(gains) > 0.2 and np.mean(np.greater(gains, 0)) > 0.95
