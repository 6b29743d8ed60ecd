"""Tests for exact substring deduplication against a brute-force reference."""

import random
import re

import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    sha256,
    read_stored_rows,
)
from tests.support import collect_sorted_rows
from wavewarden.llm import queries, suffix_dedup, suffix_sort
from wavewarden.llm.suffix_dedup import remove_repeats


def reference_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Return each document's ID, size in bytes, removed spans and retained bytes, ordered by ID."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = text.encode()
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                covered[start : start + length] = b"x" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", covered)]
        results.append(
            (doc_id, len(data), spans, bytes(b for b, c in zip(data, covered) if not c))
        )
    return results


def run_remove_repeats(spark, rows: list[tuple], *options) -> list[tuple]:
    results = remove_repeats(documents(spark, rows), *options).collect()
    return sorted(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), r.kept) for r in results
    )


def make_overlapping_docs(length: int) -> list[tuple]:
    """Build documents from overlapping substrings of a few source texts, some of them periodic."""
    rng = random.Random(length)
    sources = [
        random_text(1, length),
        random_text(2, length),
        "a" * 4 * length,
        "abé" * length,
    ]

    def sample_span() -> str:
        start = rng.randrange(length)
        return rng.choice(sources)[start : start + rng.randint(length // 2, 2 * length)]

    return [
        (n, "".join(sample_span() for _ in range(rng.randint(0, 4))))
        for n in range(-9, 90)
    ]


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(100, 10**6), (100, 1000), (8, 0), (33, 300)]
)
def test_matches_reference_with_small_slices_batches_and_buckets(
    spark, monkeypatch, tiny_batches, length, bucket_bytes
):
    monkeypatch.setattr(suffix_sort, "_SLICE_WINDOWS", 500)
    monkeypatch.setattr(suffix_dedup, "_HELD_BYTES", 2000)
    rows = make_overlapping_docs(length)
    assert run_remove_repeats(
        spark, rows, length, bucket_bytes
    ) == reference_remove_repeats(rows, length)


def test_threshold_is_exact_and_matches_do_not_cross_documents(spark):
    text = random_text(1, 60).replace("é", "e")
    rows = [
        (1, text[:150]),
        (2, text[150:300]),
        (3, text[100:200]),
        (4, f"#{text[:99]}#"),
    ]
    rows.append((5, f"+{text[:100]}+"))
    assert [row[2] for row in run_remove_repeats(spark, rows)] == [
        [],
        [],
        [],
        [],
        [(1, 101)],
    ]


def test_very_long_texts(spark):
    text = random_text(1, 100_000)
    rows = [(1, text), (2, f"{random_text(2, 50)} {text[1000:]}"), (3, "z" * 1_500_000)]
    assert run_remove_repeats(spark, rows) == reference_remove_repeats(rows, 100)


def test_edge_case_rows(spark):
    shared = "ä" + random_text(1, 40)
    docs = documents(
        spark, [*edge_case_rows(), (None, shared), (1, shared), (2, "Ĥ" + shared[1:])]
    )
    expected = [(n, text or "") for n, text in edge_case_rows()]
    expected += [(None, ""), (1, shared), (2, "\ufffd")]
    actual = remove_repeats(docs)
    assert collect_sorted_rows(actual, "doc_id", "text") == collect_sorted_rows(
        documents(spark, expected), "doc_id", "text"
    )
    assert remove_repeats(docs.limit(0)).count() == 0


def test_report_matches_reference_on_stored_documents(spark, medium_data):
    rows = reference_remove_repeats(
        read_stored_rows(medium_data, "documents", "doc_id", "text"), 100
    )
    expected = [
        (n, size, size - len(retained), len(spans), sha256(retained))
        for n, size, spans, retained in rows
    ]
    assert (
        collect_sorted_rows(queries.repeated_passages(spark, medium_data)) == expected
    )
