"""Tests for containment search against a brute-force reference. Benchmark items are synthetic."""

import random

import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_rows
from wavewarden.llm import decontamination
from wavewarden.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contained_items,
)


def benchmark(spark, rows):
    return with_conflicting_columns(table(spark, "item_id long, text string", rows))


def shingles(text: str) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize(("threshold", "filter_cells"), [(0.8, 2**22), (0.5, 4)])
def test_finds_all_pairs_near_threshold(spark, monkeypatch, threshold, filter_cells):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(5)
    prefix = "which of the following is true"
    items = [
        (n, f"{prefix} {random_text(n, n)}")
        for n in (0, 1, 3, 8, 14, 15, 30, 31, 70, 300)
    ]
    docs = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, len(words) // 12 + 1)):
            words[rng.randrange(len(words))] = "changed"
        docs.append(
            (doc_id, f"{random_text(1000 + doc_id, 50)} {' '.join(words)} {prefix}")
        )

    scored_pairs = [
        (doc_id, item_id, len(shingles(item) & shingles(text)) / len(shingles(item)))
        for doc_id, text in docs
        for item_id, item in items
    ]
    actual = find_contained_items(
        documents(spark, docs), benchmark(spark, items), 5, threshold
    )
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert collect_sorted_rows(actual, "doc_id", "item_id", "containment") == expected


def test_edge_case_rows_and_short_item_in_long_text(spark):
    item = "What Is The Capital of France"
    items = benchmark(
        spark, [(7, item), (7, item), (4, item), (None, item), (1, None), (2, "the")]
    )
    leaked = [
        (1, f"{random_text(1, 200_000)}\n{item.lower()}"),
        *[(None, item.replace(" ", "\t"))] * 2,
    ]
    clean = [*edge_case_rows(), (2, "the capital of France")]
    docs = documents(spark, clean + leaked)

    report = collect_sorted_rows(contamination_report(docs, items))
    assert [row for row in report if row[1]] == [
        (n, True, 3, 1.0, 4) for n in (1, None, None)
    ]
    assert [row[1:] for row in report if not row[1]] == [(False, 0, 0.0, None)] * len(
        clean
    )
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        documents(spark, clean)
    )


def test_documents_containing_entire_benchmark(spark, tiny_batches):
    items = [(n, random_text(n, 40)) for n in range(3000)]
    full_text, even_text = (
        " ".join(text for _, text in items[::step]) for step in (1, 2)
    )
    docs = documents(
        spark, [(1, full_text), (2, even_text), (3, random_text(-5000, 500))]
    )
    actual = find_contained_items(docs, benchmark(spark, items))
    expected = [(step, n, 1.0) for step in (1, 2) for n, _ in items[::step]]
    assert collect_sorted_rows(actual, "doc_id", "item_id", "containment") == expected


def test_empty_tables(spark):
    docs = documents(spark, [(1, random_text(1, 9))])
    items = benchmark(spark, [(1, random_text(1, 9))])
    assert collect_sorted_rows(
        contamination_report(docs, items.limit(0)), "contaminated"
    ) == [(False,)]
    assert contamination_report(docs.limit(0), items).count() == 0
