"""Tests for SimHash fingerprints, near-duplicate pairs and groups against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import documents, edge_case_rows, random_text, read_stored_rows
from tests.support import table, collect_sorted_rows
from wavewarden.llm import queries, simhash
from wavewarden.llm.components import find_connected_components


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (
            rows[n][0],
            fingerprints[n],
            min({rows[m][0] for m in group} - {None}, default=None),
        )
        for n, group in reference_components(range(len(rows)), edges).items()
    ]


@pytest.mark.parametrize("n_words", [0, 1, 2, 3, 4, 70_000])
def test_fingerprint_matches_reference(n_words):
    text = random_text(1, n_words).title()
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(("max_distance", "blocks"), [(2, 6), (2, 3), (3, 5)])
def test_blocking_finds_all_pairs_within_hamming_distance(spark, max_distance, blocks):
    rng, fingerprints = random.Random(3), [2**63]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = table(spark, "fingerprint long", [(value,) for value in signed])
    pairs = combinations(sorted(set(signed)), 2)
    expected = {
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    }
    assert (
        set(
            collect_sorted_rows(
                simhash.find_near_duplicate_pairs(df, max_distance, blocks)
            )
        )
        == expected
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *[(300, n) for n in range(100, 400)]]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)]
    groups = reference_components(range(700), edges)
    expected = sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )
    assert (
        collect_sorted_rows(
            find_connected_components(table(spark, "a long, b long", edges))
        )
        == expected
    )


def test_edge_case_rows_and_large_duplicate_group(spark):
    text = random_text(1, 600)
    rows = [
        *edge_case_rows(),
        (None, text),
        *[(n, f"{text} {n % 7}") for n in range(5, 60)],
    ]
    docs = documents(spark, rows)
    expected = reference_groups(rows)
    actual = collect_sorted_rows(simhash.near_duplicate_groups(docs))
    assert Counter(
        (n, value % 2**64, min_id) for n, value, min_id in actual
    ) == Counter(expected)

    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    min_ids = {min_id for _, _, min_id in expected}
    assert Counter(n for (n,) in collect_sorted_rows(deduped, "doc_id")) == Counter(
        [*min_ids, 906]
    )
    assert len(min_ids) < 10


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_report_matches_reference_on_stored_documents(spark, medium_data):
    groups = reference_groups(
        read_stored_rows(medium_data, "documents", "doc_id", "text")
    )
    expected = sorted((n, f"{value:016x}", min_id) for n, value, min_id in groups)
    assert collect_sorted_rows(queries.near_duplicates(spark, medium_data)) == expected


def test_skewed_buckets_are_split_without_losing_pairs(spark):
    # These bits, including the sign bit, fall in two of six blocks, so all values share a bucket.
    bits = [1 << position for position in (0, 3, 6, 9, 12, 15, 18, 21)] + [-(1 << 63)]
    values = [sum(subset) for size in range(10) for subset in combinations(bits, size)]
    df = spark.createDataFrame([(value,) for value in values * 2], "fingerprint long")

    buckets = (
        simhash.build_candidate_buckets(df, 2, 6, bucket_rows=40)
        .groupBy("key", "mask")
        .count()
    )
    assert max(bucket["count"] for bucket in buckets.collect()) <= 40
    pairs = combinations(sorted(values), 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 2}
    actual = simhash.find_near_duplicate_pairs(df, 2, 6, bucket_rows=40).distinct()
    assert set(map(tuple, actual.collect())) == expected
