from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fieldtally.llm import hamming
from fieldtally.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(values, radius: int) -> list[tuple[int, int]]:
    return [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius
    ]


def reference_groups(rows) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    components = reference_components(
        fingerprints, find_pairs_within_radius(set(fingerprints), 4)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, value, min_doc_ids.get(components[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def make_clustered_values(radius: int) -> list[int]:
    """Generate fingerprints by random walks with steps both within and beyond the Hamming radius."""
    rng = random.Random(radius)
    values = {0, 2**64 - 1}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
            )
            values.add(value)
    return [to_signed_int64(value) for value in values]


def make_near_duplicate_rows() -> list[tuple]:
    originals = [generate_text(seed, 900) for seed in range(20, 26)]
    near_duplicates = [
        f"{text} {generate_text(n_edits, n_edits)}"
        for text in originals
        for n_edits in range(6)
    ]
    return [
        *make_edge_case_rows(),
        *enumerate(near_duplicates, 100),
        *((doc_id, originals[0].upper()) for doc_id in range(200, 260)),
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8])
def test_bit_sliced_comparison_finds_near_pairs_within_each_group(radius):
    values = make_clustered_values(radius) * 2
    group_ends = np.array(
        [
            min(end for end in (1, 64, 129, len(values)) if end > i)
            for i in range(len(values))
        ]
    )
    actual = [
        pair
        for batch in hamming.find_near_pairs(np.array(values), group_ends, radius)
        for pair in zip(*batch)
    ]
    pairs = combinations(range(len(values)), 2)
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if b < group_ends[a] and hamming_distance(values[a], values[b]) <= radius
    ]


@pytest.mark.parametrize("part_size, mean_bucket", [(4096, 512), (2, 512), (4096, -1)])
def test_connected_components_are_independent_of_bucket_splitting(
    strained_spark, monkeypatch, part_size, mean_bucket
):
    monkeypatch.setattr(hamming, "_MEAN_BUCKET_SIZE", mean_bucket)
    values = make_clustered_values(4)
    edges_df = hamming.find_near_duplicate_edges(
        strained_spark.createDataFrame(zip(values), "fingerprint long"), 4, part_size
    )
    assert reference_components(values, edges_df.collect()) == reference_components(
        values, find_pairs_within_radius(values, 4)
    )


def test_resplitting_skewed_bucket_preserves_connected_components(strained_spark):
    rng = random.Random(0)
    varying_bits = [bit for bit in range(64) if bit % 5][-26:]
    values = list(
        {
            to_signed_int64(sum(1 << bit for bit in varying_bits if rng.random() < 0.5))
            for _ in range(1500)
        }
    )
    edges_df = hamming.find_near_duplicate_edges(
        strained_spark.createDataFrame(zip(values), "fingerprint long"), 4, part_size=2
    )
    assert reference_components(values, edges_df.collect()) == reference_components(
        values, find_pairs_within_radius(values, 4)
    )


def test_groups_match_brute_force_reference(strained_spark):
    expected = reference_groups(make_near_duplicate_rows())
    groups_df = near_duplicate_groups(
        create_documents_df(strained_spark, make_near_duplicate_rows())
    )
    assert collect_row_counts(
        groups_df, "doc_id", "fingerprint", "component_id"
    ) == Counter(expected)
    assert (
        len({value for _, value, _ in expected})
        > len({component for *_, component in expected}) + 5
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        (None, "one"),
        (9, generate_text(9, 900)),
        (8, generate_text(9, 900) + " ka"),
        (None, generate_text(1, 70)),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    dropped_rows = [
        (2, ""),
        make_edge_case_rows()[2],
        (6, generate_text(5, 70)),
        (None, "one"),
        (9, generate_text(9, 900)),
        (None, generate_text(1, 70)),
    ]
    assert deduplicated_df.columns == docs_df.columns and collect_row_counts(
        deduplicated_df, "doc_id", "text"
    ) == Counter(rows) - Counter(dropped_rows)


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []
