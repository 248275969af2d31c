from __future__ import annotations

import math

import numpy as np
import pytest

from fieldtally.llm.neighbours import (
    GraphSettings,
    build_index,
    exact_search,
    recall,
    search,
)
from tests.llm.corpora import create_documents_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids, scores.tolist())
            if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_recall_with_varying_norms_duplicates_and_near_duplicate_cluster(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 32)) * rng.uniform(0.5, 1.5, size=(6000, 1))
    matrix[:1000], matrix[1000:2000] = (
        matrix[0],
        matrix[1000] + rng.normal(size=(1000, 32)) / 50,
    )
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_documents_df(spark, vectors.items(), VECTORS_SCHEMA)
    settings = GraphSettings(shard_rows=3000, block_queries=50)
    index_df = build_index(vectors_df, settings)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    approx_df = search(index_df, queries_df, 10, settings)
    exact_df = exact_search(index_df, queries_df, 10, settings)

    expected = reference_neighbours(vectors, range(0, 6000, 50), 10)
    assert collect_sorted_rows(exact_df) == expected
    assert recall(approx_df, exact_df) >= 0.95
    assert collect_sorted_rows(approx_df.filter("query_id = 0")) == expected[:10]
    assert sorted(
        vec_id for row in index_df.collect() for vec_id in row.vec_ids
    ) == list(vectors)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    strained_spark,
):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [-2.0, 1.0],
        4: [1e30, 1e-30],
        5: [0.5, 3.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (5, [0.5, 3.0]),
        (5, [7.0, 7.0]),
        (6, [1.0] * 3),
    ]
    vectors_df = create_documents_df(strained_spark, rows, VECTORS_SCHEMA)
    assert collect_sorted_rows(
        search(build_index(vectors_df), vectors_df, 20)
    ) == reference_neighbours(valid_vectors, valid_vectors, 20)


@pytest.mark.parametrize("indexed, asked", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, indexed, asked):
    index_df = build_index(
        create_documents_df(spark, [(1, [1.0])] * indexed, VECTORS_SCHEMA)
    )
    assert (
        search(
            index_df,
            create_documents_df(spark, [(1, [1.0])] * asked, VECTORS_SCHEMA),
            3,
        ).collect()
        == []
    )
