"""Tests for top-k vector search against a brute-force reference."""

import math
import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.vector_search import to_fixed_point, top_k
from tests.llm.corpora import assert_matches_sql, table
from tests.support import assert_same_rows, collect_sorted_rows

INT_VECTOR_SCHEMA = "vec_id long, embedding array<int>"
DOUBLE_VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    query_vectors: list, vectors: list, k: int, exclude_self: bool
) -> list[tuple]:
    rows = []
    for query_id, query in query_vectors:
        candidates = [
            (i, vector) for i, vector in vectors if i != query_id or not exclude_self
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in candidates
        )
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], start=1)
        ]
    return rows


@pytest.mark.parametrize(("cells", "block_rows"), [(256, 8192), (4, 25), (1, 200)])
def test_top_k_handles_ties_duplicates_and_zero_vectors(spark, cells, block_rows):
    rng = random.Random(cells)
    embeddings = [[rng.randrange(-3, 4) for _ in range(6)] for _ in range(300)]
    embeddings += (
        [[3] * 6] * 100 + [[0] * 6] * 20 + [[], [2], [1] * 9, [10**6] + [0] * 5] * 3
    )
    rng.shuffle(embeddings)
    vectors = list(enumerate(embeddings, start=-20))
    query_vectors = vectors[::7]
    neighbors_df = top_k(
        table(spark, INT_VECTOR_SCHEMA, query_vectors),
        table(spark, INT_VECTOR_SCHEMA, vectors),
        3,
        True,
        cells,
        block_rows,
    )
    assert collect_sorted_rows(neighbors_df) == brute_force_knn(
        query_vectors, vectors, 3, exclude_self=True
    )


def test_top_k_supports_floats_and_skips_invalid_vectors(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(200)]
    invalid_vectors = [
        (-1, None),
        (-2, [9.0, None]),
        (-3, [math.nan]),
        (-4, [math.inf]),
        (None, [9.0]),
    ]
    query_vectors = [*vectors[:9], *invalid_vectors]
    corpus = [*vectors, *invalid_vectors, vectors[0]]
    neighbors_df = top_k(
        table(spark, DOUBLE_VECTOR_SCHEMA, query_vectors),
        table(spark, DOUBLE_VECTOR_SCHEMA, corpus),
        4,
        cells=16,
    )
    assert_same_rows(
        neighbors_df, brute_force_knn(vectors[:9], vectors, 4, exclude_self=False)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_top_k_handles_fewer_than_k_vectors(spark, count):
    vectors = [(i, [i, -1]) for i in range(count)]
    vectors_df = table(spark, INT_VECTOR_SCHEMA, vectors)
    neighbors_df = top_k(vectors_df, vectors_df, 5, exclude_self=True)
    assert collect_sorted_rows(neighbors_df) == brute_force_knn(
        vectors, vectors, 5, exclude_self=True
    )


def test_to_fixed_point_floors_values(spark):
    vectors_df = table(
        spark,
        DOUBLE_VECTOR_SCHEMA,
        [(1, [0.5, -0.001, 0.0039]), (2, [-math.inf]), (3, [None])],
    )
    assert collect_sorted_rows(to_fixed_point(vectors_df, 256)) == [(1, [128, -1, 0])]


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    report_df = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(report_df, queries.NEAREST_VECTORS_SQL, sample_dir, "embeddings")
