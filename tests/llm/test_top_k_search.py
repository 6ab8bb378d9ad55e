"""Test ball-tree top-k search against brute-force search."""

import math

import numpy as np
import pytest

from clipgauge.llm.ball_tree import HIGHEST_SCORE, LOWEST_SCORE, Ball, TopKBuffer
from clipgauge.llm.top_k_search import quantise, top_k_inner_products
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(queries, rows, k: int) -> list[tuple]:
    def filter_valid(table):
        return [
            (key, vector)
            for key, vector in table
            if None not in (key, vector) and None not in vector
        ]

    def score(a, b) -> int:
        return max(LOWEST_SCORE, min(HIGHEST_SCORE, sum(x * y for x, y in zip(a, b))))

    results = []
    for query_id, query in dict(filter_valid(queries)).items():
        ranked = sorted(
            (-score(query, vector), key)
            for key, vector in filter_valid(rows)
            if key != query_id
        )
        results += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked[:k], start=1)
        ]
    return results


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.integers(-500, 500, (20, 4))[
        rng.integers(20, size=count)
    ] + rng.integers(-3, 4, (count, 4))


def search(spark, queries, rows, k: int, **layout):
    tables = (
        with_clashing_columns(make_df(spark, VECTORS_SCHEMA, table))
        for table in (queries, rows)
    )
    return top_k_inner_products(*tables, k, **layout)


@pytest.mark.parametrize(
    "layout",
    [{}, {"components_per_task": 100, "leaf_size": 3}],
    ids=["one shard", "many waves"],
)
def test_search_matches_brute_force(spark, layout):
    rows = [
        *enumerate(make_clustered_vectors(400).tolist()),
        *((key, [400, 400, 0, 0]) for key in range(400, 600)),
    ]
    edge_cases = [
        (-1, [0, 0, 0, 0]),
        (-2, []),
        (-3, [900]),
        (-3, [900]),
        (-4, None),
        (-5, [1, None]),
        (None, [999] * 4),
    ]
    queries = rows[::15] + edge_cases
    assert_rows(
        search(spark, queries, rows + edge_cases, 10, **layout),
        brute_force_search(queries, rows + edge_cases, 10),
    )


def test_search_is_exact_beyond_double_precision_with_fewer_than_k_rows(spark):
    rows = [
        (1, [2**31, 1]),
        (2, [2**31, 2]),
        (3, [2**31, 3]),
        (4, [2**62, 0]),
        (5, [-(2**62), 0]),
    ]
    assert_rows(
        search(spark, rows, rows, 10, leaf_size=1), brute_force_search(rows, rows, 10)
    )


@pytest.mark.parametrize(
    "queries, rows",
    [([], []), ([(1, [1])], []), ([], [(1, [1])]), ([(1, [])], [(1, [])])],
)
def test_search_is_empty_without_queries_or_candidates(spark, queries, rows):
    assert search(spark, queries, rows, 3).isEmpty()


def test_bounds_prune_most_rows_and_shared_threshold_prunes_more():
    vectors = make_clustered_vectors(4_000)
    query_ids = np.arange(50)
    tree = Ball.around(np.arange(len(vectors)), vectors, leaf_size=16)
    initial_buffer = TopKBuffer(
        np.full(50, LOWEST_SCORE - 1), np.full(50, HIGHEST_SCORE), k=10
    )
    tree.search(query_ids, vectors[:50], initial_buffer)
    seeded_buffer = TopKBuffer(
        initial_buffer.scores[:, 0], initial_buffer.ids[:, 0], k=10
    )
    tree.search(query_ids, vectors[:50], seeded_buffer)
    assert (
        seeded_buffer.rows_scored < initial_buffer.rows_scored < 0.1 * 50 * len(vectors)
    )
    assert not len(seeded_buffer.entries()[0])


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.0001, 0.9999],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [3e38],
    ]
    quantised = make_df(spark, "embedding array<float>", zip(vectors)).select(
        quantise("embedding")
    )
    assert_rows(
        quantised,
        zip([[512, -1, 1023], [], None, None, None, None, [2**62]]),
        ordered=True,
    )
