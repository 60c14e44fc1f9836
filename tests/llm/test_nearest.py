"""Tests that the Voronoi k-NN join exactly matches a brute-force search."""

import math

import numpy as np
import pytest

from meterbook.llm import nearest
from meterbook.operators.bounded import create_literal_df
from tests.comparing import rows

RNG = np.random.default_rng(1)
CENTRES = RNG.integers(-400, 400, (12, 8))

CASES = {
    "clusters": (
        CENTRES[RNG.integers(0, 12, 3000)] + RNG.integers(-9, 9, (3000, 8))
    ).tolist(),
    "ties_and_zeros": RNG.integers(-1, 2, (900, 2)).tolist(),
    "a_third_are_copies": [
        [5, -3, 2] if i % 3 == 0 else row
        for i, row in enumerate(RNG.integers(-9, 9, (1500, 3)).tolist())
    ],
    "unlike_lengths": (
        RNG.integers(-9, 9, (600, 3)) * 10 ** RNG.integers(0, 12, (600, 1)) + 1
    ).tolist(),
    "fewer_than_k": [[1, 2], [-3], [], [1, 2, 3]],
}


def make_vectors_df(spark, vector_rows, element_type="long"):
    return create_literal_df(
        spark, list(vector_rows), f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_knn(queries, data, k):
    neighbours = []
    for query_id, query in queries:
        scores = [
            (min(max(sum(map(math.prod, zip(query, vector))), -(2**63)), 2**63 - 1), i)
            for i, vector in data
            if i != query_id
        ]
        top_k = sorted(scores, key=lambda candidate: (-candidate[0], candidate[1]))[:k]
        neighbours += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(top_k, start=1)
        ]
    return neighbours


@pytest.mark.parametrize("case", CASES)
def test_neighbours_match_brute_force(spark, monkeypatch, case):
    monkeypatch.setattr(nearest, "_MIN_TILE_ROWS", 16)
    monkeypatch.setattr(nearest, "TILE_BYTES", 3000)
    data = list(enumerate(CASES[case]))
    queries = data[:: len(data) // 200 + 1]
    assert rows(
        nearest.find_nearest_neighbours(
            make_vectors_df(spark, queries), make_vectors_df(spark, data), 5
        )
    ) == brute_force_knn(queries, data, 5)


def test_clustered_vectors_are_replicated_to_few_groups(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_BYTES", 1)
    vectors_df = make_vectors_df(spark, enumerate(CASES["clusters"]))
    plan = nearest.plan_join(vectors_df, vectors_df, 5)
    num_replicas = sum(map(len, plan.deal_data(vectors_df.toArrow().to_batches())))
    assert (
        len(plan.query_slices) >= 12
        and num_replicas < 3000 * plan.query_slices.sum() / 4
    )


def test_skips_invalid_vectors_and_returns_each_duplicate_row(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_vectors_df(
        spark,
        [*invalid_rows, (5, [0.5, 0.25]), (6, [1.0, 1.0]), (6, [1.0, 1.0])],
        "float",
    ).selectExpr("*", "1 AS score")
    assert rows(
        nearest.find_nearest_neighbours(vectors_df.filter("vec_id < 6"), vectors_df)
    ) == [(5, 1, 6, 0.75), (5, 2, 6, 0.75)]


def test_returns_no_rows_when_either_side_is_empty(spark):
    vectors_df = make_vectors_df(spark, [(1, [0]), (2, [0])])
    empty_df = make_vectors_df(spark, [])
    assert (
        nearest.find_nearest_neighbours(empty_df, vectors_df).count()
        == nearest.find_nearest_neighbours(vectors_df, empty_df).count()
        == 0
    )
