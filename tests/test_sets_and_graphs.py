"""Tests comparing the set, graph and fuzzy matching operators with brute-force results."""

import random
from fractions import Fraction
from functools import cache
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import lit

from meterbook.operators import graph
from meterbook.operators.bounded import create_literal_df
from meterbook.operators.graph import (
    connected_components,
    compute_node_heights,
    find_nearest_origins,
)
from meterbook.operators.sets import (
    group_identical_sets,
    find_nested_sets,
    find_similar_sets,
)
from meterbook.operators.spelling import fuzzy_match_names
from meterbook.sources.scratch import materialize
from tests.comparing import rows


def make_set_members_df(spark, sets):
    member_rows = [
        (0, set_id, item) for set_id, items in enumerate(sets) for item in items
    ]
    return create_literal_df(spark, member_rows, "scope int, set_id int, item int")


def generate_random_sets(seed):
    """Generate 150 small sets from a few items, half containing the frequent item 99, plus two large sets."""
    rng = random.Random(seed)
    small_sets = [
        {*rng.sample(range(14), rng.randint(1, 6)), *[99] * (i % 2)} for i in range(150)
    ]
    return [*small_sets, set(range(400)), set(range(130, 500))]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 5), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    sets = generate_random_sets(seed=1)
    expected = [
        (i, j, len(a), len(b), len(a & b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    pairs_df = find_similar_sets(make_set_members_df(spark, sets), threshold)
    assert rows(pairs_df, "set_a", "set_b", "size_a", "size_b", "shared") == expected


def test_many_identical_sets_yield_each_pair_once(spark):
    pairs_df = find_similar_sets(
        make_set_members_df(spark, [{1, 2}] * 700 + [{1, 2, 3}] * 3), Fraction(1, 2)
    )
    assert pairs_df.selectExpr("count(*)", "count(DISTINCT set_a, set_b)").first() == (
        703 * 351,
        703 * 351,
    )


def test_many_distinct_overlapping_sets_yield_each_pair_once(spark):
    members_df = make_set_members_df(
        spark, [{-1, -2, unique_item} for unique_item in range(600)] + [{-1}]
    )
    pairs_df = find_similar_sets(members_df, Fraction(1, 2))
    assert pairs_df.selectExpr("count(*)", "count(DISTINCT set_a, set_b)").first() == (
        300 * 599,
        300 * 599,
    )
    assert rows(find_nested_sets(members_df)[1], "set_a", "set_b") == [
        (600, superset_id) for superset_id in range(600)
    ]


def test_item_shared_by_all_sets_does_not_cause_all_pairs_comparison(spark):
    """Comparing every pair of sets that contain the shared item would take five billion comparisons."""
    members_df = spark.range(100_000).selectExpr(
        "0 AS scope", "id AS set_id", "explode(array(id, -1)) AS item"
    )
    assert find_similar_sets(members_df, Fraction(1, 2)).count() == 0


def test_nested_sets_match_brute_force(spark):
    sets = generate_random_sets(seed=2)
    unique_sets = [(i, items) for i, items in enumerate(sets) if sets.index(items) == i]
    _, subsets_df = find_nested_sets(make_set_members_df(spark, sets))
    assert rows(subsets_df, "set_a", "set_b") == [
        (i, j) for (i, a), (j, b) in product(unique_sets, unique_sets) if a < b
    ]


def test_hash_collisions_do_not_merge_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr("meterbook.operators.sets._item_digest", lambda seed: lit(0))
    members_df = make_set_members_df(
        spark, [{1, 2}, {3, 4}, {1, 2}, {3, 4}, {1, 5}, {3, 4, 6}]
    )
    expected_groups = [(0, 0, 2), (1, 1, 2), (2, 0, 2), (3, 1, 2), (4, 4, 1), (5, 5, 1)]
    assert (
        rows(group_identical_sets(members_df), "set_id", "first_id", "copies")
        == expected_groups
    )
    assert rows(
        find_similar_sets(members_df, Fraction(1, 2)), "set_a", "set_b", "shared"
    ) == [(0, 2, 2), (1, 3, 2), (1, 5, 2), (3, 5, 2)]
    assert rows(find_nested_sets(members_df)[1], "set_a", "set_b") == [(1, 5)]


def test_connected_components_of_long_chains_and_hubs(spark):
    shuffled = random.Random(3).sample(range(1000, 1300), 300)
    groups = [range(500), shuffled, range(2000, 5000), [6000, 6001]]
    chain_edges = [
        (node, link)
        for chain in groups[:2]
        for pair in pairwise(chain)
        for node, link in product(pair, pair[:1])
    ]
    hub_edges = [(node, group[0]) for group in groups[2:] for node in group]
    edges_df = create_literal_df(
        spark, [*chain_edges, *hub_edges, (7000, 7000)], "node int, tie int"
    )

    components = {}
    for node, component_id in connected_components(edges_df).collect():
        components.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        sorted(group) for group in groups
    ]
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_nearest_origins_break_ties_by_lowest_origin(spark):
    chain_edges = [(node, link) for node in range(9) for link in (node, node + 1)]
    edges_df = create_literal_df(spark, [*chain_edges, (50, 50)], "node int, tie int")
    origins_df = create_literal_df(
        spark, [(0, 20), (9, 10), (77, 1)], "tie int, origin int"
    )
    expected = [(node, node + 1, 20) for node in range(4)] + [
        (node, 9 - node, 10) for node in range(4, 9)
    ]
    assert (
        rows(find_nearest_origins(edges_df, origins_df), "node", "hops", "origin")
        == expected
    )


def test_nearest_origins_on_long_chain_are_exact_in_few_iterations(spark, monkeypatch):
    chain = random.Random(5).sample(range(2000), 2000)
    edges = [
        (node, link)
        for position, node in enumerate(chain)
        for link in (position, position + 1)
    ]
    materialized_dfs = []
    monkeypatch.setattr(graph, "PASSES_WITHOUT_SHORTCUTS", 1)
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )

    origins_df = create_literal_df(spark, [(0, 20), (1501, 10)], "tie int, origin int")
    result_df = find_nearest_origins(
        create_literal_df(spark, edges, "node int, tie int"), origins_df
    )

    expected = [
        min((position + 1, 20), (max(1501 - position, position - 1500), 10))
        for position in range(2000)
    ]
    assert rows(result_df) == sorted(
        (node, *nearest) for node, nearest in zip(chain, expected)
    )
    assert len(materialized_dfs) < 40


def test_node_heights_use_longest_path(spark):
    edges_df = create_literal_df(
        spark,
        [(4, 3), (3, 2), (2, 1), (4, 1), (5, 4), (5, 1), (6, 1)],
        "parent int, child int",
    )
    assert rows(compute_node_heights(edges_df)) == [
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
        (6, 1),
    ]


def test_node_heights_of_deep_dag_take_far_fewer_iterations_than_levels(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    edges_df = create_literal_df(
        spark,
        [(parent, child) for child, parent in combinations(range(201), 2)],
        "parent int, child int",
    )
    assert (
        rows(compute_node_heights(edges_df))
        == [(level, level) for level in range(1, 201)]
        and len(materialized_dfs) < 30
    )


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_fuzzy_match_names_agrees_with_brute_force(spark):
    rng = random.Random(4)
    names, spellings = (
        {"".join(rng.choices("ab电", k=rng.randint(1, 8))) for _ in range(n)}
        for n in (12, 400)
    )
    expected = []
    for spelling in sorted(spellings):
        distances = [(edit_distance(spelling, name), name) for name in names]
        if candidates := [
            (edits, name)
            for edits, name in distances
            if edits <= 2 and edits < len(name)
        ]:
            expected.append((spelling, *reversed(min(candidates))))
    spellings_df = create_literal_df(spark, list(zip(spellings)), "spelling string")
    assert (
        rows(
            fuzzy_match_names(
                spellings_df,
                create_literal_df(spark, list(zip(names)), "name string"),
                2,
            )
        )
        == expected
    )
