"""Tests for SimHash fingerprints, Hamming search and near-duplicate groups against brute-force references."""

import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from meterbook.llm import hamming, queries, simhash
from meterbook.operators.bounded import create_literal_df
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_pairs(fingerprints, max_distance):
    fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    within_distance = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    return [
        (fingerprints[high], fingerprints[low])
        for high, low in zip(*np.nonzero(np.tril(within_distance, -1)))
    ]


def make_fingerprints_df(spark, fingerprints):
    return create_literal_df(
        spark,
        np.array(fingerprints, np.uint64).view(np.int64)[:, None].tolist(),
        "fingerprint long",
    )


def flip_random_bits(centre, rng, max_flips, num_bits=64):
    return centre ^ sum(
        1 << bit for bit in rng.sample(range(num_bits), rng.randint(0, max_flips))
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "One TWO", "a b c a b c a b c", "É é", generate_text(1, 70_000)],
    ids=lambda t: repr(t)[:20],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(
        (text or "").encode()
    ) % 2**64 == reference_fingerprint(text)


def test_threshold_allocation_minimises_cost_without_false_negatives():
    costs = list(np.random.default_rng(1).random((3, 5, 50)).cumsum(axis=1))
    thresholds, total_costs = hamming.allocate_thresholds(costs, 3)
    allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    min_costs = np.min(
        [
            sum(
                partition_costs[units]
                for partition_costs, units in zip(costs, allocation)
            )
            for allocation in allocations
        ],
        axis=0,
    )
    assert np.allclose(total_costs, min_costs) and set(sum(thresholds)) == {3 - 3 + 1}
    assert np.allclose(
        sum(
            partition_costs[threshold + 1, range(50)]
            for partition_costs, threshold in zip(costs, thresholds)
        ),
        min_costs,
    )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(2).integers(0, 2, (4000, 64))
    bits[:, ::2] = bits[:, :1]
    assert hamming.group_correlated_bits(bits.T @ bits / 4000, 2) == [
        0x5555555555555555,
        ~0x5555555555555555,
    ]


@pytest.mark.parametrize("distance, partitions", [(0, 1), (2, 3), (2, 2), (5, 6)])
def test_finds_all_pairs_within_distance_among_clustered_fingerprints(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(hamming, "_partition_count", lambda *_: partitions)
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints = [
        flip_random_bits(rng.choice(centres), rng, 4) for _ in range(800)
    ] + [flip_random_bits(2**63, rng, 9, 14) for _ in range(800)]
    assert rows(
        hamming.find_hamming_pairs(make_fingerprints_df(spark, fingerprints), distance)
    ) == reference_pairs(fingerprints, distance)


def test_probes_full_fingerprint_neighbours_when_every_partition_is_skewed(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming, "PROBE_COST", 1)
    rng = random.Random(3)
    fingerprints = sorted(
        {flip_random_bits(0x0123456789ABCDEF, rng, 3) for _ in range(2500)}
    )
    plan = hamming.plan_search(make_fingerprints_df(spark, fingerprints), 1)
    masks = {
        mask
        for batch in plan.probes(
            make_fingerprints_df(spark, fingerprints).toArrow().to_batches()
        )
        for mask in batch["mask"].to_pylist()
    }
    assert len(masks) == 3 and -1 in masks
    assert rows(
        hamming.find_hamming_pairs(make_fingerprints_df(spark, fingerprints), 1)
    ) == reference_pairs(fingerprints, 1)


def test_near_duplicates_query_matches_brute_force_connected_components(
    spark, test_data, tmp_path
):
    texts = rows(
        spark.read.parquet(f"{test_data}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    texts += [(10**6 + step, generate_text(8, 3000 + 4 * step)) for step in range(60)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = {doc_id: doc_id for doc_id in fingerprints}
    while updates := {
        a: components[b] for a, b in edges if components[b] < components[a]
    }:
        components |= updates
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in components.items()
    )
    assert rows(queries.near_duplicates(spark, str(tmp_path))) == [
        (i, f"{fingerprints[i]:016x}", components[i]) for i in fingerprints
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_text(4, 5000)
    short_text = generate_text(5, 30)
    null_id_text = generate_text(6, 30)
    input_rows = [
        (7, long_text),
        (3, long_text.upper() + " end"),
        (None, long_text),
        (5, short_text),
        (5, short_text),
        (7, generate_text(7, 30)),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *input_rows,
                (None, null_id_text),
                (None, null_id_text),
                (9, None),
                (8, " "),
            ],
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, null_id_text),
        input_rows[1],
        input_rows[3],
        input_rows[5],
        (8, " "),
    ]
    expected_groups = [
        (None, None),
        (None, None),
        (None, 3),
        (3, 3),
        (5, 5),
        (5, 5),
        (7, 3),
        (7, 7),
        (8, 8),
        (9, 8),
    ]
    assert (
        rows(simhash.find_near_duplicate_groups(docs), "doc_id", "component_id")
        == expected_groups
    )
