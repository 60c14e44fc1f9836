"""Tests for per-source target sizes and systematic sampling."""

import random
from collections import Counter

import pytest

from meterbook.llm import mixing, queries
from meterbook.operators.bounded import create_literal_df
from tests.comparing import rows
from tests.llm.corpus import documents, with_conflicting_columns


def make_weights_df(spark, weights):
    return create_literal_df(spark, weights, "source string, weight double")


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [
            (1, "", None, source)
            for source in ["b", None, "😀", "B", "！", "a10", "a9", "b"]
        ],
    )
    assert dict(rows(mixing.assign_cyclic_weights(docs))) == {
        "B": 5,
        "a10": 2,
        "a9": 1,
        "b": 5,
        "！": 2,
        "😀": 1,
        None: 5,
    }


def test_excess_from_capped_sources_is_redistributed(spark):
    source_sizes = {"small": 10, "middle": 50, None: 140, "empty": 0, "unweighted": 0}
    docs = documents(
        spark,
        [
            (i, "w " * size or None, None, source)
            for i, (source, size) in enumerate(source_sizes.items())
        ],
    )
    weights_df = make_weights_df(
        spark,
        [("small", 5.0), ("middle", 1.0), ("middle", 1.0), (None, 1.0), ("empty", 3.0)],
    )
    assert dict(rows(mixing.plan_mix(docs, weights_df), "source", "target")) == {
        "small": 20,
        "middle": 100,
        None: 180,
        "empty": 0,
        "unweighted": 0,
    }


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark, spark_settings
):
    rng = random.Random(1)
    docs = documents(
        spark,
        [
            (
                i,
                "w\n" * int(rng.lognormvariate(3, 1)),
                None,
                f"s{max(rng.randrange(12) - 4, 0)}",
            )
            for i in range(3000)
        ],
    )
    weights_df = make_weights_df(spark, [(f"s{i}", i + 1.0) for i in range(7)])
    plan = mixing.plan_mix(docs, weights_df).collect()
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        expected_copies = source_rows[0].target / source_rows[0].source_size
        assert abs(
            sum(row.copies * row["size"] for row in source_rows) - source_rows[0].target
        ) < max(row["size"] for row in source_rows)
        assert (
            all(abs(row.copies - expected_copies) < 1 for row in source_rows)
            and expected_copies <= 2
        )

    spark_settings(
        {
            "spark.sql.shuffle.partitions": "23",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted(mixing.plan_mix(docs.repartition(3), weights_df).collect()) == sorted(
        plan
    )
    assert sorted(mixing.plan_mix(docs, weights_df, seed=1).collect()) != sorted(plan)


def test_emits_one_row_per_sampled_copy(spark):
    input_rows = [
        (1, "a b", "en", "x"),
        (1, "a b", "en", "x"),
        (None, "c", None, None),
        (2, None, None, None),
        (3, "d", None, "left out"),
    ]
    docs = with_conflicting_columns(documents(spark, input_rows))
    mixed_df = mixing.mix_sources(
        docs,
        make_weights_df(spark, [("x", 1.0), (None, 1.0), ("left out", 0.0)]),
        mix_size=5,
    )
    assert mixed_df.columns == docs.columns
    assert rows(mixed_df, "doc_id", "copy") == [
        (None, 1),
        (None, 2),
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 1),
        (2, 2),
    ]


def test_source_mix_query_allocates_one_and_a_half_times_total_word_count(
    spark, test_data
):
    mix_df = queries.source_mix(spark, f"{test_data}/sf0.001")
    mix_rows = mix_df.collect()
    targets = {row.source: row.target for row in mix_rows}
    source_sizes = Counter()
    for row in mix_rows:
        source_sizes[row.source] += row["size"]
    assert len(mix_rows) == 200 and sum(targets.values()) == pytest.approx(
        1.5 * source_sizes.total()
    )
    assert all(
        row.source_size == source_sizes[row.source] and row.taken <= 2 * row["size"]
        for row in mix_rows
    )
