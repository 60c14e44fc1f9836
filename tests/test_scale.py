"""Scalability tests for skew handling, size-checked broadcasts and range-partitioned row numbering."""

import random
from collections import Counter
from fractions import Fraction
from math import ceil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from meterbook.errors import SettingsError, TooManyRowsError
from meterbook.operators import joins
from meterbook.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    create_literal_df,
)
from meterbook.operators.joins import spread_join
from meterbook.operators.ranking import (
    add_row_numbers,
    sort_with_salt,
    stratified_sample,
    top_n_per_group,
)
from meterbook.operators.unions import union_all
from meterbook.plans.ledgers import CALC_LEDGER_INPUTS, calc_ledger
from meterbook.queries import quality
from meterbook.sources import filesystem
from meterbook.sources.folder import ParquetSource
from meterbook.sources.scratch import (
    materialize,
    create_scratch_directory,
    scratch_scope,
)
from tests.comparing import get_executed_plan, rows
from tests.made_up import table

# Lower the thresholds so that a few thousand rows produce the same query plans as billions would.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture
def skewed(spark, spark_settings):
    """Apply the large-scale config and return 30,000 rows, a third of which share one hot key."""
    spark_settings(LARGE_SCALE_CONF)
    return spark.range(30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


def get_largest_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_spread_join_splits_hot_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert get_largest_partition_fraction(skewed.join(counts_df, "key")) > 1 / 3
    assert (
        get_largest_partition_fraction(spread_join(skewed, counts_df, ["key"])) < 1 / 10
    )


def test_spread_join_splits_hot_key_before_aggregation_on_join_key(skewed):
    joined_df = spread_join(skewed, skewed.select("key").distinct(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key").agg(F.sum("id")))


def test_calc_ledger_distributes_skewed_rule_across_partitions(
    spark, skewed, test_data
):
    tables = ParquetSource(spark, str(test_data / "sf0.001")).tables(
        *CALC_LEDGER_INPUTS
    )
    info_exprs = [f"string(id) AS business_info{n}" for n in (1, 2, 3)]
    tables["rule_points"] = skewed.selectExpr(
        "1L site_id", "key + 1 aggregation_relation_id", "id tag_id", *info_exprs
    )
    assert (
        get_largest_partition_fraction(
            calc_ledger(tables).select("aggregation_name", "business_info1")
        )
        < 1 / 10
    )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_balances_skewed_right_side_without_changing_result(
    spark, skewed, monkeypatch, nulls_match
):
    monkeypatch.setattr(joins, "CROWDED_KEY_ROWS", 1000)
    left = create_literal_df(spark, [(0,), (0,), (1,), (-1,), (None,)], "wanted int")
    right = skewed.selectExpr("if(id % 3 = 2, NULL, key) AS key", "id").coalesce(1)
    salted_df = joins.salted_left_join(
        left, right, {"wanted": "key"}, nulls_match=nulls_match
    )
    assert rows(salted_df) == rows(
        spread_join(left, right, {"wanted": "key"}, "left", nulls_match=nulls_match)
    )
    assert get_largest_partition_fraction(salted_df) < 1 / 4


def test_calc_ledger_distributes_duplicate_equipment_across_partitions(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "CROWDED_KEY_ROWS", 1000)
    records = {
        "points": [{"id": 1, "equipment_id": 0}],
        "equipment": [{"id": 0}],
        "rule_points": [{"tag_id": 1}, {}],
    }
    tables = {
        n: table(spark, n, [{"site_id": 1, **row} for row in records.get(n, [])])
        for n in CALC_LEDGER_INPUTS
    }
    tables["equipment"] = union_all(
        [tables["equipment"], skewed.selectExpr("1L AS site_id", "key AS id")]
    )
    ledger_df = calc_ledger(tables).select("tag_id", "equipment_name")
    assert Counter(rows(ledger_df, "tag_id")) == {("1",): 10_001, (None,): 1}
    assert get_largest_partition_fraction(ledger_df) < 1 / 2


def test_tiled_join_distributes_hot_key_pairs_across_partitions(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    left, right = (
        spark.range(200).selectExpr("if(id < 190, 0, id) AS key", f"id AS {side}")
        for side in "ab"
    )
    tiled_df = joins.tiled_join(left, right, ["key"])
    assert (
        rows(tiled_df) == rows(left.join(right, "key"))
        and get_largest_partition_fraction(tiled_df) < 1 / 5
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    key_count = joins.MIN_FILTERED_KEYS
    filtered_df = joins.prefilter_by_keys(
        spark.range(11 * key_count), spark.range(key_count), ["id"], key_count
    )
    assert (
        filtered_df.filter(col("id") < key_count).count() == key_count
        and filtered_df.count() < 2 * key_count
    )


def test_keys_exceeding_bloom_filter_capacity_use_multiple_filters(spark, monkeypatch):
    key_count = joins.MIN_FILTERED_KEYS
    monkeypatch.setattr(joins, "KEYS_PER_FILTER", key_count // 3)
    filtered_df = joins.prefilter_by_keys(
        spark.range(11 * key_count), spark.range(key_count), ["id"], key_count
    )
    assert (
        filtered_df.filter(col("id") < key_count).count() == key_count
        and filtered_df.count() < 2 * key_count
    )


def test_join_keys_match_across_numeric_types(spark):
    left = create_literal_df(spark, [(1,), (None,)], "`a.b` int")
    right = create_literal_df(
        spark, [(1, "one"), (None, "none")], "`a.b` bigint, name string"
    )
    assert rows(spread_join(left, right, ["a.b"], "left")) == [(None, None), (1, "one")]
    assert rows(spread_join(left, right, ["a.b"], nulls_match=True)) == [
        (None, "none"),
        (1, "one"),
    ]


def test_broadcasts_only_within_row_limit(skewed):
    counts_df = skewed.filter("id < 30").groupBy("key").count()
    assert "BroadcastHashJoin" in get_executed_plan(
        skewed.join(broadcast_if_small(counts_df, limit=21), "key")
    )
    assert "Broadcast" not in get_executed_plan(
        skewed.join(broadcast_if_small(counts_df, limit=20), "key")
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "sites", limit=5)) == 5
    with pytest.raises(TooManyRowsError, match="at most 5 sites"):
        collect_bounded(spark.range(6), "sites", limit=5)


def test_salted_sort_distributes_ties_across_partitions(skewed):
    assert get_largest_partition_fraction(sort_with_salt(skewed, ["key"])) < 1 / 10


def test_row_numbers_are_consecutive_across_partitions(skewed):
    grouped_df = skewed.selectExpr("nullif(key % 3, 0) AS g", "id")
    numbered_rows = rows(
        add_row_numbers(grouped_df, [desc("id")], "n", by=["g"]), "id", "n"
    )
    assert numbered_rows == [(i, 10_000 - i // 3) for i in range(30_000)]


def test_row_numbers_have_no_gaps_on_ties(skewed):
    numbered_rows = rows(
        add_row_numbers(skewed.select("key"), ["key"], "n"), "n", "key"
    )
    assert numbered_rows == list(
        enumerate(sorted(i if i % 3 else 0 for i in range(30_000)), 1)
    )


@pytest.mark.parametrize("count", [2, 1500])
def test_top_n_per_group(skewed, count):
    top_df = top_n_per_group(skewed.filter("key = 0"), ["key"], ["id"], count, "place")
    assert rows(top_df, "place", "id") == [(i + 1, 3 * i) for i in range(count)]
    assert ("WindowGroupLimit" in get_executed_plan(top_df)) == (count == 2)


def test_stratified_sample_is_exact_size_uniform_and_deterministic(spark):
    stratum_sizes = {"big": 20_000, "fifty": 50, "fifty-one": 51, None: 1}
    population = [
        (name, i) for name, size in stratum_sizes.items() for i in range(size)
    ]

    def shuffle_and_sample(seed):
        shuffled = random.Random(seed).sample(population, len(population))
        return rows(
            stratified_sample(
                create_literal_df(spark, shuffled, "s string, id int"),
                ["s"],
                Fraction(1, 50),
            )
        )

    sample = shuffle_and_sample(1)
    assert Counter((s, size, quota) for s, _, size, quota in sample) == {
        (name, size, ceil(size / 50)): ceil(size / 50)
        for name, size in stratum_sizes.items()
    }
    assert len(set(sample)) == len(sample) and sample == shuffle_and_sample(2)
    assert 160 < sum(s == "big" and i < 10_000 for s, i, _, _ in sample) < 240


def test_reports_prune_unused_columns(spark, test_data):
    plan = get_executed_plan(
        quality.dangling_references(spark, str(test_data / "sf0.001"))
    )
    assert "ReadSchema: struct<site_id:bigint," in plan and ":string" not in plan


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        checkpoint_dir.removeprefix("file:").strip("/") in path for path in files
    )


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark, tmp_path):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
    filesystem.remove_temp_directory(spark, str(tmp_path))
    assert (
        not filesystem.exists(spark, scoped_file)
        and unscoped_df.count() == 3
        and tmp_path.exists()
    )


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        create_scratch_directory(SimpleNamespace(conf={}, sparkContext=spark_context))
