"""Tests for joins on a single integer key, which use a dedicated code path."""

import pytest

from meterbook.operators.bounded import create_literal_df
from meterbook.operators.joins import spread_join
from tests.comparing import get_executed_plan, rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_mixed_width_integer_keys_match_standard_join(spark, how):
    left_df = create_literal_df(
        spark, list(zip([None, 0, 0, -1, 2**32, 2**63 - 1, -(2**31)])), "key long"
    )
    right_df = create_literal_df(
        spark,
        [(None, "a"), (0, "b"), (0, "c"), (1, "d"), (-(2**31), "e")],
        "key int, name string",
    )
    joined_df = spread_join(left_df, right_df, ["key"], how)
    assert rows(joined_df) == rows(left_df.join(right_df, "key", how))
    assert "xxhash64" not in get_executed_plan(joined_df)


def test_join_does_not_reuse_partitioning_of_aggregate_on_join_key(
    spark, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = spread_join(
        spark.range(9), spark.range(5).selectExpr("id % 3 AS id").distinct(), ["id"]
    )
    assert get_executed_plan(joined_df).count("Exchange hashpartitioning") == 3
