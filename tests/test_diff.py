"""Tests for key-based table diffs and baseline snapshot selection."""

import json
from dataclasses import replace
from datetime import datetime, time, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.errors import DuplicateKeyError, SchemaError
from meterbook.operators.baselines import find_baseline, with_baselines
from meterbook.operators.bounded import create_literal_df
from meterbook.operators.diff import (
    MAX_GATHERED_ROWS,
    DiffConfig,
    KeyCounts,
    DuplicateKeyPolicy,
    compare_tables,
)
from meterbook.operators.joins import MIN_FILTERED_KEYS
from meterbook.operators.value_sets import compare_gathered, compare_scattered
from tests.comparing import rows

BY_KEY = DiffConfig(keys=("k",))
BY_VALUE_SETS = replace(BY_KEY, repeated_keys=DuplicateKeyPolicy.VALUE_SETS)
TEXT_STRATEGY = st.sampled_from([None, "", "a", "A", "é", '"\n'])
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def run_diff(spark, old_rows, new_rows, config=BY_KEY, schema="k string, v string"):
    return compare_tables(
        create_literal_df(spark, old_rows, schema),
        create_literal_df(spark, new_rows, schema),
        config,
    )


def test_diff_is_null_safe_and_case_sensitive(spark):
    old_rows = [
        ("same", None),
        ("filled", None),
        ("cleared", "x"),
        ("case", "a"),
        ("blank", ""),
        (None, "1"),
    ]
    new_rows = [
        ("same", None),
        ("filled", "x"),
        ("cleared", None),
        ("case", "A"),
        ("blank", None),
        (None, "2"),
    ]
    assert rows(run_diff(spark, old_rows, new_rows).modified()) == [
        (None, "v", "1", "2"),
        ("blank", "v", "", None),
        ("case", "v", "a", "A"),
        ("cleared", "v", "x", None),
        ("filled", "v", None, "x"),
    ]


def test_blank_keys_match_null_key_placeholder(spark):
    config = replace(BY_KEY, null_key="未知", blank_is_null=True)
    changes = run_diff(
        spark, [("", "1"), ("b", "")], [("未知", "2"), ("b", None)], config
    )
    assert rows(changes.modified()) == [("未知", "v", "1", "2")]


def test_diff_supports_different_schemas(spark):
    old_df = spark.sql(
        "SELECT * FROM VALUES (1, '007', 'x'), (2, '8', 'x'), (3, '9', 'x') t(k, `n.o`, gone)"
    )
    new_df = spark.sql(
        "SELECT * FROM VALUES ('ann', 7, 1), ('bo', 8, 2), ('cy', 1, 4) t(who, `n.o`, k)"
    )
    changes = compare_tables(old_df, new_df, replace(BY_KEY, carry=("who", "when")))
    assert rows(changes.modified()) == [(1, "n.o", "007", "7", "ann", "")]
    assert (changes.added().columns, rows(changes.added())) == (
        ["k", "who", "n.o"],
        [(4, "cy", "1")],
    )
    assert (changes.removed().columns, rows(changes.removed())) == (
        ["k", "n.o", "gone"],
        [(3, "9", "x")],
    )


def test_missing_key_column_raises(spark):
    with pytest.raises(SchemaError, match="the old table lacks the columns: k"):
        compare_tables(spark.sql("SELECT 1 v"), spark.sql("SELECT 1 k"), BY_KEY)


def test_duplicate_keys_raise_by_default_even_if_unchanged(spark):
    with pytest.raises(DuplicateKeyError, match=r"1 values of \(k\)"):
        run_diff(spark, [("a", "x")] * 2, [("a", "x")] * 2)


def test_set_aside_policy_quarantines_duplicate_keys(spark):
    config = replace(BY_KEY, repeated_keys=DuplicateKeyPolicy.SET_ASIDE)
    changes = run_diff(
        spark, [("a", "x"), ("b", "1")], [("a", "y"), ("a", "y"), ("b", "2")], config
    )
    assert rows(changes.modified()) == [("b", "v", "1", "2")]
    assert rows(changes.set_aside()) == [
        ("new", "a", "y"),
        ("new", "a", "y"),
        ("old", "a", "x"),
    ]


def test_value_sets_policy_reports_value_and_row_count_changes(spark):
    changes = run_diff(spark, [("a", "电")], [("a", "电"), ("a", None)], BY_VALUE_SETS)
    assert rows(changes.modified()) == [
        ("a", "_row_count", "1", "2"),
        ("a", "v", "电", '[null,"电"]'),
    ]


def test_hot_key_reports_only_changed_fields(spark):
    row_count = MAX_GATHERED_ROWS
    old_rows = [("hot", str(i), "x") for i in range(row_count)] + [("calm", "1", "x")]
    new_rows = [("hot", str(i), "x" if i else "y") for i in range(row_count)] + [
        ("calm", "2", "x")
    ]
    changes = run_diff(
        spark,
        old_rows,
        new_rows,
        replace(BY_VALUE_SETS, carry=("w",)),
        "k string, v string, w string",
    )
    assert changes.key_counts == KeyCounts(touched=2, repeated=1, hot=1)
    assert rows(changes.modified()) == [
        ("calm", "v", "1", "2", "x"),
        ("hot", "w", "x", '["x","y"]', "y"),
    ]


def test_bloom_filter_does_not_drop_changes(spark):
    old_df = spark.range(3 * MIN_FILTERED_KEYS).selectExpr(
        "nullif(id, 0) AS k", "'same' AS v"
    )
    new_df = old_df.selectExpr("k", "if(coalesce(k, 0) % 3 = 0, 'other', v) AS v")
    assert (
        compare_tables(old_df, new_df, BY_KEY).modified().count() == MIN_FILTERED_KEYS
    )


@few_examples
@given(
    *[
        st.dictionaries(
            st.sampled_from("abcdefghij"),
            st.tuples(TEXT_STRATEGY, TEXT_STRATEGY),
            min_size=4,
        )
    ]
    * 2
)
def test_applying_diff_to_old_table_yields_new_table(spark, old, new):
    old_rows, new_rows = (
        [(key, *values) for key, values in side.items()] for side in (old, new)
    )
    changes = run_diff(spark, old_rows, new_rows, schema="k string, v string, w string")
    patched = {
        key: dict(zip("vw", values))
        for key, *values in old_rows + rows(changes.added())
    }
    for key, *_ in rows(changes.removed()):
        del patched[key]
    for key, field, old_value, new_value in rows(changes.modified()):
        assert patched[key][field] == old_value != new_value
        patched[key][field] = new_value
    assert {key: tuple(values.values()) for key, values in patched.items()} == new


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.booleans(),
            st.tuples(TEXT_STRATEGY, TEXT_STRATEGY),
            st.integers(0, 9),
        )
    )
)
def test_both_value_set_comparisons_match_brute_force(spark, generated_rows):
    input_rows = generated_rows + [
        (key, is_new, ("a", None), 0) for key in range(4) for is_new in (False, True)
    ]
    expected = set()
    for key, position in ((key, position) for key in range(4) for position in range(2)):
        value_sets = [
            {
                v[position]
                for k, is_new, v, _ in input_rows
                if (k, is_new) == (key, side)
            }
            for side in (0, 1)
        ]
        signature = max(s for k, is_new, _, s in input_rows if k == key and is_new)
        if value_sets[0] != value_sets[1]:
            sorted_values = [
                sorted(values, key=lambda v: (v is not None, v))
                for values in value_sets
            ]
            expected.add(json.dumps([key, signature, position, *sorted_values]))
    df = create_literal_df(
        spark,
        input_rows,
        "key int, is_new boolean, values array<string>, signature int",
    )
    for compare_fn in (compare_gathered, compare_scattered):
        assert {json.dumps(row) for row in compare_fn(df).collect()} == expected


def test_find_baseline_breaks_ties_with_later_snapshot():
    timestamps = [
        datetime(2025, 12, 1, 8, 30),
        datetime(2025, 12, 1, 8, 50),
        datetime(2025, 12, 1, 18),
    ]
    assert find_baseline(datetime(2025, 12, 2, 18), timestamps) == timestamps[1]
    assert (
        find_baseline(datetime(2025, 12, 2, 18), timestamps, daily_run=time(17))
        == timestamps[2]
    )


def test_find_baseline_allows_same_day_but_not_later_snapshots():
    morning = datetime(2025, 12, 2, 9)
    evening = datetime(2025, 12, 2, 18)
    assert (
        find_baseline(evening, [morning, evening]),
        find_baseline(morning, [morning, evening]),
    ) == (morning, None)


@few_examples
@given(st.sets(st.integers(0, 40), min_size=5))
def test_with_baselines_matches_find_baseline(spark, steps):
    timestamps = [
        datetime(2025, 3, 6, 8, 40) + timedelta(hours=4 * step)
        for step in sorted(steps)
    ]
    files = [(str(ts), "calc", ts) for ts in timestamps]
    catalog_df = create_literal_df(
        spark, files, "file_name string, ledger string, snapshot_ts timestamp_ntz"
    )
    actual = rows(with_baselines(catalog_df), "snapshot_ts", "baseline_ts")
    assert actual == [(ts, find_baseline(ts, timestamps)) for ts in timestamps]
