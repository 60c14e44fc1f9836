"""Tests for column projection, renaming, casting and unions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from meterbook.errors import SchemaError, SettingsError
from meterbook.operators.bounded import create_literal_df
from meterbook.operators.casting import (
    normalize_types,
    parse_columns,
    to_spark_type,
    cast_columns_to_string,
)
from meterbook.operators.projection import (
    ProjectionSpec,
    drop_duplicate_columns,
    project_lenient,
    require_columns,
    sanitize_columns,
    add_provenance_column,
)
from meterbook.operators.unions import (
    intersect_keys,
    except_keys,
    union_all,
    union_mixed_types,
)
from tests.comparing import rows

SPEC = {
    "table_name_template": "t_{site_id}",
    "column_mapping": {"x": "名称 (1)", "other_x": "b.x"},
    "column_order": ["b.x", "名称 (1)"],
    "column_sources": {"x": "a", "other_x": "b.x"},
}


def make_df_with_columns(spark, *names):
    return spark.range(1).selectExpr(*map(str, range(len(names)))).toDF(*names)


def test_spec_resolves_ambiguous_columns_by_table_alias(spark):
    joined_df = (
        spark.sql("SELECT 1 k, 'left' x")
        .alias("a")
        .join(spark.sql("SELECT 1 k, 'right' x").alias("b"), "k")
    )
    projected_df = ProjectionSpec.from_settings(SPEC).project(joined_df)
    assert (projected_df.columns, rows(projected_df)) == (
        ["b.x", "名称 (1)"],
        [("right", "left")],
    )


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        (
            {"column_order": []},
            "lacks the keys: column_mapping, column_sources, table_name_template",
        ),
        ({**SPEC, "column_order": ["b.x"]}, "mapped but not ordered: 名称"),
        (
            {**SPEC, "column_order": [*SPEC["column_order"], "z"]},
            "ordered but not mapped: z",
        ),
        (
            {**SPEC, "column_order": [*SPEC["column_order"], "b.x"]},
            "named more than once: b.x",
        ),
        ({**SPEC, "column_sources": {"x": "a"}}, "without a source: other_x"),
    ],
)
def test_invalid_spec_raises_descriptive_error(settings, message):
    with pytest.raises(SettingsError, match=message):
        ProjectionSpec.from_settings(settings)


def test_spec_with_unknown_table_alias_is_rejected(spark):
    with pytest.raises(SchemaError, match="does not fit"):
        ProjectionSpec.from_settings(SPEC).project(
            make_df_with_columns(spark, "x").alias("a")
        )


def test_project_lenient_ignores_unknown_and_duplicate_columns(spark):
    projected_df = project_lenient(
        make_df_with_columns(spark, "a", "b", "c"),
        {"a": "n", "b": "n", "z": "y"},
        "cnyac",
    )
    assert (projected_df.columns, rows(projected_df)) == (["c", "n"], [(2, 0)])


def test_drop_duplicate_columns_keeps_first_occurrence(spark):
    deduplicated_df = drop_duplicate_columns(make_df_with_columns(spark, "a", "b", "a"))
    assert (deduplicated_df.columns, rows(deduplicated_df)) == (["a", "b"], [(0, 1)])


def test_sanitize_columns_uses_mapped_names_verbatim(spark):
    df = make_df_with_columns(spark, "a-b (1)", "基地 名", "id")
    assert sanitize_columns(df, {"id": "x-y"}).columns == ["ab1", "基地名", "x-y"]


@pytest.mark.parametrize(
    ("names", "message"), [(["a", "(*)"], "become empty"), (["a-b", "AB"], "collide")]
)
def test_sanitize_columns_rejects_empty_or_colliding_names(spark, names, message):
    with pytest.raises(SchemaError, match=message):
        sanitize_columns(make_df_with_columns(spark, *names))


def test_require_columns_reports_missing_columns(spark):
    with pytest.raises(SchemaError, match="points lacks the columns: b, c"):
        require_columns(make_df_with_columns(spark, "a"), "abc", "points")


def test_add_provenance_column_does_not_overwrite_existing_column(spark):
    df = make_df_with_columns(spark, "a")
    assert rows(add_provenance_column(df, "site", "N", first=True)) == [("N", 0)]
    with pytest.raises(SchemaError, match="already has"):
        add_provenance_column(df, "A", "N")


def test_cast_columns_to_string_formats_each_type(spark):
    typed_df = spark.sql(
        "SELECT 1 kept, 7 `a.b`, true, TIMESTAMP_NTZ '2025-01-01 00:00:00.5', X'0A', array('é', NULL), int(NULL)"
    )
    expected = (1, "7", "1", "2025-01-01 00:00:00.500000", "0A", '["é",null]', None)
    assert rows(cast_columns_to_string(typed_df, keep=["kept"])) == [expected]


@pytest.mark.parametrize(
    ("declared", "expected"),
    [
        ("SmallInt", "smallint"),
        ("serial", "int"),
        ("numeric", "decimal(10,2)"),
        ("NUMERIC(12, 4)", "decimal(12,4)"),
        ("decimal(5)", "decimal(5,0)"),
        ("double precision", "double"),
        ("character varying(40)", "string"),
        ("timestamp(6) without time zone", "timestamp_ntz"),
        ("bytea", "binary"),
        ("time", "string"),
        ("integer[]", "string"),
    ],
)
def test_to_spark_type_maps_database_types(declared, expected):
    assert to_spark_type(declared).simpleString() == expected


def test_normalize_types_keeps_known_precision_and_fails_on_overflow(spark):
    source_df = spark.sql("SELECT -1.005 a, 1.005 b, map('k', 1) c, 123456789012 big")
    normalized_df = normalize_types(source_df, {"a": "numeric"})
    assert rows(normalized_df) == [
        (Decimal("-1.01"), Decimal("1.005"), '{"k":1}', 123456789012)
    ]
    with pytest.raises(ArithmeticException):
        normalize_types(source_df, {"big": "numeric"}).collect()


def test_parse_columns_preserves_original_text_of_unparseable_values(spark):
    raw_rows = [
        ("007", "2025-01-02", "1e3", "2025-01-02 03:04:05"),
        ("3.0", "2025", "NaN", ""),
    ]
    df = create_literal_df(spark, raw_rows, "n string, d string, f string, t string")
    parsed_df = parse_columns(
        df, {"n": "int", "d": "date", "f": "real", "t": "timestamp"}
    )
    assert rows(parsed_df) == [
        (None, None, None, None, [("n", "3.0"), ("d", "2025"), ("f", "NaN")]),
        (7, date(2025, 1, 2), 1000.0, datetime(2025, 1, 2, 3, 4, 5), []),
    ]


def test_union_all_aligns_by_name_and_keeps_duplicates(spark):
    first_df = spark.sql("SELECT 1 id, 'x' x")
    second_df = spark.sql("SELECT 'y' y, 2 id")
    assert rows(union_all([first_df, second_df, first_df])) == [
        (1, "x", None),
        (1, "x", None),
        (2, None, "y"),
    ]


def test_union_mixed_types_casts_conflicting_columns_to_string(spark):
    assert rows(
        union_mixed_types(
            [spark.sql("SELECT 7 a, 1 b"), spark.sql("SELECT '007' a, 2 b")]
        )
    ) == [("007", 2), ("7", 1)]


def test_key_set_operations_deduplicate_and_are_null_safe(spark):
    left_df = create_literal_df(spark, [(1,), (1,), (2,), (2,), (None,)], "k int")
    right_df = create_literal_df(spark, [(2,), (None,)], "k int")
    assert (
        rows(except_keys(left_df, right_df, "k")),
        rows(intersect_keys(left_df, right_df, "k")),
    ) == ([(1,)], [(None,), (2,)])
