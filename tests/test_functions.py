"""Tests for the text, timestamp, name and hash column expressions."""

from datetime import datetime

from pyspark.sql.functions import col, lit

from meterbook.functions.changes import row_hash, value_changed
from meterbook.functions.names import (
    clean_name,
    section_label,
    short_site_name,
    site_table_name,
)
from meterbook.functions.text import letters_and_digits, plain, plain_label
from meterbook.functions.times import (
    format_time,
    parse_time,
    run_stamp,
    abs_diff_seconds,
    stamped_time,
    parse_filename_timestamp,
)
from meterbook.operators.bounded import create_literal_df


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return dict(df.select("x", expression(col("x"))).collect())


def test_plain_lowercases_and_strips_accents_but_keeps_spaces(spark):
    expected = {
        "Étuve ": "etuve ",
        "E\u0301tuve": "etuve",
        "VIỆT": "viet",
        "电力 한": "电力 한",
        None: None,
    }
    assert evaluate_expression(spark, plain, expected) == expected


def test_plain_label_trims_only_spaces(spark):
    expected = {" Glacée ": "glacee", "a\t": "a\t", "  ": None, "": None}
    assert evaluate_expression(spark, plain_label, expected) == expected


def test_letters_and_digits_keeps_accents(spark):
    expected = {"EQ-01_é": "eq01é", "空压机 A": "空压机a", "--": None}
    assert evaluate_expression(spark, letters_and_digits, expected) == expected


def test_timestamps_round_trip_with_zero_or_six_fractional_digits(spark):
    formatted = {
        datetime(2025, 3, 9, 2, 30): "2025-03-09 02:30:00",
        datetime(2025, 1, 2, 3, 4, 5, 120000): "2025-01-02 03:04:05.120000",
        datetime(987, 1, 1): "0987-01-01 00:00:00",
    }
    assert (
        evaluate_expression(spark, format_time, formatted, "timestamp_ntz") == formatted
    )
    assert evaluate_expression(spark, parse_time, formatted.values()) == {
        text: ts for ts, text in formatted.items()
    }


def test_parse_time_returns_null_for_out_of_range_or_malformed_timestamps(spark):
    out_of_range = [
        "2025-02-30 00:00:00",
        "0000-01-01 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
    ]
    malformed = [
        "2025-01-01",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00.5",
        "2025-01-01 00:00:00\n",
    ]
    assert set(
        evaluate_expression(spark, parse_time, out_of_range + malformed).values()
    ) == {None}


def test_parse_filename_timestamp_reads_fourteen_digits_before_extension(spark):
    expected = {
        "x_20251201180516.xlsx": datetime(2025, 12, 1, 18, 5, 16),
        "x_20251301180516.xlsx": None,
        "x_20251201180516 (1).xlsx": None,
        "a.xlsx": None,
    }
    assert (
        evaluate_expression(
            spark,
            lambda filename: parse_filename_timestamp(filename, ".xlsx"),
            expected,
        )
        == expected
    )


def test_run_stamp_formatting_and_parsing():
    run_ts = datetime(2025, 3, 9, 8, 40, 5)
    assert (run_stamp(run_ts), run_stamp(run_ts, "_")) == (
        "20250309084005",
        "20250309_084005",
    )
    assert (stamped_time("20250309084005"), stamped_time("20250230084005")) == (
        run_ts,
        None,
    )


def test_abs_diff_seconds_ignores_dst_transitions(spark):
    timestamps = [(datetime(2025, 3, 9, 1), datetime(2025, 3, 9, 4))]
    df = create_literal_df(spark, timestamps, "a timestamp_ntz, b timestamp_ntz")
    assert df.select(abs_diff_seconds(df.a, df.b)).first()[0] == 3 * 3600


def test_site_names(spark):
    site_df = create_literal_df(spark, [(10, "Old_" + "v" * 40)], "id int, name string")
    name_cols = (
        site_table_name(lit("points"), "id", "name"),
        section_label("id", "name"),
        short_site_name("name"),
    )
    assert site_df.select(*name_cols).first() == (
        "points_10_Old_" + "v" * 40,
        "10_Old_" + "v" * 24,
        "v" * 40,
    )


def test_clean_name_keeps_unicode_letters():
    assert clean_name("a-b (1) 基地_é") == "ab1基地_é"


def test_value_changed(spark):
    df = create_literal_df(
        spark,
        [(None, None), (None, "x"), ("x", None), ("a", "A")],
        "a string, b string",
    )
    assert [row[0] for row in df.select(value_changed(df.a, df.b)).collect()] == [
        False,
        True,
        True,
        True,
    ]


def test_row_hash_is_sensitive_to_column_position(spark):
    values = [(None, "x"), ("x", None), ("", "x"), ("x", ""), ("ab", "c"), ("a", "bc")]
    df = create_literal_df(spark, values, "a string, `b.c` string")
    assert df.select(row_hash(df.columns)).distinct().count() == len(values)
