"""Data profiling: row counts, value lengths, fill rates, duplicate keys and frequent values."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    posexplode,
    trim,
    try_divide,
    when,
)

from meterbook.functions.literals import literal_array, literal_map
from meterbook.functions.names import column, quoted
from meterbook.functions.text import concat_matching_names
from meterbook.operators.casting import cast_columns_to_string
from meterbook.operators.joins import split_by_keys
from meterbook.operators.unions import union_with_source
from meterbook.sources.scratch import materialize, materialize_in_small_tasks

# A report column's width is its longest string plus padding, capped at a maximum.
WIDTH_PADDING = 2
MAX_DISPLAY_WIDTH = 50


def get_string_columns(df: DataFrame, exempt: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, excluding those in ``exempt``."""
    return [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exempt
    ]


def string_lengths(string_cols: Sequence[str]) -> Column:
    """Return an array of each string column's length in code points. Null values have a null length."""
    return expr(
        f"CAST(array({', '.join(f'length({quoted(n)})' for n in string_cols)}) AS array<int>)"
    )


def row_counts(
    tables: Mapping[str, DataFrame], by: str, expected_ids: Sequence[int] = ()
) -> DataFrame:
    """Count rows per table and value of the ID column ``by``, as (table_name, ``by``, row_count).

    Every ID in ``expected_ids`` is included even if it has no rows. A table without the ID column
    gets a single total with a null ID.
    """
    count_dfs, ids_by_table = {}, {}
    for name, table in tables.items():
        has_id_col = by in table.columns
        count_dfs[name] = table.selectExpr(
            by if has_id_col else f"NULL AS {by}", "1 AS rows"
        )
        ids_by_table[name] = list(expected_ids) if has_id_col else [None]
    observed_df = union_with_source(count_dfs, "table_name")
    zero_counts_df = (
        observed_df.sparkSession.range(1, numPartitions=1)
        .select(
            explode(literal_map(ids_by_table, "array<bigint>")).alias(
                "table_name", "groups"
            )
        )
        .select("table_name", explode("groups"), lit(0))
    )
    return (
        observed_df.union(zero_counts_df)
        .groupBy("table_name", by)
        .agg(F.sum("rows").alias("row_count"))
    )


def find_overlength_values(
    df: DataFrame,
    max_length: int,
    id_cols: Sequence[Column | str] = (),
    exempt: Collection[str] = (),
) -> DataFrame:
    """Return (``id_cols``, column_name, char_count) for each string over ``max_length`` code points."""
    string_cols = get_string_columns(df, exempt)
    lengths = string_lengths(string_cols)
    lengths_by_col = map_from_arrays(literal_array(string_cols), lengths)
    return (
        df.filter(array_max(lengths) > max_length)
        .select(*id_cols, explode(lengths_by_col).alias("column_name", "char_count"))
        .filter(col("char_count") > max_length)
    )


def compute_max_lengths(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each non-grouping column's maximum string length per group, keeping its name. Nulls count as 0."""
    value_cols = [quoted(name) for name in df.columns if name not in by]
    max_length_exprs = [
        expr(f"coalesce(max(length({name})), 0) AS {name}") for name in value_cols
    ]
    return cast_columns_to_string(df, keep=by).groupBy(*by).agg(*max_length_exprs)


def display_width(max_len: Column | str, header: Column | str) -> Column:
    """Return the report column width that fits the header and longest value, up to ``MAX_DISPLAY_WIDTH``."""
    padded_width = greatest(max_len, length(header)) + WIDTH_PADDING
    return least(padded_width, lit(MAX_DISPLAY_WIDTH))


def profile_completeness(
    df: DataFrame, by: Sequence[str], string_cols: Sequence[str]
) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and the fill rate per group and string column.

    Each task holds the distinct values of every column in its rows, so the result is materialized in small tasks.
    """
    unpivoted_df = df.select(
        *by, posexplode(array(*map(quoted, string_cols))).alias("position", "value")
    )
    value = col("value")
    is_blank = trim(value) == ""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return materialize_in_small_tasks(
        unpivoted_df.groupBy(*by, "position", "value")
        .count()
        .groupBy(*by, get(literal_array(string_cols), "position").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(is_blank).alias("blank_count"),
            count_if(~is_blank).alias("distinct_values"),
            (count_rows_where(~is_blank) / F.sum("count")).alias("fill_rate"),
        )
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that stand on several rows, with their ``row_count``."""
    counts_df = df.groupBy(*map(quoted, keys)).agg(count("*").alias("row_count"))
    return counts_df.filter("row_count > 1")


def find_key_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return row_count, distinct_rows and differing_columns for each duplicate non-null key.

    Values are compared directly, with null-safe equality. Duplicate keys are identified first so
    that few rows with unique keys are shuffled in full.
    """

    def has_multiple_values(value: Column) -> Column:
        return (F.min(value) != F.max(value)) | count(value).between(1, count("*") - 1)

    non_null_df = df.dropna(subset=list(keys))
    duplicate_keys_df = materialize(find_duplicate_keys(non_null_df, keys))
    candidates_df, _ = split_by_keys(
        non_null_df, duplicate_keys_df, keys, duplicate_keys_df.count()
    )
    differing_cols = concat_matching_names(
        {
            name: has_multiple_values(column(name))
            for name in df.columns
            if name not in keys
        }
    )
    return (
        candidates_df.groupBy(*map(quoted, df.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            differing_cols.alias("differing_columns"),
        )
        .filter("row_count > 1")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find the non-null values that appear in at least a ``min_support`` fraction of all rows.

    A Misra-Gries sketch yields at most ``2 / min_support`` candidates per column with no false
    negatives, and a second scan counts only those. The long tail of rare values is never shuffled.

    Returns:
        A DataFrame of (column_name, column_value, value_rows, total_rows).
    """
    total_rows = df.count()
    candidate_values = df.stat.freqItems(list(columns), min_support / 2).first()
    candidates_df = df.select(
        *[
            when(
                column(name).isin([v for v in values if v is not None]), column(name)
            ).alias(name)
            for name, values in zip(columns, candidate_values)
        ]
    )
    return (
        candidates_df.unpivot([], list(columns), "column_name", "column_value")
        .dropna()
        .groupBy("column_name", "column_value")
        .agg(
            count("*").alias("value_rows"),
            lit(total_rows).cast("long").alias("total_rows"),
        )
        .filter(try_divide("value_rows", "total_rows") >= min_support)
    )
