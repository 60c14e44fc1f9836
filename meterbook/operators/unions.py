"""Unions by column name, and set operations on key columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from meterbook.functions.names import quoted
from meterbook.operators.casting import cast_columns_to_string
from meterbook.operators.projection import add_provenance_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Apply :func:`union_all`, adding a leading ``source_col`` column with each DataFrame's key in ``dfs``."""
    return union_all(
        add_provenance_column(df, source_col, key, first=True)
        for key, df in dfs.items()
    )


def union_mixed_types(dfs: Sequence[DataFrame]) -> DataFrame:
    """Apply :func:`union_all`, casting columns with conflicting types to string.

    Spark's implicit type coercion would turn ``007`` into 7 or fail on the first non-numeric value.
    """
    dtypes_by_col: dict[str, set[str]] = {}
    for df in dfs:
        for name, dtype in df.dtypes:
            dtypes_by_col.setdefault(name.lower(), set()).add(dtype)
    return union_all(
        cast_columns_to_string(
            df,
            keep=[name for name in df.columns if len(dtypes_by_col[name.lower()]) == 1],
        )
        for df in dfs
    )


def except_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys in ``left`` but not in ``right``, using null-safe equality."""
    key_cols = [quoted(key) for key in keys]
    return (
        left.select(*key_cols).distinct().subtract(right.select(*key_cols).distinct())
    )


def intersect_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys present on both sides, using null-safe equality."""
    key_cols = [quoted(key) for key in keys]
    return (
        left.select(*key_cols).distinct().intersect(right.select(*key_cols).distinct())
    )
