"""Helpers for partitioned output, with one directory (section) per column value, such as per site."""

from collections.abc import Callable, Iterable
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import url_encode
from pyspark.sql.types import StructType

from meterbook.functions.names import column
from meterbook.functions.text import as_text
from meterbook.operators.bounded import create_literal_df
from meterbook.sources import filesystem

# Spark's directory name placeholder for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def section_name(value: object) -> str:
    """Return the section name for a partition value. ``None`` maps to the empty string."""
    return "" if value is None else str(value)


def build_partition_column(df: DataFrame, name: str) -> Column:
    """Return a string copy of a column to partition by, so the data files keep the original column."""
    string_col = as_text(column(name), df.schema[name].dataType)
    path_safe_col = (
        string_col
        if filesystem.has_unicode_names(df.sparkSession)
        else url_encode(string_col)
    )
    return path_safe_col.alias(partition_name(name))


def partition_name(name: str) -> str:
    """Return the name of the column produced by :func:`build_partition_column`."""
    return f"by_{name}"


def make_partition_decoder(spark: SparkSession) -> Callable[[str], str]:
    """Return a function that decodes a :func:`build_partition_column` value into its section name."""
    return str if filesystem.has_unicode_names(spark) else unquote_plus


def section_folders(spark: SparkSession, directory: str) -> dict[str, str]:
    """Return the names of the partition directories under ``directory``, keyed by section name."""
    partition_dirs = (
        name for name in filesystem.list_names(spark, directory) if "=" in name
    )
    dir_by_value = {unquote(name.partition("=")[2]): name for name in partition_dirs}
    decode = make_partition_decoder(spark)
    return {
        "" if value == _HIVE_DEFAULT_PARTITION else decode(value): name
        for value, name in dir_by_value.items()
    }


def read_parquet_folders(
    spark: SparkSession,
    schema: StructType,
    root: str,
    directories: Iterable[str | None],
) -> DataFrame:
    """Read Parquet directories under ``root`` with an explicit schema. ``None`` denotes an empty partition."""
    paths = [
        filesystem.escape_glob(f"{root}/{directory}")
        for directory in directories
        if directory
    ]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_literal_df(spark, [], schema)
    )
