"""Spreadsheet-compatible CSV reports that round-trip without data loss.

Whitespace, quotes, backslashes and line breaks are preserved, and strings are never parsed as numbers or null.
The format does not distinguish null from the empty string; both are read as null. Files may be gzipped.
"""

import csv
import io
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from meterbook.operators.bounded import create_literal_df
from meterbook.session import small_tasks
from meterbook.sources import filesystem
from meterbook.sources.sections import partition_name, build_partition_column

MALFORMED_RECORD = "_malformed_record"

# Multiline CSV files are not splittable across tasks, and a worksheet holds about a million rows.
MAX_ROWS_PER_FILE = 1_000_000

_DIALECT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}
_READ_OPTIONS = {**_DIALECT, "multiLine": True}
_WRITE_OPTIONS = {
    **_DIALECT,
    "quoteAll": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": MAX_ROWS_PER_FILE,
}


def with_display_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Rename the columns that have a display header."""
    return df.toDF(*[headers.get(name, name) for name in df.columns])


def write_delimited(
    df: DataFrame,
    directory: str,
    section_by: Sequence[str] = (),
    *,
    gzipped: bool = False,
) -> None:
    """Write a DataFrame to a new directory as CSV files, each with a header.

    Output is partitioned by the ``section_by`` columns, which are omitted from the files. If the
    DataFrame is sorted with those columns first, row order is preserved across files in file name
    order. Use ``gzipped`` for files that are only read programmatically.
    """
    with_partitions_df = df.select(
        "*", *[build_partition_column(df, name) for name in section_by]
    )
    writer = with_partitions_df.drop(*section_by).write.options(**_WRITE_OPTIONS)
    with small_tasks(df.sparkSession):
        writer.partitionBy(*map(partition_name, section_by)).csv(
            directory, compression="gzip" if gzipped else None
        )


def write_lines(
    spark: SparkSession, directory: str, rows: Sequence[Sequence[str]]
) -> None:
    """Write a few CSV rows, such as a header and a notice, to a new directory without running a Spark job."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(rows)
    with filesystem.published_when_done(spark, directory) as staging_path:
        filesystem.write_text(
            spark, f"{staging_path}/part-00000.csv", buffer.getvalue()
        )


def read_headers(
    spark: SparkSession, directories: Sequence[str]
) -> dict[str, set[tuple[str, ...]]]:
    """Return the distinct CSV headers in each directory, scanning every file on the executors."""
    headers: dict[str, set[tuple[str, ...]]] = {
        directory: set() for directory in directories
    }
    if not directories:
        return headers
    lines_df = spark.read.text(
        [filesystem.escape_glob(directory) for directory in directories]
    ).filter("_metadata.file_block_start = 0")
    file_path = col("_metadata.file_path")
    line_hash = xxhash64("value")
    # Aggregate the line's hash: Spark falls back to a sort-based aggregation for strings, but not for numbers.
    header_rows = list(
        lines_df.filter("trim(value) != ''")
        .select(
            file_path,
            line_hash.alias("digest"),
            monotonically_increasing_id().alias("place"),
        )
        .groupBy("file_path")
        .agg(min_by("digest", "place").alias("digest"))
        .groupBy(_parent_directory("file_path").alias("folder"), "digest")
        .agg(F.min("file_path").alias("example"))
        .toLocalIterator()
    )
    sample_file_by_hash = {row.digest: row.example for row in header_rows}
    header_lines_df = lines_df.filter(
        file_path.isin(list(sample_file_by_hash.values()))
        & line_hash.isin(list(sample_file_by_hash))
    )
    header_by_hash = dict(
        header_lines_df.select(line_hash, "value").distinct().toLocalIterator()
    )
    directory_by_abs_path = {
        filesystem.get_absolute_path(spark, directory): directory
        for directory in directories
    }
    for row in header_rows:
        headers[directory_by_abs_path[row.folder]].add(
            tuple(next(csv.reader([header_by_hash[row.digest].removeprefix("\ufeff")])))
        )
    return headers


def read_delimited_with_labels(
    spark: SparkSession,
    labels_by_directory: Mapping[str, Sequence],
    label_schema: str,
    header: Sequence[str],
    *,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read multiple directories in one :func:`read_delimited` scan, prepending each one's label columns."""
    records_df = read_delimited(
        spark, list(labels_by_directory), header, keep_malformed=keep_malformed
    )
    label_rows = [
        (filesystem.get_absolute_path(spark, directory), *labels)
        for directory, labels in labels_by_directory.items()
    ]
    labels_df = create_literal_df(spark, label_rows, f"_folder string, {label_schema}")
    return labels_df.join(
        records_df.withColumn("_folder", _parent_directory("_metadata.file_path")),
        "_folder",
        "right",
    ).drop("_folder")


def _parent_directory(uri_column: str) -> Column:
    """Extract the parent directory from a file URI, in the format of :func:`filesystem.get_absolute_path`."""
    encoded_directory = regexp_extract(uri_column, r"^[^/]*(?://[^/]*)?(.*)/", 1)
    return url_decode(replace(encoded_directory, lit("+"), lit("%2B")))


def read_delimited(
    spark: SparkSession,
    directories: Sequence[str],
    header: Sequence[str],
    *,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read CSV files that share the given header, with every column as a string.

    A record with too few or too many fields fails the read. If ``keep_malformed`` is set, its raw
    text is stored in an additional ``MALFORMED_RECORD`` column instead.
    """
    column_names = [*header, MALFORMED_RECORD] if keep_malformed else header
    return spark.read.options(**_READ_OPTIONS).csv(
        [filesystem.escape_glob(directory) for directory in directories],
        schema=StructType([StructField(name, StringType()) for name in column_names]),
        enforceSchema=False,
        mode="PERMISSIVE" if keep_malformed else "FAILFAST",
        columnNameOfCorruptRecord=MALFORMED_RECORD,
    )
