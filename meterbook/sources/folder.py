"""Readers for tables stored as ``<name>.parquet`` in one directory, and listings of exported files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from meterbook.errors import NotFoundError
from meterbook.operators.projection import select_unique_columns
from meterbook.session import run_concurrently
from meterbook.sources import filesystem
from meterbook.sources.sites import Site, read_sites, get_site_ids

# Partition values are untyped. Spark would infer a zoned timestamp, an int ID, and a number for the site name "007".
_PARTITION_TYPES = {
    "snapshot_ts": TimestampNTZType(),
    "site_id": LongType(),
    "site_name": StringType(),
    "source_site": StringType(),
}
_LEADING_COLUMNS = ("snapshot_ts", "site_id", "site_name")


@dataclass(frozen=True)
class ParquetSource:
    """A directory of Parquet tables, each a single file or a directory. Site tables contain rows for all sites."""

    spark: SparkSession
    path: str

    def location(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a full table. Tables partitioned by time or site get the same schema as unpartitioned ones."""
        table_path = self.location(table_name)
        if not filesystem.exists(self.spark, table_path):
            raise NotFoundError(f"there is no table {table_name} in {self.path}")
        inferred_df = self.spark.read.parquet(filesystem.escape_glob(table_path))
        partition_columns = _PARTITION_TYPES.keys() & filesystem.get_partition_columns(
            self.spark, table_path
        )
        if not partition_columns:
            return inferred_df
        fields = [
            (
                StructField(f.name, _PARTITION_TYPES[f.name])
                if f.name in partition_columns
                else f
            )
            for f in inferred_df.schema
        ]
        typed_df = self.spark.read.schema(StructType(fields)).parquet(
            filesystem.escape_glob(table_path)
        )
        return select_unique_columns(
            typed_df,
            [
                *(name for name in _LEADING_COLUMNS if name in partition_columns),
                *typed_df.columns,
            ],
        )

    def tables(self, *table_names: str) -> dict[str, DataFrame]:
        """Read multiple tables into a dict keyed by name, fetching their schemas concurrently."""
        return dict(
            zip(table_names, run_concurrently(self.spark, self.table, table_names))
        )

    def site_rows(self, table_name: str, sites: Sequence[Site]) -> DataFrame:
        """Read a table filtered to the given sites."""
        return self.table(table_name).filter(col("site_id").isin(get_site_ids(sites)))

    def stream(
        self, table_name: str, schema: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table as a file stream that includes both existing and newly added files."""
        path = filesystem.escape_glob(self.location(table_name))
        if filesystem.is_file(self.spark, self.location(table_name)):
            # File streams need a directory or a glob. Use a glob only for single files, as it would hide partitions.
            path = f"{filesystem.escape_glob(self.path)}/{{{table_name}.parquet}}"
        return read_parquet_stream(self.spark, path, schema, files_per_batch)

    def archive(self) -> DataFrame:
        """Read the summaries of past calculation snapshots from the ``ledger_snapshots`` table."""
        return self.table("ledger_snapshots")

    def sites(self) -> list[Site]:
        """Return the sites listed in the ``sites`` table."""
        return read_sites(self.table("sites"))


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files moved into a directory, using an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Moved files keep their modification time, and by default Spark skips files a week older than the newest one.
    return (
        reader.option("maxFileAge", "36500d")
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def list_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """List the non-empty files that match a glob as (file_name, modified_at, size_bytes).

    Only file metadata is read.
    """
    files_df = spark.read.format("binaryFile").load(
        filesystem.escape_glob(directory), pathGlobFilter=pattern
    )
    return files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("length").alias("size_bytes"),
    )
