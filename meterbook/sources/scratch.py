"""Intermediate tables materialized to shared cluster storage, so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterbook.errors import SettingsError
from meterbook.session import small_tasks
from meterbook.sources import filesystem

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

_scoped_scratch_directories: ContextVar[list[str]] = ContextVar("folders_in_scope")


def create_scratch_directory(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    Only a session that runs on one machine may leave that setting out.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not _LOCAL_MASTER_PATTERN.fullmatch(
        spark.sparkContext.master
    ):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return filesystem.create_temp_directory(
        spark, checkpoint_dir or f"file://{tempfile.gettempdir()}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in a scratch directory and read it back, truncating its lineage.

    Unlike ``checkpoint()``, this allows column pruning on later reads and lets Spark choose between
    broadcast and shuffle joins based on file size. Dictionary encoding is disabled because it could
    make an arbitrarily large table look small.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_directory(spark)
    _scoped_scratch_directories.get([]).append(scratch_dir)
    path = f"{scratch_dir}/rows"
    df.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="snappy"
    )
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def materialize_in_small_tasks(df: DataFrame) -> DataFrame:
    """Run :func:`materialize` with small tasks, for grouping or sorting rows much larger in memory than on disk."""
    with small_tasks(df.sparkSession):
        return materialize(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialized in this context on exit. Write any results to storage before then."""
    scratch_dirs: list[str] = []
    token = _scoped_scratch_directories.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_directories.reset(token)
        for scratch_dir in scratch_dirs:
            filesystem.remove_temp_directory(spark, scratch_dir)
