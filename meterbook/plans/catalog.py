"""Catalog of exported snapshot files. Snapshot timestamps come only from the file names."""

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc_nulls_last, when

from meterbook.errors import NotFoundError
from meterbook.functions.times import (
    abs_diff_seconds,
    parse_filename_timestamp,
    timestamp_literal,
)
from meterbook.operators.baselines import (
    DAILY_RUN_TIME,
    baseline_target_time,
    with_baselines,
)
from meterbook.operators.ranking import add_row_numbers

LEDGERS = ("calc_ledger", "point_ledger")


def parse_ledger_files(
    listing: DataFrame, ledgers: Sequence[str] = LEDGERS, extension: str = ".xlsx"
) -> DataFrame:
    """Parse the ledger files in a listing into (file_name, ledger, snapshot_ts, usable).

    A file is usable if its name ends in a valid timestamp.
    """
    file_name = col("file_name")
    ledger = coalesce(
        *[when(file_name.startswith(f"{ledger}_"), ledger) for ledger in ledgers]
    )
    return (
        listing.filter(file_name.endswith(extension))
        .select(
            file_name,
            ledger.alias("ledger"),
            parse_filename_timestamp(file_name, extension).alias("snapshot_ts"),
        )
        .dropna(subset="ledger")
        .withColumn("usable", col("snapshot_ts").isNotNull())
    )


def build_snapshot_catalog(
    listing: DataFrame, ledgers: Sequence[str] = LEDGERS, extension: str = ".xlsx"
) -> DataFrame:
    """Extend :func:`parse_ledger_files` with ``recency``, which ranks each ledger's usable files, newest first."""
    newest_first = [desc_nulls_last("snapshot_ts"), "file_name"]
    ranked = add_row_numbers(
        parse_ledger_files(listing, ledgers, extension),
        newest_first,
        "recency",
        by=["ledger"],
    )
    return ranked.withColumn("recency", when(col("usable"), col("recency").cast("int")))


def snapshot_baselines(
    catalog: DataFrame, daily_run_time: time = DAILY_RUN_TIME
) -> DataFrame:
    """Pair each usable file in a catalog with the baseline file it is audited against."""
    usable_files = catalog.filter("usable").select(
        "file_name", "ledger", "snapshot_ts", (col("recency") == 1).alias("is_newest")
    )
    return with_baselines(usable_files, daily_run_time)


def get_latest_snapshot_pair(
    files: DataFrame, ledger: str, daily_run_time: time = DAILY_RUN_TIME
) -> tuple[datetime, datetime]:
    """Return the timestamps of a ledger's latest file and its baseline as (baseline, latest)."""
    ts_col = col("snapshot_ts")
    times_df = files.filter(col("usable") & (col("ledger") == ledger)).select(ts_col)
    latest = [row.snapshot_ts for row in times_df.orderBy(ts_col.desc()).take(2)]
    if len(latest) < 2:
        raise NotFoundError(f"there are fewer than two usable {ledger} files")
    distance = abs_diff_seconds(
        ts_col, baseline_target_time(timestamp_literal(latest[0]), daily_run_time)
    )
    return (
        times_df.filter(ts_col <= timestamp_literal(latest[1]))
        .orderBy(distance, ts_col.desc())
        .first()[0],
        latest[0],
    )
