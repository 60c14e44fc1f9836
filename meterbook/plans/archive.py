"""Query helpers for the archive, which holds the summaries of past snapshots keyed by ``snapshot_ts``.

A site's copy can fail, so a site may be missing from a snapshot. "A site's snapshots" refers to the
snapshots in which that site has rows.
"""

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from meterbook.functions.times import is_in_timestamps, timestamp_literal
from meterbook.operators.baselines import DAILY_RUN_TIME, find_baseline
from meterbook.operators.bounded import broadcast_if_small, distinct_values
from meterbook.operators.casting import replace_blanks_with_null
from meterbook.operators.diff import IS_NEW
from meterbook.operators.joins import spread_join

# Business keys that identify a rule, a point and a link across snapshots.
RULE_KEY = ("source_site", "aggregation_code")
POINT_KEY = ("source_site", "tag_id")
LINK_KEY = ("source_site", "aggregation_code", "tag_id")


def list_snapshot_times(archive: DataFrame) -> list[datetime]:
    """Return the archive's snapshot timestamps in local time, oldest first."""
    return distinct_values(
        archive.select(col("snapshot_ts").cast("timestamp_ntz")), "snapshot_ts"
    )


def filter_snapshots(archive: DataFrame, *timestamps: datetime) -> DataFrame:
    """Filter the archive to the given snapshots."""
    return archive.filter(is_in_timestamps(timestamps))


def latest_snapshot(archive: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return filter_snapshots(archive, *list_snapshot_times(archive)[-1:])


def select_snapshot_pair(
    archive: DataFrame, old: datetime | None, new: datetime | None
) -> DataFrame:
    """Select two snapshots in one scan, flagged by ``IS_NEW``; empty if either timestamp is None or they are equal."""
    pair_df = (
        filter_snapshots(archive, old, new)
        if old and new and old != new
        else filter_snapshots(archive)
    )
    return pair_df.withColumn(
        IS_NEW, col("snapshot_ts") == timestamp_literal(new)
    ).drop("snapshot_ts")


def select_audit_pair(
    archive: DataFrame, daily_run_time: time = DAILY_RUN_TIME
) -> DataFrame:
    """Select the latest snapshot and its baseline with :func:`select_snapshot_pair`."""
    timestamps = list_snapshot_times(archive)
    latest_ts = max(timestamps, default=None)
    return select_snapshot_pair(
        archive,
        latest_ts and find_baseline(latest_ts, timestamps, daily_run_time),
        latest_ts,
    )


def split_snapshot_pair(snapshot_pair: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a snapshot pair into separate (old, new) DataFrames."""
    return snapshot_pair.filter(~col(IS_NEW)).drop(IS_NEW), snapshot_pair.filter(
        IS_NEW
    ).drop(IS_NEW)


def build_site_calendar(archive: DataFrame) -> DataFrame:
    """Return each site's snapshots as (source_site, snapshot_ts, previous_ts, next_ts)."""
    site_window = Window.partitionBy("source_site").orderBy("snapshot_ts")
    return (
        archive.select("source_site", "snapshot_ts")
        .distinct()
        .withColumn("previous_ts", lag("snapshot_ts").over(site_window))
        .withColumn("next_ts", lead("snapshot_ts").over(site_window))
    )


def with_site_calendar(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Add the timestamps of the site's previous and next snapshots."""
    calendar = broadcast_if_small(build_site_calendar(archive))
    return spread_join(df, calendar, ["source_site", "snapshot_ts"])


def select_keyed_rows(
    archive: DataFrame, key_cols: Sequence[str], fields: Sequence[str] = ()
) -> DataFrame:
    """Select ``snapshot_ts``, the key and ``fields``, converting empty strings to null and dropping incomplete keys."""
    return replace_blanks_with_null(
        archive.select("snapshot_ts", *key_cols, *fields)
    ).dropna(subset=list(key_cols))


def build_entity_states(
    archive: DataFrame, key_cols: Sequence[str], fields: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate to one row per entity and snapshot, including any additional ``aggs`` over the fields.

    An entity can span many rows with conflicting values, so each field resolves to its maximum.
    """
    max_aggs = [F.max(name).alias(name) for name in fields]
    return (
        select_keyed_rows(archive, key_cols, fields)
        .groupBy(*key_cols, "snapshot_ts")
        .agg(*max_aggs, *aggs)
    )


def ledger_as_of(archive: DataFrame, as_of_ts: datetime | None = None) -> DataFrame:
    """Return each site's rows from its latest snapshot, at or before ``as_of_ts`` if given."""
    eligible = (
        archive.filter(col("snapshot_ts") <= timestamp_literal(as_of_ts))
        if as_of_ts
        else archive
    )
    latest = broadcast_if_small(
        eligible.groupBy("source_site").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    )
    return spread_join(
        filter_snapshots(archive, *list_snapshot_times(latest)),
        latest,
        latest.columns,
        "left_semi",
    )
