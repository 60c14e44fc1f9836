"""Apply snapshot retention, keeping one morning snapshot per site for each past day."""

import logging
from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, max_by, struct, when

from meterbook.functions.times import timestamp_literal
from meterbook.operators.baselines import DAILY_RUN_TIME, scheduled_run_time
from meterbook.operators.joins import with_group_aggregates
from meterbook.sources.scratch import materialize
from meterbook.sources.snapshots import SnapshotStore

logger = logging.getLogger(__name__)

DROPPED = "dropped"


def with_retention_outcome(
    partitions_df: DataFrame, daily_run_time: time = DAILY_RUN_TIME
) -> DataFrame:
    """Add an ``outcome`` column to distinct (snapshot_ts, section) rows, using the first matching rule.

    ``recent`` if on the latest date overall; ``morning`` if the partition's closest snapshot to that day's
    scheduled run (ties go to the later one); ``last_known`` if the partition's latest; otherwise ``dropped``.
    """
    snapshot_ts = col("snapshot_ts")
    latest_ts = timestamp_literal(partitions_df.agg(F.max(snapshot_ts)).first()[0])
    proximity_key = struct(
        -F.abs(snapshot_ts - scheduled_run_time(col("day"), daily_run_time)),
        snapshot_ts,
    )
    dated_df = partitions_df.withColumn("day", snapshot_ts.cast("date"))
    with_morning_ts_df = with_group_aggregates(
        dated_df,
        ["section", "day"],
        max_by(snapshot_ts, proximity_key).alias("morning_ts"),
    )
    outcome = (
        when(col("day") == latest_ts.cast("date"), "recent")
        .when(snapshot_ts == col("morning_ts"), "morning")
        .when(snapshot_ts == col("last_ts"), "last_known")
        .otherwise(DROPPED)
    )
    with_last_ts_df = with_group_aggregates(
        with_morning_ts_df, ["section"], F.max(snapshot_ts).alias("last_ts")
    )
    return with_last_ts_df.select(*partitions_df.columns, outcome.alias("outcome"))


def apply_snapshot_retention(
    store: SnapshotStore, daily_run_time: time = DAILY_RUN_TIME
) -> DataFrame:
    """Remove the partitions that :func:`with_retention_outcome` marks as dropped from the store.

    Retained rows are never rewritten, so the job is safe to interrupt and a rerun completes the work. Files
    of dropped partitions are left to be expired separately; :meth:`SnapshotStore.dropped_folders` lists them.

    Returns:
        (snapshot_ts, section, row_count, outcome) for every partition ever published.
    """
    outcomes_df = materialize(
        with_retention_outcome(store.published_sections(), daily_run_time)
    )
    dropped_df = (
        outcomes_df.filter(col("outcome") == DROPPED)
        .groupBy("snapshot_ts")
        .agg(collect_list("section"))
    )
    newly_dropped_count = sum(
        store.drop_sections(snapshot_ts, partitions)
        for snapshot_ts, partitions in dropped_df.toLocalIterator()
    )
    logger.info("dropped %d sections of %s", newly_dropped_count, store.ledger)
    return outcomes_df
