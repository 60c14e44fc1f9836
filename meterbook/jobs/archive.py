"""Jobs for the snapshot archive: type casting, delta compaction and history table maintenance."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, inline

from meterbook.errors import StoreError
from meterbook.functions.text import blank_to_null
from meterbook.functions.times import timestamp_literal
from meterbook.jobs.warehouse import Warehouse
from meterbook.operators.bounded import distinct_values
from meterbook.operators.casting import CAST_FAILURES_COLUMN, parse_columns
from meterbook.operators.deltas import (
    have_same_rows,
    rebuild_snapshot,
    row_deltas,
    compute_snapshot_digests,
)
from meterbook.operators.joins import spread_join
from meterbook.plans.archive import LINK_KEY, filter_snapshots
from meterbook.plans.changelog import change_history
from meterbook.plans.history import link_history, upsert_links
from meterbook.sources.scratch import materialize, scratch_scope
from meterbook.sources.sections import section_name

logger = logging.getLogger(__name__)

# Source database types of the non-string ledger columns.
LEDGER_TYPES = {
    "tag_id": "bigint",
    "equipment_id": "bigint",
    "verify_status": "smallint",
    "is_enable": "boolean",
    "datasource_num": "integer",
    "equipment_num": "integer",
    "tag_num": "integer",
    "create_time": "timestamp",
    "update_time": "timestamp",
}


def load_typed_ledger(
    archive: DataFrame,
    warehouse: Warehouse,
    column_types: Mapping[str, str] = LEDGER_TYPES,
) -> DataFrame:
    """Cast the archive columns to their declared types, then write and return the result.

    A value that fails to cast becomes null, its column is listed in the row's ``bad_columns``, and the
    original string is written to the ``quarantine/unfit_values`` table.
    """
    bad_columns = blank_to_null(
        array_join(col(CAST_FAILURES_COLUMN)["column_name"], ",")
    )
    typed_table = warehouse.table("archive/typed_ledger")
    typed_table.replace(
        parse_columns(archive, column_types).withColumn("bad_columns", bad_columns)
    )
    typed_df = typed_table.read()
    cast_failures_df = typed_df.select(
        "snapshot_ts", *LINK_KEY, inline(CAST_FAILURES_COLUMN)
    )
    warehouse.table("quarantine/unfit_values").replace(cast_failures_df)
    return typed_df.drop(CAST_FAILURES_COLUMN)


def backfill_changes(
    archive: DataFrame,
    warehouse: Warehouse,
    snapshots: Sequence[datetime] | None = None,
) -> DataFrame:
    """Write the change history partitioned by snapshot and return the full table.

    If ``snapshots`` is given, only those partitions are recomputed and overwritten.
    """
    history_table = warehouse.table("archive/change_history", "snapshot_ts")
    with scratch_scope(warehouse.spark):
        history_table.replace(change_history(archive, snapshots), snapshots)
    return history_table.read()


def write_link_history(archive: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the version history of all links and return it."""
    history_table = warehouse.table("archive/link_history")
    history_table.replace(link_history(archive))
    return history_table.read()


def merge_link_master(archive: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert unprocessed snapshots into the link master table and return the updated table.

    Only site partitions with new snapshots are rewritten. A journal table tracks the merged snapshots, and
    each master commit records the matching journal version, so a failure at any point leaves both consistent.

    Raises:
        StoreError: If an unprocessed snapshot is older than one already merged for the same site.
    """
    master_table = warehouse.table("archive/link_master", "source_site")
    journal_table = warehouse.table("archive/link_master_merged")
    available_df = archive.select("source_site", "snapshot_ts").distinct()
    merged_df = (
        journal_table.read(version=master_table.notes()["merged_version"])
        if master_table.version_number()
        else available_df.limit(0)
    )
    with scratch_scope(warehouse.spark):
        pending_df = materialize(available_df.subtract(merged_df))
        if (
            late_rows := spread_join(
                pending_df, _get_latest_site_timestamps(merged_df), ["source_site"]
            )
            .filter("snapshot_ts < site_ts")
            .take(10)
        ):
            examples = ", ".join(
                f"{row.source_site} at {row.snapshot_ts}" for row in late_rows
            )
            raise StoreError(
                f"snapshots must be merged in time order, but some are late: {examples}"
            )

        sites = distinct_values(pending_df, "source_site")
        if sites or not master_table.version_number():
            recent_df = archive.filter(
                col("snapshot_ts")
                >= timestamp_literal(pending_df.agg(F.min("snapshot_ts")).first()[0])
            )
            updates_df = spread_join(
                recent_df, pending_df, pending_df.columns, "left_semi"
            )
            staged = master_table.write(
                upsert_links(
                    master_table.read_stored(sites),
                    updates_df,
                    _get_latest_site_timestamps(pending_df),
                )
            )
            journal_table.replace(merged_df.union(pending_df))
            master_table.commit(
                staged, sites, {"merged_version": journal_table.version_number()}
            )
    return master_table.read()


def _get_latest_site_timestamps(site_snapshots_df: DataFrame) -> DataFrame:
    return site_snapshots_df.groupBy("source_site").agg(
        F.max("snapshot_ts").alias("site_ts")
    )


def write_deltas(archive: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the archive as row-level deltas partitioned by snapshot and return them.

    A digest is stored per snapshot, so deltas are only computed from the first new or changed snapshot onward.
    Every run rebuilds the latest snapshot from the deltas and commits only if it matches the archive.
    """
    deltas_table = warehouse.table("archive/deltas", "snapshot_ts")
    digests = compute_snapshot_digests(archive)
    timestamps = list(digests)
    stored_digests = deltas_table.notes().get("snapshots", [])
    current_digests = [[section_name(ts), digest] for ts, digest in digests.items()]
    num_unchanged = sum(
        1
        for _ in takewhile(
            lambda pair: pair[0] == pair[1], zip(stored_digests, current_digests)
        )
    )
    unchanged_timestamps = timestamps[:num_unchanged]
    pending_timestamps = timestamps[num_unchanged:]

    def verify_deltas(deltas_df: DataFrame) -> None:
        if timestamps and not have_same_rows(
            rebuild_snapshot(deltas_df, timestamps[-1]),
            filter_snapshots(archive, timestamps[-1]),
        ):
            raise StoreError(
                f"the deltas do not rebuild the snapshot of {timestamps[-1]}"
            )

    if unchanged_timestamps and stored_digests == current_digests:
        verify_deltas(deltas_table.read())
    else:
        staged = deltas_table.write(
            row_deltas(
                archive,
                pending_timestamps,
                previous=max(unchanged_timestamps, default=None),
            )
        )
        verify_deltas(
            deltas_table.preview(staged).unionByName(
                deltas_table.read(unchanged_timestamps)
            )
            if unchanged_timestamps
            else deltas_table.preview(staged)
        )
        removed_partitions = dict(stored_digests).keys() - dict(current_digests).keys()
        deltas_table.commit(
            staged,
            pending_timestamps,
            {"snapshots": current_digests},
            dropped=removed_partitions,
        )
    logger.info(
        "stored the deltas of %d snapshots and verified the latest",
        len(pending_timestamps),
    )
    return deltas_table.read()
