"""Audit jobs that produce company-wide changelogs, per-site changelogs and row-level diffs."""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from meterbook.errors import NotFoundError
from meterbook.functions.names import short_site_name
from meterbook.functions.times import run_stamp
from meterbook.jobs.changelog_reports import (
    finalize_report,
    build_report_sections,
    get_section_path,
    apply_display_names,
)
from meterbook.jobs.publishing import read_calc_summary
from meterbook.jobs.warehouse import Warehouse
from meterbook.layout import DISPLAY_HEADERS, SECTION_NAMES
from meterbook.operators.baselines import DAILY_RUN_TIME, find_baseline
from meterbook.operators.casting import cast_columns_to_string
from meterbook.operators.diff import (
    IS_NEW,
    DiffResult,
    DiffConfig,
    compare_tables,
    compare_sides,
)
from meterbook.plans.archive import (
    filter_snapshots,
    select_snapshot_pair,
    list_snapshot_times,
)
from meterbook.plans.catalog import parse_ledger_files, get_latest_snapshot_pair
from meterbook.plans.changelog import (
    AUDIT_DIFF_CONFIG,
    CALC_LEDGER,
    SERVICE_DIFF_CONFIG,
    LedgerAuditConfig,
    build_changelog_entries,
    build_site_reports,
)
from meterbook.session import run_concurrently
from meterbook.sources import filesystem
from meterbook.sources.delimited import write_delimited
from meterbook.sources.scratch import scratch_scope
from meterbook.sources.snapshots import Manifest

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditSettings:
    """Settings for auditing calculation snapshots.

    Attributes:
        daily_run: Scheduled run time, used to select the previous day's baseline snapshot.
        skip_unreadable_sites: Exclude sites that are missing from either snapshot because they were unreadable.
            Otherwise, all of their rows would be reported as removed or added.
    """

    rules: DiffConfig = AUDIT_DIFF_CONFIG
    daily_run: time = DAILY_RUN_TIME
    skip_unreadable_sites: bool = False

    def skipped_sites(self, compared: Iterable[Manifest]) -> frozenset[str]:
        """Return the names of the sites to exclude when comparing these snapshots."""
        return frozenset(
            name
            for manifest in compared
            for name in manifest.missing_sites
            if self.skip_unreadable_sites
        )


DEFAULT_AUDIT_SETTINGS = AuditSettings()


def exclude_sites(summary_df: DataFrame, site_names: Collection[str]) -> DataFrame:
    """Filter out the summary rows for the given sites."""
    short_names = [short_site_name(lit(name)) for name in site_names]
    return (
        summary_df.filter(~col("source_site").isin(short_names))
        if site_names
        else summary_df
    )


def audit_snapshot(
    warehouse: Warehouse,
    run_time: datetime,
    settings: AuditSettings = DEFAULT_AUDIT_SETTINGS,
    snapshot: datetime | None = None,
) -> DataFrame:
    """Write the changelog for a published calculation snapshot, defaulting to the latest.

    Raises:
        NotFoundError: If the snapshot or its baseline is missing.
    """
    snapshot_store = warehouse.snapshots("calc_ledger")
    timestamps = snapshot_store.whole_times()
    new_ts = snapshot or max(timestamps, default=None)
    old_ts = new_ts and find_baseline(new_ts, timestamps, settings.daily_run)
    if old_ts is None:
        raise NotFoundError("an audit needs a calc_ledger snapshot and an earlier one")
    logger.info("comparing the snapshot of %s with that of %s", new_ts, old_ts)
    manifests = [snapshot_store.manifest(ts) for ts in (old_ts, new_ts)]
    summary_dfs = [
        exclude_sites(
            read_calc_summary(warehouse, ts), settings.skipped_sites(manifests)
        )
        for ts in (old_ts, new_ts)
    ]
    return publish_changelog(
        lambda: compare_tables(*summary_dfs, settings.rules),
        warehouse,
        run_time,
        compared=manifests,
    )


def audit_exports(
    listing_df: DataFrame,
    archive: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    ledger: LedgerAuditConfig = CALC_LEDGER,
) -> DataFrame:
    """Write the changelog for a ledger's latest export in the file listing, reading its rows from the archive.

    Raises:
        NotFoundError: If there are fewer than two usable files, or the archive has no rows for one of them.
    """
    old_ts, new_ts = get_latest_snapshot_pair(
        parse_ledger_files(listing_df), ledger.name
    )
    if missing_timestamps := {old_ts, new_ts} - set(
        list_snapshot_times(filter_snapshots(archive, old_ts, new_ts))
    ):
        raise NotFoundError(
            f"the archive has no summary of the snapshot of {min(missing_timestamps)}"
        )
    logger.info("comparing the snapshot of %s with that of %s", new_ts, old_ts)
    snapshot_pair_df = cast_columns_to_string(
        select_snapshot_pair(archive, old_ts, new_ts), keep=[IS_NEW]
    )
    return publish_changelog(
        lambda: compare_sides(snapshot_pair_df, ledger.rules),
        warehouse,
        run_time,
        ledger,
    )


def get_changelog_path(
    warehouse: Warehouse, run_time: datetime, ledger: LedgerAuditConfig = CALC_LEDGER
) -> str:
    """Return the changelog directory for a run."""
    return warehouse.path(
        f"changelogs/{ledger.name}_changes_{run_stamp(run_time, '_')}"
    )


def read_changelog(
    warehouse: Warehouse, run_time: datetime, ledger: LedgerAuditConfig = CALC_LEDGER
) -> DataFrame:
    """Read the changelog entries for a run."""
    return warehouse.spark.read.parquet(
        filesystem.escape_glob(
            f"{get_changelog_path(warehouse, run_time, ledger)}/entries"
        )
    )


def publish_changelog(
    compute_diff: Callable[[], DiffResult],
    warehouse: Warehouse,
    run_time: datetime,
    ledger: LedgerAuditConfig = CALC_LEDGER,
    compared: Sequence[Manifest] = (),
) -> DataFrame:
    """Publish a diff as the run's changelog unless one already exists, and return the changelog entries.

    The directory is published atomically. It contains ``entries`` as Parquet and the three sections as
    sorted delimited text. The added and removed sections contain full rows.

    Args:
        compared: Manifests of the compared snapshots. Their unreadable sites are listed in the changelog.
    """
    spark = warehouse.spark
    output_dir = get_changelog_path(warehouse, run_time, ledger)

    def write_report(staging_dir: str) -> None:
        with scratch_scope(spark):
            finalize_report(
                spark,
                staging_dir,
                _write_changes(spark, compute_diff(), ledger, staging_dir),
                compared,
            )

    filesystem.write_atomic_if_absent(spark, output_dir, write_report)
    return read_changelog(warehouse, run_time, ledger)


def _write_changes(
    spark: SparkSession, diff: DiffResult, ledger: LedgerAuditConfig, output_dir: str
) -> dict[str, int]:
    """Write the changelog entries and non-empty sections, and return the entry count per change type."""
    if num_duplicate_keys := diff.key_counts.repeated:
        logger.warning(
            "%d keys stand on several rows and are compared by their sets of values",
            num_duplicate_keys,
        )
    entries_df = build_changelog_entries(diff)
    observation = Observation()
    count_exprs = [
        count_if(col("change_type") == change_type).alias(change_type)
        for change_type in SECTION_NAMES
    ]
    entries_df.observe(observation, *count_exprs).write.parquet(f"{output_dir}/entries")
    stored_df = spark.read.schema(entries_df.schema).parquet(
        filesystem.escape_glob(f"{output_dir}/entries")
    )
    counts = observation.get
    sections = build_report_sections(diff, stored_df, ledger.headers)
    non_empty_types = [change_type for change_type in sections if counts[change_type]]
    run_concurrently(
        spark,
        lambda change_type: write_delimited(
            sections[change_type], get_section_path(spark, output_dir, change_type)
        ),
        non_empty_types,
    )
    return counts


def write_site_reports(snapshot_pair_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the three changelog sections per site unless ``output_dir`` exists, and return the report lines."""
    lines_df = build_site_reports(snapshot_pair_df)
    partition_cols = ["source_site", "section_name"]
    headers = {
        name: header
        for name, header in DISPLAY_HEADERS.items()
        if name not in partition_cols
    }
    report_df = apply_display_names(
        lines_df.orderBy(*partition_cols, "line_no"), headers, DISPLAY_HEADERS
    )
    filesystem.write_atomic_if_absent(
        snapshot_pair_df.sparkSession,
        output_dir,
        lambda staging_dir: write_delimited(report_df, staging_dir, partition_cols),
    )
    return lines_df


def compare_rows_by_key(
    snapshot_pair_df: DataFrame,
    warehouse: Warehouse,
    keys: Sequence[str] = SERVICE_DIFF_CONFIG.keys,
) -> DataFrame:
    """Match old and new rows on ``keys`` and return the changed fields.

    Rows with duplicate keys cannot be matched, so they overwrite the ``quarantine/repeated_keys`` table.
    """
    diff = compare_sides(
        snapshot_pair_df, replace(SERVICE_DIFF_CONFIG, keys=tuple(keys))
    )
    warehouse.table("quarantine/repeated_keys").replace(diff.set_aside())
    if diff.key_counts.repeated:
        logger.warning(
            "the rows of %d repeated keys are quarantined", diff.key_counts.repeated
        )
    return diff.modified()
