"""Queries that diff the latest snapshot against its baseline."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterbook.errors import NotFoundError
from meterbook.jobs.audit import audit_exports, compare_rows_by_key, write_site_reports
from meterbook.jobs.warehouse import Warehouse
from meterbook.operators.diff import find_unmatched_rows
from meterbook.plans import change_reports
from meterbook.plans.archive import select_audit_pair, split_snapshot_pair
from meterbook.plans.changelog import (
    AUDIT_DIFF_CONFIG,
    CALC_LEDGER,
    POINT_LEDGER,
    SERVICE_DIFF_CONFIG,
    LedgerAuditConfig,
    create_empty_changelog,
    build_site_summary,
)
from meterbook.queries import DEFAULT_RUN_TIME
from meterbook.sources.folder import ParquetSource

logger = logging.getLogger(__name__)


def _load_audit_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_audit_pair(ParquetSource(spark, data_dir).archive())


def daily_changelog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the changelog between the latest ledger export and the previous morning's baseline."""
    source = ParquetSource(spark, data_dir)
    return _run_export_audit(
        source, source.archive(), CALC_LEDGER, Warehouse.at(spark, output_dir), run_time
    )


def point_ledger_changelog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the changelog for the latest point ledger, including changes to points not linked to any rule."""
    source = ParquetSource(spark, data_dir)
    archive_df = source.table("point_ledger_snapshots")
    return _run_export_audit(
        source, archive_df, POINT_LEDGER, Warehouse.at(spark, output_dir), run_time
    )


def _run_export_audit(
    source: ParquetSource,
    archive_df: DataFrame,
    config: LedgerAuditConfig,
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    snapshot_files_df = source.table("snapshot_files")
    try:
        return audit_exports(snapshot_files_df, archive_df, warehouse, run_time, config)
    except NotFoundError as exc:
        logger.error("no changelog is written: %s", exc)
        return create_empty_changelog(source.spark, config.rules)


def changelog_added_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of the latest snapshot whose audit key is not in the baseline."""
    old_df, new_df = split_snapshot_pair(_load_audit_pair(spark, data_dir))
    return find_unmatched_rows(new_df, old_df, AUDIT_DIFF_CONFIG)


def changelog_removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full baseline rows whose audit key is not in the latest snapshot."""
    old_df, new_df = split_snapshot_pair(_load_audit_pair(spark, data_dir))
    return find_unmatched_rows(old_df, new_df, AUDIT_DIFF_CONFIG)


def field_diff_by_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = SERVICE_DIFF_CONFIG.keys,
) -> DataFrame:
    """Diff rows on a join key that is stable across renames and distinguishes services and sites."""
    return compare_rows_by_key(
        _load_audit_pair(spark, data_dir), Warehouse.at(spark, output_dir), keys
    )


def changelog_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per site, reporting a failed site copy as missing rather than as a mass deletion."""
    return build_site_summary(_load_audit_pair(spark, data_dir))


def changelog_site_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write a sorted changelog per site, with a placeholder notice in each empty section."""
    report_folder = Warehouse.at(spark, output_dir).report_folder(
        "site_changelogs", run_time
    )
    return write_site_reports(_load_audit_pair(spark, data_dir), report_folder)


def change_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate changed ledger rows into the entity-level edits that caused them."""
    return change_reports.change_root_causes(_load_audit_pair(spark, data_dir))


def rule_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules that gained or lost points since the baseline."""
    return change_reports.rule_membership_changes(_load_audit_pair(spark, data_dir))


def point_changes_since_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level differences between the live points and the last published ledger."""
    tables = ParquetSource(spark, data_dir).tables(
        "sites", "points", "ledger_snapshots"
    )
    return change_reports.point_changes_since_snapshot(*tables.values())
