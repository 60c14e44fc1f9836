"""Change history queries over the full snapshot archive."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.jobs.archive import (
    backfill_changes,
    merge_link_master,
    write_link_history,
)
from meterbook.jobs.warehouse import Warehouse
from meterbook.plans import change_reports, history
from meterbook.plans.changelog import change_history
from meterbook.sources.folder import ParquetSource


def changelog_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill and write the change history for every run and site."""
    return backfill_changes(
        ParquetSource(spark, data_dir).archive(), Warehouse.at(spark, output_dir)
    )


def changes_by_updater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the change history by site, date and updater."""
    return change_reports.changes_by_updater(
        change_history(ParquetSource(spark, data_dir).archive())
    )


def field_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's fields by change count, with separate counts of filled, cleared and cosmetic changes."""
    return change_reports.field_churn(
        change_history(ParquetSource(spark, data_dir).archive())
    )


def most_changed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rules by change count for each site."""
    return change_reports.most_changed_rules(
        change_history(ParquetSource(spark, data_dir).archive())
    )


def link_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of rule-point links: one row per version, with its validity interval."""
    return write_link_history(
        ParquetSource(spark, data_dir).archive(), Warehouse.at(spark, output_dir)
    )


def link_master_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the snapshots into the link master table, soft-deleting links that are no longer present."""
    return merge_link_master(
        ParquetSource(spark, data_dir).archive(), Warehouse.at(spark, output_dir)
    )


def rule_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed rules, which appear in a changelog only as removed and added rows."""
    return history.rule_renames(ParquetSource(spark, data_dir).archive())


def unsigned_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule edits where the update time did not increase."""
    return history.unsigned_rule_changes(ParquetSource(spark, data_dir).archive())


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link changes that were reverted in the next run."""
    return history.reverted_changes(ParquetSource(spark, data_dir).archive())
