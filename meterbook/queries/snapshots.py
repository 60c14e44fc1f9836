"""Queries that catalog, read, validate and compact the archived snapshots."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from meterbook.jobs.archive import LEDGER_TYPES, load_typed_ledger, write_deltas
from meterbook.jobs.exports import export_ledger_report
from meterbook.jobs.importing import import_archive, read_archive
from meterbook.jobs.retention import apply_snapshot_retention
from meterbook.jobs.warehouse import Warehouse
from meterbook.layout import LEDGER_COLUMNS
from meterbook.operators.profile import profile_completeness
from meterbook.plans import archive, archive_health, catalog
from meterbook.queries import DEFAULT_RUN_TIME
from meterbook.sources.folder import ParquetSource

DEFAULT_AS_OF = datetime(2025, 3, 7, 8, 40)


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the exported ledger files by recency, flagging those without a valid timestamp in the file name."""
    return catalog.build_snapshot_catalog(
        ParquetSource(spark, data_dir).table("snapshot_files")
    )


def snapshot_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline file that each exported ledger file is audited against."""
    return catalog.snapshot_baselines(snapshot_catalog(spark, data_dir))


def ledger_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each site's latest ledger snapshot at or before ``as_of``."""
    return archive.ledger_as_of(ParquetSource(spark, data_dir).archive(), as_of)


def ledger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows per site from the latest snapshot."""
    return archive_health.preview(
        archive.latest_snapshot(ParquetSource(spark, data_dir).archive())
    )


def ledger_report_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export the latest snapshot as a sorted report with display headers, and return an index of its lines."""
    source = ParquetSource(spark, data_dir)
    report_dir = Warehouse.at(spark, output_dir).report_folder("calc_ledger", run_time)
    return export_ledger_report(
        archive.latest_snapshot(source.archive()), source.table("sites"), report_dir
    )


def ledger_typed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    types: Mapping[str, str] = LEDGER_TYPES,
) -> DataFrame:
    """Write the archive with typed columns, and return those columns with the names of any that failed to cast."""
    typed_df = load_typed_ledger(
        ParquetSource(spark, data_dir).archive(), Warehouse.at(spark, output_dir), types
    )
    return typed_df.select("snapshot_ts", *archive.RULE_KEY, *types, "bad_columns")


def snapshot_delta_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive as verified row-level deltas."""
    return write_deltas(
        ParquetSource(spark, data_dir).archive(), Warehouse.at(spark, output_dir)
    )


def snapshot_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the archive, apply the retention policy, and return the outcome per snapshot and site.

    Past days are pruned to one morning snapshot per site.
    """
    warehouse = Warehouse.at(spark, output_dir)
    section_keys = ["snapshot_ts", "source_site"]
    import_archive(ParquetSource(spark, data_dir).archive(), warehouse)
    outcomes_df = apply_snapshot_retention(
        warehouse.snapshots("calc_ledger")
    ).withColumnRenamed("section", "source_site")
    stored_counts_df = (
        read_archive(warehouse, with_thinned=True).groupBy(*section_keys).count()
    )
    return outcomes_df.join(stored_counts_df, section_keys, "left").select(
        *section_keys, "outcome", "row_count", zeroifnull("count").alias("stored_rows")
    )


def duplicate_diff_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the audit keys that stand on several rows of a snapshot, and show why."""
    return archive_health.find_duplicate_audit_keys(
        ParquetSource(spark, data_dir).archive()
    )


def snapshot_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared, removed and added audit keys for every pair of snapshots."""
    return archive_health.compute_key_overlap(ParquetSource(spark, data_dir).archive())


def snapshot_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sites that are missing from a snapshot or whose row count changed sharply since their previous one."""
    return archive_health.build_volume_alerts(ParquetSource(spark, data_dir).archive())


def ledger_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each ledger column per snapshot."""
    return profile_completeness(
        ParquetSource(spark, data_dir).archive(), ["snapshot_ts"], LEDGER_COLUMNS
    )


def approx_asset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of points, rules and links per snapshot and site, with totals."""
    return archive_health.approx_asset_counts(ParquetSource(spark, data_dir).archive())


def approx_rule_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the number of rows per rule in each snapshot."""
    return archive_health.approx_rule_size_quantiles(
        ParquetSource(spark, data_dir).archive()
    )


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rules, interfaces, data sources and accounts that appear in at least 1% of archive rows."""
    return archive_health.find_dominant_values(ParquetSource(spark, data_dir).archive())
