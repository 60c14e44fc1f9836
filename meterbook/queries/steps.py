"""Individual steps of the refresh and audit pipelines, for tracing the origin of a ledger value or change."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterbook.jobs.importing import import_archive, read_archive
from meterbook.jobs.staging import read_staged, sync_staging
from meterbook.jobs.warehouse import Warehouse
from meterbook.layout import AUDIT_KEY, CALC_LEDGER_LAYOUT
from meterbook.operators import diff, profile
from meterbook.operators.projection import ProjectionSpec
from meterbook.operators.unions import intersect_keys, except_keys, union_with_source
from meterbook.plans import archive, ledgers
from meterbook.plans.changelog import (
    AUDIT_DIFF_CONFIG,
    SERVICE_DIFF_CONFIG,
    change_count_aggregates,
    build_changelog_entries,
)
from meterbook.plans.lookups import LookupJoiner
from meterbook.sources.folder import ParquetSource
from meterbook.sources.sites import get_site_ids

# Projection spec that renames the calculation ledger's columns to their display headers.
DISPLAY_SPEC = {
    "table_name_template": "calc_ledger_{site_id}_{site_name}",
    "column_mapping": {name: header for name, _, header in CALC_LEDGER_LAYOUT},
    "column_order": [header for _, _, header in CALC_LEDGER_LAYOUT],
    "column_sources": {name: source for name, source, _ in CALC_LEDGER_LAYOUT},
}


def _load_old_and_new_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return archive.split_snapshot_pair(
        archive.select_audit_pair(ParquetSource(spark, data_dir).archive())
    )


def staged_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "rules",
) -> DataFrame:
    """Stage one site table and read it back with the string-typed columns used to build the ledgers."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    sites = source.sites()
    sync_staging(source, sites, warehouse, [table])
    return read_staged(warehouse, table, get_site_ids(sites))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each calculation ledger input table, per site where applicable."""
    source = ParquetSource(spark, data_dir)
    return profile.row_counts(
        source.tables(*ledgers.CALC_LEDGER_INPUTS),
        "site_id",
        get_site_ids(source.sites()),
    )


def id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each rule-point link to its point and rule by site and ID."""
    joiner = LookupJoiner(
        ParquetSource(spark, data_dir).tables("rule_points", "points", "rules")
    )
    links_df, points_df, rules_df = map(joiner.table, joiner.tables)
    with_points_df = joiner.by_id(
        links_df, points_df, "rule_points.tag_id", "points.id"
    )
    joined_df = joiner.by_id(
        with_points_df, rules_df, "rule_points.aggregation_relation_id", "rules.id"
    )
    return joined_df.select(
        "rule_points.site_id",
        "aggregation_relation_id",
        "aggregation_name",
        "tag_id",
        "tag_name",
    )


def name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join rules to the business attribute lookup table by name, ignoring case and accents."""
    joiner = LookupJoiner(
        ParquetSource(spark, data_dir).tables("rules", "business_attributes")
    )
    return joiner.rules_with_medium().selectExpr(
        "site_id",
        "rules.id AS rule_id",
        "business_attribute",
        "business_attributes.id AS attribute_id",
    )


def composite_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join equipment to workshop codes on the composite key of site name and workshop."""
    joiner = LookupJoiner(
        ParquetSource(spark, data_dir).tables("equipment", "workshop_codes")
    )
    return joiner.equipment_with_workshop_code().selectExpr(
        "site_id",
        "id AS equipment_id",
        "equipment.base_name",
        "equipment.workshop",
        "workshop_code",
    )


def fanout_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each rule to one row per service, with the interface that the service publishes through."""
    joiner = LookupJoiner(
        ParquetSource(spark, data_dir).tables("rules", "services", "interfaces")
    )
    return joiner.with_services(joiner.table("rules")).selectExpr(
        "rules.site_id",
        "rules.id AS rule_id",
        "aggregation_name",
        "service_code",
        "interface_code",
    )


def spec_projection(
    spark: SparkSession, data_dir: str, spec: Mapping = DISPLAY_SPEC
) -> DataFrame:
    """Preview the calculation ledger with a projection spec's column names and order, without writing it."""
    tables = ParquetSource(spark, data_dir).tables(*ledgers.CALC_LEDGER_INPUTS)
    return ledgers.calc_ledger(tables, ProjectionSpec.from_settings(spec))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the summary rows of the latest archived snapshot."""
    return archive.latest_snapshot(ParquetSource(spark, data_dir).archive())


def snapshot_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the archive table into the snapshot store and read back the published snapshots."""
    warehouse = Warehouse.at(spark, output_dir)
    import_archive(ParquetSource(spark, data_dir).archive(), warehouse)
    return read_archive(warehouse)


def key_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit keys present in either the latest snapshot or its baseline, but not both."""
    old_df, new_df = map(
        AUDIT_DIFF_CONFIG.normalize_keys, _load_old_and_new_snapshots(spark, data_dir)
    )
    unmatched_keys = {
        "old": except_keys(old_df, new_df, AUDIT_KEY),
        "new": except_keys(new_df, old_df, AUDIT_KEY),
    }
    return union_with_source(unmatched_keys, "only_in")


def key_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit keys present in both the latest snapshot and its baseline."""
    old_df, new_df = map(
        AUDIT_DIFF_CONFIG.normalize_keys, _load_old_and_new_snapshots(spark, data_dir)
    )
    return intersect_keys(old_df, new_df, AUDIT_KEY)


def matched_rows(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("aggregation_name", "updater", "update_time"),
) -> DataFrame:
    """Return old and new values side by side for rows uniquely identified by site, rule, point and service."""
    old_df, new_df = (
        df.select(*SERVICE_DIFF_CONFIG.keys, *columns)
        for df in _load_old_and_new_snapshots(spark, data_dir)
    )
    return diff.matched_rows(old_df, new_df, SERVICE_DIFF_CONFIG)


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added rows, removed rows and modified fields since the baseline."""
    snapshot_pair = archive.select_audit_pair(ParquetSource(spark, data_dir).archive())
    return build_changelog_entries(
        diff.compare_sides(snapshot_pair, AUDIT_DIFF_CONFIG)
    ).agg(*change_count_aggregates())
