"""Data quality checks on the sites' current configuration."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.layout import SITE_TABLES
from meterbook.plans import integrity, naming, standards
from meterbook.plans.ledgers import CALC_LEDGER_INPUTS
from meterbook.sources.folder import ParquetSource
from meterbook.sources.sites import get_site_ids


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed the length limits of the staging or ledger columns in a database copy."""
    return integrity.width_violations(
        ParquetSource(spark, data_dir).tables(*SITE_TABLES)
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching row in the same site."""
    return integrity.dangling_references(
        ParquetSource(spark, data_dir).tables(*SITE_TABLES)
    )


def unused_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unreferenced points, rules, interfaces, equipment and data sources."""
    return integrity.unused_configuration(
        ParquetSource(spark, data_dir).tables(*SITE_TABLES)
    )


def repeated_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids that stand on several rows, and the columns in which those rows disagree."""
    return integrity.find_duplicate_ids(
        ParquetSource(spark, data_dir).tables(*integrity.TABLES_WITH_IDS)
    )


def rule_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each rule's declared point, equipment and data source counts with its links."""
    tables = ParquetSource(spark, data_dir).tables("rules", "rule_points", "points")
    return integrity.rule_count_reconciliation(**tables)


def ledger_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the calculation ledger's row count and join fan-out by rule."""
    return integrity.ledger_fanout(
        ParquetSource(spark, data_dir).tables(*CALC_LEDGER_INPUTS)
    )


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find media and workshops that match zero or multiple dictionary entries."""
    table_names = ("rules", "equipment", "business_attributes", "workshop_codes")
    return naming.dictionary_gaps(**ParquetSource(spark, data_dir).tables(*table_names))


def attribute_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest dictionary name for each misspelled medium."""
    tables = ParquetSource(spark, data_dir).tables(
        "rules", "points", "business_attributes"
    )
    return naming.attribute_name_repairs(**tables)


def attribute_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules linked to a point with a different medium."""
    tables = ParquetSource(spark, data_dir).tables("rule_points", "rules", "points")
    return naming.attribute_mismatches(**tables)


def misfiled_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equipment whose manually entered site name is missing or wrong, making its audit key incorrect."""
    return naming.misfiled_equipment(
        **ParquetSource(spark, data_dir).tables("sites", "equipment", "points")
    )


def rule_drift_between_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that configure a shared business metric differently from most sites."""
    return standards.detect_rule_drift(ParquetSource(spark, data_dir).table("rules"))


def rules_missing_at_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find widely used business metrics that a site has not configured."""
    source = ParquetSource(spark, data_dir)
    return standards.rules_missing_at_sites(
        get_site_ids(source.sites()), source.table("rules")
    )


def missing_standard_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equipment with no meter for a medium that is metered on most equipment of the same type."""
    return standards.missing_standard_meters(
        **ParquetSource(spark, data_dir).tables("equipment", "points")
    )
