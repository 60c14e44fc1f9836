"""Queries on the relationships between rules, points, equipment, data sources and interfaces."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.plans import equipment, lineage, rule_structure
from meterbook.sources.folder import ParquetSource


def identical_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules within a site that have identical point sets."""
    return rule_structure.identical_rules(
        ParquetSource(spark, data_dir).table("rule_points")
    )


def overlapping_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all rule pairs within a site whose point sets have a Jaccard similarity of at least 0.5."""
    return rule_structure.overlapping_rules(
        ParquetSource(spark, data_dir).table("rule_points")
    )


def approx_similar_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules within a site that meter nearly the same set of equipment."""
    tables = ParquetSource(spark, data_dir).tables("rule_points", "points")
    return rule_structure.find_rules_with_similar_equipment(**tables)


def rule_nesting_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the hierarchy of totals and subtotals from subset relationships between the rules' point sets."""
    return rule_structure.rule_nesting_levels(
        ParquetSource(spark, data_dir).table("rule_points")
    )


def rule_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's rules into connected components that share no points and can be migrated independently."""
    return rule_structure.rule_clusters(
        ParquetSource(spark, data_dir).table("rule_points")
    )


def fault_review_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's distance from a failed point, in hops through shared points."""
    return rule_structure.fault_review_order(
        **ParquetSource(spark, data_dir).tables("rule_points", "points")
    )


def equipment_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records that refer to the same physical equipment, whether duplicated or moved between sites."""
    return equipment.resolve_identity_groups(
        ParquetSource(spark, data_dir).table("equipment")
    )


def source_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the downstream impact of an outage of each data source."""
    tables = ParquetSource(spark, data_dir).tables(
        "data_sources", "points", "rule_points", "services"
    )
    return lineage.source_outage_impact(**tables)


def interface_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each interface to its upstream rules, points and data sources."""
    tables = ParquetSource(spark, data_dir).tables(
        "interfaces", "services", "rule_points", "points"
    )
    return lineage.interface_lineage(**tables)


def double_counted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points that feed the same interface through multiple sum rules."""
    return lineage.double_counted_points(
        **ParquetSource(spark, data_dir).tables("services", "rule_points")
    )
