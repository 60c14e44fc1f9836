"""Search, aggregation and sampling queries over the current configuration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterbook.plans import overviews
from meterbook.plans.ledgers import POINT_LEDGER_INPUTS, point_ledger
from meterbook.plans.search import search_points
from meterbook.sources.folder import ParquetSource

DEFAULT_SEARCHES = ("ETUVE temperature", "plc 电能", "relevé sechage")


def ledger_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = DEFAULT_SEARCHES
) -> DataFrame:
    """Run a case- and accent-insensitive keyword search over the point ledger of all sites."""
    return search_points(
        ParquetSource(spark, data_dir).tables(*POINT_LEDGER_INPUTS), searches
    )


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum value length and display width of each point ledger column per site."""
    tables = ParquetSource(spark, data_dir).tables("sites", *POINT_LEDGER_INPUTS)
    return overviews.compute_point_ledger_widths(tables["sites"], tables)


def rule_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rule summarizing its points, workshops and enabled services."""
    tables = ParquetSource(spark, data_dir).tables(
        "rules", "rule_points", "points", "equipment", "services"
    )
    return overviews.rule_overview(**tables)


def plant_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up point and equipment counts by process, section, workshop and site, with a company total."""
    tables = ParquetSource(spark, data_dir).tables(*POINT_LEDGER_INPUTS)
    return overviews.plant_hierarchy_rollup(point_ledger(tables))


def medium_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points that are linked to a rule and those that are published, by site and medium."""
    tables = ParquetSource(spark, data_dir).tables("points", "rule_points", "services")
    return overviews.medium_coverage(**tables)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 2% sample of points, stratified by site and verification status."""
    return overviews.draw_audit_sample(ParquetSource(spark, data_dir).table("points"))
