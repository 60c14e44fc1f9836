"""Projections of the site tables with standardized id column names, shared by many reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

SITE_RULE_KEY = ["site_id", "rule_id"]
SITE_POINT_KEY = ["site_id", "tag_id"]
SITE_EQUIPMENT_KEY = ["site_id", "equipment_id"]


def get_distinct_ids(df: DataFrame, id_alias: str) -> DataFrame:
    """Return a table's distinct non-null ids as (site_id, ``id_alias``)."""
    return (
        df.filter("id IS NOT NULL")
        .select("site_id", col("id").alias(id_alias))
        .distinct()
    )


def link_rows(rule_points: DataFrame) -> DataFrame:
    """Select (site_id, rule_id, tag_id) from every row, keeping duplicates and nulls."""
    return rule_points.select(
        "site_id", col("aggregation_relation_id").alias("rule_id"), "tag_id"
    )


def get_distinct_links(rule_points: DataFrame) -> DataFrame:
    """Return the distinct (site_id, rule_id, tag_id) rows without nulls, whether or not the rule and point exist."""
    has_complete_key = (
        "site_id IS NOT NULL AND rule_id IS NOT NULL AND tag_id IS NOT NULL"
    )
    return link_rows(rule_points).filter(has_complete_key).distinct()


def point_rows(points: DataFrame, *columns: str) -> DataFrame:
    """Select (site_id, tag_id) and the given columns from points with a non-null id."""
    return points.filter("id IS NOT NULL").select(
        "site_id", col("id").alias("tag_id"), *columns
    )


def get_enabled_services(services: DataFrame) -> DataFrame:
    """Return the enabled services that reference a rule, with the foreign key renamed to ``rule_id``."""
    enabled = services.filter(col("is_enable").cast("boolean"))
    return enabled.withColumnRenamed("agg_relation_id", "rule_id").filter(
        "rule_id IS NOT NULL"
    )


def get_published_rules(services: DataFrame) -> DataFrame:
    """Return the distinct (site_id, rule_id, interface_id) combinations linked by an enabled service."""
    return (
        get_enabled_services(services)
        .select(*SITE_RULE_KEY, "interface_id")
        .dropna()
        .distinct()
    )
