"""Lineage of readings from data sources through points and rules to the interfaces that publish them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
)

from meterbook.operators.joins import fan_out_join, spread_join
from meterbook.plans.entities import (
    SITE_POINT_KEY,
    SITE_RULE_KEY,
    get_distinct_ids,
    get_distinct_links,
    get_enabled_services,
    point_rows,
    get_published_rules,
)
from meterbook.sources.scratch import materialize


def source_outage_impact(
    data_sources: DataFrame,
    points: DataFrame,
    rule_points: DataFrame,
    services: DataFrame,
) -> DataFrame:
    """Count the points, equipment, rules and interfaces that depend on each data source.

    ``blind_rules`` counts the rules whose points all come from that source.
    """
    source_key = ["site_id", "source_id"]
    source_points = point_rows(points, "equipment_id", "device_id").withColumnRenamed(
        "device_id", "source_id"
    )
    source_points = source_points.filter("source_id IS NOT NULL")
    links = get_distinct_links(rule_points)

    direct_counts = source_points.groupBy(*source_key).agg(
        count_distinct("tag_id").alias("point_count"),
        count_distinct("equipment_id").alias("equipment_count"),
    )
    source_rules = (
        spread_join(
            links, source_points.drop("equipment_id").distinct(), SITE_POINT_KEY
        )
        .groupBy(*source_key, "rule_id")
        .agg(count("*").alias("fed_points"))
    )
    rule_stats = materialize(
        spread_join(source_rules, links.groupBy(*SITE_RULE_KEY).count(), SITE_RULE_KEY)
    )
    interfaces = fan_out_join(
        rule_stats, get_published_rules(services), SITE_RULE_KEY
    ).groupBy(*source_key)
    downstream_counts = (
        rule_stats.groupBy(*source_key)
        .agg(
            count("*").alias("rule_count"),
            count_if(col("fed_points") == col("count")).alias("blind_rules"),
        )
        .join(
            interfaces.agg(count_distinct("interface_id").alias("interface_count")),
            source_key,
            "left",
        )
    )
    source_ids = get_distinct_ids(data_sources, "source_id")
    return (
        source_ids.join(direct_counts, source_key, "left")
        .join(downstream_counts, source_key, "left")
        .fillna(0)
    )


def interface_lineage(
    interfaces: DataFrame,
    services: DataFrame,
    rule_points: DataFrame,
    points: DataFrame,
) -> DataFrame:
    """Count each interface's upstream rules, points and data sources, and its missing and unverified points."""
    interface_key = ["site_id", "interface_id"]
    published = get_published_rules(services)
    output_points = (
        fan_out_join(get_distinct_links(rule_points), published, SITE_RULE_KEY)
        .drop("rule_id")
        .distinct()
    )

    verification_flags = (
        point_rows(points, "verify_status")
        .groupBy(*SITE_POINT_KEY)
        .agg(bool_or(col("verify_status").eqNullSafe(1)).alias("is_verified"))
    )
    point_stats = (
        spread_join(output_points, verification_flags, SITE_POINT_KEY, "left")
        .groupBy(*interface_key)
        .agg(
            count("*").alias("point_count"),
            count_if(col("is_verified").isNull()).alias("missing_points"),
            count_if(~col("is_verified")).alias("unverified_points"),
        )
    )
    source_stats = (
        spread_join(
            output_points,
            point_rows(points, "device_id").dropna().distinct(),
            SITE_POINT_KEY,
        )
        .groupBy(*interface_key, "device_id")
        .count()
        .groupBy(*interface_key)
        .agg(
            count("*").alias("source_count"),
            min_by("device_id", struct(-col("count"), "device_id")).alias(
                "main_source_id"
            ),
        )
    )
    rule_counts = published.groupBy(*interface_key).agg(count("*").alias("rule_count"))
    lineage = (
        get_distinct_ids(interfaces, "interface_id")
        .join(rule_counts, interface_key, "left")
        .join(point_stats, interface_key, "left")
        .join(source_stats, interface_key, "left")
    )
    return lineage.fillna(0, subset=lineage.drop("main_source_id").columns)


def double_counted_points(services: DataFrame, rule_points: DataFrame) -> DataFrame:
    """Return points that are summed by multiple rules for the same interface and period."""
    output_key = ["interface_id", "statistics_type"]
    sum_services = get_enabled_services(services).filter("statistics_mode = 'sum'")
    rule_outputs = sum_services.select(*SITE_RULE_KEY, *output_key).dropna().distinct()
    return (
        fan_out_join(get_distinct_links(rule_points), rule_outputs, SITE_RULE_KEY)
        .groupBy("site_id", *output_key, "tag_id")
        .agg(
            count("*").alias("rule_count"),
            F.min("rule_id").alias("first_rule_id"),
            F.max("rule_id").alias("last_rule_id"),
        )
        .filter("rule_count > 1")
    )
