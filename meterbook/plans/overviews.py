"""Summary reports on the current configuration for its maintainers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    grouping_id,
    lit,
    sort_array,
    when,
)

from meterbook.functions.literals import literal_array
from meterbook.functions.text import plain_label
from meterbook.layout import EQUIPMENT_COLUMNS, POINT_COLUMNS, UNKNOWN
from meterbook.operators.joins import spread_join
from meterbook.operators.profile import display_width, compute_max_lengths
from meterbook.operators.ranking import stratified_sample
from meterbook.operators.unions import union_all
from meterbook.plans.entities import (
    SITE_EQUIPMENT_KEY,
    SITE_POINT_KEY,
    SITE_RULE_KEY,
    get_distinct_links,
    get_enabled_services,
    link_rows,
    point_rows,
)
from meterbook.plans.lookups import Tables

SERVICE_PERIODS = ("hour", "shift", "day", "month")
PLANT_HIERARCHY = ("site_id", "workshop", "workshop_section", "production_processes")


def compute_point_ledger_widths(sites: DataFrame, tables: Tables) -> DataFrame:
    """Compute the maximum value length and report display width of each point ledger column per site.

    Avoids building the ledger by measuring the points and the rows they reference directly.
    """
    points = tables["points"]

    def compute_referenced_lengths(
        table: str, foreign_key: str, *columns: str
    ) -> DataFrame:
        used_ids = points.select("site_id", col(foreign_key).alias("id")).distinct()
        lengths_per_id = compute_max_lengths(
            tables[table].selectExpr(*used_ids.columns, *columns), used_ids.columns
        )
        max_exprs = [
            F.max(name).alias(name)
            for name in lengths_per_id.drop(*used_ids.columns).columns
        ]
        return (
            lengths_per_id.join(used_ids, used_ids.columns)
            .groupBy("site_id")
            .agg(*max_exprs)
        )

    length_dfs = [
        compute_max_lengths(
            points.selectExpr("site_id", "id AS point_id", *POINT_COLUMNS), ["site_id"]
        ),
        compute_referenced_lengths(
            "equipment", "equipment_id", "id AS device_id", *EQUIPMENT_COLUMNS
        ),
        compute_referenced_lengths(
            "data_sources",
            "device_id",
            "id AS source_id",
            "device_name AS source_device_name",
        ),
    ]
    max_lengths = union_all(
        df.unpivot("site_id", None, "column_name", "max_len") for df in length_dfs
    )
    column_names = [name for df in length_dfs for name in df.columns[1:]]
    return (
        sites.select(
            "site_id", explode(literal_array(column_names)).alias("column_name")
        )
        .join(max_lengths, ["site_id", "column_name"], "left")
        .fillna(0, subset="max_len")
        .withColumn("width", display_width("max_len", "column_name"))
    )


def rule_overview(
    rules: DataFrame,
    rule_points: DataFrame,
    points: DataFrame,
    equipment: DataFrame,
    services: DataFrame,
) -> DataFrame:
    """Return one row per rule with its point count, workshops and enabled service counts by period."""
    links = get_distinct_links(rule_points)
    locations = equipment.selectExpr(
        "site_id", "id AS equipment_id", "workshop"
    ).filter("workshop != ''")
    point_locations = spread_join(
        point_rows(points, "equipment_id").distinct(),
        locations.distinct(),
        SITE_EQUIPMENT_KEY,
    )
    rule_workshops = (
        spread_join(links, point_locations, SITE_POINT_KEY)
        .groupBy(*SITE_RULE_KEY)
        .agg(array_join(sort_array(collect_set("workshop")), "|").alias("workshops"))
    )
    statistics_type = col("statistics_type")
    period = when(statistics_type.isin(*SERVICE_PERIODS), statistics_type).otherwise(
        "other"
    )
    period_counts = [
        count_if(period == p).alias(f"{p}_services")
        for p in (*SERVICE_PERIODS, "other")
    ]
    return (
        rules.filter("id IS NOT NULL")
        .groupBy("site_id", col("id").alias("rule_id"))
        .agg(F.max("aggregation_name").alias("aggregation_name"))
        .join(
            links.groupBy(*SITE_RULE_KEY).agg(count("*").alias("point_count")),
            SITE_RULE_KEY,
            "left",
        )
        .join(rule_workshops, SITE_RULE_KEY, "left")
        .join(
            get_enabled_services(services).groupBy(*SITE_RULE_KEY).agg(*period_counts),
            SITE_RULE_KEY,
            "left",
        )
        .fillna(0)
    )


def plant_hierarchy_rollup(point_ledger: DataFrame) -> DataFrame:
    """Roll up row, point, verified point and equipment counts from process level to company level.

    Points and equipment are each deduplicated once per hierarchy node. Each belongs to a single
    site, so the company totals are the sums of the site totals.
    """
    node_key = ["tree_level", *PLANT_HIERARCHY]

    def aggregate_by_node(id_column: str, *aggregates: Column) -> DataFrame:
        grouping_sets = [
            [id_column, *PLANT_HIERARCHY[:depth]]
            for depth in range(1, len(PLANT_HIERARCHY) + 1)
        ]
        level = len(PLANT_HIERARCHY) - bit_count(grouping_id())
        return point_ledger.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
            level.alias("tree_level"), *aggregates
        )

    is_verified = bool_or(col("verify_status") == "1").alias("is_verified")
    points = aggregate_by_node("point_id", count("*").alias("rows"), is_verified)
    equipment = aggregate_by_node("device_id")
    node_totals = (
        union_all([points, equipment])
        .groupBy(*node_key)
        .agg(
            F.sum("rows").alias("ledger_rows"),
            count("point_id").alias("point_count"),
            count_if(col("point_id").isNotNull() & col("is_verified")).alias(
                "verified_points"
            ),
            count("device_id").alias("equipment_count"),
        )
    )
    levels_with_company = expr(
        "explode(if(tree_level = 1, array(0, 1), array(tree_level)))"
    )
    return (
        node_totals.withColumn("tree_level", levels_with_company)
        .withColumn("site_id", when(col("tree_level") > 0, col("site_id")))
        .groupBy(*node_key)
        .agg(*[F.sum(name).alias(name) for name in node_totals.drop(*node_key).columns])
    )


def medium_coverage(
    points: DataFrame, rule_points: DataFrame, services: DataFrame
) -> DataFrame:
    """Count total, linked and published points per site and medium, with subtotals and a grand total."""
    served_rules = (
        get_enabled_services(services)
        .select(*SITE_RULE_KEY, lit(True).alias("is_served"))
        .distinct()
    )
    linked_points = (
        spread_join(
            link_rows(rule_points).dropna(), served_rules, SITE_RULE_KEY, "left"
        )
        .groupBy(*SITE_POINT_KEY)
        .agg(bool_or(col("is_served").isNotNull()).alias("is_served"))
    )
    return (
        point_rows(points, "business_attribute")
        .groupBy(*SITE_POINT_KEY)
        .agg(F.max("business_attribute").alias("spelling"))
        .join(linked_points, SITE_POINT_KEY, "left")
        .groupBy("site_id", "spelling")
        .agg(
            count("*").alias("points"),
            count("is_served").alias("linked"),
            count_if("is_served").alias("served"),
        )
        .withColumn("medium", coalesce(plain_label("spelling"), lit(UNKNOWN)))
        .cube("site_id", "medium")
        .agg(
            F.sum("points").alias("point_count"),
            F.sum("linked").alias("linked_points"),
            F.sum("served").alias("served_points"),
            (F.sum("served") / F.sum("points")).alias("served_share"),
        )
    )


def draw_audit_sample(
    points: DataFrame, fraction: Fraction = Fraction(2, 100), seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of points, stratified by site and verification status."""
    point_statuses = (
        points.filter("id IS NOT NULL")
        .groupBy("site_id", col("id").alias("point_id"))
        .agg(F.max("verify_status").alias("verify_status"))
    )
    return stratified_sample(
        point_statuses, ["site_id", "verify_status"], fraction, seed
    )
