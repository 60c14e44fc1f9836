"""Data integrity checks for the site tables, whose source databases do not enforce primary or foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, when

from meterbook.layout import LEDGER_WIDTH, SITE_TABLES, STAGING_WIDTH, UNLIMITED_COLUMNS
from meterbook.operators.joins import spread_join, with_group_aggregates
from meterbook.operators.profile import find_key_conflicts, find_overlength_values
from meterbook.operators.unions import union_with_source
from meterbook.plans.entities import (
    SITE_POINT_KEY,
    SITE_RULE_KEY,
    get_distinct_ids,
    get_distinct_links,
    get_enabled_services,
    link_rows,
    point_rows,
)
from meterbook.plans.lookups import LookupJoiner, Tables
from meterbook.sources.scratch import materialize

# Maps each foreign key column to the table it references.
FOREIGN_KEYS = {
    "rule_points.tag_id": "points",
    "rule_points.aggregation_relation_id": "rules",
    "services.agg_relation_id": "rules",
    "services.interface_id": "interfaces",
    "points.equipment_id": "equipment",
    "points.device_id": "data_sources",
}

# These two tables have no id column, so another column is reported to help locate a row.
_ROW_REF_COLUMNS = {"rule_points": "tag_id", "services": "agg_relation_id"}
TABLES_WITH_IDS = tuple(name for name in SITE_TABLES if name not in _ROW_REF_COLUMNS)

# Maps each declared count column of a rule to the actual count computed from its links.
_DECLARED_COUNTS = {
    "tag_num": "actual_tags",
    "equipment_num": "actual_equipment",
    "datasource_num": "actual_sources",
}


def dangling_references(tables: Tables) -> DataFrame:
    """Return foreign key values missing from the referenced table, with row counts per site and column."""

    def find_orphans(foreign_key: str, target_table: str) -> DataFrame:
        table, _, column = foreign_key.partition(".")
        references = (
            tables[table]
            .dropna(subset=column)
            .groupBy("site_id", col(column).alias("missing_id"))
        )
        target_ids = get_distinct_ids(tables[target_table], "missing_id")
        return references.agg(count("*").alias("row_count")).join(
            target_ids, target_ids.columns, "left_anti"
        )

    orphans = {
        foreign_key: find_orphans(foreign_key, target)
        for foreign_key, target in FOREIGN_KEYS.items()
    }
    return union_with_source(orphans, "ref_column").select(
        "site_id", "ref_column", "missing_id", "row_count"
    )


def unused_configuration(tables: Tables) -> DataFrame:
    """Return the points, rules, interfaces, equipment and data sources that are unused within their site."""

    def find_unreferenced(
        table: str, referencing_df: DataFrame, foreign_key: str
    ) -> DataFrame:
        used_ids = referencing_df.select(
            "site_id", col(foreign_key).alias("entity_id")
        ).distinct()
        return get_distinct_ids(tables[table], "entity_id").join(
            used_ids, used_ids.columns, "left_anti"
        )

    links = tables["rule_points"]
    services = tables["services"]
    points = tables["points"]
    findings = {
        "point_without_rule": find_unreferenced("points", links, "tag_id"),
        "rule_without_points": find_unreferenced(
            "rules", links, "aggregation_relation_id"
        ),
        "rule_without_service": find_unreferenced(
            "rules", get_enabled_services(services), "rule_id"
        ),
        "interface_without_service": find_unreferenced(
            "interfaces", services, "interface_id"
        ),
        "equipment_without_points": find_unreferenced(
            "equipment", points, "equipment_id"
        ),
        "source_without_points": find_unreferenced("data_sources", points, "device_id"),
    }
    return union_with_source(findings, "finding").select(
        "site_id", "finding", "entity_id"
    )


def find_duplicate_ids(tables: Tables) -> DataFrame:
    """The ids that stand on several rows of one of the given tables, and where those rows differ."""
    conflicts = {
        name: find_key_conflicts(df, ["site_id", "id"]) for name, df in tables.items()
    }
    return union_with_source(conflicts, "table_name")


def width_violations(tables: Tables) -> DataFrame:
    """Return values that exceed the staging column width, flagging those that also exceed the ledger width."""

    def find_violations(name: str, df: DataFrame) -> DataFrame:
        row_ref = col(_ROW_REF_COLUMNS.get(name, "id")).alias("row_ref")
        return find_overlength_values(
            df, STAGING_WIDTH, ["site_id", row_ref], UNLIMITED_COLUMNS
        )

    violations = union_with_source(
        {name: find_violations(name, df) for name, df in tables.items()}, "table_name"
    )
    return violations.withColumn("over_ledger_limit", col("char_count") > LEDGER_WIDTH)


def rule_count_reconciliation(
    rules: DataFrame, rule_points: DataFrame, points: DataFrame
) -> DataFrame:
    """Compare each rule's declared point, equipment and data source counts with the actual counts."""
    point_refs = point_rows(points, "equipment_id", "device_id").distinct()
    actual_counts = (
        spread_join(get_distinct_links(rule_points), point_refs, SITE_POINT_KEY, "left")
        .groupBy(*SITE_RULE_KEY)
        .agg(
            count_distinct("tag_id").alias("actual_tags"),
            count_distinct("equipment_id").alias("actual_equipment"),
            count_distinct("device_id").alias("actual_sources"),
        )
    )
    # Evaluates to null if a declared count is null, unless another count mismatches.
    has_mismatch = expr(
        " OR ".join(
            f"{declared} != {actual}" for declared, actual in _DECLARED_COUNTS.items()
        )
    )
    declared_counts = rules.select(
        "site_id", col("id").alias("rule_id"), *_DECLARED_COUNTS
    )
    return (
        spread_join(declared_counts, actual_counts, SITE_RULE_KEY, "left")
        .fillna(0, subset=list(_DECLARED_COUNTS.values()))
        .withColumn(
            "status",
            when(has_mismatch, "mismatch")
            .when(~has_mismatch, "ok")
            .otherwise("undeclared"),
        )
    )


def ledger_fanout(tables: Tables) -> DataFrame:
    """Count the calculation ledger rows that each rule produces.

    Avoids building the ledger: each link yields its point-side row count times its rule-side row count.
    """

    def count_rows_per_id(
        df: DataFrame, table: str, key_columns: list[str], count_column: str
    ) -> DataFrame:
        return (
            df.groupBy(f"{table}.site_id", f"{table}.id")
            .count()
            .toDF(*key_columns, count_column)
        )

    joiner = LookupJoiner(tables)
    rows_per_point = count_rows_per_id(
        joiner.point_side(), "points", SITE_POINT_KEY, "per_point"
    )
    rows_per_rule = count_rows_per_id(
        joiner.rule_side(), "rules", SITE_RULE_KEY, "per_rule"
    )
    link_counts = (
        link_rows(tables["rule_points"]).groupBy(*SITE_RULE_KEY, "tag_id").count()
    )
    rule_totals = (
        spread_join(link_counts, rows_per_point, SITE_POINT_KEY, "left")
        .groupBy(*SITE_RULE_KEY)
        .agg(
            F.sum("count").alias("link_rows"),
            count("tag_id").alias("distinct_points"),
            F.sum(col("count") * coalesce("per_point", lit(1))).alias("ledger_rows"),
        )
        .join(rows_per_rule, SITE_RULE_KEY, "left")
        .withColumn("ledger_rows", col("ledger_rows") * coalesce("per_rule", lit(1)))
        .drop("per_rule")
    )
    return (
        with_group_aggregates(
            materialize(rule_totals),
            ["site_id"],
            F.sum("ledger_rows").alias("site_rows"),
        )
        .withColumn("fanout", col("ledger_rows") / col("link_rows"))
        .withColumn("site_share", col("ledger_rows") / col("site_rows"))
        .drop("site_rows")
    )
