"""Data quality checks for manually entered medium, workshop and site names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from meterbook.functions.text import blank_to_null, plain, plain_label
from meterbook.operators.joins import spread_join
from meterbook.operators.spelling import fuzzy_match_names
from meterbook.operators.unions import union_with_source
from meterbook.plans.entities import (
    SITE_EQUIPMENT_KEY,
    SITE_POINT_KEY,
    SITE_RULE_KEY,
    get_distinct_links,
)
from meterbook.sources.scratch import materialize


def dictionary_gaps(
    rules: DataFrame,
    equipment: DataFrame,
    business_attributes: DataFrame,
    workshop_codes: DataFrame,
) -> DataFrame:
    """Return medium and workshop spellings that match no dictionary entry or more than one."""

    def find_gaps(df: DataFrame, dictionary: DataFrame) -> DataFrame:
        normalized_keys = {f"plain_{name}": plain(name) for name in dictionary.columns}
        match_counts = (
            dictionary.withColumns(normalized_keys)
            .groupBy(*normalized_keys)
            .agg(count("*").alias("match_count"))
        )
        spellings = df.groupBy(*df.columns).agg(count("*").alias("row_count"))
        joined = spread_join(
            spellings.withColumns(normalized_keys),
            match_counts,
            list(normalized_keys),
            "left",
        )
        return joined.fillna(0, subset="match_count").filter("match_count != 1")

    workshop_columns = ["base_name", "workshop AS spelling"]
    gaps_by_dictionary = {
        "business_attributes": find_gaps(
            rules.selectExpr("site_id", "business_attribute AS spelling"),
            business_attributes.selectExpr("name AS spelling"),
        ),
        "workshop_codes": find_gaps(
            equipment.selectExpr("site_id", *workshop_columns),
            workshop_codes.selectExpr(*workshop_columns),
        ),
    }
    return union_with_source(gaps_by_dictionary, "dictionary_name").select(
        "dictionary_name",
        "site_id",
        "base_name",
        "spelling",
        "match_count",
        "row_count",
    )


def attribute_name_repairs(
    rules: DataFrame,
    points: DataFrame,
    business_attributes: DataFrame,
    max_edits: int = 2,
) -> DataFrame:
    """Suggest a fuzzy-matched name for rules and points whose medium is not in the dictionary."""
    columns = ["site_id", "id", "business_attribute"]
    usages = union_with_source(
        {"rules": rules.select(columns), "points": points.select(columns)}, "table_name"
    )
    spellings = usages.selectExpr("business_attribute AS spelling").filter(
        "spelling != ''"
    )
    suggestions = fuzzy_match_names(spellings, business_attributes, max_edits).filter(
        "edit_distance > 0"
    )
    suggestions = materialize(
        suggestions.toDF("business_attribute", "suggested_name", "edit_distance")
    )
    return spread_join(usages, suggestions, ["business_attribute"])


def attribute_mismatches(
    rule_points: DataFrame, rules: DataFrame, points: DataFrame
) -> DataFrame:
    """Return the links whose rule and point have different media after normalization."""

    def select_media(df: DataFrame, key_columns: list[str], prefix: str) -> DataFrame:
        spellings = df.select("site_id", "id", "business_attribute").distinct()
        normalized = spellings.withColumn("medium", plain_label("business_attribute"))
        return normalized.toDF(*key_columns, f"{prefix}_attribute", f"{prefix}_medium")

    with_rule = spread_join(
        get_distinct_links(rule_points),
        select_media(rules, SITE_RULE_KEY, "rule"),
        SITE_RULE_KEY,
    )
    with_rule_and_point = spread_join(
        with_rule, select_media(points, SITE_POINT_KEY, "point"), SITE_POINT_KEY
    )
    return with_rule_and_point.filter("rule_medium != point_medium").drop(
        "rule_medium", "point_medium"
    )


def misfiled_equipment(
    sites: DataFrame, equipment: DataFrame, points: DataFrame
) -> DataFrame:
    """Return equipment whose entered site name is empty, belongs to another site or is unknown."""
    site_names = sites.select("site_id", plain("site_name").alias("own_name"))
    site_ids_by_name = site_names.groupBy(col("own_name").alias("typed_name")).agg(
        F.min("site_id").alias("named_site_id")
    )
    entered_names = equipment.select(
        "site_id",
        col("id").alias("equipment_id"),
        "base_name",
        plain(blank_to_null("base_name")).alias("typed_name"),
    )
    mismatched = spread_join(entered_names, site_names, ["site_id"]).filter(
        "NOT typed_name <=> own_name"
    )
    resolved = spread_join(mismatched, site_ids_by_name, ["typed_name"], "left")
    reason = (
        when(col("typed_name").isNull(), "empty")
        .when(col("named_site_id").isNotNull(), "other_site")
        .otherwise("unknown")
    )
    return spread_join(
        resolved,
        points.groupBy(*SITE_EQUIPMENT_KEY).count(),
        SITE_EQUIPMENT_KEY,
        "left",
    ).select(
        *SITE_EQUIPMENT_KEY,
        "base_name",
        reason.alias("reason"),
        "named_site_id",
        zeroifnull("count").alias("point_rows"),
    )
