"""Cross-site consistency checks that detect deviations from the common configuration."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    size,
)

from meterbook.functions.changes import value_changed
from meterbook.functions.literals import literal_array
from meterbook.functions.text import blank_to_null, plain_label
from meterbook.operators.casting import replace_blanks_with_null
from meterbook.operators.joins import spread_join
from meterbook.operators.ranking import ceil_share, top_n_per_group
from meterbook.plans.entities import SITE_EQUIPMENT_KEY, SITE_RULE_KEY
from meterbook.sources.scratch import materialize

SHARED_RULE_FIELDS = (
    "business_attribute",
    "aggregation_dimension",
    "application_agency",
)


def detect_rule_drift(
    rules: DataFrame, fields: Sequence[str] = SHARED_RULE_FIELDS, min_sites: int = 3
) -> DataFrame:
    """Return rule fields that differ from the most common value across sites for the same business code."""
    coded_rules = replace_blanks_with_null(
        rules.selectExpr("site_id", "id AS rule_id", "business_code", *fields)
    )
    coded_rules = coded_rules.dropna(subset="business_code")
    site_counts = coded_rules.groupBy("business_code").agg(
        count_distinct("site_id").alias("sites")
    )
    field_values = coded_rules.unpivot(
        [*SITE_RULE_KEY, "business_code"], list(fields), "field", "site_value"
    )
    field_key = ["business_code", "field"]
    value_counts = (
        field_values.dropna(subset="site_value")
        .groupBy(*field_key, col("site_value").alias("usual_value"))
        .agg(count_distinct("site_id").alias("usual_sites"))
    )
    most_common = top_n_per_group(
        value_counts, field_key, [desc("usual_sites"), "usual_value"], 1, "place"
    ).join(site_counts.filter(col("sites") >= min_sites), "business_code")
    return (
        spread_join(field_values, most_common.drop("place", "sites"), field_key)
        .filter(value_changed(col("usual_value"), col("site_value")))
        .distinct()
    )


def rules_missing_at_sites(
    site_ids: Sequence[int], rules: DataFrame, min_sites: int = 4
) -> DataFrame:
    """Return the business codes that each given site lacks but at least ``min_sites`` of the others have."""
    all_sites = literal_array(site_ids, "bigint")
    return (
        rules.filter(col("site_id").isin(list(site_ids)) & (col("business_code") != ""))
        .groupBy("business_code")
        .agg(
            collect_set("site_id").alias("sites"),
            F.min("aggregation_name").alias("example_name"),
        )
        .filter(size("sites") >= min_sites)
        .select(
            explode(array_except(all_sites, "sites")).alias("site_id"),
            "business_code",
            size("sites").cast("long").alias("site_count"),
            "example_name",
        )
    )


def missing_standard_meters(
    equipment: DataFrame, points: DataFrame, min_share: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Return the media that each machine does not meter but at least ``min_share`` of machines of its type do."""
    equipment_types = (
        equipment.groupBy("site_id", col("id").alias("equipment_id"))
        .agg(F.max(blank_to_null("equipment_type")).alias("equipment_type"))
        .dropna()
    )
    point_media = points.select(
        *SITE_EQUIPMENT_KEY, plain_label("business_attribute").alias("medium")
    )
    metered_media = materialize(point_media.distinct()).dropna()
    type_counts = equipment_types.groupBy("equipment_type").agg(
        count("*").alias("type_machines")
    )
    medium_counts = (
        spread_join(metered_media, equipment_types, SITE_EQUIPMENT_KEY)
        .groupBy("equipment_type", "medium")
        .agg(count("*").alias("metered_machines"))
    )
    standard_media = spread_join(medium_counts, type_counts, ["equipment_type"]).filter(
        col("metered_machines") >= ceil_share("type_machines", min_share)
    )
    return (
        spread_join(equipment_types, standard_media, ["equipment_type"])
        .join(metered_media, metered_media.columns, "left_anti")
        .select(
            *metered_media.columns,
            "equipment_type",
            "type_machines",
            "metered_machines"
        )
    )
