"""Consolidation and entity resolution of equipment records across sites."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    struct,
)

from meterbook.functions.text import letters_and_digits
from meterbook.operators.casting import cast_columns_to_string
from meterbook.operators.graph import connected_components
from meterbook.operators.joins import with_group_aggregates
from meterbook.operators.projection import sanitize_columns
from meterbook.operators.unions import union_all
from meterbook.plans.entities import SITE_EQUIPMENT_KEY
from meterbook.sources.scratch import materialize


def union_site_tables(
    site_tables: Iterable[DataFrame], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Union the site tables as strings, allowing for missing, reordered and differently spelled columns."""
    return union_all(
        cast_columns_to_string(sanitize_columns(df, renames)) for df in site_tables
    )


def resolve_identity_groups(equipment: DataFrame) -> DataFrame:
    """Assign each equipment record to the group of records that represent the same physical machine.

    Records match on code across all sites or on name within a site, ignoring case and punctuation.
    """
    records = equipment.filter("id IS NOT NULL").withColumnRenamed("id", "equipment_id")
    node = struct(*SITE_EQUIPMENT_KEY).alias("node")
    code_key = letters_and_digits("equipment_code")
    name_key = concat("site_id", lit("/"), letters_and_digits("equipment_name"))
    match_keys = materialize(
        records.select(node, explode(array(code_key, name_key)).alias("tie")).distinct()
    )

    components = materialize(
        match_keys.select("node")
        .distinct()
        .join(connected_components(match_keys.dropna()), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    return with_group_aggregates(
        components,
        ["component"],
        F.min("node").alias("master"),
        count("*").alias("group_size"),
        count_distinct("node.site_id").alias("site_count"),
    ).select(
        "node.*",
        col("master.site_id").alias("master_site_id"),
        col("master.equipment_id").alias("master_equipment_id"),
        "group_size",
        "site_count",
    )
