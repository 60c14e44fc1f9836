"""Change analysis reports: changes by account, field churn and root causes."""

from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    lower,
    rank,
    struct,
    trim,
    when,
)

from meterbook.functions.changes import changed_struct_fields, value_changed
from meterbook.functions.literals import literal_map
from meterbook.functions.names import short_site_name
from meterbook.layout import MODIFIED, UNKNOWN
from meterbook.operators.bounded import broadcast_if_small
from meterbook.operators.casting import replace_blanks_with_null, cast_columns_to_string
from meterbook.operators.diff import IS_NEW, ROW_COUNT_FIELD
from meterbook.operators.joins import spread_join
from meterbook.operators.ranking import top_n_per_group
from meterbook.plans.archive import LINK_KEY, RULE_KEY, ledger_as_of
from meterbook.plans.changelog import change_count_aggregates

# Key column and attribute fields of each entity type that is denormalized into a ledger row.
ENTITY_KEYS = {
    "rule": "aggregation_code",
    "point": "tag_id",
    "equipment": "equipment_id",
    "service": "service_code",
    "interface": "interface_code",
}
ENTITY_FIELDS = {
    "rule": [
        "aggregation_name",
        "rule_attribute",
        "aggregation_dimension",
        "description",
    ],
    "point": ["tag_name", "equipment_id", "verify_status", "point_attribute"],
    "equipment": ["equipment_name", "base_name", "workshop", "workshop_section"],
    "service": ["is_enable", "statistics_mode", "interface_code"],
    "interface": ["interface_url", "interface_topic"],
}

# Point fields that are compared with the ledger, mapped to their ledger column names.
LIVE_POINT_FIELDS = {
    "tag_name": "tag_name",
    "tag_code": "tag_code",
    "equipment_id": "equipment_id",
    "verify_status": "verify_status",
    "classification": "classification",
    "business_attribute": "point_attribute",
}


def changes_by_updater(history: DataFrame) -> DataFrame:
    """Aggregate the change history by site, day and account."""
    change_date = col("snapshot_ts").cast("date").alias("change_date")
    return history.groupBy("source_site", change_date, "updater").agg(
        *change_count_aggregates(),
        count_distinct("aggregation_name").alias("rule_names"),
        F.max("update_time").alias("last_update_time"),
    )


def field_churn(history: DataFrame) -> DataFrame:
    """Rank each site's fields by change count, with counts of from-null, to-null and case- or padding-only changes."""
    old_value = col("old_value")
    new_value = col("new_value")
    rank_window = Window.partitionBy("source_site").orderBy(desc("change_count"))
    return (
        history.filter(
            (col("change_type") == MODIFIED) & (col("field") != ROW_COUNT_FIELD)
        )
        .groupBy("source_site", "field")
        .agg(
            count("*").alias("change_count"),
            count_if(old_value.isNull()).alias("filled_count"),
            count_if(new_value.isNull()).alias("cleared_count"),
            count_if(trim(lower(old_value)) == trim(lower(new_value))).alias(
                "cosmetic_count"
            ),
        )
        .withColumn("churn_rank", rank().over(rank_window))
    )


def most_changed_rules(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each site's ``top_n`` rule names by change count."""
    totals = (
        history.filter(col("aggregation_name") != UNKNOWN)
        .groupBy("source_site", "aggregation_name")
        .agg(
            count("*").alias("change_count"),
            count_distinct("snapshot_ts").alias("changed_runs"),
            count_distinct("tag_id").alias("changed_points"),
        )
    )
    top_rules = top_n_per_group(
        totals,
        ["source_site"],
        [desc("change_count"), "aggregation_name"],
        top_n,
        "place",
    )
    return top_rules.select("source_site", "place", *totals.columns[1:])


def change_root_causes(snapshot_pair: DataFrame) -> DataFrame:
    """Return the individual edits to rules, points, equipment, services and interfaces between two snapshots.

    ``ledger_rows`` is the number of rows in the new ledger that each edit affects. Every entity type maps
    its fields to the same positional slot columns, so one scan and one shuffle cover all types.
    """
    slots = [f"slot_{i}" for i in range(max(map(len, ENTITY_FIELDS.values())))]
    entity_structs = [
        struct(
            lit(kind).alias("entity_kind"),
            col(ENTITY_KEYS[kind]).alias("entity_key"),
            *[
                expr(name).alias(slot)
                for slot, name in zip_longest(slots, fields, fillvalue="NULL")
            ],
        )
        for kind, fields in ENTITY_FIELDS.items()
    ]
    key_cols = ["source_site", "entity_kind", "entity_key"]
    is_new = col(IS_NEW)
    return (
        replace_blanks_with_null(snapshot_pair)
        .select("source_site", IS_NEW, inline(array(*entity_structs)))
        .dropna(subset="entity_key")
        .groupBy(*key_cols)
        .agg(
            array(*[F.max(when(~is_new, col(slot))) for slot in slots]).alias(
                "old_value"
            ),
            array(*[F.max(when(is_new, col(slot))) for slot in slots]).alias(
                "new_value"
            ),
            count_if(~is_new).alias("old_rows"),
            count_if(is_new).alias("ledger_rows"),
        )
        .filter("old_rows > 0 AND ledger_rows > 0")
        .withColumn(
            "field", literal_map(ENTITY_FIELDS, "array<string>")[col("entity_kind")]
        )
        .select(
            *key_cols,
            inline(arrays_zip("field", "old_value", "new_value")),
            "ledger_rows",
        )
        .filter(value_changed(col("old_value"), col("new_value")))
    )


def rule_membership_changes(snapshot_pair: DataFrame) -> DataFrame:
    """Return the rules that were created, deleted or gained or lost points, for sites present in both snapshots."""
    presence_aggs = [
        bool_or(~col(IS_NEW)).alias("in_old"),
        bool_or(IS_NEW).alias("in_new"),
    ]
    common_sites = (
        snapshot_pair.groupBy("source_site")
        .agg(*presence_aggs)
        .filter("in_old AND in_new")
    )
    links = replace_blanks_with_null(snapshot_pair.select(*LINK_KEY, IS_NEW)).dropna(
        subset=list(RULE_KEY)
    )
    has_point = col("tag_id").isNotNull()
    in_old = col("in_old")
    in_new = col("in_new")
    status = when(~bool_or(in_old), "created").when(~bool_or(in_new), "deleted")
    return (
        spread_join(
            links, broadcast_if_small(common_sites), ["source_site"], "left_semi"
        )
        .groupBy(*LINK_KEY)
        .agg(*presence_aggs)
        .groupBy(*RULE_KEY)
        .agg(
            status.otherwise("changed").alias("status"),
            count_if(has_point & ~in_old).alias("gained_points"),
            count_if(has_point & ~in_new).alias("lost_points"),
            count_if(has_point & in_old & in_new).alias("kept_points"),
        )
        .filter("status != 'changed' OR gained_points + lost_points > 0")
    )


def point_changes_since_snapshot(
    sites: DataFrame, points: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return the fields in which a live point differs from its site's last published ledger."""

    def aggregate_state(df: DataFrame, alias: str) -> DataFrame:
        max_values = struct(*[F.max(field).alias(field) for field in LIVE_POINT_FIELDS])
        return (
            replace_blanks_with_null(df)
            .groupBy("site_id", "tag_id")
            .agg(max_values.alias(alias))
        )

    site_names = sites.select(
        "site_id", short_site_name("site_name").alias("source_site")
    )
    archived = spread_join(ledger_as_of(archive), site_names, ["source_site"]).select(
        "site_id",
        "tag_id",
        *[
            col(ledger_col).alias(live_col)
            for live_col, ledger_col in LIVE_POINT_FIELDS.items()
        ],
    )
    live = points.select("site_id", col("id").alias("tag_id"), *LIVE_POINT_FIELDS)
    return (
        aggregate_state(archived, "archived")
        .join(
            aggregate_state(cast_columns_to_string(live, keep=["site_id"]), "live"),
            ["site_id", "tag_id"],
        )
        .select(
            "site_id",
            "tag_id",
            changed_struct_fields("archived", "live", LIVE_POINT_FIELDS),
        )
        .withColumnsRenamed({"old_value": "archived_value", "new_value": "live_value"})
    )
