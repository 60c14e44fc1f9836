"""Change tracking for links and rules across archived snapshots.

Rows are first aggregated to one state per entity and snapshot, so an entity's window partition holds
at most one row per snapshot, regardless of how many ledger rows the entity has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from meterbook.functions.changes import (
    changed_fields,
    changed_struct_fields,
    value_changed,
)
from meterbook.operators.joins import spread_join
from meterbook.operators.unions import union_all
from meterbook.plans.archive import (
    LINK_KEY,
    RULE_KEY,
    select_keyed_rows,
    build_entity_states,
    with_site_calendar,
)
from meterbook.sources.scratch import materialize

VERSIONED_FIELDS = ("aggregation_name", "tag_name", "equipment_id", "business_info1")
MASTER_FIELDS = ("aggregation_name", "verify_status", "business_info1")
REVERTIBLE_FIELDS = (
    "aggregation_name",
    "equipment_id",
    "verify_status",
    "business_info1",
    "is_enable",
)
EDITABLE_RULE_FIELDS = (
    "aggregation_name",
    "rule_attribute",
    "aggregation_dimension",
    "application_agency",
    "description",
)
PRESENCE_FIELD = "_presence"


def history_window(key_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by entity key and ordered by snapshot, oldest first."""
    return Window.partitionBy(*key_cols).orderBy("snapshot_ts")


def _build_timeline(
    archive: DataFrame, key_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Build entity states with a ``state`` struct of ``fields`` and the site's previous and next snapshot times."""
    states = with_site_calendar(build_entity_states(archive, key_cols, fields), archive)
    return states.withColumn("state", struct(*fields))


def _steps(
    archive: DataFrame, key_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Pair each ``state`` with the prior one (``before``), for entities present in the site's previous snapshot."""
    return (
        _build_timeline(archive, key_cols, fields)
        .withColumn("before", lag("state").over(history_window(key_cols)))
        .withColumn("last_seen", lag("snapshot_ts").over(history_window(key_cols)))
        .filter("last_seen = previous_ts")
    )


def link_history(
    archive: DataFrame, fields: Sequence[str] = VERSIONED_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per link version, valid over [``valid_from``, ``valid_to``).

    A version ends when a tracked field changes or the link is removed from its site's ledger.
    """
    link_window = history_window(LINK_KEY)
    is_consecutive = lag("snapshot_ts").over(link_window) == col("previous_ts")
    is_same_version = is_consecutive & (lag("state").over(link_window) == col("state"))
    is_current = bool_or(col("next_ts").isNull())
    return (
        _build_timeline(archive, LINK_KEY, fields)
        .withColumn("starts", ~is_same_version.eqNullSafe(True))
        .withColumn("version_no", count_if("starts").over(link_window).cast("int"))
        .groupBy(*LINK_KEY, "version_no", *fields)
        .agg(
            F.min("snapshot_ts").alias("valid_from"),
            when(~is_current, F.max("next_ts")).alias("valid_to"),
            is_current.alias("is_current"),
        )
        .select(
            *LINK_KEY, "version_no", "valid_from", "valid_to", "is_current", *fields
        )
    )


def upsert_links(
    master: DataFrame | None, updates: DataFrame, site_watermarks: DataFrame
) -> DataFrame:
    """Upsert any number of newer snapshots into the link master table in one pass.

    An existing master row is treated as the link's earliest state, and its running totals carry forward.

    Args:
        master: The existing master table, or None on the initial load.
        updates: Archive rows newer than everything already merged for their site.
        site_watermarks: (source_site, site_ts), each site's latest snapshot after the merge.
    """
    states = build_entity_states(updates, LINK_KEY, MASTER_FIELDS).withColumns(
        {"first_seen": col("snapshot_ts"), "update_count": lit(0)}
    )
    if master is not None:
        states = union_all(
            [states, master.withColumnRenamed("last_seen", "snapshot_ts")]
        )
    state = struct(*MASTER_FIELDS)
    merged = (
        states.withColumn(
            "is_update", lag(state).over(history_window(LINK_KEY)) != state
        )
        .groupBy(*LINK_KEY)
        .agg(
            max_by(state, "snapshot_ts").alias("state"),
            F.min("first_seen").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
            (F.sum("update_count") + count_if("is_update")).alias("update_count"),
        )
    )
    is_deleted = (col("last_seen") < col("site_ts")).alias("is_deleted")
    return spread_join(merged, site_watermarks, ["source_site"]).select(
        *LINK_KEY, "state.*", "first_seen", "last_seen", is_deleted, "update_count"
    )


def reverted_changes(
    archive: DataFrame, fields: Sequence[str] = REVERTIBLE_FIELDS
) -> DataFrame:
    """Find link changes that were reverted in the site's next snapshot.

    A link that was missing for one snapshot is reported under the field ``_presence``.
    """
    observation = struct("state", "next_ts")
    lag_1 = col("one_back")
    lag_2 = col("two_back")
    # The state from two snapshots ago is at lag 1 if the link was absent in between, otherwise at lag 2.
    was_absent = lag_1["next_ts"] == col("previous_ts")
    was_present = lag_2["next_ts"] == col("previous_ts")

    # Map each field to an (original, interim) pair whose values differ only if a change was reverted.
    value_pairs = {
        PRESENCE_FIELD: (when(was_absent, "present"), when(was_absent, "absent"))
    }
    for name in fields:
        original = lag_2["state"][name]
        interim = lag_1["state"][name]
        is_restored = was_present & original.eqNullSafe(col(name))
        value_pairs[name] = (original, when(is_restored, interim).otherwise(original))

    has_values = col("field") != PRESENCE_FIELD
    return (
        _build_timeline(archive, LINK_KEY, fields)
        .withColumn("one_back", lag(observation, 1).over(history_window(LINK_KEY)))
        .withColumn("two_back", lag(observation, 2).over(history_window(LINK_KEY)))
        .select(*LINK_KEY, "previous_ts", "snapshot_ts", changed_fields(value_pairs))
        .select(
            *LINK_KEY,
            col("previous_ts").alias("changed_ts"),
            "field",
            col("snapshot_ts").alias("restored_ts"),
            when(has_values, col("old_value")).alias("usual_value"),
            when(has_values, col("new_value")).alias("interim_value"),
        )
    )


def rule_renames(archive: DataFrame) -> DataFrame:
    """Find rules renamed between consecutive snapshots of their site, with the number of points retained."""
    rename_key = [*RULE_KEY, "snapshot_ts", "previous_ts"]
    old_name = col("before.aggregation_name")
    new_name = col("aggregation_name")
    renames = materialize(
        _steps(archive, RULE_KEY, ["aggregation_name"])
        .filter(value_changed(old_name, new_name))
        .select(*rename_key, old_name.alias("old_name"), new_name.alias("new_name"))
    )
    rename_snapshots = renames.select(
        *rename_key, explode(array("previous_ts", "snapshot_ts")).alias("at")
    )
    links = select_keyed_rows(archive, LINK_KEY).withColumnRenamed("snapshot_ts", "at")
    retained_counts = (
        spread_join(links, rename_snapshots, [*RULE_KEY, "at"])
        .groupBy(*rename_key, "tag_id")
        .agg((F.min("at") < F.max("at")).alias("in_both"))
        .groupBy(*rename_key)
        .agg(count_if("in_both").alias("kept_points"))
    )
    return renames.join(retained_counts, rename_key, "left").fillna(
        0, subset="kept_points"
    )


def unsigned_rule_changes(archive: DataFrame) -> DataFrame:
    """Find rule edits that did not advance the rule's ``update_time``."""
    old_time = col("before.update_time")
    new_time = col("update_time")
    is_null_or_earlier = new_time.isNull() | (new_time < old_time)
    reason = when(old_time.eqNullSafe(new_time), "same_time").when(
        is_null_or_earlier, "earlier_time"
    )
    edits = changed_struct_fields("before", "state", EDITABLE_RULE_FIELDS)
    return (
        _steps(archive, RULE_KEY, [*EDITABLE_RULE_FIELDS, "update_time", "updater"])
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .select(*RULE_KEY, "snapshot_ts", edits, "reason", "updater")
    )
