"""Audit changelog for the calculation ledger: what was added, removed and modified, by whom and when."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, when, zeroifnull

from meterbook.functions.literals import literal_map
from meterbook.layout import (
    ADDED,
    AUDIT_KEY,
    DISPLAY_HEADERS,
    EMPTY_NOTICES,
    MODIFIED,
    POINT_HEADERS,
    REMOVED,
    SECTION_NAMES,
    UNKNOWN,
)
from meterbook.operators.bounded import distinct_values, create_literal_df
from meterbook.operators.diff import (
    IS_NEW,
    DiffResult,
    DiffConfig,
    DuplicateKeyPolicy,
    compare_sides,
    compare_versions,
)
from meterbook.operators.projection import select_unique_columns
from meterbook.operators.ranking import add_row_numbers
from meterbook.operators.unions import union_all, union_with_source
from meterbook.plans.archive import filter_snapshots, build_site_calendar
from meterbook.schemas import build_string_schema
from meterbook.sources.scratch import materialize

# A rule with two services produces two rows for each of its keys, so duplicate keys are expected.
AUDIT_DIFF_CONFIG = DiffConfig(
    keys=AUDIT_KEY,
    null_key=UNKNOWN,
    blank_is_null=True,
    carry=("update_time", "updater"),
    repeated_keys=DuplicateKeyPolicy.VALUE_SETS,
)

# Row-level comparison on a key that is stable across renames and distinguishes sites and services.
SERVICE_DIFF_CONFIG = DiffConfig(
    keys=("source_site", "aggregation_code", "tag_id", "service_code"),
    blank_is_null=True,
    carry=("updater", "update_time"),
    repeated_keys=DuplicateKeyPolicy.SET_ASIDE,
)

# Point ledger rows have no updater or update time to carry through.
POINT_DIFF_CONFIG = replace(AUDIT_DIFF_CONFIG, keys=("site_name", "point_id"), carry=())


class LedgerAuditConfig(NamedTuple):
    """File name prefix, diff configuration and display headers of a ledger."""

    name: str
    rules: DiffConfig
    headers: Mapping[str, str]


CALC_LEDGER = LedgerAuditConfig("calc_ledger", AUDIT_DIFF_CONFIG, DISPLAY_HEADERS)
POINT_LEDGER = LedgerAuditConfig("point_ledger", POINT_DIFF_CONFIG, POINT_HEADERS)


def get_entry_columns(config: DiffConfig) -> list[str]:
    """Return the non-key columns of a changelog entry."""
    attribution_cols = [
        name for name in ("updater", "update_time") if name in config.carry
    ]
    return ["change_type", "field", "old_value", "new_value", *attribution_cols]


def build_changelog_entries(diff: DiffResult) -> DataFrame:
    """Flatten a diff into one entry per added row, removed row and modified field."""
    output_cols = [*diff.identity, *get_entry_columns(diff.rules)]
    changes = {MODIFIED: diff.modified(), ADDED: diff.added(), REMOVED: diff.removed()}
    projected = {
        kind: select_unique_columns(df, sorted({*output_cols} & {*df.columns}))
        for kind, df in changes.items()
    }
    return select_unique_columns(
        union_with_source(projected, "change_type"), output_cols
    )


def create_empty_changelog(
    spark: SparkSession, config: DiffConfig = AUDIT_DIFF_CONFIG
) -> DataFrame:
    """Create an empty changelog, for when there is nothing to compare."""
    return create_literal_df(
        spark, [], build_string_schema([*config.keys, *get_entry_columns(config)])
    )


def change_history(
    archive: DataFrame, snapshots: Sequence[datetime] | None = None
) -> DataFrame:
    """Build the changelog entries between each site's consecutive snapshots.

    A snapshot that lacks a site is skipped for that site, not treated as a mass deletion. If ``snapshots``
    is given, only those are audited, and full rows are read only from them and their predecessors.
    """
    pairs = build_site_calendar(archive).drop("next_ts").dropna(subset="previous_ts")
    if snapshots is not None:
        pairs = materialize(filter_snapshots(pairs, *snapshots))
        archive = filter_snapshots(
            archive, *snapshots, *distinct_values(pairs, "previous_ts")
        )
    return build_changelog_entries(
        compare_versions(
            archive, pairs, AUDIT_DIFF_CONFIG, "snapshot_ts", "previous_ts"
        )
    )


def change_count_aggregates() -> list[Column]:
    """Return the added_rows, removed_rows and modified_fields aggregates over changelog entries."""
    aliases = {
        ADDED: "added_rows",
        REMOVED: "removed_rows",
        MODIFIED: "modified_fields",
    }
    return [
        count_if(col("change_type") == kind).alias(alias)
        for kind, alias in aliases.items()
    ]


def build_site_summary(snapshot_pair: DataFrame) -> DataFrame:
    """Summarize row and change counts per site; change counts are null if either snapshot lacks the site."""
    entries = build_changelog_entries(
        compare_sides(snapshot_pair, AUDIT_DIFF_CONFIG, scope=["source_site"])
    )
    change_counts = entries.groupBy("source_site").agg(*change_count_aggregates())
    row_counts = snapshot_pair.groupBy("source_site").agg(
        count_if(~col(IS_NEW)).alias("old_rows"), count_if(IS_NEW).alias("new_rows")
    )
    status = (
        when(col("old_rows") == 0, "missing_in_old")
        .when(col("new_rows") == 0, "missing_in_new")
        .otherwise("compared")
    )
    return row_counts.join(change_counts, "source_site", "left").select(
        "source_site",
        status.alias("status"),
        "old_rows",
        "new_rows",
        *[
            when(status == "compared", zeroifnull(name)).alias(name)
            for name in change_counts.columns[1:]
        ],
    )


def build_site_reports(snapshot_pair: DataFrame) -> DataFrame:
    """Build each site's three changelog sections with line numbers; empty sections get a placeholder notice."""
    diff = compare_sides(snapshot_pair, AUDIT_DIFF_CONFIG, scope=["source_site"])
    entries = materialize(build_changelog_entries(diff).drop("updater", "update_time"))
    section_key = ["source_site", "change_type"]
    lines = add_row_numbers(
        entries, [*AUDIT_KEY, diff.field_position()], "line_no", by=section_key
    )
    notices = (
        snapshot_pair.select("source_site")
        .distinct()
        .withColumn("change_type", explode(lit(list(SECTION_NAMES))))
        .join(entries.select(*section_key).distinct(), section_key, "left_anti")
        .withColumns({"line_no": lit(1), "notice": _map_change_type(EMPTY_NOTICES)})
    )
    return union_all([lines, notices]).select(
        "source_site",
        _map_change_type(SECTION_NAMES).alias("section_name"),
        "line_no",
        *AUDIT_KEY,
        "field",
        "old_value",
        "new_value",
        "notice",
    )


def _map_change_type(mapping: dict[str, str]) -> Column:
    return literal_map(mapping)[col("change_type")]
