"""Query tests on small datasets, with expected rows computed by hand to be independent of any SQL or other code."""

from datetime import datetime, timedelta

import pytest

from meterbook.cli import get_named_queries
from meterbook.errors import SettingsError
from meterbook.operators.bounded import create_literal_df
from meterbook.plans.lookups import LookupJoiner, MatchConfig
from tests.comparing import rows
from tests.made_up import make_records, table, write_tables

MON, TUE, WED, THU = (datetime(2025, 3, day, 8, 40) for day in (3, 4, 5, 6))

# On Tuesday, North's rule was renamed without changing update_time and lost point 2; both changes were reverted on
# Wednesday. South's ingestion failed on Tuesday. On Thursday, North's point 1 failed verification and South added a point.
ARCHIVE = make_records(
    "snapshot_ts source_site aggregation_code aggregation_name tag_id verify_status",
    *[(day, "North", "R", "Total", point, "1") for day in (MON, WED) for point in "12"],
    (TUE, "North", "R", "Sum", "1", "1"),
    (THU, "North", "R", "Total", "1", "2"),
    (THU, "North", "R", "Total", "2", "1"),
    *[(day, "South", "S", "Gas", "7", "") for day in (MON, WED, THU)],
    (THU, "South", "S", "Gas", "8", "0"),
)

# Rule 1 sums points 1 and 2; rule 2 sums points 2, 3 and 4 (missing from points). Both publish through interface 1.
TABLES = {
    "sites": make_records("site_id site_name", (1, "Nörth"), (2, "South")),
    "ledger_snapshots": ARCHIVE,
    "data_sources": make_records("site_id id", (1, 10), (1, 11), (1, 12), (2, 10)),
    "equipment": make_records(
        "site_id id base_name",
        (1, 5, "NORTH"),
        (1, 6, "south"),
        (1, 7, ""),
        (2, 5, "South "),
    ),
    "points": make_records(
        "site_id id equipment_id device_id verify_status",
        (1, 1, 5, 10, 1),
        (1, 2, 6, 10, 2),
        (1, 3, 6, 11, None),
    ),
    "rule_points": make_records(
        "site_id aggregation_relation_id tag_id",
        *[(1, 1, point) for point in (1, 2, 2)],
        *[(1, 2, point) for point in (2, 3, 4)],
        (1, 3, 3),
        (2, 1, 3),
    ),
    "interfaces": make_records("site_id id", (1, 1), (1, 2)),
    "services": make_records(
        "site_id agg_relation_id interface_id is_enable statistics_type statistics_mode",
        *[(1, rule, 1, True, "day", "sum") for rule in (1, 2)],
        (1, 1, 2, False, "day", "sum"),
    ),
    "snapshot_files": [
        {"file_name": f"point_ledger_{day:%Y%m%d%H%M%S}.xlsx"}
        for day in (MON, WED, THU)
    ],
    "point_ledger_snapshots": make_records(
        "snapshot_ts site_name point_id verify_status",
        *[
            (WED, "N", 1, 0),
            (WED, "N", None, 0),
            (THU, "N", 1, 10),
            (THU, "N", 1, 2),
            (THU, "N", 2, 0),
        ],
    ),
}

EXPECTED = {
    "link_history": (
        "tag_id version_no valid_from valid_to aggregation_name",
        [
            ("1", 1, MON, TUE, "Total"),
            ("1", 2, TUE, WED, "Sum"),
            ("1", 3, WED, None, "Total"),
            ("2", 1, MON, TUE, "Total"),
            ("2", 2, WED, None, "Total"),
            ("7", 1, MON, None, "Gas"),
            ("8", 1, THU, None, "Gas"),
        ],
    ),
    "link_master_merge": (
        "tag_id first_seen update_count",
        [("1", MON, 3), ("2", MON, 0), ("7", MON, 0), ("8", THU, 0)],
    ),
    "reverted_changes": (
        "tag_id changed_ts field restored_ts usual_value interim_value",
        [
            ("1", TUE, "aggregation_name", WED, "Total", "Sum"),
            ("2", TUE, "_presence", WED, None, None),
        ],
    ),
    "rule_renames": (
        "snapshot_ts old_name new_name kept_points",
        [(TUE, "Total", "Sum", 1), (WED, "Sum", "Total", 1)],
    ),
    "unsigned_rule_changes": (
        "snapshot_ts new_value reason",
        [(TUE, "Sum", "same_time"), (WED, "Total", "same_time")],
    ),
    "changelog_backfill": (
        "snapshot_ts aggregation_name tag_id change_type",
        [
            *[
                (TUE, "Sum", "1", "新增"),
                (TUE, "Total", "1", "删除"),
                (TUE, "Total", "2", "删除"),
            ],
            *[
                (WED, "Sum", "1", "删除"),
                (WED, "Total", "1", "新增"),
                (WED, "Total", "2", "新增"),
            ],
            *[(THU, "Gas", "8", "新增"), (THU, "Total", "1", "修改")],
        ],
    ),
    "changelog_added_rows": (
        "base_name aggregation_name tag_id",
        [("未知", "Gas", "8")],
    ),
    "changelog_site_summary": (
        "source_site added_rows removed_rows modified_fields",
        [("North", 0, 0, 1), ("South", 1, 0, 0)],
    ),
    "stream_verification_alerts": (
        "tag_id snapshot_ts previous_ts new_status rule_count",
        [("1", THU, WED, "2", 1)],
    ),
    "snapshot_baselines": (
        "snapshot_ts baseline_ts distance_seconds",
        [(MON, None, None), (WED, MON, 86400), (THU, WED, 0)],
    ),
    "point_ledger_changelog": (
        "point_id change_type field old_value new_value",
        [
            ("1", "修改", "_row_count", "1", "2"),
            ("1", "修改", "verify_status", "0", '["10","2"]'),
            ("2", "新增", None, None, None),
            ("未知", "删除", None, None, None),
        ],
    ),
    "source_outage_impact": (
        "site_id source_id point_count equipment_count rule_count blind_rules interface_count",
        [
            (1, 10, 2, 2, 2, 1, 1),
            (1, 11, 1, 1, 2, 1, 1),
            (1, 12, 0, 0, 0, 0, 0),
            (2, 10, 0, 0, 0, 0, 0),
        ],
    ),
    "interface_lineage": (
        "interface_id rule_count point_count missing_points unverified_points source_count main_source_id",
        [(1, 2, 4, 1, 2, 2, 10), (2, 0, 0, 0, 0, 0, None)],
    ),
    "double_counted_points": (
        "interface_id tag_id rule_count first_rule_id last_rule_id",
        [(1, 2, 2, 1, 2)],
    ),
    "misfiled_equipment": (
        "site_id equipment_id reason named_site_id point_rows",
        [
            (1, 6, "other_site", 2, 2),
            (1, 7, "empty", None, 0),
            (2, 5, "unknown", None, 0),
        ],
    ),
    "rule_clusters": (
        "site_id rule_id cluster_id cluster_points",
        [(1, 1, 1, 4), (1, 2, 1, 4), (1, 3, 1, 4), (2, 1, 1, 1)],
    ),
    "rule_nesting_levels": (
        "site_id rule_id parent_rule_id nesting_level",
        [(1, 1, None, 0), (1, 2, None, 1), (1, 3, 2, 0), (2, 1, None, 0)],
    ),
    "fault_review_order": (
        "site_id rule_id hops nearest_failed_point",
        [(1, 1, 1, 2), (1, 2, 1, 2), (1, 3, 2, 2), (2, 1, None, None)],
    ),
    "changes_by_updater": (
        "source_site change_date added_rows removed_rows modified_fields rule_names",
        [
            ("North", TUE.date(), 1, 2, 0, 2),
            ("North", WED.date(), 2, 1, 0, 2),
            ("North", THU.date(), 0, 0, 1, 1),
            ("South", THU.date(), 1, 0, 0, 1),
        ],
    ),
    "change_root_causes": (
        "source_site entity_kind entity_key field old_value new_value ledger_rows",
        [("North", "point", "1", "verify_status", "1", "2", 1)],
    ),
    "field_diff_by_service": (
        "tag_id field old_value new_value",
        [("1", "verify_status", "1", "2")],
    ),
    "stream_rule_upsert": (
        "aggregation_name first_seen last_seen",
        [("Gas", MON, THU), ("Total", MON, THU)],
    ),
    "field_churn": (
        "source_site field change_count filled_count cleared_count cosmetic_count churn_rank",
        [("North", "verify_status", 1, 0, 0, 0, 1)],
    ),
    "most_changed_rules": (
        "source_site place aggregation_name change_count changed_runs changed_points",
        [
            ("North", 1, "Total", 5, 3, 2),
            ("North", 2, "Sum", 2, 2, 1),
            ("South", 1, "Gas", 1, 1, 1),
        ],
    ),
    "rule_membership_changes": (
        "aggregation_code status gained_points lost_points kept_points",
        [("S", "changed", 1, 0, 1)],
    ),
    "snapshot_key_overlap": (
        "old_ts new_ts shared_keys old_only_keys new_only_keys",
        [
            *[(MON, TUE, 0, 3, 1), (MON, WED, 3, 0, 0), (MON, THU, 3, 0, 1)],
            *[(TUE, WED, 0, 1, 3), (TUE, THU, 0, 1, 4), (WED, THU, 3, 0, 1)],
        ],
    ),
    "snapshot_delta_store": (
        "snapshot_ts aggregation_name tag_id copies_change",
        [
            *[(MON, "Gas", "7", 1), (MON, "Total", "1", 1), (MON, "Total", "2", 1)],
            *[
                (TUE, "Gas", "7", -1),
                (TUE, "Sum", "1", 1),
                (TUE, "Total", "1", -1),
                (TUE, "Total", "2", -1),
            ],
            *[
                (WED, "Gas", "7", 1),
                (WED, "Sum", "1", -1),
                (WED, "Total", "1", 1),
                (WED, "Total", "2", 1),
            ],
            *[(THU, "Gas", "8", 1), (THU, "Total", "1", -1), (THU, "Total", "1", 1)],
        ],
    ),
    "approx_dominant_values": (
        "column_value approx_rows total_rows",
        [("R", 7, 11), ("S", 4, 11)],
    ),
    "approx_similar_rules": ("site_id rule_a rule_b similarity", [(1, 2, 3, 1.0)]),
    "latest_snapshot": (
        "tag_id verify_status",
        [("1", "2"), ("2", "1"), ("7", ""), ("8", "0")],
    ),
    "key_except": ("aggregation_name tag_id only_in", [("Gas", "8", "new")]),
    "key_intersect": (
        "aggregation_name tag_id",
        [("Gas", "7"), ("Total", "1"), ("Total", "2")],
    ),
    "matched_rows": (
        "tag_id old_aggregation_name",
        [("1", "Total"), ("2", "Total"), ("7", "Gas")],
    ),
    "change_summary": ("added_rows removed_rows modified_fields", [(1, 0, 1)]),
    "snapshot_volume_alerts": (
        "snapshot_ts source_site row_count previous_rows status",
        [
            *[(MON, "North", 2, None, "first"), (MON, "South", 1, None, "first")],
            *[(TUE, "North", 1, 2, "shrunk"), (TUE, "South", 0, 1, "missing")],
            *[(WED, "North", 2, 1, "grown"), (WED, "South", 1, 1, "ok")],
            *[(THU, "North", 2, 2, "ok"), (THU, "South", 2, 1, "grown")],
        ],
    ),
}

# Medium names are misspelled, the lookup table lists gas twice, and North's points 2 and 3 each have two rows.
# In the archive, point 1 has an exact duplicate, a row with the value in another column, and a variant of that
# row with an empty string instead of null.
MESSY_TABLES = {
    "sites": TABLES["sites"],
    "business_attributes": make_records(
        "id name", (1, "Steam"), (2, "Gas"), (3, "GAS")
    ),
    "workshop_codes": make_records(
        "base_name workshop workshop_code", ("North", "Press", "P")
    ),
    "equipment": make_records(
        "site_id id base_name workshop", (1, 5, "north", "PRESS"), (1, 6, "North", None)
    ),
    "rules": make_records(
        "site_id id business_attribute tag_num equipment_num datasource_num",
        *[
            (1, 1, "stéam", 2, 1, 1),
            (1, 2, "Stem", 2, None, 1),
            (1, 3, "gas", None, 0, 0),
        ],
    ),
    "points": make_records(
        "site_id id business_attribute equipment_id device_id tag_name",
        (1, 1, " STEAM", 5, 10, "a"),
        *[(1, 2, "Gas", 5, 10, name) for name in (None, "")],
        *[(1, 3, None, None, None, "c")] * 2,
        (2, 1, "Gaz", None, None, "d"),
    ),
    "rule_points": make_records(
        "site_id aggregation_relation_id tag_id",
        (1, 1, 1),
        (1, 1, 2),
        (1, 2, 1),
        (1, 2, 2),
        (1, 2, 3),
    ),
    "services": make_records(
        "site_id agg_relation_id is_enable", (1, 1, True), (1, 1, False), (1, 2, False)
    ),
    "ledger_snapshots": make_records(
        "snapshot_ts source_site aggregation_code tag_id service_code description tag_name",
        *[
            (MON, "North", "R", "1", "s", *values)
            for values in [("x", None), ("x", None), (None, "x"), ("", "x")]
        ],
        (MON, "South", "S", "1", None, None, None),
        (MON, "North", "R", "2", "s", None, None),
    ),
}

MESSY_EXPECTED = {
    "attribute_mismatches": (
        "rule_id tag_id point_attribute",
        [(1, 2, "Gas"), (2, 1, " STEAM"), (2, 2, "Gas")],
    ),
    "attribute_name_repairs": (
        "table_name business_attribute suggested_name edit_distance",
        [
            ("points", " STEAM", "Steam", 1),
            ("points", "Gaz", "GAS", 1),
            ("rules", "Stem", "Steam", 1),
        ],
    ),
    "dictionary_gaps": (
        "base_name spelling match_count row_count",
        [(None, "Stem", 0, 1), (None, "gas", 2, 1), ("North", None, 0, 1)],
    ),
    "duplicate_diff_keys": (
        "tag_id row_count distinct_rows site_count rule_count service_count",
        [("1", 5, 3, 2, 2, 1)],
    ),
    "repeated_source_ids": (
        "table_name site_id id row_count distinct_rows differing_columns",
        [("points", 1, 2, 2, 2, "tag_name"), ("points", 1, 3, 2, 1, None)],
    ),
    "rule_count_reconciliation": (
        "rule_id actual_tags actual_equipment actual_sources status",
        [(1, 2, 1, 1, "ok"), (2, 3, 1, 1, "mismatch"), (3, 0, 0, 0, "undeclared")],
    ),
    "unused_configuration": (
        "site_id finding entity_id",
        [
            *[(1, "equipment_without_points", 6), (1, "rule_without_points", 3)],
            *[
                (1, "rule_without_service", 2),
                (1, "rule_without_service", 3),
                (2, "point_without_rule", 1),
            ],
        ],
    ),
    "overlapping_rules": (
        "rule_a rule_b shared_points similarity overlap_kind",
        [(1, 2, 2, 2 / 3, "a_in_b")],
    ),
    "ledger_fanout": (
        "rule_id link_rows ledger_rows site_share",
        [(1, 2, 6, 6 / 11), (2, 3, 5, 5 / 11)],
    ),
    "medium_coverage": (
        "site_id medium point_count linked_points served_points",
        [
            (None, None, 4, 3, 2),
            *[
                (None, "gas", 1, 1, 1),
                (None, "gaz", 1, 0, 0),
                (None, "steam", 1, 1, 1),
                (None, "未知", 1, 1, 0),
            ],
            *[
                (1, None, 3, 3, 2),
                (1, "gas", 1, 1, 1),
                (1, "steam", 1, 1, 1),
                (1, "未知", 1, 1, 0),
            ],
            *[(2, None, 1, 0, 0), (2, "gaz", 1, 0, 0)],
        ],
    ),
}

HALF_AN_HOUR_ON = MON + timedelta(minutes=30)
OVER_AN_HOUR_ON = MON + timedelta(minutes=61)

# Four of five sites have a rule with business code B, and one leaves its medium blank. Three of four ovens have
# a gas meter, and those three records resolve to one machine, with two spellings each of its name and code.
COMPANY_TABLES = {
    "sites": make_records("site_id site_name", *enumerate("ABCDE", start=1)),
    "rules": make_records(
        "site_id id business_code aggregation_name business_attribute updater update_time",
        (1, 1, "B", "Power", "power", "jo", MON),
        (1, 2, None, None, None, "jo", HALF_AN_HOUR_ON),
        (1, 3, None, None, None, "jo", OVER_AN_HOUR_ON),
        (2, 1, "B", "Energy", "power", None, None),
        (3, 1, "B", None, "power", None, None),
        (4, 1, "B", "Power", "", None, None),
    ),
    "equipment": make_records(
        "site_id id equipment_type equipment_code equipment_name workshop",
        *[
            (1, 1, "Oven", "OV-1", "Étuve 1", "Hall"),
            (1, 2, "Oven", None, "étuve1", "Annex"),
        ],
        *[(2, 1, "Oven", "ov1", None, None), (2, 2, "Oven", "", "Étuve 1", None)],
    ),
    "points": make_records(
        "site_id id equipment_id business_attribute verify_status tag_name",
        *[
            (1, 1, 1, "Gas", 1, "Température"),
            (1, 2, 2, " gäs", 0, "x" * 201),
            (2, 1, 1, "GAS", 1, "y" * 200),
        ],
    ),
    "rule_points": make_records(
        "site_id aggregation_relation_id tag_id",
        *[(1, 1, 1), (1, 1, 2), (1, 2, 2), (1, 2, 1), (1, 2, 1), (2, 1, 1), (2, 1, 2)],
    ),
    "services": make_records(
        "site_id agg_relation_id is_enable statistics_type",
        *[
            (1, 1, True, "day"),
            (1, 1, True, "day"),
            (1, 1, True, None),
            (1, 1, False, "hour"),
        ],
    ),
    "ledger_snapshots": [
        *make_records(
            "snapshot_ts source_site tag_id tag_name equipment_id verify_status point_attribute",
            (TUE, "A", "1", "Température", "1", "0", "Gas"),
        ),
        *make_records(
            "snapshot_ts source_site aggregation_code update_time",
            *[(day, "A", "R", "2025-03-01 10:59:59") for day in (MON, TUE)],
            *[
                (TUE, "A", "S", "2025-03-01 11:00:00"),
                (TUE, "A", "T", "2025-02-30 11:00:00"),
            ],
        ),
    ],
}

COMPANY_EXPECTED = {
    "rule_drift_between_sites": (
        "site_id field site_value usual_value usual_sites",
        [(4, "business_attribute", None, "power", 3)],
    ),
    "rules_missing_at_sites": (
        "site_id business_code site_count example_name",
        [(5, "B", 4, "Energy")],
    ),
    "missing_standard_meters": (
        "site_id equipment_id medium type_machines metered_machines",
        [(2, 2, "gas", 4, 3)],
    ),
    "equipment_identity_groups": (
        "site_id equipment_id master_site_id master_equipment_id group_size site_count",
        [
            (1, 1, 1, 1, 3, 2),
            (1, 2, 1, 1, 3, 2),
            (2, 1, 1, 1, 3, 2),
            (2, 2, 2, 2, 1, 1),
        ],
    ),
    "identical_rules": (
        "site_id rule_id first_rule_id group_size point_count",
        [(1, 1, 1, 2, 2), (1, 2, 1, 2, 2)],
    ),
    "width_violations": (
        "site_id row_ref column_name char_count over_ledger_limit",
        [(1, 2, "tag_name", 201, False)],
    ),
    "ledger_search": (
        "search_text point_id hit_fields",
        [("ETUVE temperature", "1", "tag_name,equipment_name")],
    ),
    "rule_overview": (
        "site_id rule_id point_count workshops hour_services day_services other_services",
        [
            *[
                (1, 1, 2, "Annex|Hall", 0, 2, 1),
                (1, 2, 2, "Annex|Hall", 0, 0, 0),
                (1, 3, 0, None, 0, 0, 0),
            ],
            *[
                (2, 1, 2, None, 0, 0, 0),
                (3, 1, 0, None, 0, 0, 0),
                (4, 1, 0, None, 0, 0, 0),
            ],
        ],
    ),
    "plant_hierarchy_rollup": (
        "tree_level site_id workshop point_count verified_points equipment_count",
        [
            *[(0, None, None, 3, 2, 3), (1, 1, None, 2, 1, 2), (1, 2, None, 1, 1, 1)],
            *[
                (level, site_id, workshop, 1, verified, 1)
                for level in (2, 3, 4)
                for site_id, workshop, verified in [
                    (1, "Annex", 0),
                    (1, "Hall", 1),
                    (2, None, 1),
                ]
            ],
        ],
    ),
    "point_changes_since_snapshot": (
        "tag_id field archived_value live_value",
        [("1", "verify_status", "0", "1")],
    ),
    "stream_edit_activity": (
        "window_start edit_count",
        [(datetime(2025, 3, 1, hour), 1) for hour in (10, 11)],
    ),
    "stream_editor_sessions": (
        "session_start session_end update_count first_rule_id",
        [(MON, HALF_AN_HOUR_ON, 2, 1), (OVER_AN_HOUR_ON, OVER_AN_HOUR_ON, 1, 3)],
    ),
}

SCENARIOS = [
    (TABLES, EXPECTED),
    (MESSY_TABLES, MESSY_EXPECTED),
    (COMPANY_TABLES, COMPANY_EXPECTED),
]
CASES = [
    pytest.param(name, tables, columns, expected, id=name)
    for tables, cases in SCENARIOS
    for name, (columns, expected) in cases.items()
]


@pytest.mark.parametrize(("name", "tables", "columns", "expected"), CASES)
def test_query_returns_expected_rows(spark, tmp_path, name, tables, columns, expected):
    assert (
        rows(
            get_named_queries()[name](spark, write_tables(tmp_path, **tables)),
            *columns.split(),
        )
        == expected
    )


def test_approx_asset_counts_returns_zero_totals_for_empty_archive(spark, tmp_path):
    assert rows(
        get_named_queries()["approx_asset_counts"](spark, write_tables(tmp_path))
    ) == [(None, None, 0, 0, 0, 0)]


@pytest.mark.parametrize(
    ("mode", "found"),
    [
        ("exact", ["K7"]),
        ("plain", ["K7", "k7", "ḱ7"]),
        ("loose", ["K7", "k7", "ḱ7", "Ｋ７"]),
    ],
)
def test_lookup_joins_use_configured_match_mode(spark, mode, found):
    join_keys = ["K7", "k7", "ḱ7", "Ｋ７", "K7 ", "K07", None]
    tables = {
        "rules": table(
            spark,
            "rules",
            [{"site_id": 1, "business_attribute": key} for key in join_keys],
        ),
        "business_attributes": table(
            spark, "business_attributes", [{"name": "K7"}, {"name": None}]
        ),
        "interfaces": create_literal_df(
            spark,
            [(1, "K7", "own"), (1, None, "null"), (2, "K7", "other")],
            "site_id long, id string, name string",
        ),
    }
    joiner = LookupJoiner(
        tables, MatchConfig({"business_attributes": mode, "interfaces": mode})
    )
    joined_by_id_df = joiner.by_id(
        joiner.table("rules"),
        joiner.table("interfaces"),
        "rules.business_attribute",
        "interfaces.id",
    )
    for joined_df in (joined_by_id_df, joiner.rules_with_medium()):
        assert rows(joined_df.dropna(subset="name"), "business_attribute") == list(
            zip(found)
        )


def test_match_config_rejects_unknown_mode():
    with pytest.raises(SettingsError, match="points: fuzzy"):
        MatchConfig({"points": "fuzzy"})
