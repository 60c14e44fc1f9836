"""Tests for staging tables, exports and reports on two small sites, with expected rows computed by hand."""

from datetime import datetime

import pytest

from meterbook.cli import get_named_queries
from tests.comparing import rows
from tests.made_up import make_records, write_tables

EARLY, LATE, NOON = (
    datetime(2025, 3, 6, *time) for time in ((8, 30), (8, 50), (12, 0))
)
TODAY = datetime(2025, 3, 7, 8, 40)

# Yesterday's first two snapshots tie for closest to 08:40. Today South's ingestion failed, and East appears
# in the archive despite not being in the sites table.
ARCHIVE = [
    (EARLY, "North", "1"),
    *[
        (LATE, "North", "1"),
        (LATE, "North", "2"),
        (LATE, "North", "2"),
        (LATE, "South", "7"),
    ],
    (NOON, "South", "8"),
    (TODAY, "East", ""),
    *[(TODAY, "North", point) for point in ("1", "10", "10", "3.0")],
]

# South has no export directory, and references rule, equipment and data source IDs that exist only in North.
TABLES = {
    "sites": make_records(
        "site_id site_name export_dir", (1, "Plant_North", "out"), (2, "South", None)
    ),
    "ledger_snapshots": make_records("snapshot_ts source_site tag_id", *ARCHIVE),
    "equipment": make_records(
        "site_id id equipment_name base_name workshop", (1, 5, "Oven", "north", "HALL")
    ),
    "data_sources": make_records("site_id id device_name", (1, 10, "PLC")),
    "points": make_records(
        "site_id id tag_name ori_tag_name equipment_id device_id",
        *[
            (1, 1, "007", "raw", 5, 10),
            (1, 2, "", None, 9, None),
            (2, 1, "NA", None, 5, 10),
        ],
    ),
    "rules": make_records(
        "site_id id aggregation_name business_attribute", (1, 1, "Total", "stéam")
    ),
    "rule_points": make_records(
        "site_id aggregation_relation_id tag_id", (1, 1, 1), (1, 2, 2), (2, 1, 1)
    ),
    "services": make_records(
        "site_id agg_relation_id interface_id service_code is_enable",
        (1, 1, 3, "day", True),
        (1, 1, 4, "hour", False),
    ),
    "interfaces": make_records("site_id id interface_code", (1, 3, "web")),
    "business_attributes": make_records("id name", (4, "Steam")),
    "workshop_codes": make_records(
        "base_name workshop workshop_code", ("North", "Hall", "01")
    ),
}

EXPECTED = {
    "staged_scan": ("site_id id aggregation_name", [(1, "1", "Total")]),
    "site_staging_sync": (
        "staged_name row_count null_cells total_chars",
        [("points_1_Plant_North", 2, 14, 12), ("points_2_South", 1, 7, 6)],
    ),
    "row_counts": ("site_id row_count", [(1, 1), (2, 0)]),
    "id_lookup": (
        "site_id aggregation_name tag_name",
        [(1, None, ""), (1, "Total", "007"), (2, None, "NA")],
    ),
    "name_lookup": ("business_attribute attribute_id", [("stéam", 4)]),
    "composite_lookup": ("workshop workshop_code", [("HALL", "01")]),
    "fanout_join": ("service_code interface_code", [("day", "web"), ("hour", None)]),
    "column_width_profile": ("site_id max_len width", [(1, 4, 10), (2, 0, 10)]),
    "point_ledger_custom_view": (
        "site_id machine caption point_no feed",
        [
            (1, None, "", "2", None),
            (1, "Oven", "007", "1", "PLC"),
            (2, None, "NA", "1", None),
        ],
    ),
    "point_ledger_site_export": (
        "point_id tag_name source_device_name",
        [("1", "007", "PLC"), ("2", None, None)],
    ),
    "point_snapshot_publish": (
        "section_label point_id tag_name equipment_name",
        [("1_Plant_North", "1", "007", "Oven"), ("1_Plant_North", "2", None, None)],
    ),
    "calc_snapshot_publish": (
        "source_site aggregation_name tag_name rule_attribute_id workshop_code is_enable",
        [
            ("North", None, "", None, None, None),
            *[("North", "Total", "007", "4", "01", is_enabled) for is_enabled in "01"],
            ("South", None, "NA", None, None, None),
        ],
    ),
    "snapshot_scan": ("snapshot_ts source_site tag_id", ARCHIVE),
    "ledger_as_of": (
        "snapshot_ts source_site",
        [(NOON, "South"), (TODAY, "East"), *[(TODAY, "North")] * 4],
    ),
    "ledger_preview": (
        "source_site preview_no",
        [("East", 1), ("North", 1), ("North", 2), ("North", 3)],
    ),
    "ledger_typed_load": (
        "tag_id bad_columns",
        [(None, None), (None, "tag_id"), (1, None), (10, None), (10, None)],
    ),
    "ledger_completeness": (
        "snapshot_ts row_count blank_count distinct_values fill_rate",
        [
            (EARLY, 1, 0, 1, 1.0),
            (LATE, 4, 0, 3, 1.0),
            (NOON, 1, 0, 1, 1.0),
            (TODAY, 5, 1, 3, 0.8),
        ],
    ),
    "snapshot_retention": (
        "snapshot_ts source_site outcome row_count stored_rows",
        [
            (EARLY, "North", "dropped", 1, 0),
            *[(LATE, "North", "morning", 3, 3), (LATE, "South", "morning", 1, 1)],
            (NOON, "South", "last_known", 1, 1),
            *[(TODAY, "East", "recent", 1, 1), (TODAY, "North", "recent", 4, 4)],
        ],
    ),
    "ledger_report_export": (
        "line_no source_site tag_id",
        [
            (1, "North", "1"),
            (2, "North", "10"),
            (3, "North", "10"),
            (4, "North", "3.0"),
            (5, "East", None),
        ],
    ),
    "changelog_removed_rows": (
        "source_site tag_id",
        [("North", "2"), ("North", "2"), ("South", "7")],
    ),
    "changelog_site_reports": (
        "source_site section_name line_no tag_id notice",
        [
            ("East", "修改明细", 1, None, "本次无修改记录"),
            ("East", "删除记录", 1, None, "本次无删除记录"),
            ("East", "新增记录", 1, "未知", None),
            ("North", "修改明细", 1, None, "本次无修改记录"),
            *[("North", "删除记录", line, "2", None) for line in (1, 2)],
            *[
                ("North", "新增记录", line, point, None)
                for line, point in ((1, "10"), (2, "10"), (3, "3.0"))
            ],
            ("South", "修改明细", 1, None, "本次无修改记录"),
            ("South", "删除记录", 1, "7", None),
            ("South", "新增记录", 1, None, "本次无新增记录"),
        ],
    ),
}

# These queries return larger results, so the expected rows cover only those matching the filter.
ROW_FILTERS = {
    "site_staging_sync": "table_name = 'points'",
    "row_counts": "table_name = 'rules'",
    "column_width_profile": "column_name = 'workshop'",
    "ledger_typed_load": "day(snapshot_ts) = 7",
    "ledger_completeness": "column_name = 'tag_id'",
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, tmp_path, name):
    columns, expected = EXPECTED[name]
    report_df = get_named_queries()[name](spark, write_tables(tmp_path, **TABLES))
    assert (
        rows(report_df.filter(ROW_FILTERS.get(name, "true")), *columns.split())
        == expected
    )
