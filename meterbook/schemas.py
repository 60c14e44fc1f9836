"""Explicit schemas for streaming sources and for tables that must keep their columns when empty."""

from collections.abc import Iterable

from meterbook.functions.names import quoted
from meterbook.layout import SUMMARY_COLUMNS


def build_string_schema(column_names: Iterable[str]) -> str:
    """Return a DDL schema in which every column is a string."""
    return ", ".join(f"{quoted(name)} string" for name in column_names)


ARCHIVE_SCHEMA = f"snapshot_ts timestamp_ntz, {build_string_schema(SUMMARY_COLUMNS)}"

RULE_POINTS_SCHEMA = """
    site_id bigint, aggregation_relation_id bigint, tag_id bigint,
    business_info1 string, business_info2 string, business_info3 string
"""

RULES_SCHEMA = """
    site_id bigint, id bigint, aggregation_name string, aggregation_code string, business_code string,
    application_agency string, business_attribute string, aggregation_dimension string,
    datasource_num int, equipment_num int, tag_num int, description string,
    creator string, updater string, create_time timestamp_ntz, update_time timestamp_ntz
"""
