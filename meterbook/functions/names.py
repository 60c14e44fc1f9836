"""Naming helpers for columns, per-site tables and report sections."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, substring, substring_index

# Maximum sheet name length in spreadsheet applications.
SECTION_LABEL_LENGTH = 31


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return col(quoted(name))


def clean_name(name: str) -> str:
    """Remove everything except Unicode letters, digits and underscores from a column name."""
    return re.sub(r"\W", "", name)


def site_table_name(
    table: Column | str, site_id: Column | str, site_name: Column | str
) -> Column:
    """Build the per-site table name ``{table}_{site_id}_{site_name}``."""
    return concat_ws("_", table, site_id, site_name)


def section_label(site_id: Column | str, site_name: Column | str) -> Column:
    """Build the label ``{site_id}_{site_name}``, truncated to the maximum sheet name length."""
    return substring(concat_ws("_", site_id, site_name), 1, SECTION_LABEL_LENGTH)


def short_site_name(name: Column | str) -> Column:
    """Extract the short site name used in summaries: the suffix after the last underscore of a site or table name."""
    return substring_index(name, "_", -1)
