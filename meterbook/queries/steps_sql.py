"""DuckDB SQL for the individual steps of the refresh and audit pipelines."""

from meterbook.layout import CALC_LEDGER_LAYOUT, LOOKUP_DICTIONARIES, SITE_TABLES
from meterbook.queries.changes_sql import ROW_PAIRS
from meterbook.queries.ledgers_sql import CALC_LEDGER
from meterbook.queries.shared_sql import (
    ARCHIVE_CTES,
    AUDIT_KEY_SQL,
    changelog_sql,
    plain,
    side,
    format_timestamp_sql,
)

_OLD = side("keyed", "old")
_NEW = side("keyed", "new")

STAGED_SCAN = f"""
SELECT site_id, COLUMNS(* EXCLUDE (site_id, create_time, update_time))::VARCHAR,
       {format_timestamp_sql("create_time")} AS create_time, {format_timestamp_sql("update_time")} AS update_time
FROM rules SEMI JOIN sites USING (site_id)
"""

ROW_COUNTS = " UNION ALL ".join(
    [
        *[f"""
            SELECT '{table}' AS table_name, site_id, count(t.site_id) AS row_count
            FROM sites FULL JOIN {table} t USING (site_id) GROUP BY ALL
            """ for table in SITE_TABLES],
        *[
            f"SELECT '{table}', NULL, count(*) FROM {table}"
            for table in LOOKUP_DICTIONARIES
        ],
    ]
)

ID_LOOKUP = """
SELECT l.site_id, aggregation_relation_id, aggregation_name, tag_id, tag_name
FROM rule_points l
LEFT JOIN points p ON p.site_id = l.site_id AND p.id = tag_id
LEFT JOIN rules r ON r.site_id = l.site_id AND r.id = aggregation_relation_id
"""

NAME_LOOKUP = f"""
SELECT site_id, r.id AS rule_id, business_attribute, d.id AS attribute_id
FROM rules r LEFT JOIN business_attributes d ON {plain("name")} = {plain("business_attribute")}
"""

COMPOSITE_LOOKUP = f"""
SELECT site_id, id AS equipment_id, e.base_name, e.workshop, workshop_code
FROM equipment e LEFT JOIN workshop_codes d
ON {plain("d.base_name")} = {plain("e.base_name")} AND {plain("d.workshop")} = {plain("e.workshop")}
"""

FANOUT_JOIN = """
SELECT r.site_id, r.id AS rule_id, aggregation_name, service_code, interface_code
FROM rules r
LEFT JOIN services s ON s.site_id = r.site_id AND agg_relation_id = r.id
LEFT JOIN interfaces i ON i.site_id = r.site_id AND i.id = interface_id
"""

SPEC_PROJECTION = f"""
SELECT site_id, {", ".join(f'{name} AS "{header}"' for name, _, header in CALC_LEDGER_LAYOUT)}
FROM ({CALC_LEDGER})
"""

LATEST_SNAPSHOT = (
    "SELECT * FROM ledger_snapshots QUALIFY snapshot_ts = max(snapshot_ts) OVER ()"
)

SNAPSHOT_SCAN = "SELECT * FROM ledger_snapshots"

KEY_EXCEPT = f"""
WITH {ARCHIVE_CTES}
SELECT 'old' AS only_in, * FROM (SELECT {AUDIT_KEY_SQL} FROM {_OLD} EXCEPT SELECT {AUDIT_KEY_SQL} FROM {_NEW})
UNION ALL SELECT 'new', * FROM (SELECT {AUDIT_KEY_SQL} FROM {_NEW} EXCEPT SELECT {AUDIT_KEY_SQL} FROM {_OLD})
"""

KEY_INTERSECT = f"WITH {ARCHIVE_CTES} SELECT {AUDIT_KEY_SQL} FROM {_OLD} INTERSECT SELECT {AUDIT_KEY_SQL} FROM {_NEW}"

MATCHED_ROWS = f"""
WITH {ARCHIVE_CTES}
SELECT n.source_site, n.aggregation_code, n.tag_id, n.service_code,
       o.aggregation_name AS old_aggregation_name, o.updater AS old_updater, o.update_time AS old_update_time,
       n.aggregation_name AS new_aggregation_name, n.updater AS new_updater, n.update_time AS new_update_time
FROM {ROW_PAIRS}
"""

CHANGE_SUMMARY = f"""
WITH {ARCHIVE_CTES}
SELECT count(*) FILTER (change_type = '新增') AS added_rows,
       count(*) FILTER (change_type = '删除') AS removed_rows,
       count(*) FILTER (change_type = '修改') AS modified_fields
FROM {changelog_sql(_OLD, _NEW)}
"""
