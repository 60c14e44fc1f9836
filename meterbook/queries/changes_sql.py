"""DuckDB SQL equivalents of the queries that diff the latest snapshot against its baseline."""

from meterbook.layout import EQUIPMENT_COLUMNS, POINT_COLUMNS, SUMMARY_COLUMNS
from meterbook.queries.shared_sql import (
    ARCHIVE_CTES,
    AUDIT_KEY_SQL,
    NON_KEY_COLUMNS,
    changelog_sql,
    unpivot_fields_sql,
    short_name_sql,
    side,
)
from meterbook.queries.snapshots_sql import SNAPSHOT_BASELINES

_OLD = side("keyed", "old")
_NEW = side("keyed", "new")
_SITE_ENTRIES = changelog_sql(_OLD, _NEW, ["source_site"], NON_KEY_COLUMNS[:-1])

DAILY_CHANGELOG = f"""
WITH {ARCHIVE_CTES},
newest AS (SELECT * FROM ({SNAPSHOT_BASELINES}) WHERE is_newest AND ledger = 'calc_ledger'),
earlier AS (SELECT * FROM keyed WHERE snapshot_ts = (SELECT baseline_ts FROM newest)),
later AS (SELECT * FROM keyed WHERE snapshot_ts = (SELECT snapshot_ts FROM newest))
SELECT * FROM {changelog_sql("(FROM earlier)", "(FROM later)")}
WHERE EXISTS (FROM earlier) AND EXISTS (FROM later)
"""

_POINT_KEY = ("site_name", "point_id")
_POINT_FIELDS = (*POINT_COLUMNS, "device_id", *EQUIPMENT_COLUMNS, "source_device_name")

POINT_LEDGER_CHANGELOG = f"""
WITH keyed AS (
    SELECT snapshot_ts, NULL AS updater, NULL AS update_time,
           {", ".join(f"coalesce(nullif({name}::VARCHAR, ''), '未知') AS {name}" for name in _POINT_KEY)},
           {", ".join(f"nullif({name}::VARCHAR, '') AS {name}" for name in _POINT_FIELDS)}
    FROM point_ledger_snapshots
),
newest AS (SELECT * FROM ({SNAPSHOT_BASELINES}) WHERE is_newest AND ledger = 'point_ledger'),
earlier AS (SELECT * FROM keyed WHERE snapshot_ts = (SELECT baseline_ts FROM newest)),
later AS (SELECT * FROM keyed WHERE snapshot_ts = (SELECT snapshot_ts FROM newest))
SELECT * EXCLUDE (updater, update_time)
FROM {changelog_sql("(FROM earlier)", "(FROM later)", fields=_POINT_FIELDS, keys=_POINT_KEY)}
WHERE EXISTS (FROM earlier) AND EXISTS (FROM later)
"""

CHANGELOG_ADDED_ROWS = f"""
WITH {ARCHIVE_CTES} SELECT {AUDIT_KEY_SQL}, {", ".join(NON_KEY_COLUMNS)} FROM {_NEW} ANTI JOIN {_OLD} USING ({AUDIT_KEY_SQL})
"""

CHANGELOG_REMOVED_ROWS = f"""
WITH {ARCHIVE_CTES} SELECT {AUDIT_KEY_SQL}, {", ".join(NON_KEY_COLUMNS)} FROM {_OLD} ANTI JOIN {_NEW} USING ({AUDIT_KEY_SQL})
"""

_SERVICE_KEY = ("source_site", "aggregation_code", "tag_id", "service_code")
_UNIQUE_KEY_FILTER = (
    f"QUALIFY count(*) OVER (PARTITION BY {', '.join(_SERVICE_KEY)}) = 1"
)

ROW_PAIRS = f"""
(FROM {side("archive", "old")} {_UNIQUE_KEY_FILTER}) o JOIN (FROM {side("archive", "new")} {_UNIQUE_KEY_FILTER}) n
ON {" AND ".join(f"o.{name} IS NOT DISTINCT FROM n.{name}" for name in _SERVICE_KEY)}
"""

FIELD_DIFF_BY_SERVICE = f"""
WITH {ARCHIVE_CTES}
SELECT * FROM (
    SELECT {", ".join(f"n.{name}" for name in _SERVICE_KEY)},
           {unpivot_fields_sql([name for name in SUMMARY_COLUMNS if name not in _SERVICE_KEY])},
           n.updater, n.update_time
    FROM {ROW_PAIRS}
)
WHERE old_value IS DISTINCT FROM new_value
"""

CHANGELOG_SITE_SUMMARY = f"""
WITH {ARCHIVE_CTES},
sizes AS (
    SELECT source_site, coalesce(o.size, 0) AS old_rows, coalesce(n.size, 0) AS new_rows,
           CASE WHEN o.size IS NULL THEN 'missing_in_old' WHEN n.size IS NULL THEN 'missing_in_new'
                ELSE 'compared' END AS status
    FROM (SELECT source_site, count(*) AS size FROM {_OLD} GROUP BY ALL) o
    FULL JOIN (SELECT source_site, count(*) AS size FROM {_NEW} GROUP BY ALL) n USING (source_site)
)
SELECT source_site, status, old_rows, new_rows,
       CASE WHEN status = 'compared' THEN count(*) FILTER (change_type = '新增') END AS added_rows,
       CASE WHEN status = 'compared' THEN count(*) FILTER (change_type = '删除') END AS removed_rows,
       CASE WHEN status = 'compared' THEN count(*) FILTER (change_type = '修改') END AS modified_fields
FROM sizes LEFT JOIN {_SITE_ENTRIES} USING (source_site)
GROUP BY source_site, status, old_rows, new_rows
"""

CHANGELOG_SITE_REPORTS = f"""
WITH {ARCHIVE_CTES},
sections AS (
    SELECT * FROM (SELECT source_site FROM {_OLD} UNION SELECT source_site FROM {_NEW}),
    (VALUES ('修改', '修改明细', '本次无修改记录'),
            ('新增', '新增记录', '本次无新增记录'),
            ('删除', '删除记录', '本次无删除记录')) wording(change_type, section_name, empty_notice)
)
SELECT source_site, section_name,
       row_number() OVER (
           PARTITION BY source_site, section_name
           ORDER BY {AUDIT_KEY_SQL}, list_position({list(SUMMARY_COLUMNS)}, field) NULLS LAST
       ) AS line_no,
       {AUDIT_KEY_SQL}, field, old_value, new_value, CASE WHEN tag_id IS NULL THEN empty_notice END AS notice
FROM sections LEFT JOIN {_SITE_ENTRIES} USING (source_site, change_type)
"""


def _entity_edits_sql(entity_kind: str, key: str, *fields: str) -> str:
    max_exprs = ", ".join(f"max({name}) AS {name}" for name in fields)
    old_sql, new_sql = (
        f"SELECT source_site, {key}, {max_exprs}, count(*) AS size FROM {side('archive', side_name)} GROUP BY ALL"
        for side_name in ("old", "new")
    )
    return f"""
    SELECT source_site, '{entity_kind}' AS entity_kind, {key} AS entity_key, {unpivot_fields_sql(fields)},
           n.size AS ledger_rows
    FROM ({old_sql}) o JOIN ({new_sql}) n USING (source_site, {key})
    """


_ENTITY_EDITS = (
    _entity_edits_sql(
        "rule",
        "aggregation_code",
        "aggregation_name",
        "rule_attribute",
        "aggregation_dimension",
        "description",
    ),
    _entity_edits_sql(
        "point",
        "tag_id",
        "tag_name",
        "equipment_id",
        "verify_status",
        "point_attribute",
    ),
    _entity_edits_sql(
        "equipment",
        "equipment_id",
        "equipment_name",
        "base_name",
        "workshop",
        "workshop_section",
    ),
    _entity_edits_sql(
        "service", "service_code", "is_enable", "statistics_mode", "interface_code"
    ),
    _entity_edits_sql(
        "interface", "interface_code", "interface_url", "interface_topic"
    ),
)

CHANGE_ROOT_CAUSES = f"""
WITH {ARCHIVE_CTES} SELECT * FROM ({" UNION ALL ".join(_ENTITY_EDITS)}) WHERE old_value IS DISTINCT FROM new_value
"""


def _point_lists_sql(side_name: str) -> str:
    return f"""(
        SELECT source_site, aggregation_code, list_distinct(list(tag_id)) AS tags
        FROM {side("archive", side_name)} WHERE aggregation_code IS NOT NULL GROUP BY ALL
    )"""


RULE_MEMBERSHIP_CHANGES = f"""
WITH {ARCHIVE_CTES}
SELECT source_site, aggregation_code, status, new_points - kept_points AS gained_points,
       old_points - kept_points AS lost_points, kept_points
FROM (
    SELECT source_site, aggregation_code,
           CASE WHEN o.tags IS NULL THEN 'created' WHEN n.tags IS NULL THEN 'deleted'
                ELSE 'changed' END AS status,
           coalesce(len(o.tags), 0) AS old_points, coalesce(len(n.tags), 0) AS new_points,
           coalesce(len(list_intersect(o.tags, n.tags)), 0) AS kept_points
    FROM {_point_lists_sql("old")} o FULL JOIN {_point_lists_sql("new")} n USING (source_site, aggregation_code)
)
WHERE source_site IN (SELECT source_site FROM {_OLD} INTERSECT SELECT source_site FROM {_NEW})
  AND (status != 'changed' OR gained_points + lost_points > 0)
"""

_POINT_FIELDS = (
    "tag_name",
    "tag_code",
    "equipment_id",
    "verify_status",
    "classification",
    "business_attribute",
)
_POINT_FIELD_AGGREGATES = ", ".join(
    f"max(nullif({name}::VARCHAR, '')) AS {name}" for name in _POINT_FIELDS
)

POINT_CHANGES_SINCE_SNAPSHOT = f"""
WITH published AS (
    SELECT site_id, tag_id, {_POINT_FIELD_AGGREGATES}
    FROM sites JOIN (
        SELECT *, point_attribute AS business_attribute FROM ledger_snapshots
        QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY source_site)
    ) ON source_site = {short_name_sql("site_name")}
    GROUP BY ALL
),
live AS (SELECT site_id, id::VARCHAR AS tag_id, {_POINT_FIELD_AGGREGATES} FROM points GROUP BY ALL)
SELECT site_id, tag_id, field, old_value AS archived_value, new_value AS live_value
FROM (SELECT site_id, tag_id, {unpivot_fields_sql(_POINT_FIELDS)} FROM published o JOIN live n USING (site_id, tag_id))
WHERE old_value IS DISTINCT FROM new_value
"""
