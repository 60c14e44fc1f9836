"""DuckDB SQL equivalents of the staging, ledger, export and snapshot queries."""

from meterbook.layout import SITE_TABLES
from meterbook.queries.shared_sql import (
    ARCHIVE_CTES,
    SELECT_FILLED_KEY,
    SELECT_BLANKS_AS_NULL,
    changelog_sql,
    plain,
    short_name_sql,
    format_timestamp_sql,
)

_STRING_FORMAT_CLAUSES = {
    "rules": f"REPLACE ({format_timestamp_sql('create_time')} AS create_time, {format_timestamp_sql('update_time')} AS update_time)",
    "services": "REPLACE (is_enable::INT AS is_enable)",
}


def _staging_metrics_sql(table: str) -> str:
    return f"""
    SELECT s.site_id, '{table}' AS table_name, '{table}_' || s.site_id || '_' || site_name AS staged_name,
           count(t.site_id) AS row_count,
           coalesce(sum(len(lengths) - list_count(lengths)), 0)::BIGINT AS null_cells,
           coalesce(sum(list_sum(lengths)), 0)::BIGINT AS total_chars,
           count(*) FILTER (list_max(limited) > 200) AS wide_rows
    FROM sites s LEFT JOIN (
        SELECT site_id, [*COLUMNS(* EXCLUDE (site_id))] AS lengths,
               [*COLUMNS(lambda name: name NOT IN ('site_id', 'tag_desc'))] AS limited
        FROM (
            SELECT site_id, length(COLUMNS(* EXCLUDE (site_id))::VARCHAR)
            FROM (SELECT * {_STRING_FORMAT_CLAUSES.get(table, "")} FROM {table})
        )
    ) t ON t.site_id = s.site_id
    GROUP BY ALL
    """


SITE_STAGING_SYNC = " UNION ALL ".join(map(_staging_metrics_sql, SITE_TABLES))

DICTIONARY_SYNC = """
SELECT id AS attribute_id, name AS attribute_name, unit, sort_no,
       energy_factor::DECIMAL(10, 2) AS energy_factor, unit_price, loss_rate, is_energy, valid_from,
       changed_at, to_json(aliases)::VARCHAR AS aliases, extra_json
FROM business_attributes
"""

LEDGER_JOINS = f"""
FROM rule_points link
LEFT JOIN points point ON point.site_id = link.site_id AND point.id = link.tag_id
LEFT JOIN data_sources source ON source.site_id = link.site_id AND source.id = point.device_id
LEFT JOIN equipment machine ON machine.site_id = link.site_id AND machine.id = point.equipment_id
LEFT JOIN workshop_codes code ON {plain("code.base_name")} = {plain("machine.base_name")}
                             AND {plain("code.workshop")} = {plain("machine.workshop")}
LEFT JOIN rules rule ON rule.site_id = link.site_id AND rule.id = link.aggregation_relation_id
LEFT JOIN business_attributes medium ON {plain("medium.name")} = {plain("rule.business_attribute")}
LEFT JOIN services service ON service.site_id = link.site_id AND service.agg_relation_id = rule.id
LEFT JOIN interfaces outlet ON outlet.site_id = link.site_id AND outlet.id = service.interface_id
"""

CALC_LEDGER = f"""
SELECT link.site_id, machine.base_name, aggregation_name, rule.business_attribute AS rule_attribute,
       aggregation_dimension, business_code, description, business_info1, business_info2, business_info3,
       workshop_section, equipment_name, equipment_sub_type, medium.id::VARCHAR AS rule_attribute_id,
       tag_name, device_name, tag_code, tag_id::VARCHAR AS tag_id, equipment_id::VARCHAR AS equipment_id,
       machine.workshop, workshop_code, equipment_code, verify_status::VARCHAR AS verify_status,
       general_attribute, point.business_attribute AS point_attribute, classification, equipment_type,
       equipment_attribute, service_name, service_code, is_enable::INT::VARCHAR AS is_enable,
       statistics_type, statistics_mode, interface_name, interface_code, interface_type, interface_url,
       service_type, interface_topic, aggregation_code, application_agency,
       datasource_num::VARCHAR AS datasource_num, equipment_num::VARCHAR AS equipment_num,
       tag_num::VARCHAR AS tag_num, production_processes, creator, updater,
       {format_timestamp_sql("create_time")} AS create_time, {format_timestamp_sql("update_time")} AS update_time
{LEDGER_JOINS}
"""


def _point_ledger_sql(
    join_operator: str, device_id_column: str, source_columns: str
) -> str:
    return f"""
    SELECT point.site_id, point.id::VARCHAR AS point_id, tag_name, tag_code, tag_desc, ori_tag_name,
           equipment_id::VARCHAR AS equipment_id, general_attribute, business_attribute, classification,
           verify_status::VARCHAR AS verify_status, {device_id_column}::VARCHAR AS device_id,
           machine.* EXCLUDE (site_id, id), {source_columns} device_name AS source_device_name
    FROM points point
    LEFT JOIN equipment machine ON machine.site_id = point.site_id AND machine.id {join_operator} point.equipment_id
    LEFT JOIN data_sources source ON source.site_id = point.site_id AND source.id {join_operator} point.device_id
    """


POINT_LEDGER = _point_ledger_sql("=", "machine.id", "source.id::VARCHAR AS source_id,")

POINT_LEDGER_CUSTOM_VIEW = f"""
SELECT site_id, equipment_name AS machine, tag_name AS caption, point_id AS point_no, workshop,
       source_device_name AS feed
FROM ({POINT_LEDGER})
"""

POINT_LEDGER_SITE_EXPORT = f"""
SELECT site_id,
       concat(export_dir, '/point_ledger_', site_id, '_', site_name, '_20250309084000') AS export_name,
       exported.* EXCLUDE (site_id)
FROM (
    SELECT site_id, nullif(COLUMNS(* EXCLUDE (site_id)), '')
    FROM ({_point_ledger_sql("IS NOT DISTINCT FROM", "point.device_id", "")})
) exported JOIN sites USING (site_id)
WHERE export_dir != ''
"""

POINT_SNAPSHOT_PUBLISH = f"""
SELECT site_name, substring(site_id || '_' || site_name, 1, 31) AS section_label,
       exported.* EXCLUDE (site_id, export_name)
FROM ({POINT_LEDGER_SITE_EXPORT}) exported JOIN sites USING (site_id)
"""

CALC_SNAPSHOT_PUBLISH = f"""
SELECT '20250309084000' AS run_stamp, ledger.* EXCLUDE (site_id), {short_name_sql("site_name")} AS source_site
FROM ({CALC_LEDGER}) ledger JOIN sites USING (site_id)
"""

EQUIPMENT_MASTER = """
SELECT * EXCLUDE (site_id) REPLACE (id::VARCHAR AS id) FROM equipment SEMI JOIN sites USING (site_id)
"""


def _site_row_counts_sql(stage: int, dataset: str, relation: str) -> str:
    return f"""
    SELECT {stage} AS stage, '{dataset}' AS dataset, s.site_id, count(r.site_id) AS row_count
    FROM sites s LEFT JOIN {relation} r ON r.site_id = s.site_id GROUP BY ALL
    """


FULL_REFRESH = " UNION ALL ".join(
    [
        *[_site_row_counts_sql(1, table, table) for table in SITE_TABLES],
        "SELECT 2, 'business_attributes', NULL, count(*) FROM business_attributes",
        "SELECT 2, 'workshop_codes', NULL, count(*) FROM workshop_codes",
        "SELECT 2, 'sites', NULL, count(*) FROM sites",
        _site_row_counts_sql(3, "calc_ledger", f"({CALC_LEDGER})"),
        _site_row_counts_sql(4, "point_ledger", f"({POINT_LEDGER})"),
        _site_row_counts_sql(
            4, "point_ledger_site_export", f"({POINT_LEDGER_SITE_EXPORT})"
        ),
        _site_row_counts_sql(
            4, "point_snapshot_publish", f"({POINT_LEDGER_SITE_EXPORT})"
        ),
        _site_row_counts_sql(5, "calc_snapshot_publish", f"({CALC_LEDGER})"),
        f"SELECT 6, 'equipment_master', NULL, count(*) FROM ({EQUIPMENT_MASTER})",
    ]
)

DAILY_REFRESH_AND_AUDIT = f"""
WITH {ARCHIVE_CTES},
today AS (SELECT {SELECT_FILLED_KEY} FROM (SELECT {SELECT_BLANKS_AS_NULL} FROM ({CALC_SNAPSHOT_PUBLISH}))),
yesterday AS (
    SELECT * FROM keyed WHERE snapshot_ts = (
        SELECT snapshot_ts FROM times WHERE snapshot_ts < TIMESTAMP '2025-03-09 08:40:00'
        ORDER BY abs(epoch_us(snapshot_ts) - epoch_us(TIMESTAMP '2025-03-08 08:40:00')), snapshot_ts DESC
        LIMIT 1
    )
)
SELECT * FROM {changelog_sql("(FROM yesterday)", "(FROM today)")}
WHERE EXISTS (FROM yesterday) AND EXISTS (FROM today)
"""
