"""DuckDB SQL for the data quality checks on the current configuration."""

from meterbook.layout import EQUIPMENT_COLUMNS, POINT_COLUMNS, SITE_TABLES
from meterbook.queries.ledgers_sql import LEDGER_JOINS
from meterbook.queries.shared_sql import plain

_ROW_REF_COLUMNS = {"rule_points": "tag_id", "services": "agg_relation_id"}

WIDTH_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, site_id, row_ref, column_name, char_count::INT AS char_count,
           char_count > 255 AS over_ledger_limit
    FROM (
        SELECT site_id, {_ROW_REF_COLUMNS.get(table, "id")} AS row_ref, length(COLUMNS(* EXCLUDE (site_id))::VARCHAR)
        FROM {table}
    ) UNPIVOT (char_count FOR column_name IN (COLUMNS(* EXCLUDE (site_id, row_ref))))
    WHERE char_count > 200 AND column_name != 'tag_desc'
    """ for table in SITE_TABLES)

DANGLING_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT site_id, '{table}.{foreign_key}' AS ref_column, {foreign_key} AS missing_id, count(*) AS row_count
    FROM {table} r
    WHERE {foreign_key} IS NOT NULL AND NOT EXISTS (FROM {parent_table} t WHERE t.site_id = r.site_id AND t.id = r.{foreign_key})
    GROUP BY ALL
    """
    for table, foreign_key, parent_table in (
        ("rule_points", "tag_id", "points"),
        ("rule_points", "aggregation_relation_id", "rules"),
        ("services", "agg_relation_id", "rules"),
        ("services", "interface_id", "interfaces"),
        ("points", "equipment_id", "equipment"),
        ("points", "device_id", "data_sources"),
    )
)

UNUSED_CONFIGURATION = " UNION ALL ".join(
    f"""
    SELECT DISTINCT site_id, '{finding}' AS finding, id AS entity_id FROM {table} t
    WHERE id IS NOT NULL AND NOT EXISTS (FROM {child_table} u WHERE u.site_id = t.site_id AND u.{foreign_key} = t.id)
    """
    for finding, table, child_table, foreign_key in (
        ("point_without_rule", "points", "rule_points", "tag_id"),
        ("rule_without_points", "rules", "rule_points", "aggregation_relation_id"),
        (
            "rule_without_service",
            "rules",
            "(FROM services WHERE is_enable)",
            "agg_relation_id",
        ),
        ("interface_without_service", "interfaces", "services", "interface_id"),
        ("equipment_without_points", "equipment", "points", "equipment_id"),
        ("source_without_points", "data_sources", "points", "device_id"),
    )
)

_VALUE_COLUMNS = {
    "points": (*POINT_COLUMNS[:5], "device_id", *POINT_COLUMNS[5:]),
    "rules": """
        aggregation_name aggregation_code business_code application_agency business_attribute
        aggregation_dimension datasource_num equipment_num tag_num description creator updater
        create_time update_time
    """.split(),
    "interfaces": """
        interface_name interface_code interface_type interface_url service_type interface_topic
    """.split(),
    "equipment": EQUIPMENT_COLUMNS,
    "data_sources": ("device_name",),
}


def _duplicate_ids_sql(table: str) -> str:
    conflict_exprs = ", ".join(
        f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
        for name in _VALUE_COLUMNS[table]
    )
    return f"""
    SELECT '{table}' AS table_name, site_id, id, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
           nullif(concat_ws(',', {conflict_exprs}), '') AS differing_columns
    FROM {table} t WHERE id IS NOT NULL GROUP BY site_id, id HAVING count(*) > 1
    """


REPEATED_SOURCE_IDS = " UNION ALL ".join(map(_duplicate_ids_sql, _VALUE_COLUMNS))

RULE_COUNT_RECONCILIATION = """
WITH actual AS (
    SELECT l.site_id, aggregation_relation_id AS id, count(DISTINCT tag_id) AS tags,
           count(DISTINCT equipment_id) AS machines, count(DISTINCT device_id) AS sources
    FROM rule_points l LEFT JOIN points p ON p.site_id = l.site_id AND p.id = l.tag_id
    GROUP BY l.site_id, aggregation_relation_id
)
SELECT site_id, id AS rule_id, tag_num, equipment_num, datasource_num, coalesce(tags, 0) AS actual_tags,
       coalesce(machines, 0) AS actual_equipment, coalesce(sources, 0) AS actual_sources,
       CASE WHEN tag_num != actual_tags OR equipment_num != actual_equipment
                 OR datasource_num != actual_sources THEN 'mismatch'
            WHEN tag_num IS NULL OR equipment_num IS NULL OR datasource_num IS NULL THEN 'undeclared'
            ELSE 'ok' END AS status
FROM rules LEFT JOIN actual USING (site_id, id)
"""

LEDGER_FANOUT = f"""
SELECT l.site_id, l.rule_id, link_rows, distinct_points, ledger_rows, ledger_rows / link_rows AS fanout,
       ledger_rows / sum(ledger_rows) OVER (PARTITION BY l.site_id) AS site_share
FROM (
    SELECT site_id, aggregation_relation_id AS rule_id, count(*) AS link_rows,
           count(DISTINCT tag_id) AS distinct_points
    FROM rule_points GROUP BY ALL
) l
JOIN (
    SELECT link.site_id, aggregation_relation_id AS rule_id, count(*) AS ledger_rows {LEDGER_JOINS} GROUP BY ALL
) r ON r.site_id = l.site_id AND r.rule_id IS NOT DISTINCT FROM l.rule_id
"""

DICTIONARY_GAPS = f"""
SELECT * FROM (
    SELECT 'business_attributes' AS dictionary_name, site_id, NULL::VARCHAR AS base_name, spelling,
           (SELECT count(*) FROM business_attributes WHERE {plain("name")} = {plain("spelling")}) AS match_count,
           row_count
    FROM (SELECT site_id, business_attribute AS spelling, count(*) AS row_count FROM rules GROUP BY ALL)
    UNION ALL
    SELECT 'workshop_codes', site_id, base_name, workshop,
           (SELECT count(*) FROM workshop_codes w
            WHERE {plain("w.base_name")} = {plain("e.base_name")}
              AND {plain("w.workshop")} = {plain("e.workshop")}),
           row_count
    FROM (SELECT site_id, base_name, workshop, count(*) AS row_count FROM equipment GROUP BY ALL) e
)
WHERE match_count != 1
"""

ATTRIBUTE_NAME_REPAIRS = f"""
WITH uses AS (
    SELECT 'rules' AS table_name, site_id, id, business_attribute FROM rules
    UNION ALL SELECT 'points', site_id, id, business_attribute FROM points
),
mistyped AS (
    SELECT DISTINCT business_attribute FROM uses WHERE business_attribute != ''
    AND NOT EXISTS (FROM business_attributes WHERE {plain("name")} = {plain("business_attribute")})
),
-- levenshtein counts bytes, so each pair's characters are first renamed to single bytes.
pairs AS (
    SELECT business_attribute, name, string_split({plain("business_attribute")}, '') AS typed,
           string_split({plain("name")}, '') AS meant
    FROM mistyped, business_attributes WHERE name != ''
),
repairs AS (
    SELECT business_attribute, name AS suggested_name,
           levenshtein(
               array_to_string([chr(33 + coalesce(list_position(meant, c), 0)) FOR c IN typed], ''),
               array_to_string([chr(33 + list_position(meant, c)) FOR c IN meant], '')
           )::INT AS edit_distance
    FROM pairs WHERE edit_distance <= 2 AND edit_distance < length(name)
    QUALIFY row_number() OVER (PARTITION BY business_attribute ORDER BY edit_distance, name) = 1
)
SELECT * FROM uses JOIN repairs USING (business_attribute)
"""

ATTRIBUTE_MISMATCHES = f"""
SELECT DISTINCT l.site_id, r.id AS rule_id, tag_id, r.business_attribute AS rule_attribute,
       p.business_attribute AS point_attribute
FROM rule_points l
JOIN rules r ON r.site_id = l.site_id AND r.id = l.aggregation_relation_id
JOIN points p ON p.site_id = l.site_id AND p.id = l.tag_id
WHERE nullif(trim({plain("rule_attribute")}, ' '), '') != nullif(trim({plain("point_attribute")}, ' '), '')
"""

MISFILED_EQUIPMENT = f"""
SELECT site_id, id AS equipment_id, base_name,
       CASE WHEN coalesce(base_name, '') = '' THEN 'empty' WHEN other IS NOT NULL THEN 'other_site'
            ELSE 'unknown' END AS reason,
       CASE WHEN reason = 'other_site' THEN other END AS named_site_id,
       (SELECT count(*) FROM points p WHERE p.site_id = e.site_id AND p.equipment_id = e.id) AS point_rows
FROM (
    SELECT *, (SELECT min(s.site_id) FROM sites s WHERE {plain("s.site_name")} = {plain("base_name")}) AS other
    FROM equipment JOIN sites USING (site_id)
    WHERE {plain("base_name")} IS DISTINCT FROM {plain("site_name")}
) e
"""

RULE_DRIFT_BETWEEN_SITES = """
WITH settings AS (
    SELECT site_id, id AS rule_id, business_code,
           unnest(['business_attribute', 'aggregation_dimension', 'application_agency']) AS field,
           unnest([nullif(business_attribute, ''), nullif(aggregation_dimension, ''),
                   nullif(application_agency, '')]) AS site_value
    FROM rules WHERE business_code IN (
        SELECT business_code FROM rules WHERE business_code != ''
        GROUP BY business_code HAVING count(DISTINCT site_id) >= 3
    )
),
usual AS (
    SELECT business_code, field, site_value AS usual_value, count(DISTINCT site_id) AS usual_sites
    FROM settings WHERE site_value IS NOT NULL GROUP BY business_code, field, site_value
    QUALIFY row_number() OVER (PARTITION BY business_code, field ORDER BY usual_sites DESC, usual_value) = 1
)
SELECT DISTINCT * FROM settings JOIN usual USING (business_code, field)
WHERE site_value IS DISTINCT FROM usual_value
"""

RULES_MISSING_AT_SITES = """
SELECT s.site_id, common.*
FROM sites s, (
    SELECT business_code, count(DISTINCT site_id) AS site_count, min(aggregation_name) AS example_name
    FROM rules SEMI JOIN sites USING (site_id) WHERE business_code != '' GROUP BY ALL HAVING site_count >= 4
) common
WHERE NOT EXISTS (FROM rules r WHERE r.site_id = s.site_id AND r.business_code = common.business_code)
"""

MISSING_STANDARD_METERS = f"""
WITH machines AS (
    SELECT site_id, id AS equipment_id, max(equipment_type) AS equipment_type
    FROM equipment WHERE id IS NOT NULL AND equipment_type != '' GROUP BY site_id, id
),
media AS (
    SELECT DISTINCT site_id, equipment_id, trim({plain("business_attribute")}, ' ') AS medium
    FROM points WHERE medium != ''
),
standard AS (
    SELECT equipment_type, medium, type_machines, count(*) AS metered_machines
    FROM (SELECT *, count(*) OVER (PARTITION BY equipment_type) AS type_machines FROM machines)
    JOIN media USING (site_id, equipment_id)
    GROUP BY ALL HAVING 4 * metered_machines >= 3 * type_machines
)
SELECT site_id, equipment_id, medium, equipment_type, type_machines, metered_machines
FROM machines JOIN standard USING (equipment_type) ANTI JOIN media USING (site_id, equipment_id, medium)
"""
