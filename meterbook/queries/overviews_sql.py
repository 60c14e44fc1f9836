"""DuckDB SQL equivalents of the search and overview queries over the current configuration."""

from meterbook.queries.ledgers_sql import POINT_LEDGER
from meterbook.queries.shared_sql import LINKS_CTE, plain

_SEARCHED_FIELDS = (
    "tag_name",
    "tag_desc",
    "equipment_name",
    "workshop",
    "source_device_name",
)


def _search_sql(text: str) -> str:
    def contains_sql(field: str, term: str) -> str:
        return f"contains({plain(field)}, {plain(repr(term))})"

    terms = text.split()
    hit_field_exprs = ", ".join(
        f"if({' OR '.join(contains_sql(f, term) for term in terms)}, '{f}', NULL)"
        for f in _SEARCHED_FIELDS
    )
    predicate = " AND ".join(
        f"({' OR '.join(contains_sql(f, term) for f in _SEARCHED_FIELDS)})"
        for term in terms
    )
    return f"""
    SELECT '{text}' AS search_text, site_id, point_id, tag_name, concat_ws(',', {hit_field_exprs}) AS hit_fields
    FROM ({POINT_LEDGER}) WHERE {predicate}
    """


LEDGER_SEARCH = " UNION ALL ".join(
    map(_search_sql, ("ETUVE temperature", "plc 电能", "relevé sechage"))
)

COLUMN_WIDTH_PROFILE = f"""
SELECT *, least(greatest(max_len, length(column_name)) + 2, 50)::INT AS width
FROM (
    SELECT site_id, coalesce(max(length(COLUMNS(* EXCLUDE (site_id)))), 0)::INT
    FROM (SELECT * FROM (SELECT site_id FROM sites) LEFT JOIN ({POINT_LEDGER}) USING (site_id))
    GROUP BY site_id
) UNPIVOT (max_len FOR column_name IN (COLUMNS(* EXCLUDE (site_id))))
"""

RULE_OVERVIEW = f"""
WITH {LINKS_CTE},
named AS (
    SELECT site_id, id AS rule_id, max(aggregation_name) AS aggregation_name
    FROM rules WHERE id IS NOT NULL GROUP BY site_id, id
),
placed AS (
    SELECT r.*, count(DISTINCT tag_id) AS point_count,
           string_agg(DISTINCT workshop, '|' ORDER BY workshop) AS workshops
    FROM named r
    LEFT JOIN links l ON l.site_id = r.site_id AND l.rule_id = r.rule_id
    LEFT JOIN points p ON p.site_id = r.site_id AND p.id = tag_id
    LEFT JOIN equipment e ON e.site_id = r.site_id AND e.id = p.equipment_id AND workshop != ''
    GROUP BY ALL
)
SELECT r.*, count(*) FILTER (statistics_type = 'hour') AS hour_services,
       count(*) FILTER (statistics_type = 'shift') AS shift_services,
       count(*) FILTER (statistics_type = 'day') AS day_services,
       count(*) FILTER (statistics_type = 'month') AS month_services,
       count(s.site_id) - count(*) FILTER (statistics_type IN ('hour', 'shift', 'day', 'month'))
           AS other_services
FROM placed r LEFT JOIN services s ON s.site_id = r.site_id AND agg_relation_id = rule_id AND is_enable
GROUP BY ALL
"""

PLANT_HIERARCHY_ROLLUP = f"""
SELECT (4 - bit_count(grouping(site_id, workshop, workshop_section, production_processes)))::INT AS tree_level,
       site_id, workshop, workshop_section, production_processes, count(*) AS ledger_rows,
       count(DISTINCT site_id || '/' || point_id) AS point_count,
       count(DISTINCT site_id || '/' || point_id) FILTER (verify_status = '1') AS verified_points,
       count(DISTINCT site_id || '/' || device_id) AS equipment_count
FROM ({POINT_LEDGER})
GROUP BY ROLLUP (site_id, workshop, workshop_section, production_processes) HAVING count(*) > 0
"""

MEDIUM_COVERAGE = f"""
WITH {LINKS_CTE},
served AS (
    SELECT l.* FROM links l JOIN services s ON s.site_id = l.site_id AND agg_relation_id = rule_id AND is_enable
),
flagged AS (
    SELECT site_id, coalesce(nullif(trim({plain("spelling")}, ' '), ''), '未知') AS medium,
           EXISTS (FROM links l WHERE l.site_id = p.site_id AND tag_id = id) AS is_linked,
           EXISTS (FROM served l WHERE l.site_id = p.site_id AND tag_id = id) AS is_served
    FROM (SELECT site_id, id, max(business_attribute) AS spelling FROM points WHERE id IS NOT NULL GROUP BY ALL) p
)
SELECT site_id, medium, count(*) AS point_count, count(*) FILTER (is_linked) AS linked_points,
       count(*) FILTER (is_served) AS served_points, served_points / point_count AS served_share
FROM flagged GROUP BY CUBE (site_id, medium) HAVING count(*) > 0
"""
