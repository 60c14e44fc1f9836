"""DuckDB SQL queries for the relationships between rules, points, equipment, data sources and interfaces."""

from meterbook.queries.shared_sql import LINKS_CTE


def _intersections_sql(membership_table: str, item_column: str) -> str:
    """Build a subquery of ordered rule pairs per site that share an item, with set and intersection sizes."""
    return f"""(
        WITH sized AS (SELECT *, count(*) OVER (PARTITION BY site_id, rule_id) AS size FROM {membership_table})
        SELECT site_id, a.rule_id AS rule_a, b.rule_id AS rule_b, a.size AS points_a, b.size AS points_b,
               count(*) AS shared_points
        FROM sized a JOIN sized b USING (site_id, {item_column}) GROUP BY ALL
    )"""


IDENTICAL_RULES = f"""
WITH {LINKS_CTE}
SELECT site_id, rule_id, min(rule_id) OVER same AS first_rule_id, count(*) OVER same AS group_size,
       len(tags) AS point_count
FROM (SELECT site_id, rule_id, list(tag_id ORDER BY tag_id) AS tags FROM links GROUP BY ALL)
WINDOW same AS (PARTITION BY site_id, tags)
QUALIFY group_size > 1
"""

OVERLAPPING_RULES = f"""
WITH {LINKS_CTE}
SELECT *, shared_points / (points_a + points_b - shared_points) AS similarity,
       CASE WHEN similarity = 1 THEN 'equal' WHEN shared_points = points_a THEN 'a_in_b'
            WHEN shared_points = points_b THEN 'b_in_a' ELSE 'partial' END AS overlap_kind
FROM {_intersections_sql("links", "tag_id")}
WHERE rule_a < rule_b AND 3 * shared_points >= points_a + points_b
"""

APPROX_SIMILAR_RULES = f"""
WITH {LINKS_CTE},
metered AS (
    SELECT DISTINCT l.site_id, rule_id, equipment_id
    FROM links l JOIN points p ON p.site_id = l.site_id AND p.id = l.tag_id WHERE equipment_id IS NOT NULL
)
SELECT site_id, rule_a, rule_b, shared_points / (points_a + points_b - shared_points) AS similarity
FROM {_intersections_sql("metered", "equipment_id")}
WHERE rule_a < rule_b AND 8 * shared_points >= 3 * (points_a + points_b)
"""

RULE_NESTING_LEVELS = f"""
WITH RECURSIVE {LINKS_CTE},
inside AS (FROM {_intersections_sql("links", "tag_id")} WHERE shared_points = points_a AND points_a < points_b),
chains AS (
    SELECT site_id, rule_id, 0 AS depth FROM links
    UNION
    SELECT c.site_id, rule_b, depth + 1 FROM chains c JOIN inside i ON i.site_id = c.site_id AND rule_a = rule_id
)
SELECT *,
       (SELECT count(*) FROM inside i WHERE i.site_id = r.site_id AND rule_b = rule_id) AS contained_rules,
       (SELECT first(rule_b ORDER BY points_b, rule_b) FROM inside i
        WHERE i.site_id = r.site_id AND rule_a = rule_id) AS parent_rule_id,
       (SELECT max(depth) FROM chains c WHERE c.site_id = r.site_id AND c.rule_id = r.rule_id) AS nesting_level
FROM (SELECT site_id, rule_id, count(*) AS point_count FROM links GROUP BY ALL) r
"""

RULE_CLUSTERS = f"""
WITH RECURSIVE {LINKS_CTE},
neighbours AS {_intersections_sql("links", "tag_id")},
reached AS (
    SELECT site_id, rule_id, rule_id AS origin FROM links
    UNION
    SELECT r.site_id, rule_b, origin
    FROM reached r JOIN neighbours n ON n.site_id = r.site_id AND rule_a = rule_id WHERE origin < rule_b
),
clustered AS (SELECT site_id, rule_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
SELECT * FROM clustered JOIN (
    SELECT site_id, cluster_id, count(DISTINCT rule_id) AS cluster_rules, count(DISTINCT tag_id) AS cluster_points
    FROM clustered JOIN links USING (site_id, rule_id) GROUP BY ALL
) USING (site_id, cluster_id)
"""

FAULT_REVIEW_ORDER = f"""
WITH RECURSIVE {LINKS_CTE},
neighbours AS {_intersections_sql("links", "tag_id")},
reached(site_id, rule_id, hops, nearest_failed_point) USING KEY (site_id, rule_id) AS (
    SELECT l.site_id, rule_id, 1, min(tag_id)
    FROM links l JOIN points p ON p.site_id = l.site_id AND p.id = l.tag_id AND verify_status = 2
    GROUP BY l.site_id, rule_id
    UNION ALL
    SELECT r.site_id, rule_b, min(hops) + 1, min(nearest_failed_point)
    FROM reached r JOIN neighbours n ON n.site_id = r.site_id AND rule_a = rule_id
    WHERE NOT EXISTS (FROM recurring.reached seen WHERE seen.site_id = r.site_id AND seen.rule_id = rule_b)
    GROUP BY r.site_id, rule_b
)
SELECT * FROM (SELECT DISTINCT site_id, rule_id FROM links) LEFT JOIN reached USING (site_id, rule_id)
"""

EQUIPMENT_IDENTITY_GROUPS = r"""
WITH RECURSIVE records AS (
    SELECT [site_id, id] AS record, site_id,
           nullif(regexp_replace(lower(equipment_code), '[^\pL\pN]', '', 'g'), '') AS code,
           nullif(regexp_replace(lower(equipment_name), '[^\pL\pN]', '', 'g'), '') AS name
    FROM equipment WHERE id IS NOT NULL
),
ties AS (
    SELECT a.record, b.record AS other FROM records a JOIN records b USING (code)
    UNION SELECT a.record, b.record FROM records a JOIN records b USING (site_id, name)
),
reached AS (
    SELECT record AS origin, record FROM records
    UNION SELECT origin, other FROM reached JOIN ties USING (record)
)
SELECT origin[1] AS site_id, origin[2] AS equipment_id, min(record)[1] AS master_site_id,
       min(record)[2] AS master_equipment_id, count(*) AS group_size, count(DISTINCT record[1]) AS site_count
FROM reached GROUP BY origin
"""

SOURCE_OUTAGE_IMPACT = f"""
WITH {LINKS_CTE},
fed AS (SELECT site_id, device_id AS source_id, id AS tag_id, equipment_id FROM points WHERE id IS NOT NULL),
rules_fed AS (
    SELECT site_id, source_id, rule_id, count(DISTINCT tag_id) = any_value(size) AS is_blind
    FROM (SELECT *, count(*) OVER (PARTITION BY site_id, rule_id) AS size FROM links)
    JOIN fed USING (site_id, tag_id) GROUP BY ALL
)
SELECT site_id, source_id, count(DISTINCT tag_id) AS point_count,
       count(DISTINCT equipment_id) AS equipment_count, count(DISTINCT rule_id) AS rule_count,
       count(DISTINCT rule_id) FILTER (is_blind) AS blind_rules, count(DISTINCT interface_id) AS interface_count
FROM (SELECT DISTINCT site_id, id AS source_id FROM data_sources WHERE id IS NOT NULL)
LEFT JOIN fed USING (site_id, source_id)
LEFT JOIN links USING (site_id, tag_id)
LEFT JOIN rules_fed USING (site_id, source_id, rule_id)
LEFT JOIN (SELECT site_id, agg_relation_id AS rule_id, interface_id FROM services WHERE is_enable)
USING (site_id, rule_id)
GROUP BY ALL
"""

INTERFACE_LINEAGE = f"""
WITH {LINKS_CTE},
paths AS (
    SELECT * FROM (SELECT DISTINCT site_id, id AS interface_id FROM interfaces WHERE id IS NOT NULL)
    LEFT JOIN (SELECT site_id, agg_relation_id AS rule_id, interface_id FROM services WHERE is_enable)
    USING (site_id, interface_id)
    LEFT JOIN links USING (site_id, rule_id)
    LEFT JOIN (SELECT site_id, id AS tag_id, id AS found, device_id, verify_status FROM points)
    USING (site_id, tag_id)
),
main_sources AS (
    SELECT site_id, interface_id, first(device_id ORDER BY size DESC, device_id) AS main_source_id
    FROM (
        SELECT site_id, interface_id, device_id, count(DISTINCT tag_id) AS size
        FROM paths WHERE device_id IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT * FROM (
    SELECT site_id, interface_id, count(DISTINCT rule_id) AS rule_count, count(DISTINCT tag_id) AS point_count,
           count(DISTINCT tag_id) - count(DISTINCT found) AS missing_points,
           count(DISTINCT found) - count(DISTINCT found) FILTER (verify_status = 1) AS unverified_points,
           count(DISTINCT device_id) AS source_count
    FROM paths GROUP BY ALL
) LEFT JOIN main_sources USING (site_id, interface_id)
"""

DOUBLE_COUNTED_POINTS = f"""
WITH {LINKS_CTE}
SELECT l.site_id, interface_id, statistics_type, tag_id, count(DISTINCT rule_id) AS rule_count,
       min(rule_id) AS first_rule_id, max(rule_id) AS last_rule_id
FROM services s JOIN links l ON l.site_id = s.site_id AND rule_id = agg_relation_id
WHERE is_enable AND statistics_mode = 'sum' AND interface_id IS NOT NULL AND statistics_type IS NOT NULL
GROUP BY ALL HAVING rule_count > 1
"""
