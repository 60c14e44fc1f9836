"""DuckDB SQL equivalents of the change history queries over the full snapshot archive."""

from meterbook.queries.shared_sql import (
    ARCHIVE_CTES,
    NON_KEY_COLUMNS,
    changelog_sql,
    unpivot_fields_sql,
    entity_states_sql,
)

_RULE_KEY = "source_site, aggregation_code"
_LINK_KEY = "source_site, aggregation_code, tag_id"


def _run_rows_sql(ts_column: str) -> str:
    return f"""(
        SELECT c.snapshot_ts, c.previous_ts, k.* EXCLUDE (snapshot_ts)
        FROM calendar c JOIN keyed k ON k.source_site = c.source_site AND k.snapshot_ts = c.{ts_column}
        WHERE c.previous_ts IS NOT NULL
    )"""


_RUN_ENTRIES = changelog_sql(
    _run_rows_sql("previous_ts"),
    _run_rows_sql("snapshot_ts"),
    scope=["source_site", "snapshot_ts", "previous_ts"],
    fields=NON_KEY_COLUMNS[:-1],
)

CHANGELOG_BACKFILL = f"WITH {ARCHIVE_CTES} SELECT * FROM {_RUN_ENTRIES}"

CHANGES_BY_UPDATER = f"""
SELECT source_site, snapshot_ts::DATE AS change_date, updater,
       count(*) FILTER (change_type = '新增') AS added_rows,
       count(*) FILTER (change_type = '删除') AS removed_rows,
       count(*) FILTER (change_type = '修改') AS modified_fields,
       count(DISTINCT aggregation_name) AS rule_names, max(update_time) AS last_update_time
FROM ({CHANGELOG_BACKFILL}) GROUP BY ALL
"""

FIELD_CHURN = f"""
SELECT source_site, field, count(*) AS change_count,
       count(*) FILTER (old_value IS NULL) AS filled_count,
       count(*) FILTER (new_value IS NULL) AS cleared_count,
       count(*) FILTER (trim(lower(old_value), ' ') = trim(lower(new_value), ' ')) AS cosmetic_count,
       rank() OVER (PARTITION BY source_site ORDER BY count(*) DESC)::INT AS churn_rank
FROM ({CHANGELOG_BACKFILL}) WHERE change_type = '修改' AND field != '_row_count'
GROUP BY source_site, field
"""

MOST_CHANGED_RULES = f"""
SELECT source_site,
       row_number() OVER (PARTITION BY source_site ORDER BY count(*) DESC, aggregation_name)::INT AS place,
       aggregation_name, count(*) AS change_count, count(DISTINCT snapshot_ts) AS changed_runs,
       count(DISTINCT tag_id) AS changed_points
FROM ({CHANGELOG_BACKFILL}) WHERE aggregation_name != '未知'
GROUP BY source_site, aggregation_name
QUALIFY place <= 10
"""

_VERSIONED_FIELDS = ("aggregation_name", "tag_name", "equipment_id", "business_info1")

LINK_HISTORY = f"""
WITH {ARCHIVE_CTES},
islands AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY {_LINK_KEY}, {", ".join(_VERSIONED_FIELDS)} ORDER BY run_no) AS island
    FROM {entity_states_sql(_LINK_KEY, _VERSIONED_FIELDS)}
),
versions AS (
    SELECT {_LINK_KEY}, {", ".join(_VERSIONED_FIELDS)}, island, min(snapshot_ts) AS valid_from,
           last(next_ts ORDER BY run_no) AS valid_to
    FROM islands GROUP BY ALL
)
SELECT {_LINK_KEY}, row_number() OVER (PARTITION BY {_LINK_KEY} ORDER BY valid_from)::INT AS version_no,
       valid_from, valid_to, valid_to IS NULL AS is_current, {", ".join(_VERSIONED_FIELDS)}
FROM versions
"""

LINK_MASTER_MERGE = f"""
WITH {ARCHIVE_CTES},
appearances AS (
    SELECT *, to_json([aggregation_name, verify_status, business_info1])::VARCHAR AS state,
           lag(state) OVER (PARTITION BY {_LINK_KEY} ORDER BY run_no) AS earlier_state
    FROM {entity_states_sql(_LINK_KEY, ["aggregation_name", "verify_status", "business_info1"])}
)
SELECT {_LINK_KEY}, last(aggregation_name ORDER BY run_no) AS aggregation_name,
       last(verify_status ORDER BY run_no) AS verify_status,
       last(business_info1 ORDER BY run_no) AS business_info1,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       bool_and(next_ts IS NOT NULL) AS is_deleted, count(*) FILTER (state != earlier_state) AS update_count
FROM appearances GROUP BY {_LINK_KEY}
"""

RULE_RENAMES = f"""
WITH {ARCHIVE_CTES},
named AS {entity_states_sql(_RULE_KEY, ["aggregation_name"])},
members AS (SELECT DISTINCT {_LINK_KEY}, snapshot_ts FROM archive),
kept AS (
    SELECT {_RULE_KEY}, o.snapshot_ts AS previous_ts, n.snapshot_ts, count(*) AS size
    FROM members o JOIN members n USING ({_LINK_KEY}) GROUP BY ALL
),
renames AS (
    SELECT {_RULE_KEY}, n.snapshot_ts, n.previous_ts, o.aggregation_name AS old_name, n.aggregation_name AS new_name
    FROM named o JOIN named n USING ({_RULE_KEY})
    WHERE n.run_no = o.run_no + 1 AND old_name IS DISTINCT FROM new_name
)
SELECT renames.*, coalesce(size, 0) AS kept_points
FROM renames LEFT JOIN kept USING ({_RULE_KEY}, snapshot_ts, previous_ts)
"""

_EDITABLE_FIELDS = (
    "aggregation_name",
    "rule_attribute",
    "aggregation_dimension",
    "application_agency",
    "description",
)

UNSIGNED_RULE_CHANGES = f"""
WITH {ARCHIVE_CTES}, rule_states AS {entity_states_sql(_RULE_KEY, [*_EDITABLE_FIELDS, "update_time", "updater"])}
SELECT * FROM (
    SELECT {_RULE_KEY}, n.snapshot_ts, {unpivot_fields_sql(_EDITABLE_FIELDS)},
           if(o.update_time IS DISTINCT FROM n.update_time, 'earlier_time', 'same_time') AS reason, n.updater
    FROM rule_states o JOIN rule_states n USING ({_RULE_KEY})
    WHERE n.run_no = o.run_no + 1 AND coalesce(n.update_time, '') <= coalesce(o.update_time, '')
)
WHERE old_value IS DISTINCT FROM new_value
"""

_REVERTIBLE_FIELDS = (
    "aggregation_name",
    "equipment_id",
    "verify_status",
    "business_info1",
    "is_enable",
)
_REVERTED_FIELDS_SQL = " UNION ALL ".join(f"""
    SELECT {_LINK_KEY}, b.snapshot_ts, '{name}', c.snapshot_ts, a.{name}, b.{name}
    FROM link_states a JOIN link_states b USING ({_LINK_KEY}) JOIN link_states c USING ({_LINK_KEY})
    WHERE b.run_no = a.run_no + 1 AND c.run_no = a.run_no + 2
      AND a.{name} IS NOT DISTINCT FROM c.{name} AND a.{name} IS DISTINCT FROM b.{name}
    """ for name in _REVERTIBLE_FIELDS)

REVERTED_CHANGES = f"""
WITH {ARCHIVE_CTES}, link_states AS {entity_states_sql(_LINK_KEY, _REVERTIBLE_FIELDS)}
SELECT {_LINK_KEY}, changed_ts, '_presence' AS field, restored_ts, NULL::VARCHAR AS usual_value,
       NULL::VARCHAR AS interim_value
FROM (
    SELECT {_LINK_KEY}, a.run_no + 1 AS run_no, a.next_ts AS changed_ts, c.snapshot_ts AS restored_ts
    FROM link_states a JOIN link_states c USING ({_LINK_KEY}) WHERE c.run_no = a.run_no + 2
) ANTI JOIN link_states USING ({_LINK_KEY}, run_no)
UNION ALL {_REVERTED_FIELDS_SQL}
"""
