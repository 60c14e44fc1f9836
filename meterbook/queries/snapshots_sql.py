"""DuckDB SQL for the snapshot catalog and archive checks."""

from meterbook.layout import LEDGER_COLUMNS, SUMMARY_COLUMNS
from meterbook.queries.shared_sql import (
    ARCHIVE_CTES,
    AUDIT_KEY_SQL,
    NON_KEY_COLUMNS,
    short_name_sql,
    parse_timestamp_sql,
)

_FORMATTED_TIMESTAMP = (
    r"regexp_replace(stamp, '(....)(..)(..)(..)(..)(..)', '\1-\2-\3 \4:\5:\6')"
)

SNAPSHOT_CATALOG = rf"""
SELECT *, snapshot_ts IS NOT NULL AS usable,
       CASE WHEN usable THEN
           row_number() OVER (PARTITION BY ledger ORDER BY snapshot_ts DESC NULLS LAST, file_name)
       END::INT AS recency
FROM (
    SELECT file_name, ledger, {parse_timestamp_sql(_FORMATTED_TIMESTAMP)} AS snapshot_ts
    FROM (
        SELECT file_name, regexp_extract(file_name, '^(calc_ledger|point_ledger)_', 1) AS ledger,
               regexp_extract(file_name, '(\d{{14}})\.xlsx$', 1) AS stamp
        FROM snapshot_files WHERE ends_with(file_name, '.xlsx')
    )
    WHERE ledger != ''
)
"""

SNAPSHOT_BASELINES = f"""
WITH files AS (
    SELECT *, snapshot_ts::DATE - 1 + TIME '08:40' AS target_ts FROM ({SNAPSHOT_CATALOG}) WHERE usable
)
SELECT f.file_name, f.ledger, f.snapshot_ts, f.recency = 1 AS is_newest, f.target_ts,
       b.file_name AS baseline_file, b.snapshot_ts AS baseline_ts,
       abs(date_diff('second', b.snapshot_ts, f.target_ts)) AS distance_seconds
FROM files f LEFT JOIN files b ON b.ledger = f.ledger AND b.recency > f.recency
QUALIFY row_number() OVER (PARTITION BY f.file_name ORDER BY distance_seconds, b.recency) = 1
"""

LEDGER_AS_OF = """
SELECT * FROM ledger_snapshots WHERE snapshot_ts <= TIMESTAMP '2025-03-07 08:40:00'
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY source_site)
"""

LEDGER_PREVIEW = """
SELECT source_site,
       row_number() OVER (
           PARTITION BY source_site ORDER BY aggregation_name, tag_id, tag_name, service_code
       )::INT AS preview_no,
       aggregation_name, tag_id, tag_name, service_code
FROM ledger_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM ledger_snapshots)
QUALIFY preview_no <= 3
"""

LEDGER_REPORT_EXPORT = f"""
WITH {ARCHIVE_CTES}
SELECT row_number() OVER (
           ORDER BY site_rank NULLS LAST, source_site NULLS FIRST, aggregation_name NULLS FIRST,
                    tag_id NULLS FIRST, service_code NULLS FIRST, description NULLS FIRST
       ) AS line_no,
       source_site, aggregation_name, tag_id, service_code, description
FROM archive
LEFT JOIN (
    SELECT {short_name_sql("site_name")} AS source_site, min(site_id) AS site_rank FROM sites GROUP BY ALL
) USING (source_site)
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM times)
"""


def _parse_integer_sql(column: str, sql_type: str) -> str:
    return rf"CASE WHEN regexp_full_match(s.{column}, '-?\d+') THEN try_cast(s.{column} AS {sql_type}) END"


_TYPED_VALUES = {
    "tag_id": _parse_integer_sql("tag_id", "BIGINT"),
    "equipment_id": _parse_integer_sql("equipment_id", "BIGINT"),
    "verify_status": _parse_integer_sql("verify_status", "SMALLINT"),
    "is_enable": "CASE s.is_enable WHEN '1' THEN true WHEN '0' THEN false END",
    "datasource_num": _parse_integer_sql("datasource_num", "INT"),
    "equipment_num": _parse_integer_sql("equipment_num", "INT"),
    "tag_num": _parse_integer_sql("tag_num", "INT"),
    "create_time": parse_timestamp_sql("s.create_time"),
    "update_time": parse_timestamp_sql("s.update_time"),
}
_TYPED_COLUMNS_SQL = ", ".join(
    f"{expr} AS {name}" for name, expr in _TYPED_VALUES.items()
)
_PARSE_FAILURES_SQL = ", ".join(
    f"CASE WHEN s.{name} != '' AND {expr} IS NULL THEN '{name}' END"
    for name, expr in _TYPED_VALUES.items()
)

LEDGER_TYPED_LOAD = f"""
SELECT snapshot_ts, source_site, aggregation_code, {_TYPED_COLUMNS_SQL},
       nullif(concat_ws(',', {_PARSE_FAILURES_SQL}), '') AS bad_columns
FROM ledger_snapshots s
"""

_CONTENT_COLUMNS_SQL = ", ".join(SUMMARY_COLUMNS)

SNAPSHOT_DELTA_STORE = f"""
WITH {ARCHIVE_CTES},
steps AS (SELECT snapshot_ts, lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts FROM times)
SELECT snapshot_ts, {_CONTENT_COLUMNS_SQL}, sum(sign)::BIGINT AS copies_change
FROM (
    SELECT snapshot_ts, {_CONTENT_COLUMNS_SQL}, 1 AS sign FROM ledger_snapshots
    UNION ALL
    SELECT next_ts, {_CONTENT_COLUMNS_SQL}, -1 FROM ledger_snapshots JOIN steps USING (snapshot_ts)
    WHERE next_ts IS NOT NULL
)
GROUP BY ALL HAVING copies_change != 0
"""

DUPLICATE_DIFF_KEYS = f"""
WITH {ARCHIVE_CTES}
SELECT snapshot_ts, {AUDIT_KEY_SQL}, count(*) AS row_count,
       count(DISTINCT to_json([{", ".join(NON_KEY_COLUMNS)}])::VARCHAR) AS distinct_rows,
       count(DISTINCT source_site) AS site_count, count(DISTINCT aggregation_code) AS rule_count,
       count(DISTINCT service_code) AS service_count
FROM keyed GROUP BY ALL HAVING row_count > 1
"""

SNAPSHOT_KEY_OVERLAP = f"""
WITH {ARCHIVE_CTES},
keys AS (SELECT DISTINCT snapshot_ts, {AUDIT_KEY_SQL} FROM keyed),
sizes AS (SELECT snapshot_ts, count(*) AS size FROM keys GROUP BY ALL),
shared AS (
    SELECT o.snapshot_ts AS old_ts, n.snapshot_ts AS new_ts, count(*) AS size
    FROM keys o JOIN keys n USING ({AUDIT_KEY_SQL}) GROUP BY ALL
)
SELECT o.snapshot_ts AS old_ts, n.snapshot_ts AS new_ts, coalesce(shared.size, 0) AS shared_keys,
       o.size - shared_keys AS old_only_keys, n.size - shared_keys AS new_only_keys
FROM sizes o JOIN sizes n ON o.snapshot_ts < n.snapshot_ts
LEFT JOIN shared ON shared.old_ts = o.snapshot_ts AND shared.new_ts = n.snapshot_ts
"""

SNAPSHOT_VOLUME_ALERTS = """
WITH counts AS (SELECT snapshot_ts, source_site, count(*) AS size FROM ledger_snapshots GROUP BY ALL)
SELECT *,
       CASE WHEN row_count = 0 THEN 'missing' WHEN previous_rows IS NULL THEN 'first'
            WHEN 5 * row_count < 4 * previous_rows THEN 'shrunk'
            WHEN 5 * row_count > 6 * previous_rows THEN 'grown' ELSE 'ok' END AS status
FROM (
    SELECT t.snapshot_ts, source_site,
           coalesce(max(size) FILTER (c.snapshot_ts = t.snapshot_ts), 0) AS row_count,
           arg_max(size, c.snapshot_ts) FILTER (c.snapshot_ts < t.snapshot_ts) AS previous_rows
    FROM (SELECT DISTINCT snapshot_ts FROM counts) t, counts c
    GROUP BY ALL
)
"""

LEDGER_COMPLETENESS = " UNION ALL ".join(f"""
    SELECT snapshot_ts, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
           count(DISTINCT {name}) FILTER (trim({name}, ' ') != '') AS distinct_values,
           (row_count - null_count - blank_count) / row_count AS fill_rate
    FROM ledger_snapshots GROUP BY snapshot_ts
    """ for name in LEDGER_COLUMNS)

APPROX_DOMINANT_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS column_value, count(*) AS approx_rows,
           (SELECT count(*) FROM ledger_snapshots) AS total_rows
    FROM ledger_snapshots WHERE {name} != '' GROUP BY {name} HAVING 100 * approx_rows >= total_rows
    """ for name in ("aggregation_code", "interface_code", "device_name", "updater"))

SNAPSHOT_RETENTION = """
SELECT snapshot_ts, source_site,
       CASE WHEN snapshot_ts::DATE = max(snapshot_ts::DATE) OVER () THEN 'recent'
            WHEN row_number() OVER (
                PARTITION BY source_site, snapshot_ts::DATE
                ORDER BY abs(epoch_us(snapshot_ts) - epoch_us(snapshot_ts::DATE + TIME '08:40')), snapshot_ts DESC
            ) = 1 THEN 'morning'
            WHEN snapshot_ts = max(snapshot_ts) OVER (PARTITION BY source_site) THEN 'last_known'
            ELSE 'dropped' END AS outcome,
       row_count, if(outcome = 'dropped', 0, row_count) AS stored_rows
FROM (SELECT snapshot_ts, source_site, count(*) AS row_count FROM ledger_snapshots GROUP BY ALL)
"""
