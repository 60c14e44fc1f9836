"""SQL fragments and builders shared by the DuckDB queries."""

from collections.abc import Sequence

from meterbook.layout import AUDIT_KEY, SUMMARY_COLUMNS

AUDIT_KEY_SQL = ", ".join(AUDIT_KEY)
NON_KEY_COLUMNS = [name for name in SUMMARY_COLUMNS if name not in AUDIT_KEY]
SELECT_BLANKS_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}" for name in SUMMARY_COLUMNS
)
SELECT_FILLED_KEY = (
    "* REPLACE (" + ", ".join(f"coalesce({k}, '未知') AS {k}" for k in AUDIT_KEY) + ")"
)

# "archive" converts empty strings to null; "keyed" also fills null audit key columns with a placeholder.
ARCHIVE_CTES = f"""
archive AS (SELECT snapshot_ts, {SELECT_BLANKS_AS_NULL} FROM ledger_snapshots),
keyed AS (SELECT {SELECT_FILLED_KEY} FROM archive),
times AS (SELECT DISTINCT snapshot_ts FROM ledger_snapshots),
calendar AS (
    SELECT *, row_number() OVER w AS run_no, lag(snapshot_ts) OVER w AS previous_ts,
           lead(snapshot_ts) OVER w AS next_ts
    FROM (SELECT DISTINCT source_site, snapshot_ts FROM ledger_snapshots)
    WINDOW w AS (PARTITION BY source_site ORDER BY snapshot_ts)
),
baselines AS (
    SELECT n.snapshot_ts AS new_ts, o.snapshot_ts AS old_ts
    FROM times n JOIN times o ON o.snapshot_ts < n.snapshot_ts
    QUALIFY row_number() OVER (
        PARTITION BY new_ts
        ORDER BY abs(epoch_us(old_ts) - epoch_us(new_ts::DATE - 1 + TIME '08:40')), old_ts DESC
    ) = 1
),
audited AS (SELECT * FROM baselines WHERE new_ts = (SELECT max(snapshot_ts) FROM times))
"""

LINKS_CTE = """
links AS (
    SELECT DISTINCT site_id, aggregation_relation_id AS rule_id, tag_id FROM rule_points
    WHERE aggregation_relation_id IS NOT NULL AND tag_id IS NOT NULL
)
"""


def plain(expr: str) -> str:
    """Return SQL that lowercases ``expr`` and strips its accents."""
    return f"lower(strip_accents({expr}))"


def short_name_sql(expr: str) -> str:
    """Return SQL that extracts the substring after the last underscore."""
    return f"string_split({expr}, '_')[-1]"


def format_timestamp_sql(expr: str) -> str:
    """Return SQL that formats a timestamp as a ledger timestamp string."""
    return f"replace(strftime({expr}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a ledger timestamp string, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?"
    is_canonical = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_canonical} THEN try_cast({expr} AS TIMESTAMP) END"


def side(table: str, version: str) -> str:
    """Return a subquery that filters ``archive`` or ``keyed`` to the ``old`` or ``new`` audited snapshot."""
    return f"(SELECT * EXCLUDE (snapshot_ts) FROM {table} WHERE snapshot_ts = (SELECT {version}_ts FROM audited))"


def entity_states_sql(key: str, fields: Sequence[str]) -> str:
    """Return a subquery with each field's maximum per entity and snapshot, joined to the site's snapshot calendar."""
    max_exprs = ", ".join(f"max({name}) AS {name}" for name in fields)
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key.split(", "))
    return f"""(
        SELECT * FROM (SELECT {key}, snapshot_ts, {max_exprs} FROM archive WHERE {key_not_null} GROUP BY ALL)
        JOIN calendar USING (source_site, snapshot_ts)
    )"""


def unpivot_fields_sql(
    fields: Sequence[str], old_alias: str = "o", new_alias: str = "n"
) -> str:
    """Return select expressions that unpivot ``fields`` into (field, old_value, new_value) rows."""
    field_names = ", ".join(f"'{name}'" for name in fields)
    old_cols, new_cols = (
        ", ".join(f"{alias}.{name}" for name in fields)
        for alias in (old_alias, new_alias)
    )
    return f"unnest([{field_names}]) AS field, unnest([{old_cols}]) AS old_value, unnest([{new_cols}]) AS new_value"


def changelog_sql(
    old_sql: str,
    new_sql: str,
    scope: Sequence[str] = (),
    fields: Sequence[str] = NON_KEY_COLUMNS,
    keys: Sequence[str] = AUDIT_KEY,
) -> str:
    """Return a subquery that diffs two relations into changelog entries within each ``scope`` group.

    Null keys must already be filled in both relations.
    """
    key = ", ".join([*scope, *keys])
    field_names = ", ".join(f"'{name}'" for name in fields)

    def value_sets_sql(table: str) -> str:
        return f"""(
            SELECT {key}, field, list(value ORDER BY value NULLS FIRST) AS members
            FROM (
                SELECT DISTINCT {key}, unnest([{field_names}]) AS field, unnest([{", ".join(fields)}]) AS value
                FROM {table}
            )
            GROUP BY ALL
            UNION ALL SELECT {key}, '_row_count', [count(*)::VARCHAR] FROM {table} GROUP BY {key}
        )"""

    def format_values_sql(list_expr: str) -> str:
        return f"CASE WHEN len({list_expr}) = 1 THEN {list_expr}[1] ELSE to_json({list_expr})::VARCHAR END"

    return f"""(
        WITH old_rows AS {old_sql}, new_rows AS {new_sql},
        signatures AS (
            SELECT {key}, updater, update_time FROM new_rows
            QUALIFY row_number() OVER (
                PARTITION BY {key} ORDER BY update_time DESC NULLS LAST, updater DESC NULLS LAST
            ) = 1
        )
        SELECT {key}, '修改' AS change_type, field, {format_values_sql("o.members")} AS old_value,
               {format_values_sql("n.members")} AS new_value, updater, update_time
        FROM {value_sets_sql("old_rows")} o JOIN {value_sets_sql("new_rows")} n USING ({key}, field)
        JOIN signatures USING ({key})
        WHERE to_json(o.members)::VARCHAR != to_json(n.members)::VARCHAR
        UNION ALL
        SELECT {key}, '新增', NULL, NULL, NULL, updater, update_time
        FROM new_rows ANTI JOIN old_rows USING ({key})
        UNION ALL
        SELECT {key}, '删除', NULL, NULL, NULL, updater, update_time
        FROM old_rows ANTI JOIN new_rows USING ({key})
    )"""
