"""DuckDB SQL for the output of the streaming jobs after all available input is processed."""

from meterbook.queries.ledgers_sql import CALC_LEDGER
from meterbook.queries.shared_sql import (
    ARCHIVE_CTES,
    changelog_sql,
    parse_timestamp_sql,
)


def _pair_rows_sql(ts_column: str) -> str:
    return f"""(
        SELECT new_ts AS snapshot_ts, old_ts AS baseline_ts, k.* EXCLUDE (snapshot_ts)
        FROM baselines JOIN keyed k ON k.snapshot_ts = {ts_column}
    )"""


_PAIR_ENTRIES = changelog_sql(
    _pair_rows_sql("old_ts"),
    _pair_rows_sql("new_ts"),
    scope=["snapshot_ts", "baseline_ts"],
)

INCREMENTAL_CHANGELOG = f"WITH {ARCHIVE_CTES} SELECT * FROM {_PAIR_ENTRIES}"

STREAM_CALC_LEDGER = CALC_LEDGER

STREAM_RULE_UPSERT = f"""
WITH {ARCHIVE_CTES}
SELECT source_site, aggregation_code, aggregation_name, description, updater, update_time,
       min(snapshot_ts) OVER (PARTITION BY source_site, aggregation_code) AS first_seen,
       snapshot_ts AS last_seen
FROM archive WHERE source_site IS NOT NULL AND aggregation_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_site, aggregation_code
    ORDER BY snapshot_ts DESC, update_time DESC NULLS LAST, aggregation_name DESC NULLS LAST,
             updater DESC NULLS LAST, description DESC NULLS LAST
) = 1
"""

STREAM_EDIT_ACTIVITY = f"""
SELECT source_site, date_trunc('hour', edited_at) AS window_start,
       date_trunc('hour', edited_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS edit_count, min(edited_at) AS first_edit, max(edited_at) AS last_edit
FROM (
    SELECT DISTINCT source_site, aggregation_code, update_time, {parse_timestamp_sql("update_time")} AS edited_at
    FROM ledger_snapshots WHERE source_site != '' AND aggregation_code != ''
)
WHERE edited_at IS NOT NULL GROUP BY ALL
"""

STREAM_EDITOR_SESSIONS = """
WITH updates AS (
    SELECT *, update_time > lag(update_time) OVER (PARTITION BY site_id, updater ORDER BY update_time)
                            + INTERVAL 30 MINUTES AS after_pause
    FROM rules WHERE update_time IS NOT NULL AND updater != ''
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY site_id, updater ORDER BY update_time) AS sitting
    FROM updates
)
SELECT site_id, updater, min(update_time) AS session_start, max(update_time) AS session_end,
       count(*) AS update_count, min(id) AS first_rule_id
FROM numbered GROUP BY site_id, updater, sitting
"""

STREAM_VERIFICATION_ALERTS = f"""
WITH {ARCHIVE_CTES}
SELECT source_site, tag_id, snapshot_ts, lag(snapshot_ts) OVER w AS previous_ts, new_status, rule_count
FROM (
    SELECT source_site, tag_id, snapshot_ts, max(verify_status) AS new_status,
           count(DISTINCT aggregation_code) AS rule_count
    FROM archive WHERE source_site IS NOT NULL AND tag_id IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY source_site, tag_id ORDER BY snapshot_ts)
QUALIFY lag(new_status) OVER w = '1' AND new_status IS DISTINCT FROM '1'
"""
