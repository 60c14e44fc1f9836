"""Streaming jobs that track rules and their editors from late, duplicate and out-of-order rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, window

from meterbook.functions.times import parse_time
from meterbook.jobs.warehouse import Warehouse
from meterbook.operators.casting import replace_blanks_with_null
from meterbook.operators.sessions import merge_sessions
from meterbook.plans.archive import RULE_KEY, select_keyed_rows
from meterbook.streaming.base import MicroBatchJob

_STATE_FIELDS = ("aggregation_name", "description", "updater", "update_time")

# A rule's latest row is the one that sorts highest by these columns, in this order.
_PRECEDENCE = ("last_seen", "update_time", "aggregation_name", "updater", "description")


class RuleStateStream(MicroBatchJob):
    """Maintains the latest known state of each rule from incoming snapshot rows.

    The merge uses only min and max aggregates, so it is idempotent and independent of arrival order.
    """

    name = "rule_states"
    columns = ("snapshot_ts", *RULE_KEY, *_STATE_FIELDS)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.rules = self._state("rules", self._latest)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's rules into the state."""
        rules_df = select_keyed_rows(batch_df, RULE_KEY, _STATE_FIELDS).selectExpr(
            *RULE_KEY,
            *_STATE_FIELDS,
            "snapshot_ts AS first_seen",
            "snapshot_ts AS last_seen",
        )
        self.rules.add(rules_df, batch_id)

    def read(self) -> DataFrame:
        """Return one row per rule ever seen, with its latest values, ``first_seen`` and ``last_seen``."""
        return self.rules.read()

    def _latest(self, rules_df: DataFrame) -> DataFrame:
        merged_df = rules_df.groupBy(*RULE_KEY).agg(
            F.max(struct(*_PRECEDENCE)).alias("latest"),
            F.min("first_seen").alias("first_seen"),
        )
        value_cols = [f"latest.{name}" for name in _STATE_FIELDS]
        return merged_df.select(
            *RULE_KEY, *value_cols, "first_seen", "latest.last_seen"
        )


class EditActivityStream(MicroBatchJob):
    """Counts rule edits per site and hour, deduplicating edits that repeat across snapshot rows."""

    name = "edit_activity"
    columns = (*RULE_KEY, "update_time")

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.edits = self._state("edits", lambda edits_df: edits_df.distinct())

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch to the set of distinct edits."""
        self.edits.add(
            replace_blanks_with_null(batch_df.select(*self.columns)).dropna(), batch_id
        )

    def read(self) -> DataFrame:
        """Return the edit count and first and last edit times per site and non-empty hourly tumbling window."""
        hourly_df = (
            self.edits.read()
            .withColumn("edited_at", parse_time(col("update_time")))
            .groupBy("source_site", window("edited_at", "1 hour"))
            .agg(
                count("*").alias("edit_count"),
                F.min("edited_at").alias("first_edit"),
                F.max("edited_at").alias("last_edit"),
            )
        )
        window_bounds = ["window.start AS window_start", "window.end AS window_end"]
        return hourly_df.selectExpr(
            "source_site", *window_bounds, *hourly_df.columns[2:]
        )


class EditorSessionStream(MicroBatchJob):
    """Sessionizes incoming ``rules`` rows by site and account. A late row can merge two sessions."""

    name = "editor_sessions"
    columns = ("site_id", "id", "updater", "update_time")

    def __init__(
        self, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(warehouse)
        self.gap = gap
        self.sessions = self._state("sessions", self._united)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Convert each update to a single-event session and merge it into the stored sessions."""
        updates_df = batch_df.filter(
            "update_time IS NOT NULL AND updater != ''"
        ).selectExpr(
            "site_id",
            "updater",
            "update_time AS session_start",
            "update_time AS session_end",
            "1 AS update_count",
            "id AS first_rule_id",
        )
        self.sessions.add(updates_df, batch_id)

    def read(self) -> DataFrame:
        """Return one row per session, with its start and end times, update count and lowest rule ID."""
        return self.sessions.read()

    def _united(self, sessions_df: DataFrame) -> DataFrame:
        aggregations = {"update_count": F.sum, "first_rule_id": F.min}
        return merge_sessions(
            sessions_df, ["site_id", "updater"], self.gap, aggregations
        )
