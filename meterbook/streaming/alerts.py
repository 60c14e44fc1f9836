"""Streaming alerts for points referenced by rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lit, struct, when

from meterbook.jobs.warehouse import Warehouse
from meterbook.operators.joins import spread_join
from meterbook.operators.unions import union_all
from meterbook.plans.archive import POINT_KEY, build_entity_states
from meterbook.plans.history import history_window
from meterbook.sources.scratch import materialize
from meterbook.streaming.base import MicroBatchJob

VERIFIED = "1"


class VerificationAlertStream(MicroBatchJob):
    """Emits an alert when a point that was verified at its previous appearance is no longer verified.

    Snapshots must arrive complete and in timestamp order; a batch may contain any number of them.
    A snapshot that is no newer than a point's last known status emits no alert for that point.
    """

    name = "verification_alerts"
    columns = ("snapshot_ts", *POINT_KEY, "verify_status", "aggregation_code")

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.statuses = self._state("last_status", _get_latest_status)
        self.alerts = self._table("alerts", "batch_id")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's alerts, then add its statuses to the state.

        If the job stops between the two writes, the replay recomputes the same alerts and overwrites them.
        """
        if self.statuses.has_absorbed(batch_id):
            return
        rule_count = count_distinct("aggregation_code").alias("rule_count")
        points_df = build_entity_states(
            batch_df, POINT_KEY, ["verify_status", "aggregation_code"], rule_count
        )
        points_df = materialize(points_df.drop("aggregation_code"))
        appearances = points_df
        if self.statuses.has_absorbed(0):
            appearances = union_all(
                [
                    points_df,
                    self.statuses.read(
                        lambda state_df: spread_join(
                            state_df, points_df, POINT_KEY, "left_semi"
                        )
                    ),
                ]
            )
        alerts_df = _find_lost_verifications(appearances)
        self.alerts.replace(
            alerts_df.withColumn("batch_id", lit(batch_id).cast("long")), [batch_id]
        )
        self.statuses.add(points_df.drop("rule_count"), batch_id)

    def read(self) -> DataFrame:
        """Return all alerts, with the point key, last verified time, new status and rule count."""
        return self.alerts.read().drop("batch_id")


def _find_lost_verifications(appearances: DataFrame) -> DataFrame:
    """Find verified-to-unverified transitions. Rows loaded from state have a null ``rule_count``."""
    point_window = history_window(POINT_KEY)
    state_ts = F.max(when(col("rule_count").isNull(), col("snapshot_ts")))
    return (
        appearances.withColumns(
            {
                "previous_ts": lag("snapshot_ts").over(point_window),
                "was_verified": lag("verify_status").over(point_window) == VERIFIED,
                "remembered_ts": state_ts.over(Window.partitionBy(*POINT_KEY)),
            }
        )
        .filter(
            "was_verified AND (remembered_ts IS NULL OR snapshot_ts > remembered_ts)"
        )
        .filter(~col("verify_status").eqNullSafe(VERIFIED))
        .selectExpr(
            *POINT_KEY,
            "snapshot_ts",
            "previous_ts",
            "verify_status AS new_status",
            "rule_count"
        )
    )


def _get_latest_status(appearances: DataFrame) -> DataFrame:
    latest = F.max(struct("snapshot_ts", "verify_status")).alias("latest")
    return appearances.groupBy(*POINT_KEY).agg(latest).select(*POINT_KEY, "latest.*")
