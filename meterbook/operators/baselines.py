"""Baseline selection: match each snapshot to the earlier one closest to the previous day's scheduled run."""

from collections.abc import Iterable
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_diff,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from meterbook.functions.times import abs_diff_seconds
from meterbook.operators.joins import spread_join
from meterbook.operators.ranking import add_row_numbers

# The time of day at which the daily run is scheduled.
DAILY_RUN_TIME = time(8, 40)


def find_baseline(
    snapshot_ts: datetime,
    candidates: Iterable[datetime],
    daily_run: time = DAILY_RUN_TIME,
) -> datetime | None:
    """Return the candidate before ``snapshot_ts`` that is closest to the previous day's scheduled run, if any.

    The baseline may be before or after that run, with no maximum distance. Ties go to the later timestamp.
    """
    target_ts = datetime.combine(snapshot_ts.date() - timedelta(days=1), daily_run)
    earlier_times = sorted((ts for ts in candidates if ts < snapshot_ts), reverse=True)
    return min(earlier_times, key=lambda ts: abs(ts - target_ts), default=None)


def scheduled_run_time(run_date: Column, daily_run: time = DAILY_RUN_TIME) -> Column:
    """Return the timestamp of the scheduled run on ``run_date``."""
    return run_date.cast("timestamp_ntz") + lit(
        datetime.combine(datetime.min, daily_run) - datetime.min
    )


def baseline_target_time(
    snapshot_ts: Column, daily_run: time = DAILY_RUN_TIME
) -> Column:
    """Return the timestamp of the scheduled run on the calendar day before ``snapshot_ts``."""
    return scheduled_run_time(date_sub(snapshot_ts.cast("date"), 1), daily_run)


def _find_adjacent_files(catalog: DataFrame, daily_run: time) -> DataFrame:
    """For each ledger and scheduled run ``_at``, find the last file ``_before`` it and the first at or ``_after`` it."""
    first_files = catalog.groupBy("ledger", "snapshot_ts").agg(
        F.min(struct("snapshot_ts", "file_name")).alias("_after")
    )
    numbered_files = add_row_numbers(
        first_files, ["snapshot_ts"], "_number", by=["ledger"]
    ).drop("snapshot_ts")
    previous_files = numbered_files.selectExpr(
        "ledger", "_number + 1 AS _number", "_after AS _before"
    )
    start_date = expr(
        "nvl(date(_before.snapshot_ts), date_sub(date(_after.snapshot_ts), 1))"
    )
    return (
        numbered_files.join(previous_files, ["ledger", "_number"], "left")
        .withColumn(
            "_days",
            explode(
                sequence(
                    lit(0), date_diff(expr("date(_after.snapshot_ts)"), start_date)
                )
            ),
        )
        .withColumn("_at", scheduled_run_time(date_add(start_date, "_days"), daily_run))
        .filter(
            "_at <= _after.snapshot_ts AND (_before IS NULL OR _at > _before.snapshot_ts)"
        )
        .select("ledger", "_at", "_before", "_after")
    )


def with_baselines(catalog: DataFrame, daily_run: time = DAILY_RUN_TIME) -> DataFrame:
    """Select the baseline for every file in a catalog of (file_name, ledger, snapshot_ts).

    Implements :func:`find_baseline` as an as-of join. Each interval between consecutive files is exploded
    into the scheduled runs it contains, so an equi-join finds the two files adjacent to a target time.
    Among files with the same timestamp, those with a greater name are treated as older.
    Adds ``target_ts``, ``baseline_file``, ``baseline_ts`` and ``distance_seconds``.
    """
    next_file_same_ts = lead(struct("snapshot_ts", "file_name")).over(
        Window.partitionBy("ledger", "snapshot_ts").orderBy("file_name")
    )
    targets = catalog.withColumns(
        {
            "_at": baseline_target_time(col("snapshot_ts"), daily_run),
            "_twin": next_file_same_ts,
        }
    )

    def seconds_from_target(candidate_col: str) -> Column:
        return abs_diff_seconds(col(f"{candidate_col}.snapshot_ts"), col("_at"))

    is_older = col("_after.snapshot_ts") < col("snapshot_ts")
    use_before = col("_after").isNull() | (
        seconds_from_target("_before") < seconds_from_target("_after")
    )
    return (
        spread_join(
            targets, _find_adjacent_files(catalog, daily_run), ["ledger", "_at"], "left"
        )
        .withColumn("_after", when(is_older, col("_after")).otherwise(col("_twin")))
        .withColumn(
            "_baseline", when(use_before, col("_before")).otherwise(col("_after"))
        )
        .select(
            *catalog.columns,
            col("_at").alias("target_ts"),
            col("_baseline.file_name").alias("baseline_file"),
            col("_baseline.snapshot_ts").alias("baseline_ts"),
            seconds_from_target("_baseline").alias("distance_seconds"),
        )
    )
