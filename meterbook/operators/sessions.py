"""Gap-based sessionization of events and previously computed sessions."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, window


def merge_sessions(
    intervals_df: DataFrame,
    by: Sequence[str],
    gap: timedelta,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge (session_start, session_end) intervals that are at most ``gap`` apart.

    An event is a zero-length interval. The output also consists of intervals, so late-arriving events
    can be merged into it. Intervals starting in the same ``gap``-sized time bucket always share a session
    and are pre-aggregated, so the window function sees one row per bucket regardless of event volume.

    Args:
        measures: Additional columns, each mapped to its aggregate function, such as ``F.sum``.
    """
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[agg_func(name).alias(name) for name, agg_func in measures.items()],
    ]
    time_bucket = window("session_start", f"{int(gap.total_seconds())} seconds")
    window_spec = Window.partitionBy(*by).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.groupBy(*by, time_bucket)
        .agg(*agg_exprs)
        .withColumn("_after_pause", col("session_start") > max_previous_end + lit(gap))
        .withColumn("_session", count_if("_after_pause").over(window_spec))
        .groupBy(*by, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
