"""Row numbering, top-N selection and sampling within groups of any size."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from meterbook.operators.bounded import collect_bounded, create_literal_df
from meterbook.operators.joins import spread_join
from meterbook.sources.scratch import materialize

MAX_PARTITIONS = 1_000_000

# Sampling splits the hash range into 2**12 buckets per stratum, which are sorted independently.
_SLICE_BITS = 12


def sort_with_salt(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort with a salt so that large runs of tied rows, such as duplicates, can span multiple tasks."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers starting at 1, per group or across the whole DataFrame.

    ``row_number`` would sort each group in a single task. Instead, the data is range-partitioned
    and sorted across all tasks. A row's number is its position within its partition plus the
    group's row count in earlier partitions. Ties are broken arbitrarily.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        sort_with_salt(df, [*by, *order_by]).withColumns(position_cols)
    )
    stats_df = sorted_df.groupBy(*by, "_range").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    return (
        spread_join(
            sorted_df,
            _compute_partition_offsets(stats_df, by),
            [*by, "_range"],
            nulls_match=True,
        )
        .withColumn(output_col, col("_place") + col("_shift"))
        .drop("_range", "_place", "_shift")
    )


def _compute_partition_offsets(stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the offset that converts a monotonic ID to a row number, per group and partition."""
    if by:
        running_total = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_range"))
        return stats_df.select(
            *by, "_range", (running_total - col("_last_place")).alias("_shift")
        )
    stats = sorted(collect_bounded(stats_df, "partitions", limit=MAX_PARTITIONS))
    running_totals = accumulate(row_count for _, row_count, _ in stats)
    offsets = [
        (partition_id, total - max_id)
        for (partition_id, _, max_id), total in zip(stats, running_totals)
    ]
    return create_literal_df(
        stats_df.sparkSession, offsets, "_range int, _shift bigint"
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes a small limit down below the shuffle, so a skewed group never lands in full on one task.
    For limits too large to push down, this falls back to :func:`add_row_numbers`.
    """
    pushdown_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n < int(pushdown_threshold):
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        ranked_df = df.withColumn(rank_col, row_number)
    else:
        ranked_df = add_row_numbers(df, order_by, rank_col, by)
    return ranked_df.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], fraction: Fraction, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(fraction * size)`` rows from each stratum. Input rows must be distinct.

    The rows with the lowest hashes are selected, so the sample is deterministic. Row counts per
    hash bucket determine each bucket's quota, so no task sorts more than one bucket at a time, and
    buckets beyond the sample size are dropped. Adds ``stratum_size`` and ``sample_size`` columns.
    """
    row_hash = xxhash64(lit(seed), *df.columns)
    bucketed_df = df.withColumn("_slice", shiftright(row_hash, 64 - _SLICE_BITS))
    bucket_keys = [*strata, "_slice"]

    stratum_window = Window.partitionBy(*strata)
    preceding_rows = F.sum("count").over(stratum_window.orderBy("_slice")) - col(
        "count"
    )
    quotas_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("sample_size", ceil_share("stratum_size", fraction))
        .withColumn("_wanted", col("sample_size") - preceding_rows)
        .filter(col("_wanted") > 0)
        .drop("count")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(row_hash, *df.columns)
    )
    return (
        spread_join(bucketed_df, quotas_df, bucket_keys, nulls_match=True)
        .withColumn("_place", row_number)
        .filter(col("_place") <= col("_wanted"))
        .select(*df.columns, "stratum_size", "sample_size")
    )


def ceil_share(count_expr: str, fraction: Fraction) -> Column:
    """Compute ``ceil(count_expr * fraction)`` with integer arithmetic, since floating point could overshoot by one."""
    return expr(
        f"(({count_expr}) * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    )
