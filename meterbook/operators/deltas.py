"""Encode a series of snapshots as row deltas, from which any snapshot can be rebuilt exactly."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    least,
    lit,
    struct,
)

from meterbook.functions.changes import row_hash, side_hashes_match
from meterbook.functions.names import quoted
from meterbook.functions.times import timestamp_literal
from meterbook.operators.bounded import collect_bounded
from meterbook.operators.packing import aggregate_by_content
from meterbook.operators.unions import union_all
from meterbook.session import get_shuffle_partitions, small_tasks

_SNAPSHOTS_PER_PASS = 32
_COPIES_PER_CHUNK = 100_000


def row_deltas(
    history: DataFrame,
    snapshot_times: Sequence[datetime],
    previous: datetime | None = None,
) -> DataFrame:
    """Compute the change in each distinct row's count between consecutive snapshots.

    Rows are grouped by content with one counter per snapshot, so the wide rows are shuffled only
    once, in packed form.

    Args:
        history: The rows of all snapshots, identified by ``snapshot_ts``.
        snapshot_times: Timestamps of the consecutive snapshots to compute deltas for, oldest first.
        previous: Timestamp of the snapshot preceding ``snapshot_times``, if any.

    Returns:
        A DataFrame with ``snapshot_ts``, the content columns, and a non-zero ``copies_change``.
    """
    if not snapshot_times:
        return history.limit(0).withColumn("copies_change", lit(0).cast("long"))
    timestamps = [previous, *snapshot_times]
    batch_starts = range(0, len(snapshot_times), _SNAPSHOTS_PER_PASS)
    return union_all(
        _compute_deltas(history, timestamps[i : i + _SNAPSHOTS_PER_PASS + 1])
        for i in batch_starts
    )


def _compute_deltas(
    history: DataFrame, timestamps: Sequence[datetime | None]
) -> DataFrame:
    content_cols = history.drop("snapshot_ts").columns
    quoted_cols = [quoted(name) for name in content_cols]
    ts_literals = [timestamp_literal(ts) for ts in timestamps]
    row_counts = [count_if(col("snapshot_ts") == ts) for ts in ts_literals]
    deltas = [
        struct(ts.alias("snapshot_ts"), (count - previous_count).alias("copies_change"))
        for ts, previous_count, count in zip(
            ts_literals[1:], row_counts, row_counts[1:]
        )
    ]
    return (
        aggregate_by_content(
            history.filter(col("snapshot_ts").isin(ts_literals)),
            content_cols,
            array(*deltas).alias("_steps"),
        )
        .select(*quoted_cols, inline("_steps"))
        .filter("copies_change != 0")
        .select("snapshot_ts", *quoted_cols, "copies_change")
    )


def rebuild_snapshot(deltas: DataFrame, snapshot_ts: datetime) -> DataFrame:
    """Rebuild the snapshot at the given time, including duplicate rows but without the ``snapshot_ts`` column."""
    content_cols = deltas.drop("snapshot_ts", "copies_change").columns
    quoted_cols = [quoted(name) for name in content_cols]
    deltas_to_apply = deltas.filter(
        col("snapshot_ts") <= timestamp_literal(snapshot_ts)
    )
    row_counts = aggregate_by_content(
        deltas_to_apply, content_cols, F.sum("copies_change").alias("_copies")
    )
    # Split heavily duplicated rows into chunks so that writing them is distributed across tasks.
    chunks = (
        row_counts.filter(col("_copies") > _COPIES_PER_CHUNK)
        .withColumn(
            "_left", expr(f"explode(sequence(_copies, 1, -{_COPIES_PER_CHUNK}))")
        )
        .repartition(get_shuffle_partitions(deltas.sparkSession), "_left")
        .withColumn("_copies", least("_left", lit(_COPIES_PER_CHUNK)))
        .drop("_left")
    )
    return (
        row_counts.filter(col("_copies").between(1, _COPIES_PER_CHUNK))
        .unionByName(chunks)
        .withColumn("_copy", expr("explode(sequence(1, _copies))"))
        .select(*quoted_cols)
    )


def compute_snapshot_digests(history: DataFrame) -> dict[datetime, str]:
    """Return each snapshot's digest (row count and sum of row hashes) for change detection, oldest first."""
    hash_col = row_hash(history.drop("snapshot_ts").columns).cast("decimal(28, 0)")
    digests = history.groupBy("snapshot_ts").agg(
        concat_ws(":", F.count("*"), F.sum(hash_col))
    )
    return dict(sorted(collect_bounded(digests, "snapshots")))


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check by row hash whether two DataFrames have the same rows and duplicate counts, without shuffling rows."""
    hash_col = row_hash(left.columns).alias("digest")
    hashes = left.select(hash_col, lit(True).alias("is_left")).union(
        right.select(hash_col, lit(False))
    )
    with small_tasks(left.sparkSession):
        return hashes.agg(
            (F.count("*") == 0) | side_hashes_match(col("digest"), col("is_left"))
        ).first()[0]
