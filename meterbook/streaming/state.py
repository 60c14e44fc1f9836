"""Log-structured streaming state that avoids a full rewrite on every micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterbook.sources.scratch import materialize
from meterbook.sources.store import StoredTable

SEGMENT = "segment"


@dataclass(frozen=True)
class SegmentedState:
    """State stored as table segments and merged on read with ``combine``.

    Each batch becomes a new segment. Preceding segments are compacted into it as long as each is at
    most twice its accumulated size, which keeps the segment count low and write amplification logarithmic.

    Attributes:
        table: The backing table, partitioned by ``SEGMENT``.
        combine: An associative and commutative reduction that preserves the input columns.
    """

    table: StoredTable
    combine: Callable[[DataFrame], DataFrame]

    def has_absorbed(self, batch_id: int) -> bool:
        """Return whether a batch has been committed. The batch ID is committed atomically with its rows."""
        return self.table.notes().get("batch_id", -1) >= batch_id

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch to the state, unless it has already been committed."""
        if self.has_absorbed(batch_id):
            return
        segment_df = materialize(self.combine(batch_df))
        segment_sizes = self.table.notes().get("segments", [])
        row_count = segment_df.count()
        compacted_ids = []
        while segment_sizes and segment_sizes[-1][1] <= 2 * row_count:
            segment_id, size = segment_sizes.pop()
            compacted_ids.append(segment_id)
            row_count += size
        if compacted_ids:
            segment_df = self.combine(
                segment_df.unionByName(self.table.read(compacted_ids).drop(SEGMENT))
            )
        staged = self.table.write(
            segment_df.withColumn(SEGMENT, lit(batch_id).cast("long"))
        )
        notes = {
            "batch_id": batch_id,
            "segments": [
                *segment_sizes,
                (batch_id, self.table.preview(staged).count()),
            ],
        }
        self.table.commit(staged, [batch_id], notes, dropped=compacted_ids)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the state, applying the optional ``key_filter`` before the segments are combined."""
        state_df = key_filter(self.table.read().drop(SEGMENT))
        return self.combine(state_df) if len(self.table.sections()) > 1 else state_df
