"""Base classes for streaming jobs: resuming from a checkpoint and merging micro-batches into tables.

Configuration data can arrive days or years late and must never be dropped. A watermark could
therefore never evict anything from Spark's state store, so state is kept in stored tables instead.
Executors hold no state, and it can be queried like any other table.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterbook.jobs.warehouse import Warehouse
from meterbook.sources.scratch import scratch_scope
from meterbook.sources.store import StoredTable
from meterbook.streaming.state import SEGMENT, SegmentedState


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``streams/<name>`` in a warehouse."""

    name: str

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        Args:
            interval: Processing-time trigger interval, such as ``"1 minute"``. If omitted, the query
                processes all available input and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", self._path("checkpoint")
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the current result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that sends the input stream to the job's sink."""

    def _path(self, subdir: str) -> str:
        return self.warehouse.path(f"streams/{self.name}/{subdir}")

    def _table(self, table_name: str, partition_col: str) -> StoredTable:
        return StoredTable(self.warehouse.spark, self._path(table_name), partition_col)


class MicroBatchJob(StreamJob):
    """A streaming job that merges each micro-batch into stored tables.

    Attributes:
        columns: Required input columns. Spark cannot prune columns once a micro-batch is formed.
    """

    columns: tuple[str, ...]

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as Spark can replay the last batch after a restart."""

    def _state(
        self, table_name: str, combine: Callable[[DataFrame], DataFrame]
    ) -> SegmentedState:
        return SegmentedState(self._table(table_name, SEGMENT), combine)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.warehouse.spark):
                self.absorb(batch_df, batch_id)

        return stream_df.select(*self.columns).writeStream.foreachBatch(process_batch)
