"""Incremental appends to the calculation ledger for rule-point links that arrive between full refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterbook.jobs.warehouse import Warehouse
from meterbook.layout import LEDGER_COLUMNS
from meterbook.plans.ledgers import calc_ledger
from meterbook.plans.lookups import Tables
from meterbook.schemas import build_string_schema
from meterbook.sources import filesystem
from meterbook.streaming.base import StreamJob


class LedgerStream(StreamJob):
    """Joins streaming ``rule_points`` rows to static tables, using the same plan as the batch ledger.

    Rows are appended exactly once to a Parquet directory partitioned by site.
    """

    name = "calc_ledger"

    def __init__(self, warehouse: Warehouse, static_tables: Tables) -> None:
        super().__init__(warehouse)
        self.standing_tables = static_tables

    def read(self) -> DataFrame:
        """Return all ledger rows written so far. Filtering on ``site_id`` enables partition pruning."""
        reader = self.warehouse.spark.read.schema(
            f"{build_string_schema(LEDGER_COLUMNS)}, site_id bigint"
        )
        return reader.parquet(filesystem.escape_glob(self._path("rows"))).select(
            "site_id", *LEDGER_COLUMNS
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        ledger_df = calc_ledger({**self.standing_tables, "rule_points": stream_df})
        return (
            ledger_df.writeStream.format("parquet")
            .partitionBy("site_id")
            .option("path", self._path("rows"))
        )
