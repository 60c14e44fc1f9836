"""The directory layout of all job outputs under the warehouse root."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from meterbook.functions.times import run_stamp
from meterbook.sources import filesystem
from meterbook.sources.scratch import create_scratch_directory
from meterbook.sources.snapshots import SnapshotStore
from meterbook.sources.store import StoredTable


@dataclass(frozen=True)
class Warehouse:
    """The root output directory, on any file system accessible to all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Return the warehouse at ``root``, or an empty temporary one that lasts until the application ends."""
        return cls(spark, root or create_scratch_directory(spark))

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the warehouse root."""
        return (
            f"{self.root}/{filesystem.encode_name_for_jvm(self.spark, relative_path)}"
        )

    def report_folder(self, name: str, run_time: datetime) -> str:
        """Return the output directory of the named report for a run."""
        return self.path(f"reports/{name}_{run_stamp(run_time)}")

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return the stored table with the given name."""
        return StoredTable(self.spark, self.path(name), partition_by)

    def staged(self, name: str) -> StoredTable:
        """Return the staged, string-typed copy of a site table."""
        return self.table(f"staging/{name}", "site_id")

    def dictionary(self, name: str) -> StoredTable:
        """Return the stored copy of a shared dictionary."""
        return self.table(f"dictionaries/{name}")

    def ledger(self, name: str) -> StoredTable:
        """Return the current ``calc_ledger`` or ``point_ledger`` table."""
        return self.table(f"ledgers/{name}", "site_id")

    def equipment_master(self) -> StoredTable:
        """Return the master table of equipment across all sites."""
        return self.table("ledgers/equipment_master")

    def snapshots(self, ledger_name: str) -> SnapshotStore:
        """Return the store of a ledger's published snapshots."""
        return SnapshotStore(self.spark, self.path("snapshots"), ledger_name)
