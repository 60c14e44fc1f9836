"""Timestamped snapshots whose rows are immutable once published.

A snapshot is a Parquet directory with one partition ("section") per site; all partitions together
form its summary. It becomes visible to readers only when its manifest is written, which happens
after the row count has been validated::

    <root>/<ledger>/<write>/by_stamp=20250309084000/by_site_id=3/part-*.parquet
    <root>/manifests/<ledger>_20250309084000.json

Partitions can be dropped later, which is recorded in tombstone files separate from the manifest::

    <root>/thinned/<ledger>/20250309084000/<write>.json
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, struct, translate
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from meterbook.errors import NotFoundError, StoreError
from meterbook.functions.names import column, quoted
from meterbook.functions.times import (
    format_precise_timestamp,
    format_time,
    stamped_time,
    timestamp_literal,
)
from meterbook.operators.projection import add_provenance_column
from meterbook.operators.unions import union_mixed_types
from meterbook.session import small_tasks
from meterbook.sources import filesystem
from meterbook.sources.sections import (
    partition_name,
    read_parquet_folders,
    build_partition_column,
    make_partition_decoder,
    section_folders,
    section_name,
)

_BY_STAMP = "by_stamp"

# Snapshots are written once and retained long term, so compression ratio matters more than write speed.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Manifest:
    """Snapshot metadata: the schema, and the directory and row count of each partition."""

    ledger: str
    snapshot_ts: str
    schema: dict
    row_count: int
    section_folders: dict[str, str | None]
    section_rows: dict[str, int]
    notes: dict = field(default_factory=dict)

    @property
    def missing_sites(self) -> set[str]:
        """The unreadable sites that have no stale copy as a fallback."""
        return {*self.notes.get("unreadable_sites", [])} - {
            *self.notes.get("stale_sites", [])
        }


@dataclass(frozen=True)
class SnapshotStore:
    """Stores one ledger's snapshots under ``root``, which several ledgers may share."""

    spark: SparkSession
    root: str
    ledger: str

    @property
    def manifest_folder(self) -> str:
        """The directory to list or watch for published snapshots."""
        return f"{self.root}/manifests"

    def times(self) -> list[datetime]:
        """Return the published snapshot timestamps, parsed from manifest file names, oldest first."""
        pattern = re.compile(
            re.escape(self.ledger) + r"_([0-9]{14}(\.[0-9]{6})?)\.json"
        )
        file_names = filesystem.list_names(self.spark, self.manifest_folder)
        ts_strings = (
            match[1] for name in file_names if (match := pattern.fullmatch(name))
        )
        return sorted(filter(None, map(stamped_time, ts_strings)))

    def whole_times(self) -> list[datetime]:
        """Return the :meth:`times` of snapshots with no dropped partitions. Only these can be compared."""
        tombstoned = set(
            filesystem.list_names(self.spark, f"{self.root}/thinned/{self.ledger}")
        )
        return [
            ts for ts in self.times() if format_precise_timestamp(ts) not in tombstoned
        ]

    def is_published(self, snapshot_ts: datetime) -> bool:
        """Return whether the snapshot at ``snapshot_ts`` has been committed."""
        return filesystem.exists(self.spark, self._manifest_file(snapshot_ts))

    def manifest(self, snapshot_ts: datetime) -> Manifest:
        """Load a snapshot's manifest, moving any dropped partitions to ``notes["dropped_sections"]``."""
        if not self.is_published(snapshot_ts):
            raise NotFoundError(f"there is no {self.ledger} snapshot of {snapshot_ts}")
        published = Manifest(
            **filesystem.read_json(self.spark, self._manifest_file(snapshot_ts))
        )
        dropped, tombstone_dir = {}, self._thinning_folder(snapshot_ts)
        for name in filesystem.list_names(self.spark, tombstone_dir):
            dropped |= filesystem.read_json(self.spark, f"{tombstone_dir}/{name}")
        if not dropped:
            return published
        row_counts = {
            name: count
            for name, count in published.section_rows.items()
            if name not in dropped
        }
        return replace(
            published,
            row_count=sum(row_counts.values()),
            section_folders={
                name: published.section_folders[name] for name in row_counts
            },
            section_rows=row_counts,
            notes={**published.notes, "dropped_sections": dropped},
        )

    def published_sections(self) -> DataFrame:
        """Return (snapshot_ts, section, row_count) for all partitions of all snapshots, including dropped ones."""
        return self._manifests(self.spark.read).select(
            "snapshot_ts", explode("section_rows").alias("section", "row_count")
        )

    def drop_sections(self, snapshot_ts: datetime, partitions: Iterable) -> int:
        """Atomically drop partitions from a snapshot and return how many of them were still present."""
        folders = self.manifest(snapshot_ts).section_folders
        if to_drop := {
            name: folders[name]
            for name in map(section_name, partitions)
            if name in folders
        }:
            filesystem.write_json_atomic(
                self.spark,
                f"{self._thinning_folder(snapshot_ts)}/{filesystem.generate_unique_name()}.json",
                to_drop,
            )
        return len(to_drop)

    def dropped_folders(self) -> Iterator[str]:
        """Yield the directories of dropped partitions, which are no longer read and can be expired."""
        for manifest in map(
            self.manifest, sorted({*self.times()} - {*self.whole_times()})
        ):
            yield from (
                f"{self.root}/{path}"
                for path in manifest.notes.get("dropped_sections", {}).values()
                if path
            )

    def read(self, snapshot_ts: datetime, partition: object = None) -> DataFrame:
        """Read a full snapshot, or only the given partition."""
        manifest = self.manifest(snapshot_ts)
        folders = manifest.section_folders
        if partition is not None and section_name(partition) not in folders:
            raise NotFoundError(
                f"the {self.ledger} snapshot of {snapshot_ts} has no section {partition}"
            )
        paths = (
            folders.values()
            if partition is None
            else [folders[section_name(partition)]]
        )
        return read_parquet_folders(
            self.spark, StructType.fromJson(manifest.schema), self.root, paths
        ).drop("snapshot_ts")

    def read_history(self, timestamps: Iterable[datetime]) -> DataFrame:
        """Read one or more full snapshots with a leading ``snapshot_ts`` column, using one scan per schema."""
        return self.read_written(map(self.manifest, timestamps))

    def read_written(self, manifests: Iterable[Manifest]) -> DataFrame:
        """Read snapshots like :meth:`read_history`, from manifests that may not be published yet."""
        folders_by_schema = defaultdict(list)
        for manifest in manifests:
            folders_by_schema[
                StructType.fromJson(manifest.schema)
            ] += manifest.section_folders.values()
        return union_mixed_types(
            [
                read_parquet_folders(self.spark, s, self.root, f)
                for s, f in folders_by_schema.items()
            ]
        )

    def watch(self, snapshots_per_batch: int) -> DataFrame:
        """Return a stream that emits the ``snapshot_ts`` of each snapshot as it is published."""
        return self._manifests(
            self.spark.readStream.option("maxFilesPerTrigger", snapshots_per_batch)
        ).select("snapshot_ts")

    def publish(
        self,
        df: DataFrame,
        snapshot_ts: datetime,
        partition_col: str,
        partitions: Iterable = (),
        notes: Mapping | None = None,
    ) -> Manifest:
        """Publish ``df`` as the snapshot at ``snapshot_ts``, unless that snapshot already exists.

        Each of ``partitions`` is recorded even if it has no rows, so it reads as empty rather than missing.
        """
        if self.is_published(snapshot_ts):
            return self.manifest(snapshot_ts)
        history_df = add_provenance_column(
            df, "snapshot_ts", timestamp_literal(snapshot_ts), first=True
        )
        (draft,) = self.write(history_df, [snapshot_ts], partition_col, partitions)
        return self.commit(draft, notes)

    def write(
        self,
        history_df: DataFrame,
        timestamps: Sequence[datetime],
        partition_col: str,
        partitions: Iterable = (),
    ) -> Iterator[Manifest]:
        """Write the snapshots at ``timestamps`` in one pass and validate the row count, without publishing.

        Draft manifests are generated lazily, oldest first, so any number of snapshots can be written.
        """
        folder = f"{self.ledger}/{filesystem.generate_unique_name()}"
        ts_col = translate(format_time(col("snapshot_ts")), "-: ", "").alias(_BY_STAMP)
        metrics = Observation()
        output_df = history_df.select(
            "*", ts_col, build_partition_column(history_df, partition_col)
        ).observe(metrics, F.count("*").alias("rows"))
        writer = output_df.write.partitionBy(_BY_STAMP, partition_name(partition_col))
        with small_tasks(history_df.sparkSession):
            writer.parquet(f"{self.root}/{folder}", compression=_COMPRESSION)
        counts_df = self._count_written(folder, partition_name(partition_col))
        is_requested = col(_BY_STAMP).isin(
            [format_precise_timestamp(ts) for ts in timestamps]
        )
        read_count = counts_df.filter(is_requested).agg(F.sum("count")).first()[0] or 0
        if read_count != metrics.get["rows"]:
            raise StoreError(
                f"wrote {metrics.get['rows']} rows to {folder} but read back {read_count}"
            )
        return self._drafts(
            timestamps,
            history_df.schema.toNullable(),
            folder,
            counts_df,
            list(map(section_name, partitions)),
        )

    def commit(self, draft: Manifest, notes: Mapping | None = None) -> Manifest:
        """Publish a staged snapshot by writing its manifest."""
        manifest = replace(draft, notes=dict(notes or {}))
        path = self._manifest_file(datetime.fromisoformat(manifest.snapshot_ts))
        filesystem.write_json_atomic(self.spark, path, asdict(manifest))
        return manifest

    def _manifest_file(self, snapshot_ts: datetime) -> str:
        return f"{self.manifest_folder}/{self.ledger}_{format_precise_timestamp(snapshot_ts)}.json"

    def _thinning_folder(self, snapshot_ts: datetime) -> str:
        return (
            f"{self.root}/thinned/{self.ledger}/{format_precise_timestamp(snapshot_ts)}"
        )

    def _manifests(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        filesystem.make_directory(self.spark, self.manifest_folder)
        manifests_df = (
            reader.schema(
                "ledger string, snapshot_ts string, section_rows map<string, bigint>"
            )
            .option("pathGlobFilter", f"{self.ledger}_*.json")
            .json(filesystem.escape_glob(self.manifest_folder))
        )
        ledger_manifests_df = manifests_df.filter(col("ledger") == self.ledger)
        return ledger_manifests_df.withColumn(
            "snapshot_ts", col("snapshot_ts").cast("timestamp_ntz")
        )

    def _count_written(self, folder: str, partition_col: str) -> DataFrame:
        """Count rows per snapshot timestamp and partition using the Parquet footers."""
        reader = self.spark.read.schema(
            f"{_BY_STAMP} string, {quoted(partition_col)} string"
        )
        written_df = reader.parquet(filesystem.escape_glob(f"{self.root}/{folder}"))
        return written_df.groupBy(
            _BY_STAMP, column(partition_col).alias("section")
        ).count()

    def _drafts(
        self,
        timestamps: Sequence[datetime],
        schema: StructType,
        folder: str,
        counts_df: DataFrame,
        partitions: Sequence[str],
    ) -> Iterator[Manifest]:
        per_snapshot_df = counts_df.groupBy(_BY_STAMP).agg(
            collect_list(struct("section", "count"))
        )
        counts_iter = per_snapshot_df.orderBy(_BY_STAMP).toLocalIterator()
        decode = make_partition_decoder(self.spark)
        ts_string, partition_counts = next(counts_iter, (None, []))
        for snapshot_ts in sorted(timestamps):
            row_counts = dict.fromkeys(partitions, 0)
            if ts_string == format_precise_timestamp(snapshot_ts):
                row_counts |= {
                    decode(section_name(partition)): count
                    for partition, count in partition_counts
                }
                ts_string, partition_counts = next(counts_iter, (None, []))
            yield self._draft(snapshot_ts, schema, folder, row_counts)

    def _draft(
        self,
        snapshot_ts: datetime,
        schema: StructType,
        folder: str,
        row_counts: dict[str, int],
    ) -> Manifest:
        snapshot_dir = f"{folder}/{_BY_STAMP}={format_precise_timestamp(snapshot_ts)}"
        partition_dirs = section_folders(self.spark, f"{self.root}/{snapshot_dir}")
        folders = {
            name: f"{snapshot_dir}/{partition_dirs[name]}" if count else None
            for name, count in row_counts.items()
        }
        total_rows = sum(row_counts.values())
        return Manifest(
            self.ledger,
            snapshot_ts.isoformat(),
            schema.jsonValue(),
            total_rows,
            folders,
            row_counts,
        )
