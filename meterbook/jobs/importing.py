"""Backfill the snapshot store from ledger reports or an archive table."""

import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from fnmatch import fnmatchcase
from itertools import batched

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from meterbook.functions.times import stamped_time
from meterbook.jobs.warehouse import Warehouse
from meterbook.layout import AUDIT_KEY, COLUMN_NAMES, SUMMARY_COLUMNS
from meterbook.operators.bounded import create_literal_df
from meterbook.operators.unions import union_all
from meterbook.plans.archive import filter_snapshots, list_snapshot_times
from meterbook.schemas import ARCHIVE_SCHEMA
from meterbook.sources import filesystem
from meterbook.sources.delimited import (
    MALFORMED_RECORD,
    read_headers,
    read_delimited_with_labels,
    with_display_headers,
)

logger = logging.getLogger(__name__)

# Reports are imported and published in batches of this size, so an interrupted backfill loses little work.
REPORTS_AT_ONCE = 256


@dataclass(frozen=True)
class ReportFolder:
    """The landing directory for ledger reports. Each report is a directory of CSV files with a timestamp suffix.

    Attributes:
        pattern: A glob that report names must match; all other entries are ignored.
        done_marker: A completion marker file, such as ``_SUCCESS``. Reports without it are left for a later run.
    """

    path: str
    pattern: str = "calc_ledger_*"
    done_marker: str | None = None

    def reports(self, spark: SparkSession) -> dict[datetime, str]:
        """Return paths of matching reports with a valid ``yyyyMMddHHmmss`` suffix, keeping the first per timestamp."""
        paths_by_time: dict[datetime, str] = {}
        for name in filesystem.list_names(spark, self.path):
            if fnmatchcase(name, filesystem.encode_name_for_jvm(spark, self.pattern)):
                if report_ts := (
                    suffix_match := re.search(r"[0-9]{14}$", name)
                ) and stamped_time(suffix_match[0]):
                    paths_by_time.setdefault(report_ts, f"{self.path}/{name}")
                else:
                    logger.warning(
                        "%s is skipped: its name ends in no valid time", name
                    )
        return dict(sorted(paths_by_time.items()))

    def is_complete(self, spark: SparkSession, report: str) -> bool:
        """Return whether a report has its completion marker, if required, and no Spark job is writing to it."""
        is_marked = not self.done_marker or filesystem.exists(
            spark, f"{report}/{self.done_marker}"
        )
        return is_marked and not filesystem.exists(spark, f"{report}/_temporary")


@dataclass
class ImportResult:
    """The imported snapshot timestamps, rejection reasons by report path, and malformed record count."""

    imported: list[datetime] = field(default_factory=list)
    rejected: dict[str, str] = field(default_factory=dict)
    malformed_records: int = 0


def import_reports(folder: ReportFolder | str, warehouse: Warehouse) -> ImportResult:
    """Import a folder's complete reports that are not yet in the store, oldest first.

    Headers may be column names or display headers, in any order. A report is rejected, without affecting
    other reports, if any of its files lacks an audit key column or its files have different headers. All
    values are kept as strings. Records with the wrong number of fields are written to the
    ``quarantine/malformed_records`` table. Snapshots are partitioned by ``source_site``.
    """
    report_folder = ReportFolder(folder) if isinstance(folder, str) else folder
    spark = warehouse.spark
    published_times = set(warehouse.snapshots("calc_ledger").times())
    result = ImportResult()
    pending_reports = {
        path: ts
        for ts, path in report_folder.reports(spark).items()
        if ts not in published_times and report_folder.is_complete(spark, path)
    }
    for paths in batched(pending_reports, REPORTS_AT_ONCE):
        reports_by_header = defaultdict(dict)
        for path, headers in read_headers(spark, paths).items():
            if reason := _get_rejection_reason(headers):
                logger.error("%s is rejected: %s", path, reason)
                result.rejected[path] = reason
            else:
                reports_by_header[headers.pop()][path] = pending_reports[path]
        if accepted_times := [
            pending_reports[path] for path in paths if path not in result.rejected
        ]:
            records_df = union_all(
                _read_reports(spark, header, times)
                for header, times in reports_by_header.items()
            )
            result.malformed_records += _publish_records(
                records_df, accepted_times, warehouse
            )
            result.imported += accepted_times
    return result


def _get_rejection_reason(headers: set[tuple[str, ...]]) -> str | None:
    """Return the reason to reject a report with these file headers, or ``None`` if they are valid."""
    column_sets = [
        {COLUMN_NAMES.get(name, name) for name in header} for header in headers
    ] or [set()]
    if missing_keys := [
        key for key in AUDIT_KEY if key not in set.intersection(*column_sets)
    ]:
        return f"its header lacks {', '.join(missing_keys)}"
    return "its files differ in their headers" if len(headers) > 1 else None


def _read_reports(
    spark: SparkSession, header: Sequence[str], times: Mapping[str, datetime]
) -> DataFrame:
    """Read reports that share a header and align them to the summary schema."""
    labels = {path: [report_ts] for path, report_ts in times.items()}
    renamed_df = with_display_headers(
        read_delimited_with_labels(
            spark, labels, "_report_ts timestamp_ntz", header, keep_malformed=True
        ),
        COLUMN_NAMES,
    )
    missing_columns = dict.fromkeys(
        set(SUMMARY_COLUMNS) - set(renamed_df.columns), lit(None).cast("string")
    )
    return renamed_df.withColumns(missing_columns).select(
        col("_report_ts").alias("snapshot_ts"), *SUMMARY_COLUMNS, MALFORMED_RECORD
    )


def _publish_records(
    records_df: DataFrame, times: Sequence[datetime], warehouse: Warehouse
) -> int:
    """Publish valid records, quarantine malformed ones, and return the malformed record count."""
    store = warehouse.snapshots("calc_ledger")
    observation = Observation()
    is_malformed = col(MALFORMED_RECORD).isNotNull()
    valid_df = records_df.observe(
        observation, count_if(is_malformed).alias("malformed")
    ).filter(~is_malformed)
    pending_snapshots = store.write(
        valid_df.drop(MALFORMED_RECORD), times, "source_site"
    )
    if malformed_count := observation.get["malformed"]:
        logger.warning("%d malformed records are quarantined", malformed_count)
        warehouse.table("quarantine/malformed_records", "snapshot_ts").replace(
            records_df.filter(is_malformed), times
        )
    for snapshot in pending_snapshots:
        store.commit(snapshot)
    return malformed_count


def import_archive(archive: DataFrame, warehouse: Warehouse) -> list[datetime]:
    """Publish the snapshots of an archive table that are not yet in the store, oldest first."""
    store = warehouse.snapshots("calc_ledger")
    times = sorted({*list_snapshot_times(archive)} - {*store.times()})
    if times:
        for snapshot in store.write(
            filter_snapshots(archive, *times), times, "source_site"
        ):
            store.commit(snapshot)
    return times


def read_archive(warehouse: Warehouse, *, with_thinned: bool = False) -> DataFrame:
    """Read the published calculation snapshots as a single table in the format the archive reports expect.

    Those reports would mistake a partition dropped by retention for a failed copy, so snapshots with
    dropped partitions are excluded unless ``with_thinned`` is set.
    """
    store = warehouse.snapshots("calc_ledger")
    if times := store.times() if with_thinned else store.whole_times():
        return store.read_history(times).drop("site_id")
    return create_literal_df(warehouse.spark, [], ARCHIVE_SCHEMA)
