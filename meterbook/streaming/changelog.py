"""Streaming job that writes a changelog each time a calculation snapshot is published."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from meterbook.functions.times import format_precise_timestamp
from meterbook.jobs.audit import DEFAULT_AUDIT_SETTINGS, AuditSettings, exclude_sites
from meterbook.jobs.changelog_reports import (
    finalize_report,
    read_reports,
    build_report_sections,
    get_section_path,
)
from meterbook.jobs.importing import ReportFolder, import_reports
from meterbook.jobs.warehouse import Warehouse
from meterbook.layout import SECTION_NAMES
from meterbook.operators.baselines import find_baseline
from meterbook.operators.bounded import distinct_values, create_literal_df
from meterbook.operators.diff import compare_versions
from meterbook.plans.changelog import build_changelog_entries, get_entry_columns
from meterbook.schemas import build_string_schema
from meterbook.session import run_concurrently
from meterbook.sources import filesystem
from meterbook.sources.delimited import write_delimited
from meterbook.sources.sections import section_folders, section_name
from meterbook.streaming.base import MicroBatchJob

POLL_SECONDS = 60

_PAIR_SCHEMA = "snapshot_ts timestamp_ntz, baseline_ts timestamp_ntz"


class ChangelogStream(MicroBatchJob):
    """Audits each new snapshot against a baseline selected from earlier snapshots.

    The stream watches manifests, so it never reads a partially written snapshot. Each changelog is
    published under its snapshot's timestamp, as both a table and a human-readable report. It is
    never revised, even if a better baseline arrives late.
    """

    name = "calc_changelog"
    columns = ("snapshot_ts",)

    def __init__(
        self, warehouse: Warehouse, settings: AuditSettings = DEFAULT_AUDIT_SETTINGS
    ) -> None:
        super().__init__(warehouse)
        self.settings = settings
        self.snapshots = warehouse.snapshots("calc_ledger")
        self.changelogs = warehouse.snapshots(self.name)

    def arrivals(self, snapshots_per_batch: int = 32) -> DataFrame:
        """Return the stream of published snapshot timestamps."""
        return self.snapshots.watch(snapshots_per_batch)

    def watch(
        self, inbox: ReportFolder | None = None, interval: str | None = None
    ) -> None:
        """Import reports from ``inbox`` and audit published snapshots, continuously if ``interval`` is set."""
        if inbox:
            import_reports(inbox, self.warehouse)
        query = self.start(self.arrivals(), interval)
        while not query.awaitTermination(POLL_SECONDS):
            if inbox and interval:
                import_reports(inbox, self.warehouse)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Compare the batch's snapshots with their baselines, running one job per set of skipped sites."""
        complete_times = self.snapshots.whole_times()
        processed_times = set(self.changelogs.times())
        comparisons = defaultdict(dict)
        for snapshot_ts in sorted(
            {*distinct_values(batch_df, "snapshot_ts")}
            & {*complete_times} - processed_times
        ):
            if baseline_ts := find_baseline(
                snapshot_ts, complete_times, self.settings.daily_run
            ):
                skipped_sites = self.settings.skipped_sites(
                    map(self.snapshots.manifest, (baseline_ts, snapshot_ts))
                )
                comparisons[skipped_sites][snapshot_ts] = baseline_ts
        for skipped_sites, baselines in comparisons.items():
            history_df = self.snapshots.read_history(
                sorted({*baselines, *baselines.values()})
            ).drop("site_id")
            self._publish(exclude_sites(history_df, skipped_sites), baselines)

    def read(self) -> DataFrame:
        """Return all changelog entries, with leading ``snapshot_ts`` and ``baseline_ts`` columns."""
        if timestamps := self.changelogs.times():
            return self.changelogs.read_history(timestamps)
        schema = f"{_PAIR_SCHEMA}, {build_string_schema([*self.settings.rules.keys, *get_entry_columns(self.settings.rules)])}"
        return create_literal_df(self.warehouse.spark, [], schema)

    def report_folder(self, snapshot_ts: datetime) -> str:
        """Return the report directory for a snapshot."""
        return self.warehouse.path(
            f"reports/{self.name}_{format_precise_timestamp(snapshot_ts)}"
        )

    def read_reports(self) -> DataFrame:
        """Read the rows of all report files, with leading ``snapshot_ts`` and ``section_name`` columns."""
        return read_reports(
            self.warehouse.spark,
            {ts: self.report_folder(ts) for ts in self.changelogs.times()},
        )

    def _publish(
        self, history_df: DataFrame, baselines: Mapping[datetime, datetime]
    ) -> None:
        """Stage each report section for all snapshots in one write, then move the output into each report."""
        spark = self.warehouse.spark
        pairs_df = create_literal_df(spark, list(baselines.items()), _PAIR_SCHEMA)
        changes = compare_versions(
            history_df, pairs_df, self.settings.rules, *pairs_df.columns
        )
        drafts = list(
            self.changelogs.write(
                build_changelog_entries(changes),
                list(baselines),
                "change_type",
                SECTION_NAMES,
            )
        )
        sections = build_report_sections(changes, self.changelogs.read_written(drafts))
        staging_dir = filesystem.create_temp_directory(spark, self.warehouse.root)

        def write_section(change_type: str) -> dict[str, str]:
            folder = get_section_path(spark, staging_dir, change_type)
            write_delimited(
                sections[change_type].drop("baseline_ts"), folder, ["snapshot_ts"]
            )
            return {
                ts: f"{folder}/{name}"
                for ts, name in section_folders(spark, folder).items()
            }

        staged_paths = dict(
            zip(sections, run_concurrently(spark, write_section, sections))
        )
        for (snapshot_ts, baseline_ts), draft in zip(sorted(baselines.items()), drafts):
            if not filesystem.exists(spark, self.report_folder(snapshot_ts)):
                with filesystem.published_when_done(
                    spark, self.report_folder(snapshot_ts)
                ) as report_dir:
                    for change_type in filter(draft.section_rows.get, sections):
                        filesystem.move(
                            spark,
                            staged_paths[change_type][section_name(snapshot_ts)],
                            get_section_path(spark, report_dir, change_type),
                        )
                    finalize_report(
                        spark,
                        report_dir,
                        draft.section_rows,
                        map(self.snapshots.manifest, (baseline_ts, snapshot_ts)),
                    )
            self.changelogs.commit(draft)
        filesystem.remove_temp_directory(spark, staging_dir)
