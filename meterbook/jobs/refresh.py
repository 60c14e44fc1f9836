"""Run a full warehouse refresh, optionally followed by the daily audit."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from time import monotonic

from pyspark.sql import DataFrame

from meterbook.errors import NotFoundError, StageError
from meterbook.functions.times import run_stamp
from meterbook.jobs.audit import (
    DEFAULT_AUDIT_SETTINGS,
    AuditSettings,
    audit_snapshot,
    publish_changelog,
)
from meterbook.jobs.dictionaries import DICTIONARIES, DictionarySpec, sync_dictionaries
from meterbook.jobs.exports import ALL_COLUMNS, ColumnSettings, export_point_ledgers
from meterbook.jobs.ledgers import (
    build_calc_ledger,
    build_equipment_master,
    build_point_ledger,
)
from meterbook.jobs.publishing import (
    read_calc_summary,
    publish_calc_snapshot,
    publish_point_snapshot,
)
from meterbook.jobs.staging import sync_staging
from meterbook.jobs.warehouse import Warehouse
from meterbook.layout import LOOKUP_DICTIONARIES, SITE_TABLES
from meterbook.operators.baselines import find_baseline
from meterbook.operators.bounded import collect_bounded, create_literal_df
from meterbook.operators.diff import compare_tables
from meterbook.operators.profile import row_counts
from meterbook.operators.projection import ProjectionSpec
from meterbook.plans.archive import filter_snapshots, list_snapshot_times
from meterbook.plans.ledgers import CALC_LEDGER_SPEC, POINT_LEDGER_INPUTS
from meterbook.plans.lookups import DEFAULT_MATCH_CONFIG, MatchConfig, Tables
from meterbook.sources import filesystem
from meterbook.sources.sections import section_name
from meterbook.sources.sites import (
    Site,
    SiteSource,
    TableSource,
    raise_on_site_failures,
    get_site_ids,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshSources:
    """The sites to refresh and the sources of their tables and the shared dictionaries."""

    sites: Sequence[Site]
    site_tables: SiteSource
    shared_tables: TableSource
    dictionaries: Sequence[DictionarySpec] = DICTIONARIES


@dataclass(frozen=True)
class _StageResult:
    """A stage's outputs by dataset name, plus metadata for downstream stages."""

    outputs: Tables
    facts: dict = field(default_factory=dict)


@dataclass(frozen=True)
class RefreshJob:
    """A single run that rebuilds staging, dictionaries, ledgers, snapshots and the equipment master.

    Each completed stage writes a checkpoint file (its receipt) under ``runs/<stamp>``. Rerunning with the
    same run time skips those stages. Checkpoints also pin the staged table versions, so all ledgers in a
    run are built from the same copy of the sources, even across a restart.

    An unreadable site falls back to its previous staged copy and is listed in the snapshot manifest and
    the changelog. If it has no previous copy, the first stage fails and is retried on restart.
    """

    sources: RefreshSources
    warehouse: Warehouse
    run_time: datetime
    spec: ProjectionSpec = CALC_LEDGER_SPEC
    export_columns: ColumnSettings = ALL_COLUMNS
    matching: MatchConfig = DEFAULT_MATCH_CONFIG

    def run(self) -> DataFrame:
        """Run all pending stages, raising ``StageError`` on the first failure.

        Returns:
            The row counts of each output, as (stage, dataset, site_id, row_count).
        """
        stages = {
            "staging": self._stage_sites,
            "dictionaries": self._copy_dictionaries,
            "calculation ledger": self._build_calc_ledger,
            "point ledger": self._build_and_export_point_ledger,
            "calculation snapshot": self._publish_calc_snapshot,
            "equipment master": self._build_equipment_master,
        }
        counts = []
        for number, (name, stage_fn) in enumerate(stages.items(), 1):
            if filesystem.exists(self.warehouse.spark, self._receipt_file(number)):
                logger.info(
                    "stage %d (%s) was done by an earlier attempt", number, name
                )
            else:
                self._run_stage(number, name, stage_fn)
            counts += [
                (number, *count) for count in self._receipt(number)["row_counts"]
            ]
        schema = "stage int, dataset string, site_id bigint, row_count bigint"
        return create_literal_df(self.warehouse.spark, counts, schema)

    def run_and_audit(
        self,
        audit_settings: AuditSettings = DEFAULT_AUDIT_SETTINGS,
        archive: DataFrame | None = None,
    ) -> DataFrame:
        """Run the scheduled daily job: refresh, then write today's changelog and return its entries.

        Args:
            archive: Historical snapshots stored outside the warehouse, from which to select the baseline.

        Raises:
            NotFoundError: If the refresh succeeded but there is nothing to compare.
        """
        warehouse = self.warehouse
        run_time = self.run_time
        self.run()
        manifest = warehouse.snapshots("calc_ledger").manifest(run_time)
        if not manifest.row_count:
            raise NotFoundError(f"the snapshot of {run_time} has no rows")
        if archive is None:
            return audit_snapshot(
                warehouse, run_time, audit_settings, snapshot=run_time
            )
        baseline_ts = find_baseline(
            run_time, list_snapshot_times(archive), audit_settings.daily_run
        )
        if baseline_ts is None:
            raise NotFoundError(f"the archive has no snapshot before {run_time}")
        baseline_df = filter_snapshots(archive, baseline_ts).drop("snapshot_ts")
        current_df = read_calc_summary(warehouse, run_time)
        return publish_changelog(
            lambda: compare_tables(baseline_df, current_df, audit_settings.rules),
            warehouse,
            run_time,
            compared=[manifest],
        )

    def _run_stage(
        self, number: int, name: str, stage_fn: Callable[[], _StageResult]
    ) -> None:
        logger.info("stage %d (%s) starts", number, name)
        start_time = monotonic()
        try:
            result = stage_fn()
            counts_df = row_counts(
                result.outputs, "site_id", get_site_ids(self.sources.sites)
            )
            checkpoint = {
                **result.facts,
                "row_counts": collect_bounded(counts_df, "row counts"),
            }
            filesystem.write_json_atomic(
                self.warehouse.spark, self._receipt_file(number), checkpoint
            )
        except Exception as error:
            logger.error(
                "stage %d (%s) failed after %.1f s",
                number,
                name,
                monotonic() - start_time,
            )
            raise StageError(number, name) from error
        logger.info(
            "stage %d (%s) succeeded in %.1f s", number, name, monotonic() - start_time
        )

    def _receipt_file(self, number: int) -> str:
        return self.warehouse.path(
            f"runs/{run_stamp(self.run_time)}/stage_{number}.json"
        )

    def _receipt(self, number: int) -> dict:
        return filesystem.read_json(self.warehouse.spark, self._receipt_file(number))

    def _stale_sites(self) -> list[Site]:
        """The sites that failed in this run, and whose staged copy is an earlier one."""
        failed_site_ids = self._receipt(1)["failed_sites"]
        return [site for site in self.sources.sites if site.site_id in failed_site_ids]

    def _staged(self, table_names: Sequence[str]) -> dict[str, DataFrame]:
        versions = self._receipt(1)["versions"]
        return {
            name: self.warehouse.staged(name).read(
                get_site_ids(self.sources.sites), versions[name]
            )
            for name in table_names
        }

    def _stage_sites(self) -> _StageResult:
        sites = self.sources.sites
        failures = sync_staging(self.sources.site_tables, sites, self.warehouse)
        tables = {name: self.warehouse.staged(name) for name in SITE_TABLES}
        staged_partitions = set.intersection(
            *[set(table.sections()) for table in tables.values()]
        )
        raise_on_site_failures(
            {
                site: error
                for site, error in failures.items()
                if section_name(site.site_id) not in staged_partitions
            }
        )
        metadata = {
            "versions": {
                name: table.version_number() for name, table in tables.items()
            },
            "failed_sites": get_site_ids(list(failures)),
        }
        return _StageResult(
            {name: table.read() for name, table in tables.items()}, metadata
        )

    def _copy_dictionaries(self) -> _StageResult:
        sync_dictionaries(
            self.sources.shared_tables, self.warehouse, self.sources.dictionaries
        )
        tables = {
            dictionary.name: self.warehouse.dictionary(dictionary.name)
            for dictionary in self.sources.dictionaries
        }
        versions = {
            name: version
            for name, table in tables.items()
            if (version := table.version_number())
        }
        if missing := [name for name in LOOKUP_DICTIONARIES if name not in versions]:
            raise NotFoundError(
                f"the ledger needs the dictionaries: {', '.join(missing)}"
            )
        # Drop site_id so every dictionary gets one total row count, even one that lists the sites.
        return _StageResult(
            {name: tables[name].read().drop("site_id") for name in versions},
            {"versions": versions},
        )

    def _build_calc_ledger(self) -> _StageResult:
        sites = self.sources.sites
        versions = self._receipt(2)["versions"]
        tables = self._staged(SITE_TABLES)
        for dictionary in self.sources.dictionaries:
            if dictionary.name in LOOKUP_DICTIONARIES:
                dictionary_df = self.warehouse.dictionary(dictionary.name).read(
                    version=versions[dictionary.name]
                )
                tables[dictionary.name] = dictionary.with_source_names(dictionary_df)
        build_calc_ledger(tables, self.warehouse, sites, self.spec, self.matching)
        ledger_table = self.warehouse.ledger("calc_ledger")
        ledger_table.keep_only(get_site_ids(sites))
        return _StageResult(
            {"calc_ledger": ledger_table.read(get_site_ids(sites))},
            {"version": ledger_table.version_number()},
        )

    def _build_and_export_point_ledger(self) -> _StageResult:
        sites = self.sources.sites
        tables = self._staged(POINT_LEDGER_INPUTS)
        build_point_ledger(tables, self.warehouse, sites, self.matching)
        self.warehouse.ledger("point_ledger").keep_only(get_site_ids(sites))
        exports = export_point_ledgers(
            tables,
            sites,
            self.warehouse,
            self.run_time,
            self.export_columns,
            self.matching,
        )
        summary_df = publish_point_snapshot(exports, self.warehouse, self.run_time)
        outputs = {
            "point_ledger": self.warehouse.ledger("point_ledger").read(
                get_site_ids(sites)
            ),
            # The summary is verified to contain exactly the exported rows, and is much cheaper to count.
            "point_ledger_site_export": summary_df,
            "point_snapshot_publish": summary_df,
        }
        return _StageResult(
            outputs, {"failed_sites": get_site_ids(list(exports.failures))}
        )

    def _publish_calc_snapshot(self) -> _StageResult:
        def read_stored_ledger(sites: Sequence[Site]) -> DataFrame:
            return self.warehouse.ledger("calc_ledger").read(
                get_site_ids(sites), self._receipt(3)["version"]
            )

        publish_calc_snapshot(
            read_stored_ledger,
            self.sources.sites,
            self.warehouse,
            self.run_time,
            self._stale_sites(),
        )
        summary_df = self.warehouse.snapshots("calc_ledger").read(self.run_time)
        return _StageResult({"calc_snapshot_publish": summary_df})

    def _build_equipment_master(self) -> _StageResult:
        staged_tables = self._staged(["equipment"])
        return _StageResult(
            {
                "equipment_master": build_equipment_master(
                    staged_tables.values(), self.warehouse
                )
            }
        )
