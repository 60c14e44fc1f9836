"""JSON deployment settings for data sources, output locations and ledger columns.

See ``examples/settings.json`` for a full example. ``${NAME}`` in a value expands to that environment
variable, so passwords do not have to be stored in the file.
"""

import json
import os
import re
from dataclasses import dataclass, field, replace
from datetime import datetime, time
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from meterbook.errors import SettingsError
from meterbook.jobs.audit import AuditSettings
from meterbook.jobs.dictionaries import DICTIONARIES, DictionarySpec
from meterbook.jobs.exports import ColumnSettings
from meterbook.jobs.importing import ReportFolder
from meterbook.jobs.refresh import RefreshJob, RefreshSources
from meterbook.jobs.warehouse import Warehouse
from meterbook.operators.projection import ProjectionSpec
from meterbook.plans.ledgers import CALC_LEDGER_SPEC
from meterbook.plans.lookups import MatchConfig
from meterbook.sources.folder import ParquetSource
from meterbook.sources.jdbc import Database, SiteDatabases
from meterbook.sources.sites import Site


@dataclass(frozen=True)
class Settings:
    """Builds jobs and their dependencies from the entries of a settings file."""

    spark: SparkSession
    entries: dict[str, Any] = field(repr=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Settings":
        """Load a settings file from the local file system of the machine that submits the job."""
        text = Path(path).read_text(encoding="utf-8")
        return cls(spark, json.loads(text, object_hook=_expand_env_vars))

    def warehouse(self) -> Warehouse:
        """Return the warehouse rooted at ``output_dir``."""
        return Warehouse(self.spark, _get_required(self.entries, "output_dir"))

    def sources(self) -> RefreshSources:
        """Return Parquet sources if ``tables_dir`` is set, and JDBC sources otherwise."""
        dictionaries = [
            DictionarySpec(**entry) for entry in self.entries.get("dictionaries", [])
        ] or DICTIONARIES
        if "tables_dir" in self.entries:
            parquet_source = ParquetSource(self.spark, self.entries["tables_dir"])
            return RefreshSources(
                parquet_source.sites(), parquet_source, parquet_source, dictionaries
            )

        db_defaults = self.entries.get("site_database", {})
        sites = []
        databases = {}
        for entry in _get_required(self.entries, "sites"):
            site = Site(
                _get_required(entry, "site_id"),
                _get_required(entry, "site_name"),
                entry.get("export_dir"),
            )
            if site.site_id in databases:
                raise SettingsError(f"site {site.site_id} is listed twice")
            sites.append(site)
            databases[site.site_id] = Database.from_settings(
                self.spark, db_defaults, entry.get("database", {})
            )
        dictionary_db = Database.from_settings(
            self.spark, _get_required(self.entries, "dictionary_database")
        )
        return RefreshSources(
            sites, SiteDatabases(self.spark, databases), dictionary_db, dictionaries
        )

    def spec(self) -> ProjectionSpec:
        """Return the calculation ledger projection from ``calc_ledger``, or the default if unset."""
        entries = self.entries.get("calc_ledger")
        return (
            CALC_LEDGER_SPEC
            if entries is None
            else ProjectionSpec.from_settings(entries)
        )

    def matching(self) -> MatchConfig:
        """Return the ``matching`` config, which controls how strictly lookups compare join keys."""
        return MatchConfig(self.entries.get("matching", {}))

    def report_folder(self, path: str | None = None) -> ReportFolder | None:
        """Return the report landing directory from ``reports`` (``path``, ``pattern``, ``done_marker``).

        The ``path`` argument overrides the configured path. Returns ``None`` if neither is set.
        """
        entries = {
            **self.entries.get("reports", {}),
            **({"path": path} if path else {}),
        }
        return ReportFolder(**entries) if "path" in entries else None

    def refresh(self, run_time: datetime) -> RefreshJob:
        """Build the refresh job for ``run_time``, with the export columns configured in ``point_export``."""
        export_config = self.entries.get("point_export", {})
        column_settings = ColumnSettings(
            export_config.get("column_mapping", {}), export_config.get("column_order")
        )
        return RefreshJob(
            self.sources(),
            self.warehouse(),
            run_time,
            self.spec(),
            column_settings,
            self.matching(),
        )

    def audit(self) -> AuditSettings:
        """Return the ``audit`` settings: ``key``, ``daily_run`` and ``skip_unreadable_sites``."""
        entries = self.entries.get("audit", {})
        defaults = AuditSettings()
        return AuditSettings(
            rules=replace(
                defaults.rules, keys=tuple(entries.get("key", defaults.rules.keys))
            ),
            daily_run=time.fromisoformat(
                entries.get("daily_run", defaults.daily_run.isoformat())
            ),
            skip_unreadable_sites=entries.get(
                "skip_unreadable_sites", defaults.skip_unreadable_sites
            ),
        )

    def ledger_database(self) -> Database:
        """Return the target database for ledger exports."""
        return Database.from_settings(
            self.spark, _get_required(self.entries, "ledger_database")
        )


def _get_required(entries: dict[str, Any], key: str) -> Any:
    if key not in entries:
        raise SettingsError(f"the settings lack {key}")
    return entries[key]


def _expand_env_vars(entries: dict[str, Any]) -> dict[str, Any]:
    def resolve_env_var(match: re.Match) -> str:
        if match[1] not in os.environ:
            raise SettingsError(f"the environment variable {match[1]} is not set")
        return os.environ[match[1]]

    return {
        key: (
            re.sub(r"\$\{(\w+)\}", resolve_env_var, value)
            if isinstance(value, str)
            else value
        )
        for key, value in entries.items()
    }
