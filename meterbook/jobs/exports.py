"""Delimited file exports: per-site point ledgers and a sorted report of a full snapshot."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.types import StructType

from meterbook.errors import SettingsError
from meterbook.functions.names import short_site_name
from meterbook.functions.times import run_stamp
from meterbook.jobs.warehouse import Warehouse
from meterbook.layout import DISPLAY_HEADERS, SUMMARY_COLUMNS
from meterbook.operators.bounded import create_literal_df
from meterbook.operators.casting import replace_blanks_with_null
from meterbook.operators.joins import spread_join
from meterbook.operators.projection import project_lenient, require_columns
from meterbook.operators.ranking import add_row_numbers, sort_with_salt
from meterbook.plans.ledgers import filter_by_sites, build_point_ledger_export
from meterbook.plans.lookups import DEFAULT_MATCH_CONFIG, MatchConfig, Tables
from meterbook.sources import filesystem
from meterbook.sources.delimited import (
    read_delimited_with_labels,
    with_display_headers,
    write_delimited,
    write_lines,
)
from meterbook.sources.sections import section_folders, section_name
from meterbook.sources.sites import (
    SOURCE_ERRORS,
    Site,
    get_site_ids,
    run_skipping_unreadable_sites,
)

logger = logging.getLogger(__name__)

REPORT_HEADERS = {name: DISPLAY_HEADERS[name] for name in SUMMARY_COLUMNS}
REPORT_ORDER = (
    "source_site",
    "aggregation_name",
    "tag_id",
    "service_code",
    "description",
)


@dataclass(frozen=True)
class ColumnSettings:
    """User-supplied column renames and ordering for a report. If ``order`` is unset, all columns are kept."""

    renames: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] | None = None

    def shape(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Rename and select columns, ignoring unknown and duplicate names. ``keep`` columns come first, unchanged."""
        renames = {old: new for old, new in self.renames.items() if old not in keep}
        order = self.order or [renames.get(name, name) for name in df.columns]
        return project_lenient(df, renames, [*keep, *order])


ALL_COLUMNS = ColumnSettings()


@dataclass(frozen=True)
class PointExportResult:
    """The result of exporting the point ledger.

    Attributes:
        names: The export path of each exported site, relative to the warehouse root.
        failures: The error for each site that has an export directory but could not be exported.
        rows: The rows read back from the exported files, with leading ``site_id`` and ``export_name`` columns.
    """

    names: dict[Site, str]
    failures: dict[Site, Exception]
    rows: DataFrame


def export_point_ledgers(
    tables: Tables,
    sites: Sequence[Site],
    warehouse: Warehouse,
    run_time: datetime,
    column_settings: ColumnSettings = ALL_COLUMNS,
    match_config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> PointExportResult:
    """Write each site's point ledger to that site's export directory.

    A single job writes all sites to a temporary directory, and each export is then moved into place
    atomically. Exports completed by an earlier attempt of the same run are left unchanged.
    """
    export_paths = _build_export_paths(sites, run_time)

    def build_ledger(batch: Sequence[Site]) -> DataFrame:
        return column_settings.shape(
            build_point_ledger_export(
                filter_by_sites(tables, get_site_ids(batch)), match_config
            ),
            keep=["site_id"],
        )

    def write_batch(batch: Sequence[Site]) -> tuple[str, DataFrame]:
        temp_dir = filesystem.create_temp_directory(warehouse.spark, warehouse.root)
        ledger_df = build_ledger(batch)
        write_delimited(ledger_df, f"{temp_dir}/points", section_by=["site_id"])
        return f"{temp_dir}/points", ledger_df.drop("site_id").limit(0)

    (temp_path, schema_df), failures = run_skipping_unreadable_sites(
        list(export_paths), write_batch, lambda site: [build_ledger([site])]
    )
    partition_dirs = section_folders(warehouse.spark, temp_path)
    for site in [site for site in export_paths if site not in failures]:
        partition_dir = partition_dirs.get(section_name(site.site_id))
        try:
            _publish_export(
                warehouse,
                partition_dir and f"{temp_path}/{partition_dir}",
                export_paths[site],
                schema_df.columns,
            )
        except SOURCE_ERRORS as error:
            logger.error(
                "site %s (%s) was not exported: %s", site.site_id, site.site_name, error
            )
            failures[site] = error
    published_paths = {
        site: path for site, path in export_paths.items() if site not in failures
    }
    return PointExportResult(
        published_paths, failures, _read_exports(warehouse, published_paths, schema_df)
    )


def _build_export_paths(sites: Sequence[Site], run_time: datetime) -> dict[Site, str]:
    for site in sites:
        if not site.export_dir:
            logger.warning(
                "site %s (%s) has no export folder", site.site_id, site.site_name
            )
    return {
        site: f"{site.export_dir}/point_ledger_{site.site_id}_{site.site_name}_{run_stamp(run_time)}"
        for site in sites
        if site.export_dir
    }


def _publish_export(
    warehouse: Warehouse,
    source_dir: str | None,
    export_path: str,
    header: Sequence[str],
) -> None:
    if ".." in export_path.split("/"):
        raise SettingsError(f"{export_path} lies outside the output folder")
    if filesystem.exists(warehouse.spark, warehouse.path(export_path)):
        logger.info("%s is there already", export_path)
    elif source_dir:
        filesystem.move(warehouse.spark, source_dir, warehouse.path(export_path))
    else:
        write_lines(warehouse.spark, warehouse.path(export_path), [header])


def _read_exports(
    warehouse: Warehouse, export_paths: Mapping[Site, str], schema_df: DataFrame
) -> DataFrame:
    spark = warehouse.spark
    label_schema = "site_id bigint, export_name string"
    if not export_paths:
        return create_literal_df(
            spark,
            [],
            StructType([*StructType.fromDDL(label_schema), *schema_df.schema]),
        )
    labels = {
        warehouse.path(path): (site.site_id, path)
        for site, path in export_paths.items()
    }
    return read_delimited_with_labels(spark, labels, label_schema, schema_df.columns)


def export_ledger_report(
    snapshot_df: DataFrame,
    sites_df: DataFrame,
    output_dir: str,
    headers: Mapping[str, str] = REPORT_HEADERS,
) -> DataFrame:
    """Write a snapshot's summary in site ID order, skipping the write if ``output_dir`` already exists.

    Args:
        headers: An ordered mapping of the report's columns to their display headers.

    Returns:
        The report's index: each ``line_no`` with its sort key columns.
    """
    require_columns(snapshot_df, [*headers, *REPORT_ORDER], "the snapshot")
    site_ranks_df = sites_df.groupBy(
        short_site_name("site_name").alias("source_site")
    ).agg(F.min("site_id").alias("_site_rank"))
    ranked_df = spread_join(
        replace_blanks_with_null(snapshot_df), site_ranks_df, ["source_site"], "left"
    )
    sort_keys = [asc_nulls_last("_site_rank"), *REPORT_ORDER]
    report_df = with_display_headers(
        sort_with_salt(ranked_df, sort_keys).select(*headers), headers
    )
    filesystem.write_atomic_if_absent(
        snapshot_df.sparkSession,
        output_dir,
        lambda temp_path: write_delimited(report_df, temp_path),
    )
    index_df = add_row_numbers(
        ranked_df.select("_site_rank", *REPORT_ORDER), sort_keys, "line_no"
    )
    return index_df.select("line_no", *REPORT_ORDER)
