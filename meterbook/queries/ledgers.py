"""Queries that build staging tables, ledgers, exports and snapshots from the sites' source tables."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterbook.errors import NotFoundError
from meterbook.functions.times import run_stamp
from meterbook.jobs.dictionaries import MEDIA_DICTIONARY, sync_dictionaries
from meterbook.jobs.exports import ColumnSettings, export_point_ledgers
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
from meterbook.jobs.refresh import RefreshJob, RefreshSources
from meterbook.jobs.staging import read_staged, build_staging_report, sync_staging
from meterbook.jobs.warehouse import Warehouse
from meterbook.operators.projection import add_provenance_column
from meterbook.plans import ledgers
from meterbook.plans.changelog import create_empty_changelog
from meterbook.plans.ledgers import CALC_LEDGER_INPUTS, POINT_LEDGER_INPUTS
from meterbook.queries import DEFAULT_RUN_TIME
from meterbook.sources.folder import ParquetSource
from meterbook.sources.sites import Site, raise_on_site_failures, get_site_ids

logger = logging.getLogger(__name__)

# View config for maintenance staff. It deliberately includes mistakes typical of user settings:
# columns missing from the ledger, two columns renamed to the same name, and a column listed twice.
VIEW_RENAMES = {
    "point_id": "point_no",
    "tag_name": "caption",
    "ori_tag_name": "caption",
    "equipment_name": "machine",
    "source_device_name": "feed",
    "serial_no": "serial",
}
VIEW_ORDER = (
    "site_id",
    "machine",
    "caption",
    "serial",
    "point_no",
    "workshop",
    "feed",
    "tag_name",
    "machine",
)


def site_staging_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each site's seven tables with all columns as strings and return metrics per staging table."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    sites = source.sites()
    sync_staging(source, sites, warehouse)
    return build_staging_report(warehouse, sites)


def dictionary_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the shared dictionaries with mapped types and normalized names, and return the media dictionary."""
    warehouse = Warehouse.at(spark, output_dir)
    sync_dictionaries(ParquetSource(spark, data_dir), warehouse)
    return warehouse.dictionary(MEDIA_DICTIONARY.name).read()


def calc_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the calculation ledger, joining each link to its point, rule and services."""
    tables = ParquetSource(spark, data_dir).tables(*CALC_LEDGER_INPUTS)
    return build_calc_ledger(tables, Warehouse.at(spark, output_dir))


def point_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the point ledger, joining each point to its equipment and data source."""
    tables = ParquetSource(spark, data_dir).tables(*POINT_LEDGER_INPUTS)
    return build_point_ledger(tables, Warehouse.at(spark, output_dir))


def point_ledger_custom_view(
    spark: SparkSession,
    data_dir: str,
    renames: Mapping[str, str] = VIEW_RENAMES,
    order: Sequence[str] = VIEW_ORDER,
) -> DataFrame:
    """Return the point ledger with user-defined column names and column order."""
    tables = ParquetSource(spark, data_dir).tables(*POINT_LEDGER_INPUTS)
    return ColumnSettings(renames, order).shape(ledgers.point_ledger(tables))


def point_ledger_site_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export each site's point ledger to its own directory and return the exported rows."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    return export_point_ledgers(
        source.tables(*POINT_LEDGER_INPUTS), source.sites(), warehouse, run_time
    ).rows


def point_snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export the per-site point ledgers, combine them into one snapshot and return its summary."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    exports = export_point_ledgers(
        source.tables(*POINT_LEDGER_INPUTS), source.sites(), warehouse, run_time
    )
    return publish_point_snapshot(exports, warehouse, run_time).drop("site_id")


def calc_snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the registered sites' calculation ledgers as one snapshot and return its summary."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    tables = source.tables(*CALC_LEDGER_INPUTS)

    def build_ledger_for_sites(sites: Sequence[Site]) -> DataFrame:
        return ledgers.calc_ledger(ledgers.filter_by_sites(tables, get_site_ids(sites)))

    publish_calc_snapshot(build_ledger_for_sites, source.sites(), warehouse, run_time)
    return add_provenance_column(
        read_calc_summary(warehouse, run_time),
        "run_stamp",
        run_stamp(run_time),
        first=True,
    )


def equipment_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each site's equipment and combine it into one master table, left unchanged if any site fails."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    sites = source.sites()
    raise_on_site_failures(sync_staging(source, sites, warehouse, ["equipment"]))
    return build_equipment_master(
        [read_staged(warehouse, "equipment", get_site_ids(sites))], warehouse
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild all outputs in six restartable stages and return their row counts."""
    source = ParquetSource(spark, data_dir)
    return RefreshJob(
        RefreshSources(source.sites(), source, source),
        Warehouse.at(spark, output_dir),
        run_time,
    ).run()


def daily_refresh_and_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the full refresh, then audit today's snapshot against the archive."""
    source = ParquetSource(spark, data_dir)
    job = RefreshJob(
        RefreshSources(source.sites(), source, source),
        Warehouse.at(spark, output_dir),
        run_time,
    )
    archive_df = source.table("ledger_snapshots")
    try:
        return job.run_and_audit(archive=archive_df)
    except NotFoundError as exc:
        logger.error("no changelog is written: %s", exc)
        return create_empty_changelog(spark)
