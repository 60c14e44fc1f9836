"""Publish the ledgers of all sites as timestamped snapshots."""

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from meterbook.functions.names import section_label
from meterbook.jobs.exports import PointExportResult
from meterbook.jobs.warehouse import Warehouse
from meterbook.operators.joins import spread_join
from meterbook.plans.ledgers import with_source_site
from meterbook.sources.sites import (
    Site,
    sites_to_dataframe,
    get_site_ids,
    run_skipping_unreadable_sites,
)
from meterbook.sources.snapshots import Manifest

logger = logging.getLogger(__name__)


def publish_calc_snapshot(
    load_ledger: Callable[[Sequence[Site]], DataFrame],
    sites: Sequence[Site],
    warehouse: Warehouse,
    run_time: datetime,
    stale_sites: Collection[Site] = (),
) -> Manifest:
    """Publish the sites' calculation ledgers as a snapshot partitioned by site ID.

    A site whose ledger cannot be read is skipped and listed in the manifest's ``unreadable_sites``
    note. Publishing is idempotent for a given run time.

    Args:
        load_ledger: Returns the ledger rows for any subset of the sites, either stored or freshly joined.
        stale_sites: Sites that could not be read in this run, so their rows come from an earlier copy.
            They are listed in both the ``unreadable_sites`` and ``stale_sites`` notes.
    """

    def publish_batch(batch: Sequence[Site]) -> Manifest:
        snapshot_df = with_source_site(
            load_ledger(batch), sites_to_dataframe(warehouse.spark, batch)
        )
        notes = {
            "unreadable_sites": [
                site.site_name
                for site in sites
                if site not in batch or site in stale_sites
            ]
        }
        if stale_sites:
            notes["stale_sites"] = [
                site.site_name for site in batch if site in stale_sites
            ]
        return warehouse.snapshots("calc_ledger").publish(
            snapshot_df, run_time, "site_id", get_site_ids(batch), notes
        )

    manifest, _ = run_skipping_unreadable_sites(
        sites, publish_batch, lambda site: [load_ledger([site])]
    )
    logger.info(
        "the calc_ledger snapshot of %s holds %d rows", run_time, manifest.row_count
    )
    return manifest


def read_calc_summary(warehouse: Warehouse, snapshot_ts: datetime) -> DataFrame:
    """Read a calculation snapshot's summary: the rows of all sites, with ``source_site`` as the last column."""
    return warehouse.snapshots("calc_ledger").read(snapshot_ts).drop("site_id")


def read_calc_section(
    warehouse: Warehouse, snapshot_ts: datetime, site_id: int
) -> DataFrame:
    """Read one site's partition of a calculation snapshot, with only the ledger columns."""
    return (
        warehouse.snapshots("calc_ledger")
        .read(snapshot_ts, site_id)
        .drop("site_id", "source_site")
    )


def publish_point_snapshot(
    exports: PointExportResult, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Combine the sites' exported point ledgers into one snapshot partitioned by site ID.

    Returns:
        The summary: site_id, site_name, section_label and the exported columns. If no site was exported,
        nothing is published and the summary is empty.
    """
    sites = list(exports.names)
    labels_df = sites_to_dataframe(warehouse.spark, sites).select(
        "site_id",
        "site_name",
        section_label("site_id", "site_name").alias("section_label"),
    )
    summary_df = spread_join(labels_df, exports.rows.drop("export_name"), ["site_id"])
    if not sites:
        logger.warning("no site was exported, so no point_ledger snapshot is published")
        return summary_df
    store = warehouse.snapshots("point_ledger")
    store.publish(summary_df, run_time, "site_id", get_site_ids(sites))
    return store.read(run_time)
