"""Rebuild the stored ledgers and the equipment master, and copy them to a database."""

import logging
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from meterbook.errors import SchemaError
from meterbook.functions.names import clean_name
from meterbook.jobs.warehouse import Warehouse
from meterbook.layout import LEDGER_WIDTH
from meterbook.operators.bounded import collect_bounded
from meterbook.operators.profile import row_counts
from meterbook.operators.projection import ProjectionSpec
from meterbook.plans.equipment import union_site_tables
from meterbook.plans.ledgers import CALC_LEDGER_SPEC, calc_ledger, point_ledger
from meterbook.plans.lookups import DEFAULT_MATCH_CONFIG, MatchConfig, Tables
from meterbook.session import run_concurrently
from meterbook.sources.jdbc import Database
from meterbook.sources.sites import Site, get_site_ids

logger = logging.getLogger(__name__)


def build_calc_ledger(
    tables: Tables,
    warehouse: Warehouse,
    sites: Sequence[Site] | None = None,
    spec: ProjectionSpec = CALC_LEDGER_SPEC,
    match_config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Overwrite the stored calculation ledger, log per-site row counts, and return the stored ledger.

    Args:
        sites: The sites contained in ``tables``; only their partitions are overwritten. By default the
            whole ledger is overwritten. In both cases, a site without links ends up with no rows.
    """
    ledger_df = calc_ledger(tables, spec, match_config)
    if len({name.lower() for name in ledger_df.columns}) != 1 + len(spec.columns):
        raise SchemaError(
            f"expected site_id and {len(spec.columns)} other columns: {ledger_df.columns}"
        )
    store = warehouse.ledger("calc_ledger")
    tasks = [
        lambda: store.replace(
            ledger_df, None if sites is None else get_site_ids(sites)
        ),
        lambda: _log_row_counts(tables, sites),
    ]
    run_concurrently(warehouse.spark, operator.call, tasks)
    stored_df = store.read()
    _log_row_counts({"calc_ledger": stored_df}, sites)
    return stored_df


def _log_row_counts(tables: Tables, sites: Sequence[Site] | None) -> None:
    counts = collect_bounded(
        row_counts(tables, "site_id", get_site_ids(sites or [])), "row counts"
    )
    for name in tables:
        counts_by_site = dict(
            sorted(
                (site_id, row_count)
                for table, site_id, row_count in counts
                if table == name
            )
        )
        logger.info("rows of %s: %s", name, counts_by_site.get(None, counts_by_site))


def build_point_ledger(
    tables: Tables,
    warehouse: Warehouse,
    sites: Sequence[Site] | None = None,
    match_config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Overwrite the stored point ledger for the given sites (all by default) and return it."""
    store = warehouse.ledger("point_ledger")
    store.replace(
        point_ledger(tables, match_config),
        None if sites is None else get_site_ids(sites),
    )
    return store.read()


def build_equipment_master(
    source_dfs: Iterable[DataFrame],
    warehouse: Warehouse,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the equipment master with the union of ``source_dfs`` and return it.

    Columns are aligned by their normalized names, and ``site_id`` is dropped. If any source cannot
    be read, the existing master is left unchanged.
    """
    master_table = warehouse.equipment_master()
    master_table.replace(union_site_tables(source_dfs, renames).drop("site_id"))
    return master_table.read()


def copy_to_database(
    warehouse: Warehouse,
    sites: Sequence[Site],
    database: Database,
    spec: ProjectionSpec = CALC_LEDGER_SPEC,
    width: int | None = LEDGER_WIDTH,
) -> None:
    """Overwrite the database tables for each site's two ledgers and for the equipment master.

    Args:
        width: The maximum length of the calculation ledger's database columns; ``None`` for unbounded text.
    """
    targets = (
        ("calc_ledger", spec.table_name_template, width),
        ("point_ledger", "point_ledger_{site_id}_{site_name}", None),
    )
    for site in sites:
        for ledger_name, name_template, column_width in targets:
            ledger_df = (
                warehouse.ledger(ledger_name).read([site.site_id]).drop("site_id")
            )
            database.replace_table(
                clean_name(name_template.format(**site._asdict())),
                ledger_df,
                width=column_width,
            )
    database.replace_table("equipment_master", warehouse.equipment_master().read())
