"""Stage the site tables in the warehouse as strings, so all ledgers are built from the same source state."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
)

from meterbook.functions.names import site_table_name
from meterbook.jobs.warehouse import Warehouse
from meterbook.layout import SITE_TABLES, STAGING_WIDTH, UNLIMITED_COLUMNS
from meterbook.operators.casting import cast_columns_to_string
from meterbook.operators.profile import string_lengths, get_string_columns
from meterbook.operators.projection import (
    require_columns,
    select_unique_columns,
    add_provenance_column,
)
from meterbook.operators.unions import union_with_source
from meterbook.session import run_concurrently
from meterbook.sources.sites import (
    Site,
    SiteSource,
    sites_to_dataframe,
    get_site_ids,
    run_skipping_unreadable_sites,
)
from meterbook.sources.store import Version

logger = logging.getLogger(__name__)


def to_staging_format(df: DataFrame) -> DataFrame:
    """Cast every column of a site table except ``site_id`` to string."""
    return cast_columns_to_string(df, keep=["site_id"])


def sync_staging(
    source: SiteSource,
    sites: Sequence[Site],
    warehouse: Warehouse,
    table_names: Sequence[str] = SITE_TABLES,
) -> dict[Site, Exception]:
    """Sync the staged tables with the registered ``sites``, using one write per table.

    An unreadable site keeps its previous copy of every table, so old and new data are never mixed.
    Partitions of sites that are no longer registered are removed.

    Returns:
        A mapping of each failed site to its error.
    """

    def write_table(table_name: str, batch: Sequence[Site]) -> Version:
        df = to_staging_format(source.site_rows(table_name, batch))
        observation = Observation()
        metrics = [
            count("*").alias("rows"),
            count_if(_exceeds_staging_width(df)).alias("wide"),
        ]
        version = warehouse.staged(table_name).write(df.observe(observation, *metrics))
        logger.info("copied %d rows of %s", observation.get["rows"], table_name)
        if wide_row_count := observation.get["wide"]:
            logger.warning(
                "%d rows of %s have a value over %d characters",
                wide_row_count,
                table_name,
                STAGING_WIDTH,
            )
        return version

    versions, failures = run_skipping_unreadable_sites(
        sites,
        attempt=lambda batch: run_concurrently(
            warehouse.spark,
            lambda table_name: write_table(table_name, batch),
            table_names,
        ),
        inputs_of=lambda site: [
            source.site_rows(table_name, [site]) for table_name in table_names
        ],
    )
    copied_site_ids = get_site_ids([site for site in sites if site not in failures])
    for table_name, version in zip(table_names, versions):
        warehouse.staged(table_name).commit(version, copied_site_ids)
        warehouse.staged(table_name).keep_only(get_site_ids(sites))
    return failures


def stage_table(df: DataFrame, warehouse: Warehouse, table_name: str) -> None:
    """Overwrite an entire staged table. The rows may belong to any site, registered or not."""
    warehouse.staged(table_name).replace(to_staging_format(df))


def reload_site(
    df: DataFrame, warehouse: Warehouse, table_name: str, site_id: int
) -> None:
    """Overwrite one site's partition of a staged table without rewriting the other partitions.

    ``df`` may be empty, and its ``site_id`` column is optional.
    """
    if "site_id" not in df.columns:
        df = add_provenance_column(
            df, "site_id", lit(site_id).cast("bigint"), first=True
        )
    warehouse.staged(table_name).replace(to_staging_format(df), sections=[site_id])


def read_staged(
    warehouse: Warehouse,
    table_name: str,
    sites: Sequence[int] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a staged table, optionally pruned to the given site partitions and columns."""
    df = warehouse.staged(table_name).read(sites)
    return (
        df
        if columns is None
        else select_unique_columns(require_columns(df, columns, table_name), columns)
    )


def build_staging_report(
    warehouse: Warehouse,
    sites: Sequence[Site],
    table_names: Sequence[str] = SITE_TABLES,
) -> DataFrame:
    """Count rows, nulls, characters and rows exceeding the staging width, per site and staged table."""

    def profile_table(table_name: str) -> DataFrame:
        df = read_staged(warehouse, table_name)
        return df.select(
            "site_id",
            string_lengths(get_string_columns(df)).alias("lengths"),
            _exceeds_staging_width(df).alias("is_wide"),
        )

    totals_df = (
        union_with_source(
            {table_name: profile_table(table_name) for table_name in table_names},
            "table_name",
        )
        .select(
            "site_id",
            "table_name",
            "is_wide",
            posexplode("lengths").alias("position", "length"),
        )
        .groupBy("site_id", "table_name")
        .agg(
            count_if(col("position") == 0).alias("row_count"),
            count_if(col("length").isNull()).alias("null_cells"),
            F.sum("length").alias("total_chars"),
            count_if((col("position") == 0) & col("is_wide")).alias("wide_rows"),
        )
    )
    staged_name = site_table_name("table_name", "site_id", "site_name")
    return (
        sites_to_dataframe(warehouse.spark, sites)
        .withColumn("table_name", explode(lit(list(table_names))))
        .select("site_id", "table_name", staged_name.alias("staged_name"))
        .join(totals_df, ["site_id", "table_name"], "left")
        .fillna(0)
    )


def _exceeds_staging_width(df: DataFrame) -> Column:
    return (
        array_max(string_lengths(get_string_columns(df, UNLIMITED_COLUMNS)))
        > STAGING_WIDTH
    )
