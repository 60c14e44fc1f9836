"""Site registry and multi-site reads with per-site failure isolation."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, Protocol, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from meterbook.errors import MeterbookError, UnreadableSiteError
from meterbook.operators.bounded import collect_bounded, create_literal_df
from meterbook.operators.projection import require_columns

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

MAX_SITES = 10_000

# Errors that reading a source can raise, as opposed to bugs in the calling code.
SOURCE_ERRORS = (PySparkException, Py4JJavaError, MeterbookError)


class Site(NamedTuple):
    """A factory site. Its exports are written to ``export_dir``, relative to the output directory."""

    site_id: int
    site_name: str
    export_dir: str | None = None


class SiteSource(Protocol):
    """A data source for per-site tables."""

    def site_rows(self, table: str, sites: Sequence[Site]) -> DataFrame:
        """Return the table's rows for the given sites, including a ``site_id`` column."""


class TableSource(Protocol):
    """A data source for tables shared by all sites."""

    def table(self, name: str) -> DataFrame:
        """Return the full table, or raise ``NotFoundError`` if it does not exist."""


def read_sites(registry_df: DataFrame) -> list[Site]:
    """Return the sites in a registry table, sorted by ID."""
    require_columns(registry_df, ["site_id", "site_name"], "the site registry")
    sites_df = registry_df.select(
        *[name for name in Site._fields if name in registry_df.columns]
    )
    rows = collect_bounded(sites_df, "sites", MAX_SITES)
    return sorted((Site(*row) for row in rows), key=lambda site: site.site_id)


def get_site_ids(sites: Sequence[Site]) -> list[int]:
    """Return the IDs of the given sites."""
    return [site.site_id for site in sites]


def sites_to_dataframe(spark: SparkSession, sites: Sequence[Site]) -> DataFrame:
    """Convert sites to a DataFrame with the registry schema."""
    return create_literal_df(
        spark, sites, "site_id bigint, site_name string, export_dir string"
    )


def run_skipping_unreadable_sites(
    sites: Sequence[Site],
    attempt: Callable[[Sequence[Site]], Result],
    inputs_of: Callable[[Site], Sequence[DataFrame]],
) -> tuple[Result, dict[Site, Exception]]:
    """Run ``attempt`` for all sites at once and, on failure, retry without the unreadable sites.

    A successful run has no overhead: each site's inputs are read individually only after a failure,
    to identify the unreadable sites. If none or all of them are unreadable, the original error is re-raised.

    Returns:
        The result of ``attempt`` and a mapping from each skipped site to its error.
    """
    try:
        return attempt(sites), {}
    except SOURCE_ERRORS:
        failures = {
            site: error
            for site in sites
            if (error := _find_read_error(site, inputs_of))
        }
        if len(failures) in (0, len(sites)):
            raise
    for site, error in failures.items():
        logger.error(
            "site %s (%s) failed and is left out: %s",
            site.site_id,
            site.site_name,
            error,
        )
    return attempt([site for site in sites if site not in failures]), failures


def raise_on_site_failures(failures: Mapping[Site, Exception]) -> None:
    """Raise ``UnreadableSiteError`` if there are any failures."""
    if failures:
        names = ", ".join(f"{site.site_id} ({site.site_name})" for site in failures)
        raise UnreadableSiteError(f"these sites could not be read: {names}") from next(
            iter(failures.values())
        )


def _find_read_error(
    site: Site, inputs_of: Callable[[Site], Sequence[DataFrame]]
) -> Exception | None:
    try:
        for df in inputs_of(site):
            df.write.format("noop").mode("append").save()
    except SOURCE_ERRORS as error:
        return error
    return None
