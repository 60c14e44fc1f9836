"""Build the calculation ledger and the point ledger for all sites in a single query plan.

The typed source tables and their string-typed staging copies produce identical ledgers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterbook.functions.names import short_site_name
from meterbook.layout import (
    CALC_LEDGER_LAYOUT,
    EQUIPMENT_COLUMNS,
    LOOKUP_DICTIONARIES,
    POINT_COLUMNS,
    SITE_TABLES,
)
from meterbook.operators.casting import cast_columns_to_string
from meterbook.operators.joins import spread_join
from meterbook.operators.projection import ProjectionSpec, require_columns
from meterbook.plans.lookups import (
    DEFAULT_MATCH_CONFIG,
    LookupJoiner,
    MatchConfig,
    Tables,
)

CALC_LEDGER_INPUTS = (*SITE_TABLES, *LOOKUP_DICTIONARIES)
POINT_LEDGER_INPUTS = ("points", "equipment", "data_sources")

CALC_LEDGER_SPEC = ProjectionSpec.from_settings(
    {
        "table_name_template": "calc_ledger_{site_id}_{site_name}",
        "column_mapping": {name: name for name, _, _ in CALC_LEDGER_LAYOUT},
        "column_order": [name for name, _, _ in CALC_LEDGER_LAYOUT],
        "column_sources": {name: source for name, source, _ in CALC_LEDGER_LAYOUT},
    }
)


def filter_by_sites(tables: Tables, site_ids: Sequence[int]) -> Tables:
    """Filter the site tables to the given sites, leaving dictionary tables unchanged."""
    site_filter = col("site_id").isin(list(site_ids))
    return {
        name: df.filter(site_filter) if name in SITE_TABLES else df
        for name, df in tables.items()
    }


def calc_ledger(
    tables: Tables,
    spec: ProjectionSpec = CALC_LEDGER_SPEC,
    match_config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Return one row per rule-point link and service, with ``site_id`` and the spec's columns as strings.

    Points and rules are enriched first, so the links go through only two joins. The rule side is
    joined last because it fans out the rows. The links may be a streaming DataFrame.
    """
    joiner = LookupJoiner(tables, match_config)
    with_points = joiner.by_id(
        joiner.table("rule_points"),
        joiner.point_side(),
        "rule_points.tag_id",
        "points.id",
    )
    joined = joiner.by_id(
        with_points,
        joiner.rule_side(),
        "rule_points.aggregation_relation_id",
        "rules.id",
    )
    return cast_columns_to_string(
        spec.project(joined, leading=["rule_points.site_id"]), keep=["site_id"]
    )


def with_source_site(ledger: DataFrame, sites: DataFrame) -> DataFrame:
    """Append the site's short name as ``source_site``, dropping rows of unregistered sites."""
    site_names = sites.select(
        "site_id", short_site_name("site_name").alias("source_site")
    )
    return spread_join(ledger, site_names, ["site_id"])


def point_ledger(
    tables: Tables, match_config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Build the stored point ledger, where ``device_id`` is the id of the matched equipment."""
    return _select_point_columns(
        tables,
        LookupJoiner(tables, match_config).located_points(),
        device_id="equipment.id",
        source_columns=["data_sources.id AS source_id"],
    )


def build_point_ledger_export(
    tables: Tables, match_config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Build the point ledger that is exported to sites.

    Here ``device_id`` is the point's foreign key to its data source, and the joins are null-safe.
    """
    return _select_point_columns(
        tables,
        LookupJoiner(tables, match_config).located_points(nulls_match=True),
        device_id="points.device_id",
        source_columns=[],
    )


def _select_point_columns(
    tables: Tables, joined: DataFrame, device_id: str, source_columns: list[str]
) -> DataFrame:
    require_columns(tables["points"], POINT_COLUMNS, "points")
    require_columns(tables["equipment"], EQUIPMENT_COLUMNS, "equipment")
    require_columns(tables["data_sources"], ["device_name"], "data_sources")
    ledger = joined.selectExpr(
        "points.site_id",
        "points.id AS point_id",
        *[f"points.{name}" for name in POINT_COLUMNS],
        f"{device_id} AS device_id",
        *[f"equipment.{name}" for name in EQUIPMENT_COLUMNS],
        *source_columns,
        "data_sources.device_name AS source_device_name",
    )
    return cast_columns_to_string(ledger, keep=["site_id"])
