"""Lookup joins between the site tables and the dictionary tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from meterbook.errors import SettingsError
from meterbook.functions.text import loose, plain
from meterbook.layout import LOOKUP_DICTIONARIES
from meterbook.operators.joins import (
    find_skewed_keys,
    name_lookup,
    salted_left_join,
    spread_join,
)
from meterbook.operators.projection import require_columns
from meterbook.operators.unions import union_all

Tables = Mapping[str, DataFrame]

# Join key columns required in each table.
_JOIN_COLUMNS = {
    "rule_points": ("site_id", "aggregation_relation_id", "tag_id"),
    "points": ("site_id", "id", "equipment_id", "device_id"),
    "rules": ("site_id", "id", "business_attribute"),
    "services": ("site_id", "agg_relation_id", "interface_id"),
    "interfaces": ("site_id", "id"),
    "equipment": ("site_id", "id", "base_name", "workshop"),
    "data_sources": ("site_id", "id"),
    "business_attributes": ("name",),
    "workshop_codes": ("base_name", "workshop"),
}

_ID_LOOKUPS = ("points", "rules", "interfaces", "equipment", "data_sources")
LOOKUPS = (*_ID_LOOKUPS, "services", *LOOKUP_DICTIONARIES)

_KEY_NORMALIZERS = {"exact": col, "plain": plain, "loose": loose}

_spread_left_join = partial(spread_join, how="left")


@dataclass(frozen=True)
class MatchConfig:
    """Join key normalization for each lookup. Spaces and leading zeros are always significant.

    Attributes:
        modes: Match mode by lookup table name: ``exact``, ``plain`` to ignore case and accents, or ``loose``
            to also ignore character width. Defaults to ``exact`` for ids and ``plain`` for names.
    """

    modes: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if invalid_entries := [
            f"{name}: {mode}"
            for name, mode in self.modes.items()
            if name not in LOOKUPS or mode not in _KEY_NORMALIZERS
        ]:
            raise SettingsError(
                f"unknown lookups or ways of matching: {', '.join(invalid_entries)}"
            )

    def form(self, table: str) -> Callable[[str], Column]:
        """Return the function that normalizes join keys for the given lookup table."""
        return _KEY_NORMALIZERS[
            self.modes.get(table, "plain" if table in LOOKUP_DICTIONARIES else "exact")
        ]


DEFAULT_MATCH_CONFIG = MatchConfig()


@dataclass(frozen=True)
class LookupJoiner:
    """Builds left joins between the given tables. Columns are always qualified as ``table.column``.

    Unmatched rows get nulls, and rows with multiple matches fan out to one row per match.
    """

    tables: Tables
    matching: MatchConfig = DEFAULT_MATCH_CONFIG

    def table(self, name: str) -> DataFrame:
        """Validate that the table has its join columns and return it aliased by name."""
        return require_columns(self.tables[name], _JOIN_COLUMNS[name], name).alias(name)

    def by_id(
        self,
        left: DataFrame,
        right: DataFrame,
        foreign_key: str,
        lookup_key: str,
        *,
        nulls_match: bool = False,
    ) -> DataFrame:
        """Left join on ``foreign_key = lookup_key`` within each site.

        Skew on the left side is expected, and is split at run time. Skew on the right side is rare,
        so per-join skew detection and salting only run if some lookup table is known to have skewed keys.
        """
        left_table, right_table = (
            name.partition(".")[0] for name in (foreign_key, lookup_key)
        )
        normalize = self.matching.form(right_table)
        join = salted_left_join if self._has_crowded_ids else _spread_left_join
        left = left.withColumn("_sought", normalize(foreign_key))
        right = right.withColumn("_found", normalize(lookup_key))
        join_keys = {
            f"{left_table}.site_id": f"{right_table}.site_id",
            "_sought": "_found",
        }
        return join(left, right, join_keys, nulls_match=nulls_match).drop(
            "_sought", "_found"
        )

    def equipment_with_workshop_code(self) -> DataFrame:
        """Join equipment to the workshop code dictionary."""
        join_keys = {
            f"equipment.{name}": f"workshop_codes.{name}"
            for name in ("base_name", "workshop")
        }
        return name_lookup(
            self.table("equipment"),
            self.table("workshop_codes"),
            join_keys,
            self.matching.form("workshop_codes"),
        )

    def rules_with_medium(self) -> DataFrame:
        """Join rules to the business attribute dictionary by medium name."""
        join_keys = {"rules.business_attribute": "business_attributes.name"}
        return name_lookup(
            self.table("rules"),
            self.table("business_attributes"),
            join_keys,
            self.matching.form("business_attributes"),
        )

    def with_services(self, rules: DataFrame) -> DataFrame:
        """Return one row per rule and service, with the service's interface. Rules without services are kept."""
        rule_services = self.by_id(
            rules, self.table("services"), "rules.id", "services.agg_relation_id"
        )
        return self.by_id(
            rule_services,
            self.table("interfaces"),
            "services.interface_id",
            "interfaces.id",
        )

    def located_points(
        self, equipment: DataFrame | None = None, *, nulls_match: bool = False
    ) -> DataFrame:
        """Join points to their equipment and data source."""
        equipment = self.table("equipment") if equipment is None else equipment
        points = self.table("points")
        sources = self.table("data_sources")
        with_equipment = self.by_id(
            points,
            equipment,
            "points.equipment_id",
            "equipment.id",
            nulls_match=nulls_match,
        )
        return self.by_id(
            with_equipment,
            sources,
            "points.device_id",
            "data_sources.id",
            nulls_match=nulls_match,
        )

    def point_side(self) -> DataFrame:
        """Return points enriched with equipment, workshop codes and data sources for the calculation ledger."""
        return self.located_points(self.equipment_with_workshop_code())

    def rule_side(self) -> DataFrame:
        """Return rules enriched with media, services and interfaces for the calculation ledger."""
        return self.with_services(self.rules_with_medium())

    @cached_property
    def _has_crowded_ids(self) -> bool:
        def hash_keys(name: str, df: DataFrame, key: str) -> DataFrame:
            return df.select(
                xxhash64(lit(name), "site_id", self.matching.form(name)(key)).alias(
                    "key"
                )
            )

        keys = [
            hash_keys(name, self.table(name), "id")
            for name in _ID_LOOKUPS
            if name in self.tables
        ]
        if "services" in self.tables:
            keys.append(
                hash_keys(
                    "services",
                    self.table("services").dropna(subset="agg_relation_id"),
                    "agg_relation_id",
                )
            )
        return bool(find_skewed_keys(union_all(keys), col("key")))
