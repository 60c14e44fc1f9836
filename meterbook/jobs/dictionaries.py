"""Sync the dictionary (lookup) tables shared by all sites, normalizing types and sanitizing column names."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from meterbook.errors import NotFoundError
from meterbook.jobs.warehouse import Warehouse
from meterbook.operators.casting import normalize_types
from meterbook.operators.projection import sanitize_columns
from meterbook.session import run_concurrently
from meterbook.sources.sites import SOURCE_ERRORS, TableSource

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DictionarySpec:
    """A dictionary table to sync. Both mappings are keyed by source column name and may omit columns."""

    name: str
    renames: Mapping[str, str] = field(default_factory=dict)
    declared_types: Mapping[str, str] = field(default_factory=dict)

    def stored_form(self, source_df: DataFrame) -> DataFrame:
        """Convert source rows to the warehouse column types and names."""
        return sanitize_columns(
            normalize_types(source_df, self.declared_types), self.renames
        )

    def with_source_names(self, stored_df: DataFrame) -> DataFrame:
        """Revert the column renames, since the ledger spec refers to columns by their source names."""
        source_names = {
            stored_name: source_name
            for source_name, stored_name in self.renames.items()
        }
        return stored_df.toDF(
            *[source_names.get(name, name) for name in stored_df.columns]
        )


MEDIA_DICTIONARY = DictionarySpec(
    "business_attributes",
    renames={"id": "attribute_id", "name": "attribute_name"},
    declared_types={
        "energy_factor": "numeric",
        "unit_price": "NUMERIC(12,4)",
        "extra_json": "json",
    },
)
DICTIONARIES = (
    MEDIA_DICTIONARY,
    DictionarySpec("workshop_codes"),
    DictionarySpec("sites"),
)


def sync_dictionaries(
    source: TableSource,
    warehouse: Warehouse,
    dictionaries: Sequence[DictionarySpec] = DICTIONARIES,
) -> dict[str, Exception]:
    """Overwrite each stored dictionary table, keeping the previous copy if the source is missing or the sync fails.

    Returns:
        The exception for each failed dictionary, keyed by name. A missing source table only logs a warning.
    """

    def sync_dictionary(dictionary: DictionarySpec) -> Exception | None:
        try:
            df = dictionary.stored_form(source.table(dictionary.name))
            warehouse.dictionary(dictionary.name).replace(df)
        except NotFoundError as error:
            logger.warning("dictionary %s is skipped: %s", dictionary.name, error)
        except SOURCE_ERRORS as error:
            logger.error("dictionary %s failed: %s", dictionary.name, error)
            return error
        return None

    errors = run_concurrently(warehouse.spark, sync_dictionary, dictionaries)
    return {
        dictionary.name: error
        for dictionary, error in zip(dictionaries, errors)
        if error
    }
