"""Column selection, renaming and ordering, using either a strict spec or lenient settings."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from meterbook.errors import SchemaError, SettingsError
from meterbook.functions.names import clean_name, quoted

SPEC_KEYS = ("table_name_template", "column_mapping", "column_order", "column_sources")


@dataclass(frozen=True)
class SpecColumn:
    """An output column with its source table and source column."""

    name: str
    table: str
    source: str


@dataclass(frozen=True)
class ProjectionSpec:
    """The names, order and sources of a wide table's columns."""

    table_name_template: str
    columns: tuple[SpecColumn, ...]

    @classmethod
    def from_settings(cls, settings: Mapping) -> "ProjectionSpec":
        """Build a spec from settings, raising ``SettingsError`` if they are incomplete or inconsistent.

        ``column_mapping`` maps each field to its output name and ``column_order`` orders those names.
        ``column_sources`` maps each field to its ``table``, or to ``table.column`` if the column name
        differs from the field name. ``table_name_template`` gives each site's database table name.
        """
        _raise_if_any("the spec lacks the keys", set(SPEC_KEYS) - set(settings))
        template, mapping, order, sources = (settings[key] for key in SPEC_KEYS)
        _raise_if_any("mapped but not ordered", set(mapping.values()) - set(order))
        _raise_if_any("ordered but not mapped", set(order) - set(mapping.values()))
        _raise_if_any(
            "named more than once",
            _find_duplicate_names(order) | _find_duplicate_names(mapping.values()),
        )
        _raise_if_any("without a source", set(mapping) - set(sources))

        columns_by_name = {}
        for field, name in mapping.items():
            table, _, source = sources[field].partition(".")
            columns_by_name[name] = SpecColumn(name, table, source or field)
        return cls(template, tuple(columns_by_name[name] for name in order))

    @property
    def names(self) -> list[str]:
        """The output column names in order."""
        return [column.name for column in self.columns]

    def project(self, joined_df: DataFrame, leading: Sequence[str] = ()) -> DataFrame:
        """Select ``leading`` and then the spec's columns from a join of aliased tables."""
        select_exprs = [
            f"{quoted(c.table)}.{quoted(c.source)} AS {quoted(c.name)}"
            for c in self.columns
        ]
        try:
            return joined_df.selectExpr(*leading, *select_exprs)
        except AnalysisException as error:
            raise SchemaError(
                f"the spec does not fit its tables: {error.getMessage()}"
            ) from error


def _raise_if_any(message: str, names: set[str]) -> None:
    if names:
        raise SettingsError(f"{message}: {', '.join(sorted(names))}")


def _find_duplicate_names(names: Iterable[str]) -> set[str]:
    """Return the duplicate names, compared case-insensitively as Spark does for column names."""
    return {name for name, count in Counter(map(str.lower, names)).items() if count > 1}


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> DataFrame:
    """Return ``df``, or raise ``SchemaError`` if a required column is missing. Only the schema is read."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise SchemaError(f"{description} lacks the columns: {', '.join(missing_cols)}")
    return df


def select_unique_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select each named column once, in order of first occurrence."""
    return df.selectExpr(*map(quoted, dict.fromkeys(names)))


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence. Rows are unchanged."""
    names = df.columns
    unique_names = list(dict.fromkeys(names))
    positional_df = df.toDF(*[f"_{i}" for i in range(len(names))])
    return positional_df.select(
        *[f"_{names.index(name)}" for name in unique_names]
    ).toDF(*unique_names)


def project_lenient(
    df: DataFrame, column_mapping: Mapping[str, str], column_order: Sequence[str]
) -> DataFrame:
    """Rename columns, then select those in ``column_order`` in that order.

    Unknown names are ignored. If a name is listed or produced twice, its first occurrence is used.
    """
    renamed_df = drop_duplicate_columns(
        df.toDF(*[column_mapping.get(name, name) for name in df.columns])
    )
    existing_cols = set(renamed_df.columns)
    return select_unique_columns(
        renamed_df, [name for name in column_order if name in existing_cols]
    )


def sanitize_columns(
    df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename the mapped columns, and strip all other names to letters, digits and underscores."""
    new_names = [
        (column_mapping or {}).get(name, clean_name(name)) for name in df.columns
    ]
    if invalid_names := [old for old, new in zip(df.columns, new_names) if not new]:
        raise SchemaError(f"column names become empty: {', '.join(invalid_names)}")
    if duplicate_names := _find_duplicate_names(new_names):
        raise SchemaError(f"column names collide: {', '.join(sorted(duplicate_names))}")
    return df.toDF(*new_names)


def add_provenance_column(
    df: DataFrame, name: str, value: Column | str | int, *, first: bool = False
) -> DataFrame:
    """Append a column recording the rows' source, or prepend it if ``first``. The name must not already exist."""
    if name.lower() in map(str.lower, df.columns):
        raise SchemaError(f"the table already has a column {name}")
    provenance_col = lit(value).alias(name)
    return df.select(provenance_col, "*") if first else df.select("*", provenance_col)
