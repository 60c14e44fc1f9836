"""JDBC sources for site and dictionary databases, and a JDBC table sink.

The database's JDBC driver must be on Spark's classpath.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegralType

from meterbook.errors import NotFoundError, SchemaError, SettingsError
from meterbook.operators.profile import find_overlength_values
from meterbook.operators.projection import add_provenance_column
from meterbook.operators.unions import union_mixed_types
from meterbook.session import run_concurrently
from meterbook.sources.sites import Site

# SQLSTATE codes for a missing table in MySQL, PostgreSQL and Derby, plus Derby's code for a missing schema.
_TABLE_NOT_FOUND_SQLSTATES = ("42S02", "42P01", "42X05", "42Y07")

# Reads are range-partitioned on the first of these columns that the table has with an integral type.
_PARTITION_COLUMNS = ("id", "tag_id", "agg_relation_id")

_READ_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


@dataclass(frozen=True)
class Database:
    """A JDBC database accessed with at most ``connections`` connections per table.

    Attributes:
        options: Spark's JDBC options and connection properties, such as ``user`` and ``password``.
        table_names: Mapping from logical to physical table names, where they differ.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, *layers: Mapping) -> "Database":
        """Build from layered settings, such as defaults and site overrides. Later layers take precedence.

        ``url`` may contain placeholders like ``{host}``, which are resolved from the merged settings.
        ``options`` and ``table_names`` are merged key by key.
        """
        merged_settings = {
            key: value for layer in layers for key, value in layer.items()
        }
        options, table_names = (
            {
                key: value
                for layer in layers
                for key, value in layer.get(setting_name, {}).items()
            }
            for setting_name in ("options", "table_names")
        )
        try:
            url = merged_settings["url"].format_map(merged_settings)
        except KeyError as error:
            raise SettingsError(f"the database settings lack {error}") from error
        return cls(
            spark,
            url,
            options,
            table_names,
            merged_settings.get("connections", cls.connections),
        )

    def table(self, table_name: str) -> DataFrame:
        """Read a full table with its source schema, in parallel if it has an integral ID column."""
        physical_name = self.table_names.get(table_name, table_name)
        try:
            unpartitioned_df = self._load(dbtable=physical_name)
        except Py4JJavaError as error:
            if self._sql_state(error) in _TABLE_NOT_FOUND_SQLSTATES:
                raise NotFoundError(
                    f"the database has no table {physical_name}"
                ) from error
            raise
        partition_options = self._ranges(physical_name, unpartitioned_df)
        return (
            self._load(dbtable=physical_name, **partition_options)
            if partition_options
            else unpartitioned_df
        )

    def replace_table(
        self,
        table_name: str,
        df: DataFrame,
        *,
        batch_size: int = 1000,
        width: int | None = None,
    ) -> None:
        """Drop and recreate a table, then load it with batched inserts.

        If ``width`` is set, string columns are created as ``VARCHAR(width)``, and a longer value
        raises ``SchemaError`` before the existing table is modified.
        """
        options = {
            **self.options,
            "batchsize": batch_size,
            "numPartitions": self.connections,
        }
        if width is not None:
            if overlength_row := find_overlength_values(df, width).first():
                raise SchemaError(
                    f"{overlength_row.column_name} has values over {width} characters"
                )
            string_columns = [
                column for column, type_name in df.dtypes if type_name == "string"
            ]
            if string_columns:
                options["createTableColumnTypes"] = ", ".join(
                    f"`{c}` VARCHAR({width})" for c in string_columns
                )
        df.write.options(**options).jdbc(
            self.url, self.table_names.get(table_name, table_name), "overwrite"
        )

    def _load(self, **options: object) -> DataFrame:
        merged_options = {**_READ_OPTIONS, **self.options, **options}
        return self.spark.read.format("jdbc").load(url=self.url, **merged_options)

    def _ranges(self, physical_name: str, df: DataFrame) -> dict:
        """Return JDBC options that partition a read by ID range. Null IDs go to the first partition."""
        integral_columns = {
            f.name.lower(): f.name
            for f in df.schema
            if isinstance(f.dataType, IntegralType)
        }
        partition_column = next(
            (
                integral_columns[name]
                for name in _PARTITION_COLUMNS
                if name in integral_columns
            ),
            None,
        )
        if partition_column is None or self.connections < 2:
            return {}
        dialect = getattr(
            self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self.url)
        quoted_column = dialect.quoteIdentifier(partition_column)
        lower_bound, upper_bound = self._load(
            query=f"SELECT MIN({quoted_column}) lo, MAX({quoted_column}) hi FROM {physical_name}"
        ).first()
        if lower_bound is None:
            return {}
        bounds = {"lowerBound": lower_bound, "upperBound": upper_bound}
        return {
            "partitionColumn": partition_column,
            "numPartitions": self.connections,
            **bounds,
        }

    def _sql_state(self, error: Py4JJavaError) -> str | None:
        sql_exception_class = self.spark._jvm.java.lang.Class.forName(
            "java.sql.SQLException"
        )
        cause = error.java_exception
        while cause is not None and not sql_exception_class.isInstance(cause):
            cause = cause.getCause()
        return None if cause is None else cause.getSQLState()


@dataclass(frozen=True)
class SiteDatabases:
    """Per-site databases, keyed by site ID and exposed as tables unioned across sites."""

    spark: SparkSession
    databases: Mapping[int, Database]

    def site_rows(self, table_name: str, sites: Sequence[Site]) -> DataFrame:
        """Union a table across the given sites. Columns missing from a site are filled with null."""

        def read_site_table(site: Site) -> DataFrame:
            site_df = self.databases[site.site_id].table(table_name)
            return add_provenance_column(
                site_df, "site_id", lit(site.site_id).cast("bigint"), first=True
            )

        return union_mixed_types(run_concurrently(self.spark, read_site_table, sites))
