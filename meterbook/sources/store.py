"""Versioned Parquet tables with atomic overwrite of the full table or individual partitions ("sections").

An in-place overwrite would leave partial data after a crash, could not truncate a single site's
partition, and could not use the table itself as input. Rows are therefore always written to a new
directory, and a small version file, written last, lists the directories that make up the table::

    <path>/data/<write>/by_site_id=3/part-*.parquet
    <path>/versions/0000000007.json

This module never deletes files. A table supports one writer at a time and any number of readers.
"""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterbook.errors import NotFoundError, SchemaError, StoreError
from meterbook.session import small_tasks
from meterbook.sources import filesystem
from meterbook.sources.sections import (
    partition_name,
    read_parquet_folders,
    build_partition_column,
    section_folders,
    section_name,
)


@dataclass(frozen=True)
class Version:
    """A table version: its schema, each partition's directory (``None`` if empty) and commit metadata."""

    schema: dict
    sections: dict[str, str | None]
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path``, optionally partitioned by the ``section_by`` column."""

    spark: SparkSession
    path: str
    section_by: str | None = None

    def version_number(self) -> int:
        """Return the latest version number, or 0 if the table does not exist."""
        file_names = filesystem.list_names(self.spark, f"{self.path}/versions")
        return int(file_names[-1].removesuffix(".json")) if file_names else 0

    def sections(self) -> list[str]:
        """Return the names of the stored partitions, including empty ones."""
        return list(self._version(self.version_number()).sections)

    def notes(self) -> dict:
        """Return the metadata recorded with the latest commit."""
        version_number = self.version_number()
        return self._version(version_number).notes if version_number else {}

    def read(
        self, sections: Iterable | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest or an earlier version. Later commits do not affect the returned DataFrame.

        If ``sections`` is given, only those partitions are scanned; an unknown one raises ``NotFoundError``.
        """
        table_version = self._version(version or self.version_number())
        names = (
            table_version.sections
            if sections is None
            else dict.fromkeys(map(section_name, sections))
        )
        if unknown := [name for name in names if name not in table_version.sections]:
            raise NotFoundError(f"{self.path} has no section for: {', '.join(unknown)}")
        return self._read(table_version, names)

    def read_stored(self, sections: Iterable) -> DataFrame | None:
        """Read the given partitions, ignoring missing ones. Return ``None`` before the first commit."""
        version_number = self.version_number()
        return (
            self._read(self._version(version_number), map(section_name, sections))
            if version_number
            else None
        )

    def replace(
        self,
        df: DataFrame,
        sections: Iterable | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the full table, or only the partitions in ``sections``; those without rows become empty."""
        self.commit(self.write(df), sections, notes)

    def write(self, df: DataFrame) -> Version:
        """Stage rows in a new directory that is invisible to readers until committed."""
        folder = f"data/{filesystem.generate_unique_name()}"
        output_path = f"{self.path}/{folder}"
        if self.section_by is None:
            df.write.parquet(output_path)
            return Version(df.schema.jsonValue(), {"": folder})
        output_df = df.select("*", build_partition_column(df, self.section_by))
        with small_tasks(df.sparkSession):
            output_df.write.parquet(
                output_path, partitionBy=partition_name(self.section_by)
            )
        partition_dirs = section_folders(self.spark, output_path)
        return Version(
            df.schema.jsonValue(),
            {name: f"{folder}/{path}" for name, path in partition_dirs.items()},
        )

    def preview(self, staged: Version) -> DataFrame:
        """Read staged rows so they can be validated before the commit."""
        return self._read(staged, staged.sections)

    def commit(
        self,
        staged: Version,
        sections: Iterable | None = None,
        notes: Mapping | None = None,
        dropped: Iterable = (),
    ) -> None:
        """Commit staged rows, overwriting the full table or only ``sections``, and remove ``dropped`` partitions."""
        version_number = self.version_number()
        schema, folders = staged.schema, staged.sections
        if sections is not None:
            overwritten = dict.fromkeys(map(section_name, sections))
            if unexpected := folders.keys() - overwritten.keys():
                raise StoreError(
                    f"got rows for sections not being replaced: {sorted(unexpected)}"
                )
            previous = self._version(version_number) if version_number else staged
            schema = (
                _merge_schemas(previous.schema, schema)
                if previous.sections.keys() - overwritten
                else schema
            )
            folders = {**previous.sections, **overwritten, **folders}
        dropped_names = set(map(section_name, dropped))
        version = Version(
            schema,
            {name: path for name, path in folders.items() if name not in dropped_names},
            dict(notes or {}),
        )
        filesystem.write_json_atomic(
            self.spark, self._version_file(version_number + 1), asdict(version)
        )

    def keep_only(self, sections: Iterable) -> None:
        """Drop all partitions that are not in ``sections``."""
        current = self._version(self.version_number())
        if to_drop := current.sections.keys() - set(map(section_name, sections)):
            self.commit(current, notes=current.notes, dropped=to_drop)

    def superseded_folders(self) -> list[str]:
        """Return data directories not referenced by the current version, for a retention job to expire."""
        folders = self._version(self.version_number()).sections.values()
        referenced_dirs = {folder.split("/")[1] for folder in folders if folder}
        data_dirs = filesystem.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in data_dirs
            if name not in referenced_dirs
        ]

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:010}.json"

    def _version(self, version_number: int) -> Version:
        if not version_number:
            raise NotFoundError(f"there is no table at {self.path}")
        return Version(
            **filesystem.read_json(self.spark, self._version_file(version_number))
        )

    def _read(self, version: Version, names: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        return read_parquet_folders(
            self.spark, schema, self.path, map(version.sections.get, names)
        )


def _merge_schemas(existing_schema: dict, incoming_schema: dict) -> dict:
    """Merge the schemas of existing and incoming partitions, raising ``SchemaError`` on a type conflict."""
    fields = {
        struct_field.name: struct_field
        for struct_field in StructType.fromJson(existing_schema).toNullable()
    }
    for struct_field in StructType.fromJson(incoming_schema).toNullable():
        if (
            fields.setdefault(struct_field.name, struct_field).dataType
            != struct_field.dataType
        ):
            raise SchemaError(
                f"column {struct_field.name} has another type in the stored sections"
            )
    return StructType(list(fields.values())).jsonValue()
