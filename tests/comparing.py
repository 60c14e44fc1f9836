"""Test helpers for collecting results and comparing them with DuckDB queries over the same tables."""

import csv
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _to_row_multiset(table: pa.Table) -> Counter:
    def normalize(value: object) -> object:
        return f"{value:.12g}" if isinstance(value, float) else value

    return Counter(
        zip(*[map(normalize, column.to_pylist()) for column in table.columns])
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that ``df`` matches the query's columns, types and rows, including duplicates, in any row order."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows such as {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given columns, as sorted tuples with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_csv_rows(folder: str | Path) -> list[list[str]]:
    """Read a CSV report directory without Spark, returning the header and then the records in file order."""
    header, records = [], []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *file_records = csv.reader(file)
            records += file_records
    return [header, *records]
