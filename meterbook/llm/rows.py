"""Helpers that pass documents of any schema through a job by nesting their columns in a struct."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, struct, to_json


def wrap_rows(docs: DataFrame, **keys: Column) -> DataFrame:
    """Select the keys and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(
        *[key.alias(name) for name, key in keys.items()], struct("*").alias("row")
    )


def wrap_rows_with_text(docs: DataFrame, **keys: Column) -> DataFrame:
    """Apply :func:`wrap_rows` and move ``text`` to a top-level column, for jobs that rewrite it."""
    rows = wrap_rows(docs, **keys, text=col("text").cast("string"))
    return rows.withColumn("row", col("row").withField("text", lit("")))


def unwrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the struct created by :func:`wrap_rows`, adding or replacing the given ``columns``."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def deduplicate_by_key(rows: DataFrame) -> DataFrame:
    """Deduplicate :func:`wrap_rows` output by key, keeping the row whose non-text columns sort first as JSON."""
    keys = [name for name in rows.columns if name != "row"]
    return rows.groupBy(*keys).agg(
        min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    )
