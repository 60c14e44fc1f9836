"""Size-limited collect and broadcast helpers. Rows should only be collected to the driver through these."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from meterbook.errors import TooManyRowsError

MAX_LIST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 2**20


def collect_bounded(
    df: DataFrame, description: str, limit: int | None = None
) -> list[Row]:
    """Collect a small DataFrame, such as sites or snapshot times, raising an error if it exceeds the row limit."""
    limit = limit or MAX_LIST_ROWS
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"expected at most {limit} {description}")
    return rows


def distinct_values(df: DataFrame, name: str) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column."""
    rows = collect_bounded(df.select(name).distinct(), f"values of {name}")
    return sorted(value for (value,) in rows if value is not None)


def broadcast_if_small(df: DataFrame, limit: int = MAX_LIST_ROWS) -> DataFrame:
    """Mark a DataFrame for broadcast if it is within the row and byte limits; otherwise return it unchanged.

    Spark estimates an aggregate's size from its input, so it would shuffle the entire other side of
    the join before discovering that a per-site summary has only a dozen rows.
    """
    arrow_table = df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return df
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that Spark knows its size and needs no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)
