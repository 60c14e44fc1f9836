"""DataFrame-level conversions between typed columns and strings."""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, concat, lit, struct, when
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructField,
    TimestampNTZType,
)

from meterbook.functions.names import column, quoted
from meterbook.functions.text import as_text
from meterbook.functions.times import parse_time
from meterbook.operators.projection import require_columns

CAST_FAILURES_COLUMN = "unfit_values"

# Maps database type names to Spark types. Unlisted types fall back to string.
SPARK_TYPES = {
    "smallint": ShortType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "serial": IntegerType(),
    "bigint": LongType(),
    "decimal": DecimalType(10, 2),
    "numeric": DecimalType(10, 2),
    "real": FloatType(),
    "float": FloatType(),
    "double precision": DoubleType(),
    "bool": BooleanType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "timestamp without time zone": TimestampNTZType(),
    "bytea": BinaryType(),
}

_STORABLE_TYPES = tuple({type(data_type) for data_type in SPARK_TYPES.values()})


def to_spark_type(db_type: str) -> DataType:
    """The Spark type for a database type name such as ``NUMERIC(12,4)``, in any case."""
    base_name = " ".join(re.sub(r"\(.*?\)", " ", db_type).lower().split())
    data_type = SPARK_TYPES.get(base_name, StringType())
    type_args = [int(arg) for arg in re.findall(r"\d+", db_type)]
    return (
        DecimalType(*type_args)
        if type_args and isinstance(data_type, DecimalType)
        else data_type
    )


def cast_columns_to_string(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Cast all columns except those in ``keep`` to string, preserving nulls and never truncating values."""
    string_columns = {
        field.name: as_text(column(field.name), field.dataType)
        for field in df.schema
        if field.name not in keep and not isinstance(field.dataType, StringType)
    }
    return df.withColumns(string_columns) if string_columns else df


def replace_blanks_with_null(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Replace empty strings with null in all string columns except those in ``keep``."""
    return df.selectExpr(
        *[
            (
                f"nullif({quoted(name)}, '') AS {quoted(name)}"
                if type_name == "string" and name not in keep
                else quoted(name)
            )
            for name, type_name in df.dtypes
        ]
    )


def normalize_types(
    df: DataFrame, declared_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast each column to the Spark type of its declared database type.

    An undeclared column keeps its type if that type's class appears in ``SPARK_TYPES``, and is otherwise
    cast to string. Under Spark's default ANSI mode, a value that cannot be cast fails the job.
    """

    def cast_field(field: StructField) -> Column:
        db_type = (declared_types or {}).get(field.name)
        target_type = to_spark_type(db_type) if db_type else field.dataType
        if isinstance(target_type, _STORABLE_TYPES):
            return column(field.name).cast(target_type)
        return as_text(column(field.name), field.dataType)

    return df.select(*[cast_field(field).alias(field.name) for field in df.schema])


def parse_columns(df: DataFrame, declared_types: Mapping[str, str]) -> DataFrame:
    """Strictly parse string columns into their declared database types, recording any failures.

    Nulls and empty strings become null. Any other value that is not in the type's canonical format
    also becomes null, and is preserved in an added array column ``unfit_values`` of (column_name,
    original_text).
    """
    require_columns(df, declared_types, "the text table")
    parsed_columns = {
        name: _parse_strict(column(name), to_spark_type(db_type))
        for name, db_type in declared_types.items()
    }
    typed_df = df.withColumns(
        {**parsed_columns, "_original": struct(*map(quoted, declared_types))}
    )
    cast_failures = []
    for name in declared_types:
        raw_value = col("_original")[name]
        failure = struct(
            lit(name).alias("column_name"), raw_value.alias("original_text")
        )
        cast_failures.append(when(column(name).isNull() & (raw_value != ""), failure))
    return typed_df.withColumn(
        CAST_FAILURES_COLUMN, array_compact(array(*cast_failures))
    ).drop("_original")


def _parse_strict(text: Column, target_type: DataType) -> Column:
    """Parse canonical formats only. Spark's casts would also accept ``' 3'``, ``'+3'``, ``'yes'`` and bare years."""
    if isinstance(target_type, BooleanType):
        return when(text == "1", True).when(text == "0", False)
    if isinstance(target_type, TimestampNTZType):
        return parse_time(text)
    if isinstance(target_type, DateType):
        return parse_time(concat(text, lit(" 00:00:00"))).cast(target_type)
    if isinstance(target_type, IntegralType):
        return when(text.rlike(r"\A-?\d+\z"), text.try_cast(target_type))
    if isinstance(target_type, FractionalType):
        return when(
            text.rlike(r"\A-?\d+(\.\d+)?([eE][-+]?\d+)?\z"), text.try_cast(target_type)
        )
    return when(text != "", text.cast(target_type))
