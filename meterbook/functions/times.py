"""Parsing and formatting of naive (local) timestamps, independent of the session time zone."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, regexp_replace, rpad, substring, when

TIMESTAMP_LENGTH = 14

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{6})?\z"
_COMPACT_TIMESTAMP_PATTERN = r"\A(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"


def timestamp_literal(ts: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Passing a datetime to ``F.lit`` would make it time zone dependent."""
    return lit(ts and ts.isoformat()).cast("timestamp_ntz")


def is_in_timestamps(
    timestamps: Iterable[datetime], column_name: str = "snapshot_ts"
) -> Column:
    """Build an ``IN`` predicate over naive timestamps as a single SQL expression, avoiding a JVM call per value."""
    literals = ", ".join(f"TIMESTAMP_NTZ '{ts.isoformat()}'" for ts in timestamps)
    return expr(f"{column_name} IN ({literals})") if literals else lit(False)


def run_stamp(ts: datetime, separator: str = "") -> str:
    """Format a timestamp as ``yyyyMMddHHmmss`` for output names, with ``separator`` between the date and time."""
    return f"{ts.year:04}{ts:%m%d}{separator}{ts:%H%M%S}"


def format_precise_timestamp(ts: datetime) -> str:
    """Format a timestamp like :func:`run_stamp`, appending fractional seconds if they are nonzero."""
    return run_stamp(ts) + (f".{ts:%f}" if ts.microsecond else "")


def stamped_time(stamp: str) -> datetime | None:
    """Parse a string produced by :func:`run_stamp`, returning ``None`` for an invalid timestamp."""
    try:
        return datetime.fromisoformat(f"{stamp[:8]}T{stamp[8:]}")
    except ValueError:
        return None


def format_time(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, appending six fractional digits unless all are zero."""
    text = time.cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def parse_time(text: Column) -> Column:
    """Parse a string produced by :func:`format_time`, returning null for other formats and invalid timestamps."""
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_compact_timestamp(text: Column) -> Column:
    """Parse a 14-digit ``yyyyMMddHHmmss`` string, returning null for any other input."""
    formatted = regexp_replace(text, _COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return when(text.rlike(_COMPACT_TIMESTAMP_PATTERN), parse_time(formatted))


def parse_filename_timestamp(filename: Column | str, extension: str) -> Column:
    """Parse the timestamp immediately before the file extension, returning null if it is missing or invalid."""
    return parse_compact_timestamp(
        substring(filename, -TIMESTAMP_LENGTH - len(extension), TIMESTAMP_LENGTH)
    )


def abs_diff_seconds(left_ts: Column, right_ts: Column) -> Column:
    """Return the absolute difference between two timestamps in whole seconds."""
    return F.abs((left_ts - right_ts).cast("long"))
