"""String conversion, and text normalization for matching manually entered names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    to_json,
    translate,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from meterbook.functions.times import format_time

# All commonly used precomposed accented letters have code points below the CJK ideographs.
_ACCENTED_CODE_POINTS = range(0xC0, 0x3400)

# The ideographic space, and the block of half-width and full-width forms.
_WIDTH_CODE_POINTS = (0x3000, *range(0xFF00, 0xFFF0))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build a translation table from lowercase accented letters to base letters using Unicode decomposition."""
    base_letters = {}
    for letter in map(chr, _ACCENTED_CODE_POINTS):
        base, *marks = unicodedata.normalize("NFD", letter)
        is_accented = marks and all(
            unicodedata.category(mark) == "Mn" for mark in marks
        )
        if is_accented and letter == letter.lower():
            base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())


@cache
def _build_width_table() -> tuple[str, str]:
    """Build a translation table from full- and half-width characters to standard forms using Unicode decomposition."""
    variants = [
        c
        for c in map(chr, _WIDTH_CODE_POINTS)
        if unicodedata.decomposition(c).startswith(("<wide", "<narrow"))
    ]
    return "".join(variants), "".join(
        chr(int(unicodedata.decomposition(c).split()[1], 16)) for c in variants
    )


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def plain(text: Column | str) -> Column:
    """Lowercase the text and strip accents, preserving whitespace.

    Unlike a collation, this produces an ordinary string that can be hashed, grouped and displayed.
    """
    lowercased = lower(text)
    unaccented = regexp_replace(
        translate(lowercased, *_build_accent_table()), r"\p{Mn}", ""
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lowercased).otherwise(unaccented)


def loose(text: Column | str) -> Column:
    """Normalize full-width and half-width characters, then apply :func:`plain`."""
    return plain(translate(text, *_build_width_table()))


def plain_label(text: Column | str) -> Column:
    """Apply :func:`plain` and trim spaces, returning null if the result is empty."""
    return blank_to_null(trim(plain(text)))


def letters_and_digits(text: Column | str) -> Column:
    """Lowercase the text and keep only letters and digits, preserving accents. Return null if the result is empty."""
    return blank_to_null(regexp_replace(lower(text), r"[^\p{L}\p{N}]", ""))


def as_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to the canonical string used for staging and comparison, preserving nulls.

    Booleans become ``1`` or ``0``, binary becomes hex and nested types become compact JSON.
    """
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, BooleanType):
        return value.cast("int").cast("string")
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return format_time(value)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return to_json(value)
    return value.cast("string")


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in input order, or null if none match."""
    return blank_to_null(
        concat_ws(",", *[when(c, name) for name, c in conditions.items()])
    )
