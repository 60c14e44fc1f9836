"""Array and map literals that avoid the per-element JVM call made by ``F.lit``."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal of strings, numbers or naive timestamps. An empty array keeps its element type."""
    string_values = [None if value is None else str(value) for value in values]
    return from_json(lit(json.dumps(string_values)), "array<string>").cast(
        f"array<{element_type}>"
    )


def literal_map(entries: Mapping[str, object], value_type: str = "string") -> Column:
    """Build a map literal with string keys."""
    return from_json(lit(json.dumps(dict(entries))), f"map<string, {value_type}>")
