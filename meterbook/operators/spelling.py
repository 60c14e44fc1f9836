"""Fuzzy matching of misspelled words against a dictionary of names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, levenshtein, struct

from meterbook.functions.text import plain
from meterbook.operators.joins import spread_join


def fuzzy_match_names(
    spellings_df: DataFrame, names_df: DataFrame, max_edits: int
) -> DataFrame:
    """Find the closest name for each spelling by Levenshtein distance between their normalized forms.

    A name matches if the distance is at most ``max_edits`` and less than the name's length. Ties go
    to the name that sorts first. To avoid a cross join, candidates come from an equi-join on segments,
    since k edits leave at least one of a name's k + 1 segments intact (Li, Deng, Wang and Feng,
    "Pass-Join").

    Args:
        spellings_df: A DataFrame with a ``spelling`` column.
        names_df: A DataFrame with a ``name`` column.

    Returns:
        A DataFrame of (spelling, name, edit_distance) for the spellings that have a match.
    """
    index_df = _build_segment_index(names_df, max_edits)
    normalized_df = (
        spellings_df.select("spelling")
        .distinct()
        .withColumn("typed", plain("spelling"))
    )
    offsets_df = index_df.select(
        "typed_length", "start", length("piece").alias("span")
    ).distinct()
    segments_df = spread_join(
        normalized_df.withColumn("typed_length", length("typed")),
        offsets_df,
        ["typed_length"],
    )
    segments_df = segments_df.withColumn(
        "piece", expr("substring(typed, start + 1, span)")
    )
    return (
        spread_join(segments_df, index_df, ["typed_length", "start", "piece"])
        .withColumn("edit_distance", levenshtein("typed", "meant"))
        .filter("edit_distance <= edits")
        .groupBy("spelling")
        .agg(F.min(struct("edit_distance", "name")).alias("nearest"))
        .select("spelling", "nearest.name", "nearest.edit_distance")
    )


def _build_segment_index(names_df: DataFrame, max_edits: int) -> DataFrame:
    """Index each name's segments by every start offset and word length possible within the edit limit."""
    return (
        names_df.select("name")
        .filter("name != ''")
        .distinct()
        .withColumns(
            {
                "meant": plain("name"),
                "edits": expr(f"least({max_edits}, length(name) - 1)"),
            }
        )
        .withColumn("number", expr("explode(sequence(0, edits))"))
        .withColumn("first", expr("int(number * length(meant) div (edits + 1))"))
        .withColumn("end", expr("int((number + 1) * length(meant) div (edits + 1))"))
        .withColumn("piece", expr("substring(meant, first + 1, end - first)"))
        .withColumn(
            "start",
            expr("explode(sequence(greatest(first - edits, 0), first + edits))"),
        )
        .withColumn(
            "typed_length",
            expr("explode(sequence(length(meant) - edits, length(meant) + edits))"),
        )
        .select("name", "meant", "edits", "typed_length", "start", "piece")
    )
