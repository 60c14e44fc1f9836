"""Keyword search over the point ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_from_arrays,
    regexp_extract_all,
    size,
    when,
)

from meterbook.functions.text import concat_matching_names, plain
from meterbook.plans.lookups import LookupJoiner, Tables

# Maps each searchable point ledger column to its source table and column.
SEARCHED_FIELDS = {
    "tag_name": ("points", "tag_name"),
    "tag_desc": ("points", "tag_desc"),
    "equipment_name": ("equipment", "equipment_name"),
    "workshop": ("equipment", "workshop"),
    "source_device_name": ("data_sources", "device_name"),
}


def search_points(tables: Tables, queries: Sequence[str]) -> DataFrame:
    """Return the point ledger rows that contain every term of a query, ignoring case and accents.

    All queries run in a single pass. Each text field is reduced to its matching terms before the
    joins, so each equipment name is scanned only once and descriptions are never shuffled.

    Returns:
        A DataFrame with columns search_text, site_id, point_id, tag_name and hit_fields.
    """
    queries = list(dict.fromkeys(queries))
    matched_terms = F.filter(
        _words(" ".join(queries)), lambda term: col("_text").contains(term)
    )
    annotated_tables = dict(tables)
    for field, (table, source_column) in SEARCHED_FIELDS.items():
        # The null check references the normalized text a second time, so Spark does not recompute it per term.
        terms_in_field = when(col("_text").isNotNull(), matched_terms)
        with_text = annotated_tables[table].withColumn("_text", plain(source_column))
        annotated_tables[table] = with_text.withColumn(
            f"in_{field}", terms_in_field
        ).drop("_text")

    hits = {field: coalesce(f"in_{field}", array()) for field in SEARCHED_FIELDS}
    hit_fields = concat_matching_names(
        {field: arrays_overlap(hit, "words") for field, hit in hits.items()}
    )
    terms_by_query = map_from_arrays(lit(queries), array(*map(_words, queries)))
    return (
        LookupJoiner(annotated_tables)
        .located_points()
        .select(
            "*",
            explode(terms_by_query.cast("map<string, array<string>>")).alias(
                "search_text", "words"
            ),
        )
        .filter(size(array_except("words", concat(*hits.values()))) == 0)
        .select(
            "search_text",
            "points.site_id",
            col("points.id").cast("string").alias("point_id"),
            "points.tag_name",
            hit_fields.alias("hit_fields"),
        )
    )


def _words(search: str) -> Column:
    return array_distinct(regexp_extract_all(plain(lit(search)), lit(r"(?U)\S+"), 0))
