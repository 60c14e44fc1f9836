"""Training corpus pipeline: language filtering, near-deduplication, decontamination, PII redaction and mixing.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes all of ``docs``.
Every stage except the last preserves its input columns. See the underlying operators for how nulls, duplicate rows
and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from meterbook.llm import decontamination, language, mixing, simhash
from meterbook.llm.pii.examples import generate_synthetic_examples
from meterbook.llm.pii.model import train_span_model
from meterbook.llm.pii.redaction import redact
from meterbook.sources.folder import ParquetSource
from meterbook.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match no known language."""
    return language.filter_by_language(docs, language.train_language_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a text window from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, ParquetSource(spark, sf_dir).table("benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars`` for modified documents."""
    return redact(
        docs,
        train_span_model(generate_synthetic_examples(spark)),
        length_column="n_chars",
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, adding a ``copy`` index column."""
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to the shared scratch directory."""
    docs = ParquetSource(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
