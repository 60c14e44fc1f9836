"""Queries that run the operators with standard settings on a folder of Parquet tables: ``query(spark, data_dir)``.

Texts and spans are reported as digests, which keeps the results small and easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from meterbook.llm import (
    decontamination,
    language,
    mixing,
    nearest,
    repeats,
    simhash,
    token_counts,
    urls,
)
from meterbook.llm.pii.candidates import BASE_PII_TYPES
from meterbook.llm.pii.examples import generate_synthetic_examples
from meterbook.llm.pii.model import train_span_model
from meterbook.llm.pii.redaction import with_pii_spans
from meterbook.sources.folder import ParquetSource

TOKEN_LIMIT = 1024
LANGUAGE_FOLDS = 5
QUERY_EVERY = 20
VECTOR_SCALE = 64

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        ParquetSource(spark, data_dir)
        .table("documents")
        .select("doc_id", col("text").cast("string"), *columns)
    )


def token_budgets(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and the number of characters within the token limit."""
    counted = token_counts.with_prefix_counts(
        _read_documents(spark, data_dir), tokenizer or token_counts.get_tokenizer_path()
    )
    return counted.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        token_counts.max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its group of near duplicates."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return simhash.find_near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training for evaluation."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", fold.eqNullSafe(0)
    )
    filters = language.train_language_filters(docs.filter(~col("held_out")))
    return language.with_language(docs.drop("lang"), filters).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest neighbours of every twentieth embedding, by inner product of the quantised vectors."""
    quantised = f"transform(embedding, x -> if(abs(x) < double('inf'), floor({VECTOR_SCALE} * double(x)), NULL))"
    vectors = (
        ParquetSource(spark, data_dir)
        .table("embeddings")
        .selectExpr("vec_id", f"{quantised} AS embedding")
    )
    return nearest.find_nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the remaining words."""
    deduplicated = repeats.remove_duplicate_spans(_read_documents(spark, data_dir))
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination counts and a digest of the matching item ids."""
    benchmark = ParquetSource(spark, data_dir).table("benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to the features of its URL."""
    pages = ParquetSource(spark, data_dir).table("pages").select("page_id", "url")
    return urls.classify_urls(pages, URL_RULES).drop("url")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-type counts and a digest of the base rule matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    annotated = with_pii_spans(
        _read_documents(spark, data_dir),
        train_span_model(generate_synthetic_examples(spark)),
    )
    return annotated.withColumn(
        "base", F.filter("spans", lambda span: span.score.isNull())
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_PII_TYPES),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of all sources."""
    docs = _read_documents(spark, data_dir, "source")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )
