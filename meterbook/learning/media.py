"""Classify a point's medium from its name columns, to suggest a value where it is missing."""

import logging

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log1p,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    transform,
)

from meterbook.functions.text import plain_label
from meterbook.operators.joins import fan_out_join, spread_join, with_group_aggregates
from meterbook.sources.scratch import materialize

logger = logging.getLogger(__name__)

NAME_COLUMNS = ("tag_name", "ori_tag_name", "tag_desc", "general_attribute")

# Every fifth id is held out from training to measure accuracy.
HOLDOUT_MODULUS = 5

# Dirichlet smoothing: each medium gets this many pseudo-counts, distributed by overall word frequency.
_SMOOTHING_WORDS = 10


def classify_media(points: DataFrame) -> DataFrame:
    """Predict the medium of unlabeled and held-out points, and log the holdout accuracy.

    Returns:
        site_id, point_id, known_medium, predicted_medium and its confidence from 0 to 1.
    """
    features_df = points.filter("id IS NOT NULL").select(
        "site_id",
        col("id").alias("point_id"),
        plain_label("business_attribute").alias("known_medium"),
        _words().alias("words"),
    )
    is_training = col("known_medium").isNotNull() & (
        col("point_id") % HOLDOUT_MODULUS != 0
    )
    scored_df = _predict_naive_bayes(
        features_df.filter(is_training), features_df.filter(~is_training)
    ).select("site_id", "point_id", "known_medium", "predicted_medium", "confidence")
    observation = Observation()
    is_correct = col("known_medium") == col("predicted_medium")
    metrics = [
        count("known_medium").alias("held_out"),
        count_if(is_correct).alias("right"),
    ]
    predictions_df = materialize(scored_df.observe(observation, *metrics))
    if num_holdout := observation.get["held_out"]:
        logger.info(
            "accuracy on %d held-out points: %.1f%%",
            num_holdout,
            100 * observation.get["right"] / num_holdout,
        )
    return predictions_df


def _words() -> Column:
    """Tokenize a point's name columns into distinct words, each prefixed with its source column name."""

    def tokenize_column(col_name: str) -> Column:
        tokens = regexp_extract_all(
            lower(coalesce(col_name, lit(""))), lit(r"\p{L}+"), 0
        )
        return transform(tokens, lambda word: concat(lit(f"{col_name}:"), word))

    return array_sort(array_distinct(concat(*map(tokenize_column, NAME_COLUMNS))))


def _predict_naive_bayes(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Train and apply naive Bayes, keeping counts in DataFrames to support any number of media and words.

    Each point gets the most likely medium among those that co-occur with one of its words, falling back
    to the majority class.
    """
    examples_df = materialize(
        train_df.groupBy(col("known_medium").alias("medium"), "words").count()
    )
    media = examples_df.groupBy("medium").agg(
        F.sum("count").alias("points"), expr("sum(count * size(words)) AS length")
    )
    majority_medium, majority_share, total_words = media.agg(
        min_by("medium", struct(-col("points"), "medium")),
        F.max("points") / F.sum("points"),
        F.sum("length"),
    ).first()

    counts_df = (
        examples_df.withColumn("word", explode("words"))
        .groupBy("word", "medium")
        .agg(F.sum("count").alias("count"))
    )
    evidence = log1p(
        col("count") / col("everywhere") * (total_words or 0) / _SMOOTHING_WORDS
    ).alias("evidence")
    model_df = materialize(
        with_group_aggregates(
            counts_df, ["word"], F.sum("count").alias("everywhere")
        ).select("word", "medium", evidence)
    )
    return spread_join(
        inference_df,
        _predict_most_likely_medium(
            inference_df.select("words").distinct(), model_df, media
        ),
        ["words"],
        "left",
    ).withColumns(
        {
            "predicted_medium": coalesce("medium", lit(majority_medium).cast("string")),
            "confidence": coalesce("confidence", lit(majority_share or 0.0)),
        }
    )


def _predict_most_likely_medium(
    word_sets: DataFrame, model_df: DataFrame, media: DataFrame
) -> DataFrame:
    """Return (words, medium, confidence) for each set with an in-vocabulary word, ignoring unknown words."""
    indexed_df = materialize(
        word_sets.withColumn("set_no", monotonically_increasing_id())
    )
    vocab_df = spread_join(
        indexed_df.select("set_no", explode("words").alias("word")),
        model_df,
        ["word"],
        "left_semi",
    )
    counted_df = vocab_df.withColumn(
        "known_words", count("*").over(Window.partitionBy("set_no"))
    )
    evidence_df = (
        fan_out_join(counted_df, model_df, ["word"])
        .groupBy("set_no", "known_words", "medium")
        .agg(F.sum("evidence").alias("evidence"))
    )
    log_score = expr(
        f"ln(points) + evidence - known_words * log1p(length / {_SMOOTHING_WORDS})"
    )
    predictions_df = (
        spread_join(evidence_df, media, ["medium"])
        .withColumn(
            "odds", exp(log_score - F.max(log_score).over(Window.partitionBy("set_no")))
        )
        .groupBy("set_no")
        .agg(
            min_by("medium", struct(-F.round("odds", 9), "medium")).alias("medium"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    return indexed_df.join(predictions_df, "set_no").drop("set_no")
