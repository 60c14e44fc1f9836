"""Predict which rules are likely to be edited before the next run, using archived snapshots."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from meterbook.functions.literals import literal_array
from meterbook.operators.bounded import create_literal_df
from meterbook.operators.joins import spread_join
from meterbook.plans.archive import RULE_KEY, list_snapshot_times, build_entity_states
from meterbook.plans.history import EDITABLE_RULE_FIELDS, history_window
from meterbook.sources.scratch import materialize

# Features of a rule at one snapshot, used to predict whether it is edited before the next.
FEATURE_COLUMNS = (
    "source_site",
    "application_agency",
    "aggregation_dimension",
    "rule_attribute",
    "earlier_edits",
    "was_ever_edited",
)

# Precision of the Gaussian prior on each weight (L2 regularization); shrinks rare values toward the average.
_PRIOR_PRECISION = 4.0


def predict_rule_edit_risk(archive: DataFrame) -> DataFrame:
    """Return the ``was_edited`` label and predicted ``risk`` for each rule in both of the two latest snapshots.

    A logistic regression is trained on all earlier pairs of consecutive snapshots and scores each rule
    as of the second-to-last snapshot, so the latest snapshot only supplies the label.
    Returns no rows if there are fewer than three snapshots.
    """
    snapshot_times = list_snapshot_times(archive)
    rule_window = history_window(RULE_KEY)
    state = struct(*EDITABLE_RULE_FIELDS)
    times_array = literal_array(snapshot_times, "timestamp_ntz")
    is_in_next_run = lead("run_no").over(rule_window) == col("run_no") + 1
    prior_edits = count_if("was_edited").over(
        rule_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    labeled_df = materialize(
        build_entity_states(archive, RULE_KEY, EDITABLE_RULE_FIELDS)
        .withColumn("run_no", array_position(times_array, col("snapshot_ts")))
        .withColumn(
            "was_edited", when(is_in_next_run, lead(state).over(rule_window) != state)
        )
        .withColumns({"earlier_edits": prior_edits, "was_ever_edited": prior_edits > 0})
        .filter(col("was_edited").isNotNull() & lit(len(snapshot_times) >= 3))
        .select("aggregation_code", *FEATURE_COLUMNS, "run_no", "was_edited")
    )
    is_latest = col("run_no") == len(snapshot_times) - 1
    return _with_risk(
        labeled_df.filter(is_latest), labeled_df.filter(~is_latest)
    ).select(*RULE_KEY, "was_edited", "risk")


def _with_risk(rules: DataFrame, train_df: DataFrame) -> DataFrame:
    """Fit one weight per feature value, then score each rule by joining to the weights and summing them."""
    num_examples, num_edits = train_df.agg(count("*"), count_if("was_edited")).first()
    if num_edits in (0, num_examples):
        return rules.withColumn("risk", lit((num_edits + 1) / (num_examples + 2)))

    # Collapse rows with identical features and label into one weighted example to keep optimizer iterations cheap.
    terms = array(*[concat_ws("=", lit(name), name) for name in FEATURE_COLUMNS])
    examples_df = materialize(
        train_df.groupBy(
            terms.alias("terms"), col("was_edited").cast("double").alias("label")
        ).count()
    )
    vocab_size = examples_df.select(explode("terms")).distinct().count()
    encoder = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=vocab_size
    ).fit(examples_df)
    model = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / num_examples,
        standardization=False,
        tol=1e-4,
    ).fit(encoder.transform(examples_df))

    weights_df = create_literal_df(
        rules.sparkSession,
        list(zip(encoder.vocabulary, model.coefficients.toArray())),
        "term string, weight double",
    )
    weighted_df = spread_join(
        rules.withColumn("term", explode(terms)), weights_df, ["term"], "left"
    )
    log_odds = zeroifnull(F.sum("weight")) + model.intercept
    return weighted_df.groupBy(*RULE_KEY, "was_edited").agg(
        (1 / (1 + exp(-log_odds))).alias("risk")
    )
