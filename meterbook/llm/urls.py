"""Filter pages by URL rules, falling back to a likelihood-ratio classifier trained on rule-labelled URLs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    pmod,
    regexp_extract,
    substr,
    substring_index,
    tanh,
    translate,
    when,
    xxhash64,
)

from meterbook.llm import markov
from meterbook.llm.batches import with_text_columns

ALLOW, BLOCK = "allow", "block"
BLOCK_THRESHOLD = 0.5

# URLs are hashed into this many folds, one of which is held out for calibration.
_NUM_FOLDS = 5
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Character-level models of accepted and rejected URLs, with a linear map from their log ratio to log-odds."""

    accepted: markov.MarkovModel
    rejected: markov.MarkovModel
    slope: float = 1.0
    intercept: float = 0.0

    def with_ratio(self, pages: DataFrame) -> DataFrame:
        """Add ``log_ratio``, the per-character log-likelihood ratio of ``url`` under the rejected vs. accepted model.

        The value is 0 if either model had no training data. Null URLs are treated as empty.
        """

        def kernel(urls: list[bytes], _: pa.RecordBatch) -> list[np.ndarray]:
            if not len(self.accepted.grams) or not len(self.rejected.grams):
                return [np.zeros(len(urls))]
            lowercased = [url.lower() for url in urls]
            return [
                self.rejected.mean_log_likelihoods(lowercased)
                - self.accepted.mean_log_likelihoods(lowercased)
            ]

        return with_text_columns(pages, kernel, "log_ratio double", text="url")


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the longest matching ``rule`` with its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path runs
    from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Ties in length go to the rule listed first. ``rule`` and ``verdict`` are null if no rule matches.
    """
    host_and_path = regexp_extract(
        coalesce(col("url").cast("string"), lit("")), "://([^?#]*)", 1
    )
    host = substring_index(host_and_path, "/", 1)
    parsed = pages.withColumns(
        {"host": _ascii_lower(host), "path": substr(host_and_path, length(host) + 1)}
    )
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def train_url_model(labelled: DataFrame, order: int = markov.ORDER) -> UrlModel:
    """Train on the URLs that have a ``verdict``, using 80% for the Markov models and 20% for calibration."""
    examples = labelled.select("url", (col("verdict") == BLOCK).alias("label")).dropna()
    is_held_out = pmod(xxhash64("url"), _NUM_FOLDS) == 0
    models = markov.train_markov_models(
        examples.filter(~is_held_out).withColumn("text", _ascii_lower("url")), order
    )
    model = UrlModel(accepted=models[False], rejected=models[True])

    # Probabilities have a lower bound, so the rounded ratios have bounded cardinality and are safe to collect.
    histogram = (
        model.with_ratio(examples.filter(is_held_out))
        .groupBy(F.round("log_ratio", 2), "label")
        .count()
    )
    ratios, labels, counts = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    if len(set(labels)) < 2:
        return model
    slope, intercept = _fit_platt_scaling(ratios, labels == 1, counts)
    return replace(model, slope=slope, intercept=intercept)


def _fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit a logistic regression's slope and intercept. Platt's label smoothing keeps them finite on separable data."""
    targets = np.where(
        labels, 1 - 1 / (counts[labels].sum() + 2), 1 / (counts[~labels].sum() + 2)
    )
    features, params = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ params / 2)) / 2
        hessian = features.T * (
            counts * probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (counts * (targets - probabilities))
        )
        params = min((params + step / 2**halvings for halvings in range(10)), key=loss)
    return params.tolist()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Set each page's ``verdict`` from its matching rule, or else block it if its probability exceeds ``threshold``.

    Adds the columns from :func:`apply_url_rules`, ``log_ratio`` and the calibrated ``block_probability``. Rows
    are classified independently and pages are never shuffled. Null URLs are treated as empty. A model that was
    not trained on both accepted and rejected URLs predicts 0.5, which the default threshold allows.

    Args:
        model: Defaults to a model trained on the pages that match a rule.
    """
    labelled = apply_url_rules(pages, rules)
    model = model or train_url_model(labelled)
    probability = (1 + tanh((col("log_ratio") * model.slope + model.intercept) / 2)) / 2
    verdict = coalesce("verdict", when(probability > threshold, BLOCK).otherwise(ALLOW))
    return model.with_ratio(labelled).withColumns(
        {"verdict": verdict, "block_probability": probability}
    )
