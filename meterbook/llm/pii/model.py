"""Training of the PII span classifier and calibration of its score thresholds."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lead,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterbook.llm.batches import iter_text_slices
from meterbook.llm.pii.boosting import BoostedTrees, fit_trees
from meterbook.llm.pii.candidates import get_context_words, features, find_spans
from meterbook.sources.scratch import materialize

TARGET_PRECISION = 0.97
MAX_TRAINING_CANDIDATES = 100_000

# Texts are split into folds, and one fold is held out from training for threshold calibration.
_NUM_FOLDS = 4
_SCORE_STEPS = 100
_MIN_THRESHOLD = 0.5
_MIN_CUE_COUNT = 8
_MIN_CUE_WEIGHT = 1.2

_CANDIDATE_SCHEMA = pa.schema(
    {
        "fold": pa.int32(),
        "kind": pa.string(),
        "label": pa.bool_(),
        "is_personal": pa.bool_(),
        "format": pa.list_(pa.float64()),
        "context": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class SpanModel:
    """A classifier that scores candidate PII spans.

    Attributes:
        cues: For each informative context word, the log-odds that a candidate following it is PII.
        thresholds: The minimum score to accept a candidate, by PII type. Types not listed are never accepted.
    """

    trees: BoostedTrees | None = None
    cues: Mapping[str, float] = field(default_factory=dict)
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def inputs(
        self,
        format_features: Sequence[Sequence[float]],
        contexts: Sequence[Sequence[str]],
    ) -> np.ndarray:
        """Build the feature matrix: format features followed by the nearest, minimum and maximum cue weights."""
        cue_weights = [
            [self.cues[word] for word in words if word in self.cues] or [0.0]
            for words in contexts
        ]
        return np.array(
            [
                [*row, weights[-1], min(weights), max(weights)]
                for row, weights in zip(format_features, cue_weights)
            ],
            float,
        )

    def scores(
        self,
        format_features: Sequence[Sequence[float]],
        contexts: Sequence[Sequence[str]],
    ) -> np.ndarray:
        """Predict the probability that each candidate matches a PII span's type and offsets. Input must be non-empty."""
        return (
            self.trees.probabilities(self.inputs(format_features, contexts))
            if self.trees
            else np.zeros(len(format_features))
        )

    def takes(self, kind: str, score: float) -> bool:
        """Return whether a candidate's score meets the redaction threshold for its PII type."""
        return score >= self.thresholds.get(kind, inf)


def train_span_model(
    annotated: DataFrame,
    precision: float = TARGET_PRECISION,
    max_training_candidates: int = MAX_TRAINING_CANDIDATES,
) -> SpanModel:
    """Fit the trees on three quarters of the texts and calibrate per-type thresholds on the rest.

    If there are no training candidates, the returned model rejects every candidate.

    Args:
        annotated: Rows of ``text`` and its ground-truth ``spans``, each a struct of (kind, start, end).
        precision: The target precision. Each PII type gets the lowest threshold that reaches it, but never
            one below 0.5.
        max_training_candidates: The maximum size of the random sample used to fit the trees.
    """
    texts = annotated.select(
        "text", "spans", pmod(F.hash("text"), _NUM_FOLDS).alias("fold")
    )
    candidates = materialize(
        texts.mapInArrow(
            _extract_candidate_features, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )
    sample_key = xxhash64("format", "context", "label")
    sample = (
        candidates.where("fold > 0")
        .orderBy(sample_key)
        .limit(max_training_candidates)
        .toArrow()
        .to_pydict()
    )
    if not sample["label"]:
        return SpanModel()

    model = SpanModel(
        cues=_compute_cue_weights(sample["context"], sample["is_personal"])
    )
    inputs = model.inputs(sample["format"], sample["context"])
    model = replace(model, trees=fit_trees(inputs, np.array(sample["label"])))
    return replace(
        model,
        thresholds=_calibrate_thresholds(
            model, candidates.where("fold = 0"), precision
        ),
    )


def _extract_candidate_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row of features and labels per candidate.

    ``label`` is true if the candidate exactly matches a ground-truth span, and ``is_personal`` if it starts in one.
    """
    for texts, batch in iter_text_slices(batches):
        rows = []
        for raw_text, spans, fold in zip(
            texts, batch.column("spans").to_pylist(), batch.column("fold").to_pylist()
        ):
            text = raw_text.decode(errors="replace")
            true_spans = {
                (span["kind"], span["start"], span["end"]) for span in spans or ()
            }
            pii_positions = {
                position
                for _, start, end in true_spans
                for position in range(start, end)
            }
            base_spans, candidates = find_spans(text)
            for span in candidates:
                span_features = (
                    [*map(float, features(text, span, base_spans))],
                    get_context_words(text, span),
                )
                rows.append(
                    (
                        fold,
                        span.kind,
                        span in true_spans,
                        span.start in pii_positions,
                        *span_features,
                    )
                )
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_CANDIDATE_SCHEMA)


def _compute_cue_weights(
    contexts: Sequence[Sequence[str]], is_pii: Sequence[bool]
) -> dict[str, float]:
    """Return the smoothed log-odds of context words that are frequent and strongly associated with one class."""
    counts = Counter(
        (word, label) for words, label in zip(contexts, is_pii) for word in words
    )
    class_counts = {
        word: (counts[word, True], counts[word, False]) for word, _ in counts
    }
    log_odds = {
        word: log((pos + 1) / (neg + 1))
        for word, (pos, neg) in class_counts.items()
        if pos + neg >= _MIN_CUE_COUNT
    }
    return {
        word: weight
        for word, weight in log_odds.items()
        if abs(weight) >= _MIN_CUE_WEIGHT
    }


def _calibrate_thresholds(
    model: SpanModel, held_out: DataFrame, precision: float
) -> dict[str, float]:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            scores = model.scores(
                batch.column("format").to_pylist(), batch.column("context").to_pylist()
            )
            yield batch.select(["kind", "label"]).append_column(
                "score", pa.array(scores)
            )

    scored = held_out.mapInArrow(
        score_batches, "kind string, label boolean, score double"
    ).where(col("score") >= _MIN_THRESHOLD)
    score_bin = (floor(col("score") * _SCORE_STEPS) / _SCORE_STEPS).alias("step")
    bin_counts = scored.groupBy("kind", score_bin).agg(
        count_if("label").alias("right"), count("*").alias("taken")
    )
    window = Window.partitionBy("kind").orderBy(desc("step"))
    precision_curve = bin_counts.withColumns(
        {
            "precision": F.sum("right").over(window) / F.sum("taken").over(window),
            "threshold": coalesce(
                lead("step").over(window) + 1 / _SCORE_STEPS, lit(_MIN_THRESHOLD)
            ),
        }
    )
    return dict(
        precision_curve.where(col("precision") >= precision)
        .groupBy("kind")
        .min("threshold")
        .collect()
    )
