"""PII annotation and redaction for documents, in a single scan and without a shuffle."""

from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from meterbook.llm.batches import with_text_columns
from meterbook.llm.pii.candidates import (
    PII_TYPES,
    Span,
    get_context_words,
    features,
    find_spans,
)
from meterbook.llm.pii.model import SpanModel

_CANDIDATE_BATCH_SIZE = 4096


def detect_pii_spans(text: str, model: SpanModel) -> dict[Span, float | None]:
    """Map each PII span in a text to its score (None for base spans), ordered by type and start offset.

    Base spans are always included. Candidates that the model accepts are added in descending score order,
    unless they overlap a previously added candidate or are fully covered by base spans.
    """
    base_spans, candidates = find_spans(text)
    accepted = []
    for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
        format_features = [features(text, span, base_spans) for span in batch]
        contexts = [get_context_words(text, span) for span in batch]
        scored = zip(model.scores(format_features, contexts).tolist(), batch)
        accepted += [
            (score, span) for score, span in scored if model.takes(span.kind, score)
        ]

    spans: dict[Span, float | None] = dict.fromkeys(base_spans)
    base_positions = {
        position for span in base_spans for position in range(span.start, span.end)
    }
    added_positions = set()
    for score, span in sorted(accepted, reverse=True):
        positions = range(span.start, span.end)
        if added_positions.isdisjoint(positions) and not base_positions.issuperset(
            positions
        ):
            added_positions.update(positions)
            spans[span] = score
    return dict(
        sorted(
            spans.items(), key=lambda entry: (PII_TYPES.index(entry[0].kind), entry[0])
        )
    )


def with_pii_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column of (kind, start, end, score) by running :func:`detect_pii_spans` on each full text.

    Offsets are zero-based code points, and ``end`` is exclusive. Base spans have a null score. A null or
    empty text has no spans, and each row is processed independently.
    """

    def detect_batch(texts: list[bytes], _: pa.RecordBatch) -> list[list]:
        spans_per_text = (
            detect_pii_spans(text.decode(errors="replace"), model) for text in texts
        )
        return [
            [
                [(*span, score) for span, score in spans.items()]
                for spans in spans_per_text
            ]
        ]

    return with_text_columns(
        docs,
        detect_batch,
        "spans array<struct<kind: string, start: int, end: int, score: double>>",
    )


def redact(
    docs: DataFrame, model: SpanModel, length_column: str | None = None
) -> DataFrame:
    """Replace the spans that :func:`detect_pii_spans` finds in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged into one tag. All rows and columns are preserved, and rows with a null
    text or no PII are unchanged.

    Args:
        length_column: A column to update with the new length of each redacted text. Ignored if it does not exist.
    """
    length_fields = [field for field in docs.schema if field.name == length_column]

    def redact_batch(texts: list[bytes], batch: pa.RecordBatch) -> list[pa.Array]:
        redacted = pa.array(
            [_redact_text(text.decode(errors="replace"), model) for text in texts],
            pa.string(),
        )
        updates = {
            "text": redacted,
            **{field.name: pc.utf8_length(redacted) for field in length_fields},
        }
        return [
            pc.coalesce(values, batch.column(name)).to_pylist()
            for name, values in updates.items()
        ]

    return with_text_columns(
        docs,
        redact_batch,
        StructType([StructField("text", StringType()), *length_fields]).toDDL(),
    )


def _redact_text(text: str, model: SpanModel) -> str | None:
    """Return the text with its PII spans replaced by tags, or None if it has no PII."""
    parts, position = [], 0
    for span in sorted(
        detect_pii_spans(text, model), key=lambda span: (span.start, -span.end)
    ):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]]) if parts else None
