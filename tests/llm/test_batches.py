"""Tests for the size limits on text batches passed to Python workers."""

import pyarrow as pa

from meterbook.llm import batches
from tests.comparing import rows


def test_batches_and_slices_respect_byte_limits_and_preserve_row_count(spark):
    def measure_sizes(record_batches):
        for batch in record_batches:
            for texts, _ in batches.iter_text_slices([batch]):
                yield pa.record_batch(
                    {
                        "batch": [batch.nbytes],
                        "slice": [sum(map(len, texts))],
                        "rows": [len(texts)],
                    }
                )

    texts_df = spark.range(0, 3000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    batch_bytes, slice_bytes, row_counts = zip(
        *rows(
            batches.map_text_batches(
                texts_df, measure_sizes, "batch long, slice long, rows long"
            )
        )
    )
    assert (
        max(batch_bytes) < 1.1 * batches.BATCH_BYTES
        and max(slice_bytes) < 1.1 * batches.SLICE_BYTES
    )
    assert sum(row_counts) == 3000
