"""Skew-resistant deduplication that avoids shuffling every duplicate of a row to one task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame. Rows with the same `key` must be identical.

    Spark partially deduplicates before the shuffle in batch queries but not in streaming ones, so
    each Arrow batch of a stream is deduplicated first. Streaming state retains every key seen.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key))
