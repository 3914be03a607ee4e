"""Deduplication of redelivered meter messages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _deduplicate_within_batches(messages: DataFrame) -> DataFrame:
    """Drop duplicate messages within each Arrow batch.

    Streaming `dropDuplicates` shuffles all rows for a key to one task without partial aggregation,
    so a burst of redeliveries of one message would overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return messages.mapInArrow(deduplicate_batches, messages.schema)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by `message_id`. State retains every ID, so no message is dropped as late."""
    return _deduplicate_within_batches(messages).dropDuplicates(["message_id"])
