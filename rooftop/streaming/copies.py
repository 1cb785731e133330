"""Deduplicate redelivered messages in a stream."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key_col: str) -> DataFrame:
    """Emit one row per value of the numeric `key_col`, however far apart duplicates arrive.

    Streaming `dropDuplicates` does no map-side aggregation, so a constantly resent message would
    skew the shuffle and overload one task. Each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key_col].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [key_col]
    )
