"""Post deduplication for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on a non-null integer ID, assuming rows with the same ID are identical. Streaming state never expires.

    In batch queries, Spark deduplicates within each task before the shuffle. In streaming queries it does not, and
    would send every duplicate of a post to one task, so a map-side deduplication step is added first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column], return_index=True)
            yield batch.take(first_indices)

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates([id_column])
