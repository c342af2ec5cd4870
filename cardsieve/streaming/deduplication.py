"""Streaming deduplication."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row no matter how late its duplicates arrive.

    Spark's streaming ``dropDuplicates`` shuffles every row, so all duplicates of a hot key would go to
    a single task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row_no", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row_no", "min")]
            )
            yield batch.take(first_indices["row_no_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
