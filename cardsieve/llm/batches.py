"""Helpers for processing Arrow text batches and aggregating fixed-size count arrays across partitions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CELLS_PER_SHARD = 1 << 13
STREAM_BATCH_ROWS = 256
# Text spans as zero-based code point offsets, with an exclusive end.
SPANS_TYPE = "array<struct<kind string, start int, end int>>"


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` to limit the size of intermediate arrays."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(
            np.diff(end_offsets // target_bytes, prepend=-1)
        ).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their boundary offsets. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_output_schemas(
    df: DataFrame, keep_cols: Iterable[str], new_cols_ddl: str
) -> tuple[StructType, pa.Schema]:
    """Build a task's Spark and Arrow output schemas: ``keep_cols`` from the input, followed by the new columns."""
    schema = StructType(
        [*(df.schema[name] for name in keep_cols), *StructType.fromDDL(new_cols_ddl)]
    )
    return schema, to_arrow_schema(schema)


def count_cells(
    df: DataFrame, extract_cells: Callable[[Iterable], Iterable[tuple]], n_cells: int
) -> np.ndarray:
    """Sum counts for ``n_cells`` cells. ``extract_cells`` yields (cell indices, increments) from a partition's batches.

    Each task aggregates locally and shuffles its non-zero counts by shard (the ``stripe`` column), so the driver
    collects each total only once.
    """
    schema, arrow_schema = build_output_schemas(
        df, [], "stripe int, cells binary, counts binary"
    )
    n_shards = -(-n_cells // CELLS_PER_SHARD)

    def serialize_shards(shards: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        sparse = (
            (shard, np.flatnonzero(counts), counts)
            for shard, counts in shards
            if counts.any()
        )
        rows = [
            (shard, cells.astype(np.uint16).tobytes(), counts[cells].tobytes())
            for shard, cells, counts in sparse
        ]
        return rows_to_batch(rows, arrow_schema)

    def count_partition(batches):
        counts = np.zeros(n_shards * CELLS_PER_SHARD, np.int64)
        for cells, increments in extract_cells(batches):
            np.add.at(counts, cells, increments)
        yield serialize_shards(enumerate(counts.reshape(n_shards, -1)))

    def merge_counts(batches):
        yield serialize_shards(_sum_by_shard(batches).items())

    merged_df = (
        df.mapInArrow(count_partition, schema)
        .repartition("stripe")
        .mapInArrow(merge_counts, schema)
    )
    totals = np.zeros((n_shards, CELLS_PER_SHARD), np.int64)
    for shard, cells, counts in merged_df.collect():
        totals[shard, np.frombuffer(cells, np.uint16)] = np.frombuffer(counts, np.int64)
    return totals.ravel()[:n_cells]


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )


def batch_to_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def stream_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting one small slice at a time to limit memory use for large rows."""
    for batch in batches:
        for start in range(0, len(batch), STREAM_BATCH_ROWS):
            yield from batch_to_rows(batch.slice(start, STREAM_BATCH_ROWS))


def stream_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (rows_to_batch(chunk, schema) for chunk in batched(rows, STREAM_BATCH_ROWS))


def _sum_by_shard(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for shard, cells, counts in batch_to_rows(batch):
            if shard not in totals:
                totals[shard] = np.zeros(CELLS_PER_SHARD, np.int64)
            totals[shard][np.frombuffer(cells, np.uint16)] += np.frombuffer(
                counts, np.int64
            )
    return totals
