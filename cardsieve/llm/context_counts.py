"""Count the bytes that follow each context in a corpus and derive per-bit logits for next-byte prediction.

A cell is a key made of a 56-bit context hash and the next byte. Each observed cell has its own entry, so the table
grows with the corpus. The most frequent contexts are broadcast, and the rest are looked up with a join.
Cells are shuffled as packed arrays per stripe (a hash-range shard), as one row per cell would be several times larger.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.batches import (
    rows_to_batch,
    build_output_schemas,
    stream_batches,
    utf8_bytes,
)
from cardsieve.session import shuffle_width
from cardsieve.sources.workspace import short_lived_shuffles, materialize_to_parquet

# Logits are quantized to one byte with this step size.
LOGIT_STEP = 1 / 16
# An entry is a cell and its eight logits.
ENTRY_BYTES = 16
# Maximum number of entries to broadcast.
MAX_COMMON_CELLS = 1 << 22
LEAST_STRIPES, STRIPES_PER_TASK = 1024, 16
# Most cells are found within this many binary search steps.
TYPICAL_SEARCH_STEPS = 3

# Logit signs, indexed by the XOR of two cells: 1 for the shared leading bits, -1 for the first differing bit, and 0
# (unknown) for the bits after it. The last row is all zeros and is used when the contexts differ.
_SIGNS = np.array(
    [([1] * (8 - xor.bit_length()) + [-1] + [0] * 7)[:8] for xor in range(256)]
    + [[0] * 8],
    np.int8,
).view(np.uint64)[:, 0]


class Logits:
    """In-memory logit lookup table for a set of contexts, sorted by cell."""

    def __init__(self, entries: pa.Array):
        pairs = (
            _unpack_uint64(entries).reshape(-1, 2)
            if len(entries)
            else np.zeros((1, 2), np.uint64)
        )
        order = np.argsort(pairs[:, 0])
        self.cells = pairs[order, 0]
        self._logits = pairs[order, 1]
        self._shift = 64 - max(len(order).bit_length() - 2, 1)
        sizes = np.bincount(
            (self.cells >> self._shift).view(np.int64), minlength=1 << 64 - self._shift
        )
        self._before = (sizes.cumsum() - sizes - 1).astype(np.int32)
        self._halvings = int(sizes.max()).bit_length()

    def of(self, cells: np.ndarray) -> np.ndarray:
        """Return the logits of each cell's eight bits packed into a uint64, or 0 for an unknown context."""
        indices, xor = self._nearest(cells)
        return (
            self._logits.take(indices, mode="clip").view(np.int8)
            * _SIGNS.take(xor).view(np.int8)
        ).view(np.uint64)

    def lacks(self, cells: np.ndarray) -> np.ndarray:
        """Return a mask of the cells whose context is not in the table."""
        return self._nearest(cells)[1] > 0xFF

    def _nearest(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and capped XOR of each cell's longest prefix match, using a vectorized binary search."""
        indices = self._before.take((cells >> self._shift).view(np.int64)).astype(
            np.int64
        )
        outliers = np.flatnonzero(
            self.cells.take(indices + (1 << TYPICAL_SEARCH_STEPS), mode="clip") <= cells
        )
        indices[outliers] = self._halved(
            indices.take(outliers),
            cells.take(outliers),
            range(TYPICAL_SEARCH_STEPS, self._halvings),
        )
        indices = self._halved(indices, cells, range(TYPICAL_SEARCH_STEPS))
        left_xor, right_xor = (
            self.cells.take(neighbors, mode="clip") ^ cells
            for neighbors in (indices, indices + 1)
        )
        return indices + (right_xor < left_xor), np.minimum(
            np.minimum(left_xor, right_xor), 256
        ).view(np.int64)

    def _halved(
        self, indices: np.ndarray, cells: np.ndarray, steps: range
    ) -> np.ndarray:
        for step in reversed(steps):
            indices += (
                self.cells.take(indices + (1 << step), mode="clip") <= cells
            ) * (1 << step)
        return indices


@dataclass(frozen=True)
class ContextTable:
    """Distributed logit table. ``rows`` holds ``entries`` per ``stripe`` and ``level`` (log context frequency)."""

    rows: DataFrame
    n_stripes: int

    def split(self, common_cells: int) -> tuple[Logits, "ContextTable | None"]:
        """Split into the most frequent contexts that fit in ``common_cells`` entries and the remainder, if any."""
        sizes = (
            self.rows.groupBy("level").agg(F.sum(F.octet_length("entries"))).collect()
        )
        remaining_bytes = common_cells * ENTRY_BYTES
        common_df = self.rows
        rare_table = None
        for level, size in sorted(sizes, reverse=True):
            if (remaining_bytes := remaining_bytes - size) < 0:
                is_common = F.col("level") > level
                common_df = self.rows.filter(is_common)
                rare_table = replace(self, rows=self.rows.filter(~is_common))
                break
        return (
            Logits(common_df.select("entries").toArrow()["entries"].combine_chunks()),
            rare_table,
        )

    def entries_for(
        self, bundled_df: DataFrame, get_cells: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Look up ``entries`` for the sorted cells ``get_cells`` returns per ``bundle``, skipping unknown contexts."""
        request_schema, request_arrow = build_output_schemas(
            bundled_df, ["bundle"], "stripe int, cells binary"
        )
        result_schema, result_arrow = build_output_schemas(
            bundled_df, ["bundle"], "entries binary"
        )
        n_stripes = self.n_stripes

        def build_requests(bundle: pa.Table) -> pa.Table:
            bundle_id = bundle["bundle"][0].as_py()
            cells = get_cells(bundle)
            rows = [
                (bundle_id, stripe_id, cells[indices].tobytes())
                for stripe_id, indices in _split_by_shard(cells, n_stripes)
            ]
            return pa.table(rows_to_batch(rows, request_arrow))

        def look_up_entries(requests: pa.Table, context_rows: pa.Table) -> pa.Table:
            if not (len(requests) and len(context_rows)):
                return result_arrow.empty_table()
            packed, offsets = utf8_bytes(requests["cells"].combine_chunks())
            logits = Logits(context_rows["entries"].combine_chunks())
            cells = packed.view(np.uint64)
            hits = np.flatnonzero(~logits.lacks(cells))
            entries = _pack_entries(
                cells[hits],
                logits.of(cells[hits]),
                np.searchsorted(hits, offsets // cells.itemsize),
            )
            return pa.table([requests["bundle"], entries], schema=result_arrow)

        requests_df = bundled_df.groupBy("bundle").applyInArrow(
            build_requests, request_schema
        )
        return (
            requests_df.groupBy("stripe")
            .cogroup(self.rows.groupBy("stripe"))
            .applyInArrow(look_up_entries, result_schema)
        )


def count_contexts(
    df: DataFrame, count_cells: Callable[[Iterable], Iterable[tuple]]
) -> ContextTable:
    """Build the table of all contexts. ``count_cells`` takes record batches and yields ``(cells, counts)``."""
    schema, arrow_schema = build_output_schemas(
        df, [], "stripe int, cells binary, counts binary"
    )
    n_partitions = shuffle_width(df.sparkSession)
    n_stripes = max(LEAST_STRIPES, STRIPES_PER_TASK * n_partitions)

    def pack_by_stripe(
        cells: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (stripe_id, cells[indices].tobytes(), counts[indices].tobytes())
            for stripe_id, indices in _split_by_shard(cells, n_stripes)
        )
        return stream_batches(rows, arrow_schema)

    def count_partition(batches):
        # Python workers are reused, and Arrow's memory pool retains memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        return chain.from_iterable(starmap(pack_by_stripe, count_cells(batches)))

    by_stripe = (
        df.mapInArrow(count_partition, schema)
        .repartition(n_partitions, "stripe")
        .groupBy("stripe")
    )
    with short_lived_shuffles(df.sparkSession):
        entries_df = materialize_to_parquet(
            by_stripe.applyInArrow(
                _build_context_rows, "stripe int, level int, entries binary"
            )
        )
    return ContextTable(entries_df, n_stripes)


def find_run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))


def sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray, sort_kind: str | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their total counts. ``sort_kind`` selects the NumPy sort algorithm."""
    order = np.argsort(keys, kind=sort_kind)
    # Free each array as soon as the next one is derived from it, to limit peak memory.
    counts = counts.take(order)
    keys = keys.take(order)
    del order
    run_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
    keys = keys.take(run_ends)
    counts = counts.cumsum(out=counts).take(run_ends)
    return keys, np.diff(counts, prepend=counts.dtype.type(0))


def merge_counts(acc: tuple | None, partial: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ``(keys, counts)`` into ``acc``, if any. A stable sort only has to merge the two sorted runs."""
    if acc is None:
        return partial
    return sum_counts_by_key(
        np.append(acc[0], partial[0]), np.append(acc[1], partial[1]), "stable"
    )


def _split_by_shard(
    cells: np.ndarray, n_stripes: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ID and cell indices of each non-empty stripe."""
    stripe_ids = ((cells >> 32) * n_stripes >> 32).astype(np.min_scalar_type(n_stripes))
    indices_by_stripe = np.split(
        np.argsort(stripe_ids, kind="stable"), np.bincount(stripe_ids).cumsum()
    )
    return (
        (stripe_id, indices)
        for stripe_id, indices in enumerate(indices_by_stripe)
        if len(indices)
    )


def _build_context_rows(stripe: pa.Table) -> pa.Table:
    cells, counts = sum_counts_by_key(
        *(_unpack_uint64(stripe[name].combine_chunks()) for name in ("cells", "counts"))
    )
    logits = np.empty((len(cells), 8), np.int8)
    match_counts = counts
    for bit in reversed(range(8)):
        starts = find_run_starts(cells >> 8 - bit)
        totals = np.add.reduceat(counts, starts)
        offsets = np.append(starts, len(cells))
        prefix_counts = totals.repeat(np.diff(offsets))
        odds = (match_counts + 0.4) / (prefix_counts - match_counts + 0.4)
        logits[:, bit], match_counts = (
            np.rint(np.log(odds) / LOGIT_STEP).clip(-127, 127),
            prefix_counts,
        )
    levels = (8 * np.log2(totals)).astype(np.int16).repeat(np.diff(offsets))
    order = np.argsort(levels, kind="stable")
    starts = find_run_starts(levels := levels[order].astype(np.int32))
    entries = _pack_entries(
        cells[order], logits.view(np.uint64)[order], np.append(starts, len(cells))
    )
    return pa.table(
        {
            "stripe": pa.repeat(stripe["stripe"][0], len(starts)),
            "level": levels[starts],
            "entries": entries,
        }
    )


def _pack_entries(
    cells: np.ndarray, logits: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Pack the entries between each pair of consecutive ``offsets`` into one binary value."""
    buffers = (ENTRY_BYTES * offsets).astype(np.int32), np.column_stack(
        [cells, logits]
    ).ravel()
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _unpack_uint64(packed: pa.Array) -> np.ndarray:
    return utf8_bytes(packed)[0].view(np.uint64)
