"""Score texts by how well they compress under online logistic context mixing (Mahoney, 2005).

Each predictor estimates the probability of the next bit from training corpus counts for one context: the last few
bytes, or the current word. A mixer sums their logits with weights selected by a gate, and an adaptive probability map
refines the sum. The mixer and map are updated online while a text is encoded and are reset for each text, so a
score depends on the text and the corpus but not on how either is partitioned.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.batches import rebatch_by_bytes, build_output_schemas
from cardsieve.llm.context_counts import (
    MAX_COMMON_CELLS,
    LOGIT_STEP,
    ContextTable,
    Logits,
    count_contexts,
    merge_counts,
    find_run_starts,
    sum_counts_by_key,
)
from cardsieve.llm.frames import row_key, text_or_empty
from cardsieve.llm.word_contexts import END, Words, lowercase_bytes
from cardsieve.session import shuffle_width

# A window is a byte plus up to this many preceding bytes, read as one little-endian integer.
CONTEXT_BYTES = 7
# The mixer and the map are updated after every chunk of this many bytes.
STRETCH_BYTES = 128
# Number of texts encoded per vectorized step, and number of steps whose context lookups are batched together.
LANES, STEPS_PER_LOOK_UP = 40, 12
# Batch sizes for counting and encoding. These bound task memory, as each text byte needs ten or more bytes in arrays.
COUNTED_BYTES, CODED_BYTES = 3 << 20, 4_500_000
# This many keys, and the arrays derived from them, fit in the CPU cache.
PIECE_KEYS = 1 << 14
CACHE_LINE_BYTES = 64
# Partial counts of windows and of word cells are flushed once they reach this many distinct keys.
HELD_WINDOWS = 1 << 20
# Rare context lookups are batched over bundles of about this many bytes of text.
BUNDLE_BYTES = 8 << 20
CACHE_BITS = 19

# Each bit of a byte has three sets of weights: for a word's first byte, for its next two, and for the rest.
GATES = 3
LARGEST_LOGIT = 16
# The adaptive map is piecewise linear. It starts as the identity and learns a slope change at each of these logits.
MAP_KNOTS = (1, 3)
MIXER_RATE = 0.012
MAP_RATE = 0.001
LARGEST_UPDATE = 0.05

_CODED = "n_bytes long, bits double"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Contexts:
    """Context configuration: one predictor per context length in ``orders``, plus one for the current word."""

    orders: tuple[int, ...] = (2, 3, 5)

    def __post_init__(self):
        if not 1 <= min(self.orders) <= max(self.orders) <= CONTEXT_BYTES:
            raise ValueError(f"a context is 1 to {CONTEXT_BYTES} bytes long")

    @property
    def n_predictors(self) -> int:
        return len(self.orders) + 1

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return each byte's window, sized for the highest order. Each chunk must be prefixed with its context."""
        shape = len(chunks), chunks.shape[1] - CONTEXT_BYTES
        full_windows = np.ndarray(shape, "<u8", chunks, strides=chunks.strides)
        return (full_windows >> 8 * (CONTEXT_BYTES - max(self.orders))).ravel()

    def cells(self, windows: np.ndarray, order: int) -> np.ndarray:
        """Return the cell for each window's last byte, using the preceding ``order`` bytes as context."""
        max_order = max(self.orders)
        target = windows >> 8 * max_order
        context = windows << 64 - 8 * max_order
        return (
            context >> 64 - 8 * order | 1 << 8 * order
        ) * _HASH_MULTIPLIER >> 8 << 8 | target

    def distinct_cells(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct cells and their run starts per order. ``windows`` must be sorted so equal cells form runs."""
        for order in self.orders:
            run_starts = find_run_starts(windows >> 8 * (max(self.orders) - order))
            yield self.cells(windows.take(run_starts), order), run_starts


@dataclass(frozen=True)
class ContextMixer:
    """Fitted model: ``logits`` for the common contexts, plus a table of ``rare`` ones if not all can be broadcast."""

    contexts: Contexts
    logits: Logits
    rare: ContextTable | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        contexts: Contexts = Contexts(),
        common_cells: int = MAX_COMMON_CELLS,
    ) -> "ContextMixer":
        """Count every byte of every ``text`` in all its contexts. With no training data, all bits are equally likely.

        ``common_cells`` limits the broadcast size and does not affect scores.
        """

        def count_cells(batches):
            return _iter_cell_counts(batches, contexts)

        context_table = count_contexts(
            train_df.select(text_or_empty().alias("text")), count_cells
        )
        return cls(contexts, *context_table.split(common_cells))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``key``, ``doc_id``, ``n_bytes``, ``bits`` (code length), ``bits_per_byte`` and ``score`` per row.

        ``score`` is the log10 probability of the text after ASCII lowercasing. The end-of-text marker counts as a
        byte, so empty and null texts have length one. Identical texts get equal scores, and other columns are ignored.
        """
        texts_df = docs.select(row_key(), text_or_empty().alias("text"))
        common_bc = docs.sparkSession.sparkContext.broadcast(self.logits)
        lengths_df = (
            self._code_in_place(texts_df, common_bc)
            if self.rare is None
            else self._code_in_bundles(texts_df, common_bc)
        )
        return lengths_df.selectExpr(
            "key",
            "key.doc_id",
            "n_bytes",
            "bits",
            "bits / n_bytes as bits_per_byte",
            "-bits * log10(2) as score",
        )

    def _code_in_place(self, texts_df: DataFrame, common_bc: Broadcast) -> DataFrame:
        schema, arrow_schema = build_output_schemas(texts_df, ["key"], _CODED)
        contexts = self.contexts

        def score_partition(batches):
            return _add_code_lengths(
                batches, Predictions(contexts, common_bc.value), arrow_schema
            )

        return texts_df.mapInArrow(score_partition, schema)

    def _code_in_bundles(self, texts_df: DataFrame, common_bc: Broadcast) -> DataFrame:
        """Look up rare contexts and score texts from the same shuffle. Duplicate rows are scored once to avoid skew."""
        total_bytes = (
            texts_df.agg(F.sum(F.octet_length("text") + STRETCH_BYTES)).first()[0] or 0
        )
        n_bundles = max(
            total_bytes // BUNDLE_BYTES + 1, shuffle_width(texts_df.sparkSession)
        )
        partitioned_df = texts_df.withColumn(
            "bundle", F.pmod(F.xxhash64("key"), F.lit(n_bundles))
        ).repartition(n_bundles, "bundle")
        bundled_df = partitioned_df.groupBy("bundle", "key", "text").count()
        schema, arrow_schema = build_output_schemas(
            bundled_df, ["key", "count"], _CODED
        )
        contexts = self.contexts

        def get_missing_cells(bundle: pa.Table) -> np.ndarray:
            return _find_missing_cells(bundle.to_batches(), contexts, common_bc.value)

        def score_bundle(bundle: pa.Table, rare_entries: pa.Table) -> pa.Table:
            predictions = Predictions(
                contexts,
                common_bc.value,
                Logits(rare_entries["entries"].combine_chunks()),
            )
            return pa.Table.from_batches(
                _add_code_lengths(bundle.to_batches(), predictions, arrow_schema),
                arrow_schema,
            )

        entries_df = self.rare.entries_for(bundled_df, get_missing_cells).repartition(
            n_bundles, "bundle"
        )
        lengths_df = (
            bundled_df.groupBy("bundle")
            .cogroup(entries_df.groupBy("bundle"))
            .applyInArrow(score_bundle, schema)
        )
        return lengths_df.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(True), F.col("count").cast("int")))
        )


class Predictions:
    """Cached lookup of every predictor's per-bit logits. The ``common`` and ``rare`` contexts are disjoint."""

    def __init__(self, contexts: Contexts, common: Logits, rare: Logits | None = None):
        def look_up_cells(cells: np.ndarray) -> np.ndarray:
            logits = common.of(cells)
            if rare is not None:
                misses = np.flatnonzero(logits == 0)
                logits[misses] = rare.of(cells[misses])
            return logits

        def look_up_windows(windows: np.ndarray) -> np.ndarray:
            logits = np.empty((len(windows), len(contexts.orders)), np.uint64)
            for i, order in enumerate(contexts.orders):
                # A new window always means a new cell at the highest order but rarely at lower ones, so cache those.
                look_up = (
                    look_up_cells if order == max(contexts.orders) else cell_cache.of
                )
                logits[:, i] = look_up(contexts.cells(windows, order)).ravel()
            return logits

        cell_cache = _LookupCache(lambda cells: look_up_cells(cells)[:, None])
        self.contexts = contexts
        self._cells = cell_cache
        self._windows = _LookupCache(look_up_windows)

    def replace_cells(self, cells: np.ndarray) -> None:
        """Overwrite each cell with its packed logits."""
        for batch in _pieces(cells):
            batch[:] = self._cells.of(batch)[:, 0]

    def of(self, chunks: np.ndarray, word_logits: np.ndarray) -> np.ndarray:
        """Return logits in ``LOGIT_STEP`` units, shaped (predictor, chunk, byte, bit), with ``word_logits`` last."""
        logits = np.empty((self.contexts.n_predictors, word_logits.size), np.uint64)
        logits[:-1], logits[-1] = (
            self._windows.of(self.contexts.windows(chunks)).T,
            word_logits.ravel(),
        )
        return logits.view(np.int8).reshape(len(logits), -1, STRETCH_BYTES, 8)


class _LookupCache:
    """Direct-mapped cache of ``look_up`` results. Most windows recur, so few require a search.

    Each key is stored directly before its values, so one memory read fetches both.
    """

    def __init__(self, look_up: Callable[[np.ndarray], np.ndarray]):
        initial_key = np.zeros(1, np.uint64)
        self._look_up = look_up
        self._rows = np.column_stack([initial_key, look_up(initial_key)]).repeat(
            1 << CACHE_BITS, axis=0
        )
        self._whole_row = np.dtype(f"V{self._rows[0].nbytes}")

    def of(self, keys: np.ndarray) -> np.ndarray:
        slots = _cache_slots(keys)
        rows = self._rows.take(slots, axis=0)
        misses = np.flatnonzero(rows[:, 0] != keys)
        keys = keys.take(misses)
        new_rows = np.column_stack([keys, self._look_up(keys)]).view(self._whole_row)
        rows.view(self._whole_row).put(misses, new_rows)
        self._rows.view(self._whole_row).put(slots.take(misses), new_rows)
        return rows[:, 1:]


def compute_code_lengths(texts: pa.Array, predictions: Predictions) -> np.ndarray:
    """Return each text's code length in bits. All logits refer to the observed value of the next bit."""
    n_predictors = predictions.contexts.n_predictors
    # Padding after a text uses an extra gate with zero weights. Its logits cause no updates and cost one bit each.
    weights = np.zeros((n_predictors, len(texts), GATES + 1, 8), np.float32)
    weights[:, :, :GATES] = 1 / n_predictors
    map_weights = np.zeros((len(MAP_KNOTS), len(texts)), np.float32)
    bits = np.zeros(len(texts))
    # Reuse the same buffers for every step so they stay in the CPU cache.
    buffers = _allocate_aligned(
        (n_predictors + len(MAP_KNOTS) + 2, LANES, 8 * STRETCH_BYTES)
    )
    scaled_one_hot = np.eye(GATES + 1, GATES, dtype=np.float32) * LOGIT_STEP
    gate_offsets = (GATES + 1) * np.arange(LANES)[:, None]
    for text_ids, chunk_logits, gates in _iter_prediction_chunks(texts, predictions):
        inputs, (*ramps, logits, scratch) = (
            buffers[:n_predictors, : len(text_ids)],
            buffers[n_predictors:, : len(text_ids)],
        )
        active_weights = weights.take(text_ids, axis=1)
        gate_indices = (gates + gate_offsets[: len(text_ids)]).ravel()
        inputs[:] = chunk_logits.reshape(inputs.shape)
        for i, gate_weights in enumerate(
            LOGIT_STEP * active_weights.reshape(n_predictors, -1, 8)
        ):
            weighted = scratch if i else logits
            gate_weights.take(
                gate_indices, axis=0, out=weighted.reshape(-1, 8), mode="wrap"
            )
            weighted *= inputs[i]
            if i:
                logits += weighted
        for knot, ramp in zip(MAP_KNOTS, ramps):
            logits.clip(-knot, knot, out=ramp)
        active_map_weights = map_weights.take(text_ids, axis=1)
        for knot_weights, ramp in zip(active_map_weights, ramps):
            logits += np.einsum("lb,l->lb", ramp, knot_weights, out=scratch)
        logits.clip(-LARGEST_LOGIT, LARGEST_LOGIT, out=scratch)
        odds_against = np.exp(np.negative(scratch, out=scratch), out=logits)
        inverse_prob = np.add(odds_against, 1, out=scratch)
        error = np.divide(odds_against, inverse_prob, out=odds_against)
        bits[text_ids] += np.log2(inverse_prob, out=inverse_prob).sum(axis=1) - 8 * (
            gates == GATES
        ).sum(axis=1)

        map_gradients = np.vecdot(error, buffers[n_predictors:-2, : len(text_ids)])
        map_weights[:, text_ids] = active_map_weights + (MAP_RATE * map_gradients).clip(
            -LARGEST_UPDATE, LARGEST_UPDATE
        )
        for predictor_input in inputs:
            predictor_input *= error
        gradients = scaled_one_hot.take(gates, axis=0).mT @ inputs.reshape(
            chunk_logits.shape
        )
        active_weights[:, :, :GATES] += (MIXER_RATE * gradients).clip(
            -LARGEST_UPDATE, LARGEST_UPDATE
        )
        weights[:, text_ids] = active_weights
    return bits


def _allocate_aligned(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate an uninitialized float32 array aligned to a CPU cache line."""
    size = 4 * math.prod(shape)
    buffer = np.empty(size + CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][:size]
        .view(np.float32)
        .reshape(shape)
    )


def _cache_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * _HASH_MULTIPLIER >> 64 - CACHE_BITS).view(np.int64)


def _add_code_lengths(
    batches: Iterable[pa.RecordBatch], predictions: Predictions, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches matching ``schema``, whose last two columns are each text's byte count and code length in bits."""
    for batch in rebatch_by_bytes(batches, CODED_BYTES):
        n_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        passthrough = batch.select(schema.names[:-2]).columns
        yield pa.record_batch(
            [*passthrough, n_bytes, compute_code_lengths(batch["text"], predictions)],
            schema=schema,
        )


def _iter_cell_counts(
    batches: Iterable[pa.RecordBatch], contexts: Contexts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial ``(cells, counts)`` aggregates covering every byte of each ``text``.

    Windows and words are pre-aggregated, so cells are computed only for distinct values.
    """
    window_counts = word_counts = None
    for batch in rebatch_by_bytes(batches, COUNTED_BYTES):
        window_counts = merge_counts(
            window_counts, _run_length_encode(_sorted_windows(batch["text"], contexts))
        )
        if len(window_counts[0]) >= HELD_WINDOWS:
            yield _count_window_cells(*window_counts, contexts)
            window_counts = None
        word_counts = merge_counts(word_counts, _count_word_cells(batch["text"]))
        if len(word_counts[0]) >= HELD_WINDOWS:
            yield word_counts
            word_counts = None
    if word_counts is not None:
        yield word_counts
    if window_counts is not None:
        yield _count_window_cells(*window_counts, contexts)


def _count_window_cells(
    windows: np.ndarray, counts: np.ndarray, contexts: Contexts
) -> tuple[np.ndarray, np.ndarray]:
    parts = [
        (cells, np.add.reduceat(counts, run_starts))
        for cells, run_starts in contexts.distinct_cells(windows)
    ]
    return tuple(map(np.concatenate, zip(*parts)))


def _count_word_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted word cells and their counts. Most words occur once, so their cells are sorted without counts."""
    cells, frequencies = Words(texts).counted_cells()
    repeated_indices = np.flatnonzero(frequencies > 1)
    duplicates = cells.take(repeated_indices), frequencies.take(repeated_indices) - 1
    cells.sort()
    cells, counts = _run_length_encode(cells)
    if len(repeated_indices):
        repeated_cells, extra_counts = sum_counts_by_key(*duplicates)
        counts[np.searchsorted(cells, repeated_cells)] += extra_counts
    return cells, counts


def _run_length_encode(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = find_run_starts(sorted_keys)
    return sorted_keys.take(run_starts), np.diff(run_starts, append=len(sorted_keys))


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    """Return the sorted distinct keys. Sorts ``keys`` in place."""
    keys.sort()
    return keys.take(find_run_starts(keys))


def _pieces(keys: np.ndarray) -> Iterator[np.ndarray]:
    return (
        keys[start : start + PIECE_KEYS] for start in range(0, len(keys), PIECE_KEYS)
    )


def _sorted_windows(texts: pa.Array, contexts: Contexts) -> np.ndarray:
    stream, starts, lengths = _build_byte_stream(texts)
    windows = contexts.windows(stream[None, : CONTEXT_BYTES + starts[-1] + lengths[-1]])
    # Set the windows between texts to a sentinel that sorts last, so they can be sliced off.
    windows[starts[1:, None] - np.arange(1, CONTEXT_BYTES)] = np.iinfo(np.uint64).max
    windows.sort()
    return windows[: lengths.sum()]


def _find_missing_cells(
    batches: Iterable[pa.RecordBatch], contexts: Contexts, common: Logits
) -> np.ndarray:
    """Return the sorted distinct cells of the ``text`` column whose context is missing from ``common``."""
    text_batches = [batch["text"] for batch in rebatch_by_bytes(batches, COUNTED_BYTES)]

    def get_distinct_windows(texts: pa.Array) -> np.ndarray:
        windows = _sorted_windows(texts, contexts)
        return windows.take(find_run_starts(windows))

    def iter_predictor_cells() -> Iterator[np.ndarray]:
        for cells, _ in contexts.distinct_cells(
            _sorted_unique(
                np.concatenate(list(map(get_distinct_windows, text_batches)))
            )
        ):
            yield _sorted_unique(cells)
        yield _sorted_unique(
            np.concatenate(
                [
                    _sorted_unique(Words(texts).counted_cells()[0])
                    for texts in text_batches
                ]
            )
        )

    return np.sort(
        np.concatenate(
            [
                cell_batch[common.lacks(cell_batch)]
                for cells in iter_predictor_cells()
                for cell_batch in _pieces(cells)
            ]
        )
    )


def _compute_gates(chunks: np.ndarray) -> np.ndarray:
    in_word = (chunks > 0x20).view(np.uint8)
    prev1, prev2, prev3 = (in_word[:, CONTEXT_BYTES - lag : -lag] for lag in (1, 2, 3))
    return prev1 + (prev1 & prev2 & prev3)


def _build_byte_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the lowercased texts, prefixing each with its initial context.

    Return the stream, the start offset of each prefix, and the number of bytes to encode per text.
    """
    data, offsets = lowercase_bytes(texts)
    padding = np.full(CONTEXT_BYTES + STRETCH_BYTES, END, np.uint8)
    stream = np.append(
        np.insert(data, offsets[:-1].repeat(CONTEXT_BYTES), END), padding
    )
    return (
        stream,
        offsets[:-1] + CONTEXT_BYTES * np.arange(len(texts)),
        np.diff(offsets) + 1,
    )


def _iter_prediction_chunks(
    texts: pa.Array, predictions: Predictions
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each step, yield the indices of the active texts and the logits and gates for each one's next chunk."""
    stream, starts, lengths = _build_byte_stream(texts)
    windows = sliding_window_view(stream, CONTEXT_BYTES + STRETCH_BYTES)
    word_logits, word_indices = Words(texts).cells_by_byte(STRETCH_BYTES)
    predictions.replace_cells(word_logits)
    word_indices = sliding_window_view(word_indices, STRETCH_BYTES)
    text_offsets = lengths.cumsum() - lengths
    n_chunks = -(-lengths // STRETCH_BYTES)
    first_chunks = n_chunks.cumsum() - n_chunks
    chunk_text_ids = np.arange(len(texts)).repeat(n_chunks)
    # Assign chunks to steps round-robin to keep all lanes busy. If a text wraps around from the last step to the
    # first, rotate its chunks so they are still processed in order.
    n_steps = max(n_chunks.max(initial=1), -(-len(chunk_text_ids) // LANES))
    n_wrapped = np.maximum(first_chunks % n_steps + n_chunks - n_steps, 0)
    chunk_offsets = (
        (np.arange(len(chunk_text_ids)) + (n_wrapped - first_chunks)[chunk_text_ids])
        % n_chunks[chunk_text_ids]
        * STRETCH_BYTES
    )
    for step_batch in batched(range(n_steps), STEPS_PER_LOOK_UP):
        chunk_ids = [
            np.arange(step, len(chunk_text_ids), n_steps) for step in step_batch
        ]
        text_ids = chunk_text_ids.take(np.concatenate(chunk_ids))
        offsets = chunk_offsets.take(np.concatenate(chunk_ids))
        chunks = windows[starts[text_ids] + offsets]
        logits = predictions.of(
            chunks, word_logits.take(word_indices[text_offsets[text_ids] + offsets])
        )
        gates = np.where(
            np.arange(STRETCH_BYTES) < (lengths[text_ids] - offsets)[:, None],
            _compute_gates(chunks),
            GATES,
        )
        for start, stop in pairwise(accumulate(map(len, chunk_ids), initial=0)):
            yield text_ids[start:stop], logits[:, start:stop], gates[start:stop]
