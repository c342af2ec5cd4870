"""Word-prefix contexts. A cell is a key combining a byte with the hash of its word prefix, including the leading space.

Most words repeat, so cells are computed once per distinct word.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm.batches import utf8_bytes

# Sentinel byte that never occurs in UTF-8. It terminates each text and pads the context of a text's first bytes.
END = 0xFF
# Approximate number of bytes hashed per chunk.
HASHED_LETTERS = 1 << 15
_HASH_BASE = 0xD1342543DE82EF95


class Words:
    """Dictionary-encoded words of lowercased texts, split before each space, with a cell for each byte after the first.

    A word's last cell assumes a space terminator. An occurrence terminated by any other byte gets a separate cell.
    """

    def __init__(self, texts: pa.Array):
        stream, offsets = _cut(texts)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(stream)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        # NumPy cannot reuse memory freed by Arrow's default pool, so use the system pool to reduce peak worker memory.
        words = pc.dictionary_encode(words, memory_pool=pa.system_memory_pool())
        self._cuts = offsets
        self._word_nos = words.indices.to_numpy()
        word_bytes, self._bounds = utf8_bytes(words.dictionary)
        terminators = stream.take(offsets[1:])
        last_indices = self._bounds[1:] - 1
        self._unspaced = np.flatnonzero(terminators != 0x20)
        self._cells = cells = np.empty(len(word_bytes) + len(self._unspaced), "<u8")
        _hash_prefixes(word_bytes, self._bounds, cells)
        cells[len(word_bytes) :] = cells.take(
            last_indices.take(self._word_nos.take(self._unspaced))
        )
        next_bytes = cells.view(np.uint8)[::8]
        next_bytes[: len(word_bytes) - 1], next_bytes[last_indices] = (
            word_bytes[1:],
            0x20,
        )
        next_bytes[len(word_bytes) :] = terminators.take(self._unspaced)

    def counted_cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the observed cells and their counts. A cell may be listed more than once."""
        word_counts = np.bincount(self._word_nos)
        cell_counts = np.ones(len(self._cells), np.int64)
        cell_counts[: self._bounds[-1]] = word_counts.repeat(np.diff(self._bounds))
        cell_counts[self._bounds[1:] - 1] -= np.bincount(
            self._word_nos.take(self._unspaced), minlength=len(word_counts)
        )
        is_observed = cell_counts > 0
        return self._cells[is_observed], cell_counts[is_observed]

    def cells_by_byte(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells and the cell index of each byte and end-of-text marker, followed by ``padding`` zeros."""
        starts, n_bytes = self._cuts[:-1], self._cuts[-1]
        # The cell index increments by one within a word and jumps at each word boundary.
        cell_indices = np.ones(n_bytes + padding, np.uint32)
        shifts = self._bounds.astype(np.uint32).take(self._word_nos) - starts.astype(
            np.uint32
        )
        cell_indices[starts] = np.diff(shifts, prepend=np.uint32(1)) + 1
        cell_indices.cumsum(dtype=np.uint32, out=cell_indices)
        cell_indices[self._cuts.take(self._unspaced + 1) - 1] = np.arange(
            self._bounds[-1], len(self._cells)
        )
        cell_indices[n_bytes:] = 0
        return self._cells, cell_indices


def lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the ASCII-lowercased texts and their boundary offsets."""
    return utf8_bytes(pc.ascii_lower(texts, memory_pool=pa.system_memory_pool()))


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte stream with ``END`` around each text, and its word offsets. The last offset ends the last word."""
    data, offsets = lowercase_bytes(texts)
    stream = np.insert(data, offsets, END)
    is_word_start = stream <= 0x20
    is_word_start[offsets + np.arange(len(offsets))] = True
    return stream, np.flatnonzero(is_word_start)


def _hash_prefixes(
    word_bytes: np.ndarray, offsets: np.ndarray, out: np.ndarray
) -> None:
    """Write each word prefix's polynomial hash to ``out``, using differences of cumulative sums scaled by powers."""
    chunk_bounds = np.unique(
        np.searchsorted(
            offsets, [*range(0, len(word_bytes), HASHED_LETTERS), len(word_bytes)]
        )
    )
    max_chunk_size = np.diff(offsets.take(chunk_bounds)).max()
    inverse_powers = np.full(
        max_chunk_size, pow(_HASH_BASE, -1, 1 << 64), np.uint64
    ).cumprod()
    powers = np.full(max_chunk_size, _HASH_BASE, np.uint64).cumprod() * np.uint64(
        _HASH_BASE
    )
    for start, end in pairwise(chunk_bounds):
        chunk = slice(offsets[start], offsets[end])
        local_offsets = offsets[start : end + 1] - offsets[start]
        terms = (word_bytes[chunk] + np.uint64(1)) * inverse_powers[: local_offsets[-1]]
        sums = terms.cumsum()
        sums -= (sums.take(local_offsets[:-1]) - terms.take(local_offsets[:-1])).repeat(
            np.diff(local_offsets)
        )
        np.multiply(sums, powers[: local_offsets[-1]], out=out[chunk])
