"""Vectorized NumPy and Arrow helpers for processing batches of texts on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"
# The Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into slices that may exceed `target_size`, but by less than the size of their last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's contiguous bytes, and the value offsets into that view."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def wrap_texts(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> pa.Array:
    """Prepend `before` and append `after` to each text."""
    return pc.binary_join_element_wise(before, texts, after, b"")


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def ascii_lower(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z in a binary array, leaving all other bytes unchanged."""
    return pc.ascii_lower(texts.view(pa.string())).view(pa.binary())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning a flat array of words and the word count per text."""
    parts = pc.ascii_split_whitespace(ascii_lower(texts).view(pa.string()))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return parts.values.filter(is_word).view(pa.binary()), np.diff(
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by the integer column `key`."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        keys = rows[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield rows[:last_group_start]
        buffered = [rows[last_group_start:]]
    yield from buffered


class KeyIndex:
    """Hash table that maps distinct 64-bit keys to IDs in insertion order, using vectorized linear probing."""

    def __init__(self, keys: Iterable[int] | np.ndarray = ()) -> None:
        self._count = 0
        self._allocate(bits=4)
        self.add(np.asarray(keys, np.int64))

    def __len__(self) -> int:
        return self._count

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, which must be distinct and not already in the index."""
        ids = np.arange(self._count, self._count + len(keys))
        self._count += len(keys)
        if 2 * self._count > len(self._numbers):
            occupied = self._numbers >= 0
            keys = np.append(self._keys[occupied], keys)
            ids = np.append(self._numbers[occupied], ids)
            self._allocate(bits=(2 * self._count).bit_length())
        slots = self._home(keys)
        while len(keys):
            free = self._numbers[slots] < 0
            self._numbers[slots[free]] = ids[free]
            inserted = self._numbers[slots] == ids
            self._keys[slots[inserted]] = keys[inserted]
            keys = keys[~inserted]
            ids = ids[~inserted]
            slots = self._after(slots[~inserted])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the ID of each key, or -1 if it is not in the index."""
        slots = self._home(keys)
        ids = self._numbers[slots]
        pending = np.flatnonzero((self._keys[slots] != keys) & (ids >= 0))
        keys, slots = keys[pending], slots[pending]
        while len(pending):
            slots = self._after(slots)
            ids[pending] = slot_ids = self._numbers[slots]
            collided = (self._keys[slots] != keys) & (slot_ids >= 0)
            pending = pending[collided]
            keys = keys[collided]
            slots = slots[collided]
        return ids

    def _allocate(self, bits: int) -> None:
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros(1 << bits, np.int64)
        self._numbers = np.full(1 << bits, -1, np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> self._shift).view(np.int64)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
