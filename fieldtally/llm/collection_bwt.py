"""Find repeated windows in collections of short strings using a column-wise Burrows-Wheeler transform (BWT).

Implements the construction of Bauer, Cox, Rosone and Sciortino (2012). The strings are the rows of a matrix. Each
round processes one column, from last to first, inserting one more suffix of every string into the BWT and the
longest common prefix (LCP) array. Suffixes are never compared directly. Once complete, a window is repeated if and
only if its suffix has an LCP of at least the window length with an adjacent suffix.

A collection is one row of a Parquet table in the shared folder. A pass streams that table through the executors, runs
several rounds on each row, and writes the next table, so losing an executor only recomputes part of one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.corpus import materialize

ROUNDS_PER_PASS = 128

# Each round scans a whole collection, which is fastest when the collection fits in the CPU cache.
_COLLECTION_BYTES = 200_000
# Every collection runs all rounds, so each task should get enough strings to fill a few collections.
_MIN_STRINGS_PER_TASK = 2_000
# Collection fields, serialized as raw arrays of these dtypes. `columns` holds the pending symbols in insertion order,
# and `places` holds the position of each string's longest inserted suffix. Symbol 0 marks the start of a string.
_FIELD_DTYPES = {
    "anchors": np.int64,
    "digests": np.int64,
    "lengths": np.int64,
    "columns": np.uint8,
    "places": np.int64,
    "bwt": np.uint8,
    "lcp": np.uint8,
}
_COLLECTION_SCHEMA = ", ".join(f"{name} binary" for name in _FIELD_DTYPES)
_RUN_SCHEMA = "anchor long, digest long, start long, end long"

_Collection = dict[str, np.ndarray]


def find_repeated_runs(
    strings: DataFrame,
    window: int,
    max_length: int,
    rounds_per_pass: int = ROUNDS_PER_PASS,
) -> DataFrame:
    """Return each run of repeated windows as its string's `anchor` and `digest`, and `start` and `end` byte offsets.

    `strings` has the columns `anchor`, `digest` and `bytes` (up to `max_length` bytes of UTF-8). Strings that could
    share a window must have the same anchor, and all strings with the same anchor must fit in one task.
    """
    stops = range(0, max_length, rounds_per_pass)
    max_tasks = int(strings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(strings.count() // _MIN_STRINGS_PER_TASK + 1, max_tasks)
    df = strings.repartitionById(
        num_tasks, F.pmod(F.hash("anchor"), F.lit(num_tasks))
    ).sortWithinPartitions("anchor")
    for stop in reversed(stops):
        run_pass = partial(_run_pass, window, stop, stop == stops[-1])
        df = (
            materialize(df.mapInArrow(run_pass, _COLLECTION_SCHEMA))
            if stop
            else df.mapInArrow(run_pass, _RUN_SCHEMA)
        )
    return df


def _run_pass(
    window: int, stop: int, is_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Process one collection at a time down to column `stop`. The last pass yields repeats instead of BWTs."""
    for collection in (
        _build_collections(batches) if is_first else _deserialize_collections(batches)
    ):
        updated = _insert_columns(collection, window, stop)
        yield (
            _serialize_collection(updated)
            if stop
            else _extract_repeats(updated, window)
        )


def _build_collections(batches: Iterator[pa.RecordBatch]) -> Iterator[_Collection]:
    """Pack whole anchor groups into collections, longest string first, with only the empty suffixes inserted."""
    for batch in arrays.rebatch_by_key(batches, "anchor"):
        data, offsets = arrays.flatten_binary(batch["bytes"].cast(pa.binary()))
        anchors = batch["anchor"].to_numpy()
        all_lengths = np.diff(offsets)
        bounds = np.append(np.flatnonzero(arrays.run_start_mask(anchors)), len(batch))
        for group_slice in arrays.slice_by_size(
            np.diff(offsets[bounds]), _COLLECTION_BYTES
        ):
            row_indices = np.arange(bounds[group_slice.start], bounds[group_slice.stop])
            row_indices = row_indices[np.argsort(-all_lengths[row_indices])]
            lengths = all_lengths[row_indices]
            columns = np.arange(lengths[0])[::-1, None]
            yield {
                "anchors": anchors[row_indices],
                "digests": batch["digest"].to_numpy()[row_indices],
                "lengths": lengths,
                "columns": data[(offsets[row_indices] + columns)[columns < lengths]]
                + 1,
                "places": np.arange(len(row_indices)),
                "bwt": np.zeros(len(row_indices), np.uint8),
                "lcp": np.zeros(len(row_indices) + 1, np.uint8),
            }


def _insert_columns(collection: _Collection, window: int, stop: int) -> _Collection:
    """Insert all pending columns at index `stop` or above, one round per column."""
    pending = collection["columns"]
    heights = _column_heights(collection["lengths"])
    num_pending_columns = np.searchsorted(
        arrays.lengths_to_offsets(heights), len(pending)
    )
    bwt = collection["bwt"].copy()
    lcp = collection["lcp"]
    positions = collection["places"].copy()
    for height in heights[stop:num_pending_columns][::-1]:
        bwt[positions[:height]], pending = pending[:height], pending[height:]
        bwt, lcp, positions[:height] = _insert_suffixes(
            bwt, lcp, positions[:height], window
        )
    return collection | {
        "columns": pending,
        "places": positions,
        "bwt": bwt,
        "lcp": lcp,
    }


def _insert_suffixes(
    bwt: np.ndarray, lcp: np.ndarray, positions: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Insert the suffixes one symbol longer than those at `positions`. Returns the new BWT, LCP array and positions.

    A new suffix's rank among those with the same first symbol is that symbol's rank in the BWT (LF mapping). Its
    neighbours come from the symbol's previous and next occurrences, and its LCP with each is one plus the minimum LCP
    over the range in between. LCP values are capped at `window`, and `lcp` has a trailing sentinel entry.
    """
    symbol_order = np.argsort(bwt, kind="stable")
    is_extended = np.zeros(len(bwt), bool)
    is_extended[positions] = True
    ranks = np.flatnonzero(is_extended.take(symbol_order, mode="wrap"))
    # Order right to left so that `reduceat` does no work between consecutive ranges.
    ranks, string_ids = ranks[np.argsort(-symbol_order[ranks])], np.argsort(-positions)
    curr_pos, prev_pos, next_pos = (
        symbol_order.take(ranks + step, mode="clip") for step in (0, -1, 1)
    )

    def compute_lcp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = np.flatnonzero((left < right) & (bwt[left] == bwt[right]))
        bounds = np.append(
            np.column_stack([left[matches], right[matches]]).ravel() + 1, len(bwt)
        )
        lengths = np.zeros(len(left), np.uint8)
        lengths[matches] = (
            np.minimum(np.minimum.reduceat(lcp, bounds)[:-1:2], window - 1) + 1
        )
        return lengths

    inserted = ranks + len(positions)
    is_existing = np.ones(len(lcp) + len(positions), bool)
    is_existing[inserted] = False
    new_bwt = np.zeros(len(is_existing) - 1, np.uint8)
    new_lcp = np.zeros(len(is_existing), np.uint8)
    new_bwt[is_existing[:-1]], new_lcp[is_existing] = bwt, lcp
    new_lcp[inserted + 1], new_lcp[inserted] = compute_lcp(
        curr_pos, next_pos
    ), compute_lcp(prev_pos, curr_pos)
    new_positions = np.empty_like(positions)
    new_positions[string_ids] = inserted
    return new_bwt, new_lcp, new_positions


def _extract_repeats(collection: _Collection, window: int) -> pa.RecordBatch:
    """Extract repeated runs from the completed BWT, following the LF mapping backwards through each string."""
    heights = _column_heights(collection["lengths"])
    shares_window = collection["lcp"] >= window
    is_repeated = shares_window[:-1] | shares_window[1:]
    lf_mapping = np.empty(len(is_repeated), np.int64)
    lf_mapping[np.argsort(collection["bwt"], kind="stable")] = np.arange(
        len(lf_mapping)
    )

    positions = np.arange(heights[0])
    repeat_mask = np.zeros((len(heights), heights[0]), bool)
    for column, height in reversed(list(enumerate(heights))):
        positions[:height] = lf_mapping[positions[:height]]
        repeat_mask[column, :height] = is_repeated[positions[:height]]
    string_ids, bounds = np.nonzero(np.diff(repeat_mask.T, prepend=False, append=False))
    anchors = collection["anchors"][string_ids[::2]]
    digests = collection["digests"][string_ids[::2]]
    return pa.record_batch(
        {
            "anchor": anchors,
            "digest": digests,
            "start": bounds[::2],
            "end": bounds[1::2] + window - 1,
        }
    )


def _column_heights(lengths: np.ndarray) -> np.ndarray:
    """Count the strings that have a symbol in each column. `lengths` must be sorted in descending order."""
    return np.searchsorted(-lengths, -np.arange(lengths[0]))


def _serialize_collection(collection: _Collection) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: [collection[name].astype(dtype).tobytes()]
            for name, dtype in _FIELD_DTYPES.items()
        }
    )


def _deserialize_collections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_Collection]:
    for batch in batches:
        for row in range(len(batch)):
            yield {
                name: np.frombuffer(batch[name][row].as_py(), dtype)
                for name, dtype in _FIELD_DTYPES.items()
            }
