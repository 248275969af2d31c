"""Counts SentencePiece tokens without materializing them.

Texts are split into fixed-size chunks, which a compiled transducer (see `transducer`) processes in parallel. Each
chunk defines a map from its input state to its output state and emitted token count. A pointer-jumping scan composes
the maps of each text, so one long text parallelizes as well as many short ones.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from fieldtally.llm import arrays
from fieldtally.llm.corpus import map_texts, repartition_if_small
from fieldtally.llm.transducer import (
    END_MARK,
    SPACE_MARK,
    START_STATE,
    BpeVocabulary,
    Transducer,
)

MAX_CACHED_TRANSITIONS = 1_000_000

_CHUNK_SIZE = 96
# The transducer synchronizes quickly from any state, so this many preceding characters nearly always determine a
# chunk's input state.
_LOOKBACK_LENGTH = 12
_STATE_BITS = 32


def count_tokens(
    docs: DataFrame,
    rules: BpeVocabulary,
    cached_transitions: int = MAX_CACHED_TRANSITIONS,
) -> DataFrame:
    """Add an `n_tokens` column, excluding BOS and EOS tokens. The job is map-only.

    Null and empty texts have zero tokens, and special-token strings are treated as ordinary text. An existing
    `n_tokens` column is replaced; all other columns are preserved. A worker clears its transition cache once it
    holds more than `cached_transitions` entries.
    """
    counts = map_texts(
        docs.sparkSession,
        lambda: partial(count_slice, Transducer(rules), cached_transitions),
        "long",
    )
    return repartition_if_small(docs).withColumn("n_tokens", counts)


def count_slice(
    transducer: Transducer, cached_transitions: int, texts: pa.Array
) -> pa.Array:
    """Return the token count of each UTF-8 text."""
    if len(transducer) > cached_transitions:
        transducer.forget()
    normalized = [
        (text and f" {text}").replace(" ", SPACE_MARK)
        for text in texts.view(pa.string()).to_pylist()
    ]
    padded = [
        text + END_MARK * (_CHUNK_SIZE - len(text) % _CHUNK_SIZE) for text in normalized
    ]
    bounds = arrays.lengths_to_offsets(
        np.array([len(text) // _CHUNK_SIZE for text in padded])
    )
    code_points = np.array(["".join([END_MARK * _LOOKBACK_LENGTH, *padded])]).view(
        np.int32
    )
    chunks = np.ascontiguousarray(
        sliding_window_view(code_points, _LOOKBACK_LENGTH + _CHUNK_SIZE)[::_CHUNK_SIZE]
    )
    is_last_chunk = np.zeros(len(chunks), bool)
    is_last_chunk[bounds[1:] - 1] = True
    return pa.array(
        _compose_state_maps(*_state_maps(transducer, chunks, is_last_chunk))[
            bounds[:-1]
        ]
    )


def _state_maps(
    transducer: Transducer, chunks: np.ndarray, is_last_chunk: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the chunks' state maps, returning each entry's token count and its successor in the next chunk, or -1.

    Maps are populated only for reachable input states. Entry i is chunk i in the state predicted by its lookback.
    A missing state is added to all identical chunks at once, so even a long run of one character, whose token
    alignment cannot be inferred from the lookback, converges in a few passes.
    """
    byte_offsets = np.arange(len(chunks) + 1) * chunks[0].nbytes
    group_ids = (
        arrays.binary_array(chunks, byte_offsets)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    chunks_by_group = np.argsort(group_ids)
    group_sizes = np.bincount(group_ids)
    group_starts = arrays.lengths_to_offsets(group_sizes)

    chunk_ids = np.arange(len(chunks))
    states, _ = transducer.run(
        np.full(len(chunks), START_STATE), chunks[:, :_LOOKBACK_LENGTH]
    )
    entries = arrays.KeyIndex()
    counts = []
    targets = []
    while len(chunk_ids):
        entries.add(chunk_ids << _STATE_BITS | states)
        end_states, emitted = transducer.run(
            states, chunks[chunk_ids, _LOOKBACK_LENGTH:]
        )
        counts.append(emitted)
        targets.append(
            np.where(
                is_last_chunk[chunk_ids], -1, chunk_ids + 1 << _STATE_BITS | end_states
            )
        )
        missing = (entries.find(targets[-1]) < 0) & ~is_last_chunk[chunk_ids]
        groups, states = divmod(
            np.unique(
                group_ids[chunk_ids[missing] + 1] << _STATE_BITS | end_states[missing]
            ),
            1 << _STATE_BITS,
        )
        chunk_ids = chunks_by_group[
            arrays.concat_ranges(group_starts[groups], group_sizes[groups])
        ]
        states = states.repeat(group_sizes[groups])
    return np.concatenate(counts), entries.find(np.concatenate(targets))


def _compose_state_maps(counts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the token count from each entry to the end of its text. Each iteration doubles the chunks a map spans."""
    while len(active := np.flatnonzero(successors >= 0)):
        counts[active] += counts[successors[active]]
        successors[active] = successors[successors[active]]
    return counts
