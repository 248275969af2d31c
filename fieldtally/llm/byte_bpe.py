"""Byte-level BPE encoding and decoding, producing the same token ids as tiktoken for the same ranks.

Both directions are map-only. A task splits a slice of texts into pieces (see `pretokenize`), merges only the
distinct pieces that are missing from its worker's cache, and reads the rest from that cache.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator, Mapping
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.characters import class_table
from fieldtally.llm.corpus import SLICE_BYTES, map_texts, repartition_if_small
from fieldtally.llm.pretokenize import piece_offsets

Ranks = Mapping[bytes, int]

MAX_CACHED_PIECES = 400_000

_NO_MERGE = np.iinfo(np.int32).max
# Vectorized merging takes up to one iteration per byte of a piece, so longer pieces are merged with a heap.
_MAX_VECTORIZED_PIECE_BYTES = 48


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a `.tiktoken` file. A token's rank is both its id and its merge priority."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single bytes")
    return ranks


def encode(
    docs: DataFrame, ranks: Ranks, cached_pieces: int = MAX_CACHED_PIECES
) -> DataFrame:
    """Add `token_ids` and `token_offsets`, the byte offset at which each token starts in the text.

    Any run of tokens therefore decodes to the bytes between two offsets. Null and empty texts have no tokens, and
    special token strings are treated as plain text. Existing columns with these names are replaced; others are kept.
    """
    encoded = repartition_if_small(docs).withColumn(
        "token_ids", tokens(docs.sparkSession, ranks, cached_pieces)
    )
    return encoded.withColumns(
        {
            "token_ids": F.col("token_ids.ids"),
            "token_offsets": F.col("token_ids.offsets"),
        }
    )


def tokens(
    spark: SparkSession, ranks: Ranks, cached_pieces: int = MAX_CACHED_PIECES
) -> Column:
    """Tokenize `text` into a struct of `ids` and `offsets`. A chained iterator UDF runs in the same Python worker."""
    classes = class_table()
    return map_texts(
        spark,
        lambda: Encoder(ranks, classes, cached_pieces),
        "ids array<int>, offsets array<int>",
    )


def decoded(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
    decoder = Decoder(ranks)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in arrays.slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield decoder(id_lists[row_slice])

    return F.when(F.isnotnull(token_ids), F.arrow_udf(decode, "binary")(token_ids))


class Decoder:
    """Decodes batches of token id lists by looking up each token's bytes in the vocabulary."""

    def __init__(self, ranks: Ranks) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = max(id_to_token) + 1
        self._vocabulary = pa.array(
            [id_to_token.get(rank) for rank in range(self._unknown + 1)], pa.binary()
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        pieces = self._vocabulary.take(
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        )
        return pc.binary_join(
            arrays.list_array(pieces, id_lists.value_lengths().fill_null(0).to_numpy()),
            b"",
        )


class Encoder:
    """Encodes batches of texts. Caches the tokens of about `cached_pieces` pieces and clears the cache when full."""

    def __init__(self, ranks: Ranks, classes: np.ndarray, cached_pieces: int) -> None:
        self._ranks = ranks
        self._classes = classes
        self._cached_pieces = cached_pieces
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = arrays.KeyIndex(list(merges))
        self._pair_ranks = np.array([*merges.values(), _NO_MERGE])
        self._clear_cache()

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = arrays.flatten_binary(
            arrays.wrap_texts(texts, after=arrays.SEPARATOR)
        )
        offsets = piece_offsets(data, self._classes)
        pieces = arrays.binary_array(data, offsets).dictionary_encode()
        entries = self._cache_entries(pieces.dictionary)[pieces.indices.to_numpy()]
        piece_bounds = np.searchsorted(offsets, text_offsets)
        counts = self._bounds[entries + 1] - self._bounds[entries]
        separators = piece_bounds[1:] - 1
        counts[separators] = 0

        ids = self._ids[arrays.concat_ranges(self._bounds[entries], counts)]
        token_bounds = arrays.lengths_to_offsets(counts)[piece_bounds]
        lengths = np.diff(token_bounds)
        starts = arrays.lengths_to_offsets(self._token_bytes[ids])
        byte_offsets = (
            starts[:-1] - np.repeat(starts[token_bounds[:-1]], lengths)
        ).astype(np.int32)
        return arrays.struct_array(
            ids=arrays.list_array(ids, lengths),
            offsets=arrays.list_array(byte_offsets, lengths),
        )

    def _clear_cache(self) -> None:
        """Reset the cache to the vocabulary: a piece that is already a token is never merged."""
        self._entries = {token: entry for entry, token in enumerate(self._ranks)}
        self._ids = np.array(list(self._ranks.values()), np.int32)
        self._bounds = np.arange(len(self._ids) + 1)

    def _cache_entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `pieces`, merging and caching any misses."""
        if len(self._entries) > len(self._ranks) + self._cached_pieces or len(
            self._ids
        ) > 16 * len(self._entries):
            self._clear_cache()
        keys = pieces.to_numpy(zero_copy_only=False)
        entries = np.fromiter(
            map(self._entries.get, keys, repeat(-1)), np.int64, len(keys)
        )
        is_long = (
            np.diff(arrays.flatten_binary(pieces)[1]) > _MAX_VECTORIZED_PIECE_BYTES
        )
        short_misses = np.flatnonzero((entries < 0) & ~is_long)
        long_misses = np.flatnonzero((entries < 0) & is_long)
        short_ids, short_counts = self._merge_in_lock_step(pieces.take(short_misses))
        long_ids = [self._merge_with_heap(piece) for piece in keys[long_misses]]

        misses = np.append(short_misses, long_misses)
        entries[misses] = len(self._entries) + np.arange(len(misses))
        self._entries.update(zip(keys[misses], entries[misses].tolist()))
        counts = np.append(short_counts, np.fromiter(map(len, long_ids), np.int64))
        self._bounds = np.append(self._bounds, len(self._ids) + np.cumsum(counts))
        self._ids = np.concatenate([self._ids, short_ids, *long_ids], dtype=np.int32)
        return entries

    def _merge_in_lock_step(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-piece counts. Each iteration merges every unfinished piece's lowest-rank pair."""
        data, offsets = arrays.flatten_binary(pieces)
        ids = self._byte_ids[data]
        positions = np.arange(len(data))
        piece_ids = arrays.lengths_to_run_ids(np.diff(offsets))
        ranks = np.full(len(data), _NO_MERGE)
        stale = np.ones(len(data), bool)
        while len(positions):
            is_start = arrays.run_start_mask(piece_ids)
            pairs = np.flatnonzero(stale[:-1] & ~is_start[1:])
            ranks[stale] = _NO_MERGE
            ranks[pairs] = self._pair_ranks[
                self._pairs.find(
                    ids[positions[pairs]] << 32 | ids[positions[pairs + 1]]
                )
            ]
            starts = np.flatnonzero(is_start)
            best = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
                & 0xFFFFFFFF
            )
            can_merge = ranks[best] < _NO_MERGE
            best = best[can_merge]
            ids[positions[best]], ids[positions[best + 1]] = ranks[best], -1
            stale[:] = False
            stale[best] = stale[best - 1] = True
            active = np.repeat(can_merge, np.diff(starts, append=len(ranks)))
            active[best + 1] = False
            positions = positions[active]
            piece_ids = piece_ids[active]
            ranks = ranks[active]
            stale = stale[active]
        return ids[ids >= 0], np.diff(arrays.lengths_to_offsets(ids >= 0)[offsets])

    def _merge_with_heap(self, piece: bytes) -> list[int]:
        """Merge a piece using a linked list of byte offsets. Heap entries pack a rank and a start, and may be stale."""
        size = len(piece)
        next_offset = array("q", range(1, size + 2))
        prev_offset = array("q", range(-1, size))

        def make_entry(start: int) -> int | None:
            is_pair = start >= 0 and 0 <= next_offset[start] < size
            rank = (
                self._ranks.get(piece[start : next_offset[next_offset[start]]])
                if is_pair
                else None
            )
            return None if rank is None else rank * size + start

        heap = sorted(
            candidate
            for candidate in map(make_entry, range(size))
            if candidate is not None
        )
        while heap:
            best = heapq.heappop(heap)
            if best == make_entry(start := best % size):
                mid = next_offset[start]
                next_offset[start], prev_offset[next_offset[mid]], next_offset[mid] = (
                    next_offset[mid],
                    start,
                    -1,
                )
                for candidate in (make_entry(prev_offset[start]), make_entry(start)):
                    if candidate is not None:
                        heapq.heappush(heap, candidate)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(next_offset[:size])
            if end >= 0
        ]
