"""Exact substring deduplication (Lee et al., 2022): removes every long substring that occurs more than once in a corpus.

A suffix array over a large corpus cannot be partitioned by document, since any two documents may share a substring,
but it can be partitioned by content. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings,
so identical windows have the same anchor. Consecutive windows with the same anchor form a *fragment*, and only
fragments with the same anchor can share a window.

1. Count anchors. A unique anchor cannot be part of a repeat, so most of the text is never shuffled or indexed.
2. Extract the remaining fragments and deduplicate them with a count, which collapses groups of exact copies.
3. Use `collection_bwt` to sort the suffixes of each anchor's fragments and find their shared windows. An anchor is
   skipped only if all its fragments have duplicates, in which case every window is already known to repeat.
4. Map the windows back to their documents and merge them into spans.

An anchor with very many distinct fragments, such as a common line, would cause task skew. Its fragments are processed
recursively with longer anchors, up to the full window length, at which point only identical windows share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.collection_bwt import ROUNDS_PER_PASS, find_repeated_runs
from fieldtally.llm.corpus import (
    doc_key,
    shuffle_hash_join,
    let,
    repartition_if_small,
    materialize,
    text_bytes,
    text_slices,
)
from fieldtally.operators.joins import skew_join

# Hashing makes a dozen passes over eight bytes per input byte, so batches are sized to fit in the CPU cache.
_HASH_BATCH_BYTES = 1 << 16
# Approximate number of pieces that each fragment of a skewed anchor is split into.
_SPLIT_FACTOR = 12


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for repeated substring detection. Only `window` affects the result; the rest tune performance."""

    window: int = 200
    """Minimum length of a repeated substring, in bytes."""
    fragments_per_anchor: int = 600
    """Anchors with more distinct fragments than this are split. The default fills about one BWT collection."""
    rounds_per_pass: int = ROUNDS_PER_PASS
    """Number of columns inserted between consecutive writes of the partial BWTs."""

    def __post_init__(self) -> None:
        if (
            not 3 <= self.window <= 255
            or min(self.fragments_per_anchor, self.rounds_per_pass) < 1
        ):
            raise ValueError(
                f"the window must be from 3 to 255 bytes, and the other settings positive: {self}"
            )


def with_repeated_spans(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Add `spans`: the sorted maximal runs of repeated bytes, each with a zero-based `start` and an exclusive `end`.

    A byte is repeated if a window covering it also occurs at another position, in the same text or a different one.
    Overlapping occurrences count, and every occurrence is marked, including the first. Windows never cross text
    boundaries. Duplicate rows count as repeats of each other. Null texts and texts shorter than the window have no
    spans. An existing `spans` column is replaced; all other columns are preserved.
    """
    rows = _rows_with_spans(docs, settings)
    return rows.withColumn(
        "row", F.col("row").withField("spans", F.col("spans"))
    ).select("row.*")


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove repeated spans from `text` and drop rows that become empty, preserving all columns.

    Partially covered characters are also removed, so texts stay valid UTF-8. Rows without spans are unchanged.
    """
    has_spans = F.size("spans") > 0
    remaining = let(
        text_bytes("row.text"),
        lambda data: bytes_outside_spans(
            data, _expand_to_char_boundaries(data, F.col("spans"))
        ),
    )
    cleaned_row = F.when(
        has_spans, F.col("row").withField("text", remaining.cast("string"))
    ).otherwise(F.col("row"))
    rows = _rows_with_spans(docs, settings).withColumn("row", cleaned_row)
    return rows.filter(~has_spans | (F.col("row.text") != "")).select("row.*")


def bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes of `data` that are not covered by the sorted `spans`."""

    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(let(data, extract_gaps), "").cast("binary")


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    continuation_bytes = F.lit(b"\x80"), F.lit(b"\xbf")

    def find_boundary(offset: Column, step: int) -> Column:
        positions = F.transform(
            F.sequence(F.lit(0), F.lit(3 * step)), lambda distance: offset + distance
        )
        return F.filter(
            positions,
            lambda pos: ~F.substring(data, pos + 1, 1).between(*continuation_bytes),
        )[0]

    return F.transform(
        spans,
        lambda span: F.struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        ),
    )


def _rows_with_spans(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    texts = repartition_if_small(docs).select(
        doc_key().alias("key"), text_bytes().alias("bytes"), F.lit(1).alias("copies")
    )
    runs = _find_repeated_runs(texts, settings.window // 3, settings)
    spans = runs.groupBy("key").agg(
        let(
            F.sort_array(F.collect_set(F.struct("start", "end"))), _merge_adjacent_runs
        ).alias("spans")
    )
    rows = shuffle_hash_join(
        docs.select(doc_key().alias("key"), F.struct("*").alias("row")),
        materialize(spans),
        "key",
        "left",
    )
    return rows.select("row", F.coalesce("spans", F.array()).alias("spans"))


def _merge_adjacent_runs(runs: Column) -> Column:
    """Merge sorted runs that overlap or are adjacent. They come from consecutive fragments, so ends are sorted too."""
    first_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            run["start"] > F.get(runs, i - 1)["end"], F.lit(True)
        ),
    )
    last_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            run["end"] < F.get(runs, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_runs,
        last_runs,
        lambda first, last: F.struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _find_repeated_runs(
    texts: DataFrame, anchor_bytes: int, settings: RepeatSettings
) -> DataFrame:
    """Find runs of repeated windows (`key`, `start`, `end`) in `texts`, which has columns `key`, `bytes` and `copies`."""
    fragments = _shared_fragments(texts, anchor_bytes, settings.window)
    distinct = materialize(
        fragments.groupBy("anchor", "digest", "bytes").agg(
            F.sum("copies").alias("copies")
        )
    )
    anchor_stats = distinct.groupBy("anchor").agg(
        F.count("*").alias("fragments"), F.min("copies").alias("fewest_copies")
    )
    is_skewed = (F.col("fragments") > settings.fragments_per_anchor) & F.lit(
        anchor_bytes < settings.window
    )
    unresolved_anchors = materialize(
        anchor_stats.filter(F.col("fewest_copies") == 1).select(
            "anchor", is_skewed.alias("is_crowded")
        )
    )
    candidates = materialize(skew_join(distinct, unresolved_anchors, ["anchor"]))

    max_length = 2 * settings.window - anchor_bytes
    runs = find_repeated_runs(
        candidates.filter(~F.col("is_crowded")),
        settings.window,
        max_length,
        settings.rounds_per_pass,
    )
    skewed_fragments = candidates.filter("is_crowded").select(
        F.struct("anchor", "digest").alias("key"), "bytes", "copies"
    )
    if not skewed_fragments.isEmpty():
        next_anchor_bytes = (
            settings.window - (settings.window - anchor_bytes) // _SPLIT_FACTOR
        )
        runs = runs.union(
            _find_repeated_runs(skewed_fragments, next_anchor_bytes, settings).select(
                "key.*", "start", "end"
            )
        )
    runs = runs.union(
        distinct.filter(F.col("copies") > 1).select(
            "anchor", "digest", F.lit(0), F.length("bytes")
        )
    )
    # All windows of a fragment overlap, so they merge into one run per fragment, however many copies it joins to.
    fragment_runs = materialize(
        runs.groupBy("anchor", "digest").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
    )
    joined = skew_join(
        fragments.select("key", "offset", "anchor", "digest"),
        fragment_runs,
        ["anchor", "digest"],
    )
    return joined.select(
        "key",
        *(
            (F.col("offset") + F.col(bound)).cast("int").alias(bound)
            for bound in ("start", "end")
        ),
    )


def _shared_fragments(texts: DataFrame, anchor_bytes: int, window: int) -> DataFrame:
    """Return fragments whose anchor occurs more than once: `key`, `copies`, `offset`, `anchor`, `bytes` and `digest`."""
    schema = f"key {texts.schema['key'].dataType.simpleString()}, offset int, length int, anchor long, recurs boolean"
    fragment_metadata = materialize(
        texts.mapInArrow(partial(_fragment_batches, anchor_bytes, window), schema)
    )
    anchor_counts = fragment_metadata.groupBy("anchor").agg(
        F.sum(1 + F.col("recurs").cast("int")).alias("occurrences")
    )
    shared_anchors = materialize(
        anchor_counts.filter(F.col("occurrences") > 1).select("anchor")
    )
    grouped = skew_join(fragment_metadata, shared_anchors, ["anchor"]).groupBy("key")
    byte_ranges = materialize(
        grouped.agg(
            F.sort_array(F.collect_set(F.struct("offset", "length", "anchor"))).alias(
                "cuts"
            )
        )
    )

    def extract_fragment(byte_range: Column) -> Column:
        return byte_range.withField(
            "bytes",
            F.substring("bytes", byte_range["offset"] + 1, byte_range["length"]),
        )

    fragments = shuffle_hash_join(texts, byte_ranges, "key").select(
        "key", "copies", F.inline(F.transform("cuts", extract_fragment))
    )
    return materialize(
        fragments.drop("length").withColumn("digest", F.xxhash64("bytes"))
    )


def _fragment_batches(
    anchor_bytes: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        slice_results = [
            (rows.start, *_fragment_texts(texts, anchor_bytes, window))
            for rows, texts in text_slices(batch["bytes"], _HASH_BATCH_BYTES)
        ]
        row_indices = np.concatenate(
            [first_row + text_ids for first_row, text_ids, *_ in slice_results]
        )
        offset, length, anchor, recurs = (
            np.concatenate(field) for field in list(zip(*slice_results))[2:]
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "offset": offset.astype(np.int32),
                "length": length.astype(np.int32),
                "anchor": anchor.view(np.int64),
                "recurs": recurs | (batch["copies"].to_numpy()[row_indices] > 1),
            }
        )


def _fragment_texts(
    texts: pa.Array, anchor_bytes: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's text index, offset, length and anchor, and whether the anchor recurs within it.

    The anchor never changes in periodic text, so fragments are also capped at the normal maximum length.
    """
    data, offsets = arrays.flatten_binary(texts)
    hashes_per_window = window - anchor_bytes + 1
    width = min(anchor_bytes, 8)
    hashes = _mix_bits(
        arrays.sliding_uint64(np.pad(data, (0, window))) << np.uint64(64 - 8 * width)
    )
    for step in _doubling_steps(width, anchor_bytes):
        hashes = _mix_bits(hashes[:-step] * arrays.GOLDEN_RATIO_64 + hashes[step:])
    minimizers = hashes
    for step in _doubling_steps(1, hashes_per_window):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    is_start = arrays.run_start_mask(minimizers)
    recurrences = np.flatnonzero(
        (hashes[hashes_per_window - 1 :] == minimizers) & ~is_start
    )
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_start[offsets] = is_start[window_ends] = True
    bounds = np.flatnonzero(is_start)
    text_ids = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    n_parts = np.where(
        bounds[:-1] < window_ends[text_ids], -(-np.diff(bounds) // hashes_per_window), 0
    )
    text_ids = text_ids.repeat(n_parts)
    starts = (
        bounds[:-1].repeat(n_parts)
        + arrays.concat_ranges(np.zeros_like(n_parts), n_parts) * hashes_per_window
    )
    ends = np.minimum(starts + hashes_per_window, bounds[1:].repeat(n_parts))
    recurs = np.searchsorted(recurrences, ends) > np.searchsorted(
        recurrences, starts, side="right"
    )
    return (
        text_ids,
        starts - offsets[text_ids],
        ends - starts + window - 1,
        minimizers[starts],
        recurs,
    )


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from `width` to `target_width` by combining it with itself."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(32)
    values *= arrays.GOLDEN_RATIO_64
    return values
