"""Finds pairs of 64-bit fingerprints within a given Hamming distance.

The bits are split into blocks. Two fingerprints within `radius` differ in at most `radius` blocks, so they share a
bucket for at least one combination of blocks (Manku, Jain and Das Sarma, 2007). There are no false negatives. Buckets
are stored as bit planes to compare 64 fingerprints per word, and each task emits only a spanning forest of its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.corpus import materialize
from fieldtally.operators.joins import join_lookup

BUCKET_PART_SIZE = 4096

_BITS = _LANES = 64
_ALL_LANES = ~np.uint64(0)
_MEAN_BUCKET_SIZE = 512
_MAX_MATCHING_BLOCKS = 4
_MAX_SPLIT_DEPTH = 6
_PLANES_BETWEEN_CHECKS = 8
_WORDS_PER_BATCH = 16_384


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, part_size: int = BUCKET_PART_SIZE
) -> DataFrame:
    """Return edges (`left`, `right`) spanning each connected component of distinct near-duplicate fingerprints.

    Large near-duplicate clusters cause bucket skew. The most skewed buckets are split again on their unmasked bits.
    Any other bucket larger than `part_size` is split into parts, and each pair of parts is compared as its own group.
    """
    if not 0 <= radius < _BITS // 4:
        raise ValueError(f"radius must be from 0 to {_BITS // 4 - 1}, not {radius}")
    masks = F.lit(_bucket_masks(fingerprints.count(), radius)).cast("array<long>")
    groups = _candidate_groups(
        fingerprints.select("fingerprint", F.explode(masks).alias("mask")),
        radius,
        part_size,
        _MAX_SPLIT_DEPTH,
    )
    sorted_groups = groups.repartition("group").sortWithinPartitions(
        "group", "fingerprint"
    )
    return sorted_groups.mapInArrow(
        partial(_spanning_forests, radius), "left long, right long"
    )


def _candidate_groups(
    members: DataFrame, radius: int, part_size: int, remaining_depth: int
) -> DataFrame:
    """Assign fingerprints to small groups so that near duplicates that match under a `mask` share a group."""
    members = members.withColumn(
        "bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )
    bucket_sizes = members.groupBy("bucket", "mask").agg(
        F.ceil(F.count("*") / part_size).alias("parts")
    )
    # Splitting again replicates each value radius + 1 times, so it only helps buckets with many more parts than that.
    should_split = (F.col("parts") > 4 * (radius + 1)) & F.lit(remaining_depth > 0)
    refined_masks = F.when(
        should_split, _refine_masks(F.col("mask"), radius + 1)
    ).alias("finer")
    skewed_buckets = materialize(
        bucket_sizes.filter(F.col("parts") > 1).select("bucket", "parts", refined_masks)
    )
    joined = join_lookup(members, skewed_buckets, ["bucket"], "left")

    parts = F.coalesce("parts", F.lit(1))
    part_id = F.pmod(F.xxhash64("fingerprint"), parts)
    partners = F.when(
        parts > 1, F.array_remove(F.sequence(F.lit(0), parts - 1), part_id)
    ).otherwise(F.array(part_id))
    group = F.xxhash64(
        "bucket", F.least(part_id, "partner"), F.greatest(part_id, "partner")
    ).alias("group")
    groups = (
        joined.filter(F.isnull("finer"))
        .withColumn("partner", F.explode(partners))
        .select(group, "fingerprint")
    )
    if skewed_buckets.filter(F.isnotnull("finer")).isEmpty():
        return groups
    split_members = materialize(
        joined.select("fingerprint", F.explode("finer").alias("mask"))
    )
    return groups.union(
        _candidate_groups(split_members, radius, part_size, remaining_depth - 1)
    )


def _bucket_masks(count: int, radius: int) -> list[int]:
    """Return a bitmask per block combination. Larger corpora get more and wider masks to keep buckets small."""
    matching = 1
    while (
        matching < _MAX_MATCHING_BLOCKS
        and count >> _BITS * matching // (radius + matching) > _MEAN_BUCKET_SIZE
    ):
        matching += 1
    blocks = [
        sum(1 << bit for bit in range(start, _BITS, radius + matching))
        for start in range(radius + matching)
    ]
    return (
        np.array([sum(subset) for subset in combinations(blocks, matching)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _refine_masks(mask: Column, num_blocks: int) -> Column:
    """Split the unset bits of `mask` into `num_blocks` blocks and return the mask extended by each block."""
    all_bits = F.lit([*(1 << bit for bit in range(_BITS - 1)), -1 << _BITS - 1])
    unset_bits = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(block: Column) -> Column:
        bits = F.filter(unset_bits, lambda _, i: i % num_blocks == block)
        return F.aggregate(bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.array_distinct(F.transform(F.lit(list(range(num_blocks))), extend_mask))


def _spanning_forests(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "group"):
        groups = batch["group"].to_numpy()
        values = batch["fingerprint"].to_numpy()
        roots = np.arange(len(values))
        for left, right in find_near_pairs(
            values, np.searchsorted(groups, groups, side="right"), radius
        ):
            roots = _union_roots(roots, left, right)
        has_edge = values != values[roots]
        yield pa.record_batch(
            {"left": values[roots][has_edge], "right": values[has_edge]}
        )


def find_near_pairs(
    values: np.ndarray, group_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs (i, j), i < j, whose values share a group and are within `radius`."""
    bits = np.unpackbits(
        np.pad(values, (0, -len(values) % _LANES)).view(np.uint8), bitorder="little"
    )
    planes = np.packbits(
        bits.reshape(-1, _BITS).T.copy(), axis=1, bitorder="little"
    ).view(np.uint64)
    first_words = np.arange(len(values)) // _LANES
    word_counts = (group_ends - 1) // _LANES - first_words + 1
    for rows in arrays.slice_by_size(word_counts, _WORDS_PER_BATCH):
        queries = rows.start + arrays.lengths_to_run_ids(word_counts[rows])
        words = arrays.concat_ranges(first_words[rows], word_counts[rows])
        active = _lane_mask_from(queries + 1 - words * _LANES) & ~_lane_mask_from(
            group_ends[queries] - words * _LANES
        )
        hits, lanes = _within_radius(planes, words, values[queries], active, radius)
        hit, lane = divmod(
            np.flatnonzero(np.unpackbits(lanes.view(np.uint8), bitorder="little")),
            _LANES,
        )
        yield queries[hits[hit]], words[hits[hit]] * _LANES + lane


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < _LANES,
        _ALL_LANES << lane.clip(0, _LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _within_radius(
    planes: np.ndarray,
    words: np.ndarray,
    queries: np.ndarray,
    active: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the 64 lanes of one word. Return the indices and lane masks of comparisons that match.

    Per-lane distances are held in vertical counters, initialized to overflow once the distance exceeds `radius`. A
    carry-save adder consumes two planes at a time, and a word is dropped early once all its lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    initial = (1 << width) - 1 - radius
    counters = np.array(
        [
            np.full(len(words), _ALL_LANES * np.uint64(initial >> bit & 1))
            for bit in range(width)
        ]
    )
    remaining = np.arange(len(words))
    for plane in range(0, _BITS, 2):
        diff_a, diff_b = (
            planes[bit][words] ^ (-(queries >> bit & 1)).view(np.uint64)
            for bit in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for counter in counters[1:]:
            counter ^= carry
            carry &= ~counter
        active = active & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            indices = np.flatnonzero(active)
            remaining, words, queries, active = (
                remaining[indices],
                words[indices],
                queries[indices],
                active[indices],
            )
            counters = counters.take(indices, axis=1)
    return remaining, active


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs and return each element's root. Attach larger roots to smaller, then compress paths."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
