"""Counts keys extracted from texts and computes per-text sums over a lookup table of any size.

A language model over a large corpus is too big to broadcast, and joining every word or byte to it would shuffle many
times the corpus size, with heavy skew on frequent keys. Instead, a bounded number of the most frequent keys are
broadcast, and only the remaining rare keys of each text are joined. The sums do not depend on the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.corpus import (
    doc_key,
    map_texts,
    repartition_if_small,
    materialize,
    text_bytes,
    text_slices,
)

# Maps binary texts to a flat array of their 64-bit keys, in order, and the number of keys per text (at least one).
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_KEYS = 1_000_000

_MAX_BUFFERED_KEYS = 900_000
_BANDS_PER_OCTAVE = 8


def count_keys(docs: DataFrame, learn_from: Column, extract: KeyExtractor) -> DataFrame:
    """Return one row per `key` with its count in all texts (`seen`) and in those matching `learn_from` (`learnt`)."""
    texts = repartition_if_small(docs).select(
        text_bytes().alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learnt")
    )
    partial_counts = texts.mapInArrow(
        partial(_count_partition_keys, extract), "key long, seen long, learnt long"
    )
    return materialize(
        partial_counts.groupBy("key").agg(
            F.sum("seen").alias("seen"), F.sum("learnt").alias("learnt")
        )
    )


def sum_over_keys(
    docs: DataFrame, extract: KeyExtractor, lookup: DataFrame, broadcast_keys: int
) -> DataFrame:
    """Return each row's `doc` key, `n_keys`, and the sum of each value column of `lookup` over the text's keys.

    `lookup` must have the `key` and `seen` columns from `count_keys` on the same texts, followed by the value columns.
    """
    value_cols = lookup.columns[2:]
    is_frequent = _is_frequent_key(lookup, broadcast_keys)
    keys, *columns = (
        column.to_numpy()
        for column in lookup.filter(is_frequent).drop("seen").toArrow().columns
    )
    sums = map_texts(
        docs.sparkSession,
        lambda: partial(
            _sum_common_keys,
            extract,
            arrays.KeyIndex(keys),
            [np.append(column, 0.0) for column in columns],
        ),
        "n_keys long, common array<double>, rare array<long>",
    )
    partial_sums = materialize(
        repartition_if_small(docs)
        .select(doc_key().alias("doc"), sums.alias("sums"))
        .select("doc", "sums.*")
    )

    rare_keys = partial_sums.filter(F.size("rare") > 0).select("doc", "rare").distinct()
    rare_values = rare_keys.select("doc", F.explode("rare").alias("key")).join(
        lookup.filter(~is_frequent), "key"
    )
    rare_sums = rare_values.groupBy("doc").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    totals = (
        (F.col("common")[i] + F.zeroifnull(name))
        .cast(rare_sums.schema[name].dataType)
        .alias(name)
        for i, name in enumerate(value_cols)
    )
    return (
        partial_sums.drop("rare")
        .join(materialize(rare_sums), "doc", "left")
        .select("doc", "n_keys", *totals)
    )


def _is_frequent_key(lookup: DataFrame, max_keys: int) -> Column:
    """Build a predicate matching at most `max_keys` rows. Collects one count per frequency band, a few hundred at most."""
    band = F.floor(F.log2("seen") * _BANDS_PER_OCTAVE)
    for band_id, n_keys in sorted(lookup.groupBy(band).count().collect(), reverse=True):
        max_keys -= n_keys
        if max_keys < 0:
            return band > band_id
    return F.lit(True)


def _count_partition_keys(
    extract: KeyExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = _KeyCounter()
    for batch in batches:
        for rows, texts in text_slices(batch["text"]):
            keys, lengths = extract(texts)
            counter.add(
                keys,
                batch["learnt"][rows].to_numpy(zero_copy_only=False).repeat(lengths),
            )
            if len(counter.keys) > _MAX_BUFFERED_KEYS:
                yield counter.rows()
                counter = _KeyCounter()
    yield counter.rows()


class _KeyCounter:
    def __init__(self) -> None:
        self.keys = np.zeros(0, np.int64)
        self._index = arrays.KeyIndex()
        self._counts = np.zeros((2, 0), np.int64)

    def add(self, keys: np.ndarray, is_training: np.ndarray) -> None:
        unique_keys, counts = np.unique(keys, return_counts=True)
        new_keys = unique_keys[self._index.find(unique_keys) < 0]
        self._index.add(new_keys)
        self.keys, self._counts = np.append(self.keys, new_keys), np.pad(
            self._counts, ((0, 0), (0, len(new_keys)))
        )
        self._counts[:, self._index.find(unique_keys)] += counts
        unique_keys, held_out_counts = np.unique(keys[~is_training], return_counts=True)
        self._counts[1, self._index.find(unique_keys)] -= held_out_counts

    def rows(self) -> pa.RecordBatch:
        return pa.record_batch(
            {"key": self.keys, "seen": self._counts[0], "learnt": self._counts[1]}
        )


def _sum_common_keys(
    extract: KeyExtractor,
    index: arrays.KeyIndex,
    columns: list[np.ndarray],
    texts: pa.Array,
) -> pa.Array:
    keys, lengths = extract(texts)
    key_indices = index.find(keys)
    offsets = arrays.lengths_to_offsets(lengths)
    sums = np.column_stack(
        [np.add.reduceat(column[key_indices], offsets[:-1]) for column in columns]
    )
    rare_positions = np.flatnonzero(key_indices < 0)
    return arrays.struct_array(
        n_keys=lengths,
        common=arrays.list_array(sums.ravel(), np.full(len(texts), len(columns))),
        rare=arrays.list_array(
            keys[rare_positions], np.diff(np.searchsorted(rare_positions, offsets))
        ),
    )
