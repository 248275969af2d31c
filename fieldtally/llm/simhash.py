"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are scanned once, and only fingerprints are shuffled. Fingerprints are deduplicated before comparison, so exact
copies add no comparison cost. `hamming` finds edges between the distinct fingerprints, and each connected component
is a near-duplicate group.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldtally.llm import arrays
from fieldtally.llm.corpus import (
    doc_key,
    map_texts,
    repartition_if_small,
    resample,
    materialize,
)
from fieldtally.llm.hamming import find_near_duplicate_edges
from fieldtally.operators.components import connected_components
from fieldtally.operators.joins import skew_join

SHINGLE_WORDS = 4
RADIUS = 4

# Matches the seed of Spark's `xxhash64`, so shingle hashes can be reproduced in SQL.
_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`, the minimum id in its connected component.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A fingerprint bit is set if it is set in the XXH64 of
    more than half the text's shingles, including duplicates. A text with fewer than `shingle_words` words is a single
    shingle. Null texts and texts without words have fingerprint zero, which is matched like any other. Fingerprints
    are connected if their Hamming distance is at most `radius`. `component_id` is null only if all ids in the group are.
    """
    rows = _group_near_duplicates(docs, shingle_words, radius)
    component_ids = materialize(
        rows.groupBy("group").agg(F.min("key.doc_id").alias("component_id"))
    )
    return skew_join(rows, component_ids, ["group"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one full row per group: the one with the lowest id (nulls last), even if that id is duplicated."""
    counts = (
        _group_near_duplicates(docs, shingle_words, radius)
        .groupBy("group", "key")
        .agg(F.count("*").alias("present"))
    )
    first_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    joined = skew_join(
        counts,
        materialize(counts.groupBy("group").agg(first_key.alias("first"))),
        ["group"],
    )
    return resample(
        docs,
        doc_key(),
        joined.withColumn("wanted", (F.col("key") == F.col("first")).cast("long")),
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `group`, the representative fingerprint of its component."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    fingerprint = map_texts(
        docs.sparkSession, lambda: partial(_compute_fingerprints, shingle_words), "long"
    )
    rows = materialize(
        repartition_if_small(docs).select(
            doc_key().alias("key"), fingerprint.alias("fingerprint")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(
            materialize(rows.select("fingerprint").distinct()), radius
        )
    )
    joined = skew_join(
        rows,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    return materialize(
        joined.select(
            "key", "fingerprint", F.coalesce("component", "fingerprint").alias("group")
        )
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, word_counts = arrays.split_words(texts)
    data, word_offsets = arrays.flatten_binary(arrays.wrap_texts(words, after=b" "))
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    shingle_starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(word_counts)[:-1], shingle_counts
    )
    buffer = data.tobytes()
    spans = zip(
        word_offsets[shingle_starts].tolist(),
        (word_offsets[shingle_starts + widths.repeat(shingle_counts)] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], _SEED) for start, end in spans], "<u8"
    )

    bin_offsets = arrays.lengths_to_run_ids(shingle_counts) * 256
    fingerprints = np.zeros((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
        )
        fingerprints[:, byte_index] = np.packbits(
            2 * bit_counts > shingle_counts[:, None], bitorder="little"
        )
    return pa.array(fingerprints.view("<i8").ravel())
