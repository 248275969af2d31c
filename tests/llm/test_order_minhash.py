from __future__ import annotations

import math
import struct
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldtally.llm.order_minhash import OrderMinHash, with_fingerprints
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
)


def chained_hash(*values: bytes) -> int:
    """Reproduce Spark's `xxhash64` over multiple values."""
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def reference_fingerprint(text: str | None, minhash: OrderMinHash) -> str:
    pack_long = struct.Struct("<q").pack
    pack_int = struct.Struct("<i").pack
    words = (text or "").encode().split()
    kmers = [
        chained_hash(*words[max(end - minhash.kmer_words, 0) : end][::-1])
        for end in range(1, len(words) + 1)
    ]
    n_rounds = math.ceil(4 * minhash.slots * minhash.tuple_size / max(len(kmers), 1))
    occurrences = Counter()
    candidates_by_slot = defaultdict(list)
    for pos, kmer in enumerate(kmers):
        occurrences[kmer] += 1
        occurrence_key = pack_long(
            chained_hash(pack_long(kmer >> 28), pack_int(occurrences[kmer])) >> 28
        )
        for round_index in range(n_rounds):
            rank = chained_hash(pack_long(round_index), occurrence_key) % (
                2**27 // n_rounds
            )
            candidates_by_slot[
                chained_hash(occurrence_key, pack_long(round_index)) % minhash.slots
            ].append((round_index, rank, pos))
    selected_positions = (
        sorted(
            pos for *_, pos in sorted(candidates_by_slot[slot])[: minhash.tuple_size]
        )
        for slot in range(minhash.slots)
    )
    hashes = (
        chained_hash(*(pack_long(kmers[pos]) for pos in positions)) if positions else 0
        for positions in selected_positions
    )
    return "".join(f"{value % 2**32:08x}" for value in hashes)


def compute_similarities(
    spark, minhash: OrderMinHash, original: str, *variants: str
) -> list[float]:
    pairs_df = spark.createDataFrame(
        [(original, variant) for variant in variants], "first string, second string"
    )
    fingerprints_df = pairs_df.select(
        *(minhash.fingerprint(column).alias(column) for column in pairs_df.columns)
    )
    return [
        row[0]
        for row in fingerprints_df.select(minhash.likeness("first", "second")).collect()
    ]


@pytest.mark.parametrize(
    "shape", [OrderMinHash(), OrderMinHash(kmer_words=1, tuple_size=3, slots=256)]
)
def test_edge_case_fingerprints_match_reference(spark, shape):
    rows = [*make_edge_case_rows(), (8, "la " * 700)]
    fingerprints_df = with_fingerprints(
        create_documents_df(spark, rows).withColumn("fingerprint", F.lit(0)), shape
    )
    assert collect_row_counts(fingerprints_df, "doc_id", "fingerprint") == Counter(
        (doc_id, reference_fingerprint(text, shape)) for doc_id, text in rows
    )
    assert not uses_python_udf(fingerprints_df)


def test_similarity_decreases_with_more_edits(spark):
    words = generate_text(1, 1000).split()
    edited_texts = (
        " ".join(words[: 1000 - n_edits] + generate_text(2, n_edits).split())
        for n_edits in (0, 30, 250, 600, 1000)
    )
    identical, small_edit, medium_edit, large_edit, unrelated = compute_similarities(
        spark, OrderMinHash(slots=256), " ".join(words), *edited_texts
    )
    assert 1 == identical > small_edit > 0.8 > medium_edit > large_edit > unrelated == 0


@pytest.mark.parametrize("length", [40, 4000])
def test_similarity_is_sensitive_to_word_order_and_repetition(spark, length):
    words = [f"w{i}" for i in range(length)]
    texts = (" ".join(variant) for variant in (words, words[::-1], words * 3))
    assert all(
        similarity < 0.25
        for similarity in compute_similarities(
            spark, OrderMinHash(kmer_words=1), *texts
        )
    )


def test_handles_empty_input_and_rejects_invalid_slot_count(spark):
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        OrderMinHash(slots=257)
