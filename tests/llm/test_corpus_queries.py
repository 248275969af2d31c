"""Check the built-in corpus queries on sample tables against brute force, tokenizer libraries or held-out labels."""

from __future__ import annotations

import struct
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken

from fieldtally.llm import queries
from fieldtally.llm.byte_bpe import read_ranks
from tests.llm.corpora import collect_row_counts, split_words
from tests.llm.test_mixing import assert_plan_matches_reference
from tests.llm.test_neighbours import reference_neighbours as neighbours_by_hand
from tests.llm.test_repeats import reference_spans
from tests.llm.test_simhash import reference_groups
from tests.llm.test_tokenizers import PATTERN


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def read_parquet_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(folder) -> list[tuple]:
    return read_parquet_rows(folder, "documents", "doc_id", "text")


def test_toxicity_is_accurate_on_held_out_labels(spark, folder, texts):
    labels = dict(read_parquet_rows(folder, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, folder).collect()
    assert {(row.doc_id, row.held_out) for row in scores} == {
        (i, crc32(b"%d" % i) % 5 == 0) for i, _ in texts
    }
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1]
    )


def test_language_model_scores_count_training_tokens(spark, folder, texts):
    is_train = {doc_id: crc32(b"%d" % doc_id) % 5 != 1 for doc_id, _ in texts}
    tokens_by_doc = {doc_id: [*split_words(text), None] for doc_id, text in texts}
    counts = Counter(
        token
        for doc_id in tokens_by_doc
        if is_train[doc_id]
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    expected = [
        (
            i,
            not is_train[i],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        for i, tokens in tokens_by_doc.items()
    ]
    scores_df = queries.language_model_scores(spark, folder).filter(
        "score < 0 AND base_score < 0"
    )
    assert collect_row_counts(
        scores_df, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
    ) == Counter(expected)


def test_simhash_groups(spark, folder, texts):
    expected = Counter(
        (doc_id, f"{simhash % 2**64:016x}", component_id)
        for doc_id, simhash, component_id in reference_groups(texts)
    )
    assert collect_row_counts(queries.simhash_groups(spark, folder), "*") == expected


def test_nearest_neighbours(spark, folder):
    vectors = dict(read_parquet_rows(folder, "embeddings", "vec_id", "embedding"))
    expected = Counter(
        neighbours_by_hand(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    )
    actual = collect_row_counts(queries.nearest_neighbours(spark, folder), "*")
    assert (
        actual.total() == expected.total()
        and (actual & expected).total() >= 0.95 * expected.total()
    )


def test_source_mix(spark, folder):
    plan = queries.source_mix(spark, folder).collect()
    assert_plan_matches_reference(
        plan, read_parquet_rows(folder, "documents", "doc_id", "text", "source")
    )
    assert all(row.taken == row.size * row.copies for row in plan)


def test_byte_bpe_digests(spark, folder, texts):
    ranks = read_ranks(queries.tokenizer_file(queries.BYTE_BPE_FILE))
    tokenizer = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = Counter()
    for doc_id, text in texts:
        token_ids = tokenizer.encode_ordinary(text)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected[doc_id, len(token_ids), *digests] += 1
    assert collect_row_counts(queries.byte_bpe_digests(spark, folder), "*") == expected


def test_token_counts(spark, folder, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(queries.tokenizer_file(queries.PIECE_BPE_FILE))
    )
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    assert collect_row_counts(queries.token_counts(spark, folder), "*") == Counter(
        (*row, row[2] > 4096) for row in counts
    )


def test_repeat_removal(spark, folder, texts):
    expected = Counter()
    for (doc_id, text), spans in zip(texts, reference_spans(texts, 200)):
        n_bytes = len(text.encode())
        cleaned_bytes = bytearray(text.encode())
        for start, end in reversed(spans):
            del cleaned_bytes[start:end]
        expected[
            doc_id,
            n_bytes,
            n_bytes - len(cleaned_bytes),
            len(spans),
            sha256(cleaned_bytes).hexdigest(),
        ] += 1
    assert collect_row_counts(queries.repeat_removal(spark, folder), "*") == expected
