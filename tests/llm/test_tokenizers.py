"""Check byte-level BPE and token counts against the reference libraries, tiktoken and SentencePiece."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldtally.llm import arrays, byte_bpe
from fieldtally.llm.characters import BLANK, LETTER, NUMBER, class_table
from fieldtally.llm.pretokenize import piece_offsets
from fieldtally.llm.queries import BYTE_BPE_FILE, PIECE_BPE_FILE, tokenizer_file
from fieldtally.llm.token_counts import count_slice, count_tokens
from fieldtally.llm.transducer import (
    Transducer,
    compile_vocabulary,
    read_bpe_vocabulary,
)
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    make_edge_case_rows,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PARTS = [
    *"'stmdvlSaé中1²!=😀▁ \n\t\x00\x1c\x85　",
    "re",
    "ll",
    "  ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=150).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)
REPEATED_PARTS = [part * n_repeats for part in PARTS for n_repeats in (49, 97, 2_001)]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tokenizer_file(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_bpe.Encoder(ranks, class_table(), cached_pieces=300)


@pytest.fixture(scope="module")
def byte_library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def rules():
    return read_bpe_vocabulary(tokenizer_file(PIECE_BPE_FILE))


@pytest.fixture(scope="module")
def transducer(rules):
    return Transducer(rules)


@pytest.fixture(scope="module")
def piece_library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECE_BPE_FILE))
    )


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


@pytest.mark.parametrize(
    "kind, pattern", [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")]
)
def test_character_classes_match_split_pattern_for_all_code_points(kind, pattern):
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    expected = bytes(matcher.encode_ordinary(all_chars)).decode()
    assert (class_table() == kind).nonzero()[0].tolist() == list(map(ord, expected))


@settings(deadline=None)
@given(TEXTS)
def test_pretokenization_matches_split_pattern(texts):
    data, _ = arrays.flatten_binary(
        arrays.wrap_texts(to_binary_array(texts), after=arrays.SEPARATOR)
    )
    pieces = [
        data[start:end].tobytes()
        for start, end in pairwise(piece_offsets(data, class_table()))
    ]
    matches = (
        [*map(str.encode, regex.findall(PATTERN, text)), arrays.SEPARATOR]
        for text in texts
    )
    has_unicode_version_mismatch = any(
        bool(regex.match(r"[\pL\pN]", c)) != (class_table()[ord(c)] <= NUMBER)
        for c in "".join(texts)
    )
    assert has_unicode_version_mismatch or pieces == [
        piece for match in matches for piece in match
    ]


@settings(deadline=None)
@given(texts=TEXTS)
def test_token_ids_match_tiktoken(encoder, byte_library, texts):
    assert encoder(to_binary_array(texts)).field("ids").to_pylist() == [
        byte_library.encode_ordinary(text) for text in texts
    ]


@settings(deadline=None)
@given(texts=TEXTS)
def test_token_counts_match_sentencepiece(transducer, piece_library, texts):
    assert count_slice(transducer, 2_000, to_binary_array(texts)).to_pylist() == [
        len(piece_library.encode(text)) for text in texts
    ]


def test_long_repeated_strings_match_reference_tokenizers(
    encoder, byte_library, transducer, piece_library
):
    assert encoder(to_binary_array(REPEATED_PARTS)).field("ids").to_pylist() == [
        byte_library.encode_ordinary(text) for text in REPEATED_PARTS
    ]
    assert count_slice(
        transducer, 2_000, to_binary_array(REPEATED_PARTS)
    ).to_pylist() == [len(piece_library.encode(text)) for text in REPEATED_PARTS]


def test_edge_case_rows_round_trip_with_correct_offsets(spark, ranks, byte_library):
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumn(
        "token_ids", F.lit("x")
    )
    encoded_df = byte_bpe.encode(docs_df, ranks)
    rows = encoded_df.withColumn(
        "decoded", byte_bpe.decoded("token_ids", ranks)
    ).collect()
    assert encoded_df.columns == [*docs_df.columns, "token_offsets"] and len(
        rows
    ) == len(make_edge_case_rows())
    for row in rows:
        expected_ids = byte_library.encode_ordinary(row.text or "")
        assert (
            row.token_ids == expected_ids and row.decoded == (row.text or "").encode()
        )
        assert (
            row.token_offsets
            == list(
                accumulate(
                    map(len, byte_library.decode_tokens_bytes(expected_ids)), initial=0
                )
            )[:-1]
        )


def test_null_and_unknown_ids_decode_to_null(spark, ranks):
    ids_df = spark.createDataFrame(
        [(None,), ([None],), ([-1],), ([10**6],), ([],), ([ranks[b"a"]],)],
        "ids array<int>",
    )
    assert [
        row[0] for row in ids_df.select(byte_bpe.decoded("ids", ranks)).collect()
    ] == [None] * 4 + [b"", b"a"]


def test_counts_tokens_in_edge_case_rows(spark, rules, piece_library):
    counts_df = count_tokens(
        create_documents_df(spark, make_edge_case_rows()).withColumn(
            "n_tokens", F.lit("x")
        ),
        rules,
    )
    expected = Counter(
        (doc_id, len(piece_library.encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    )
    assert collect_row_counts(counts_df, "doc_id", "n_tokens") == expected


def test_invalid_utf8_is_tokenized_as_replacement_character(
    spark, ranks, rules, byte_library, piece_library
):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(x'61ff20c3') AS text")
    row = count_tokens(byte_bpe.encode(docs_df, ranks), rules).first()
    assert row.token_ids == byte_library.encode_ordinary("a� �")
    assert row.n_tokens == len(piece_library.encode("a� �"))


def test_empty_input_returns_no_rows(spark, ranks, rules):
    assert (
        count_tokens(
            byte_bpe.encode(create_documents_df(spark, []), ranks), rules
        ).collect()
        == []
    )


def test_rejects_vocabulary_with_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="abc"):
        compile_vocabulary({"a": 5, "b": 6, "c": 7, "abc": 1})
