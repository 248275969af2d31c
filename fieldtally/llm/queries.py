"""Predefined corpus queries. Each takes a session and a directory of `<table>.parquet` tables and runs one operator.

Queries return digests and counts instead of full texts, so results are cheap to store and to compare across runs.
Tokenizer files are read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm import byte_bpe, mixing, neighbours, repeats
from fieldtally.llm.arrays import struct_array
from fieldtally.llm.context_tree import context_tree_scores
from fieldtally.llm.corpus import (
    repartition_if_small,
    read_table,
    materialize,
    text_bytes,
)
from fieldtally.llm.simhash import near_duplicate_groups
from fieldtally.llm.token_counts import count_tokens
from fieldtally.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fieldtally.llm.transducer import read_bpe_vocabulary
from fieldtally.llm.unigram import unigram_scores

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
PIECE_BPE_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (1, 2, 3)
NEIGHBOURS = 20
QUERY_ID_STEP = 20

_FOLDS = 5
_TOXICITY_TEST_FOLD = 0
_LANGUAGE_TEST_FOLD = 1


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file. It only needs to exist on the machine that submits the job."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in `data_dir`, holding out one fold's labels for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        _fold_id() != _TOXICITY_TEST_FOLD
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def source_mix_plan(docs: DataFrame) -> DataFrame:
    """Build a mix plan that assigns source weights 1, 2, 3 round-robin and samples by prose quality."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), mixing.prose_quality()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    return score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        (_fold_id() == _TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-tree weighting and under a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_train = _fold_id() != _LANGUAGE_TEST_FOLD
    baseline = unigram_scores(docs, is_train).withColumnRenamed(
        "log10_probability", "base_score"
    )
    ctw_scores = context_tree_scores(docs, is_train, fold_case=True).withColumnRenamed(
        "log10_probability", "score"
    )
    scores = (
        materialize(baseline)
        .join(materialize(ctw_scores.dropDuplicates(["doc"])), "doc")
        .withColumn("doc_id", F.col("doc.doc_id"))
    )
    held_out = (~is_train).alias("held_out")
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, including repeats, and its source's target."""
    plan = source_mix_plan(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, and digests of its token ids and decoded text."""
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    decoder = byte_bpe.Decoder(ranks)

    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_round_trip_digests(tokens.field("ids"), decoder) for tokens in batches)

    digest_udf = F.arrow_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", digest_udf(byte_bpe.tokens(spark, ranks)).alias("digests")
    ).select("doc_id", "digests.*")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds a 4,096-token context."""
    vocabulary = read_bpe_vocabulary(tokenizer_file(PIECE_BPE_FILE, tokenizer_dir))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is in repeated spans of at least 200 bytes, and a digest of the rest."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.with_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        _n_bytes(),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeats.bytes_outside_spans(text_bytes(), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def _fold_id() -> Column:
    """Assign each document a deterministic fold from the CRC32 of its id. Rows with a null id go to fold 0."""
    return F.zeroifnull(F.crc32(F.col("doc_id").cast("string").cast("binary"))) % _FOLDS


def _n_bytes() -> Column:
    return F.length(text_bytes()).cast("long").alias("n_bytes")


def _round_trip_digests(token_ids: pa.Array, decoder: byte_bpe.Decoder) -> pa.Array:
    return struct_array(
        n_tokens=token_ids.value_lengths().cast(pa.int64()),
        ids_sha256=pa.array(
            [
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ]
        ),
        decoded_sha256=pa.array(
            [sha256(text.as_buffer()).hexdigest() for text in decoder(token_ids)]
        ),
    )
