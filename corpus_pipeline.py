"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains `documents.parquet` and `labels.parquet`, and
processes the full output of the previous stage. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm import byte_bpe, mixing, queries, repeats, simhash, toxicity
from fieldtally.llm.corpus import read_table, materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`. A no-op without labels."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Null texts and texts with no words form a single group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of 200 bytes or more, drop documents left empty, and recompute `n_chars`."""
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", F.zeroifnull(F.length("text")).cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document can appear up to three times with the same id."""
    return mixing.apply_mix(docs, queries.source_mix_plan(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with lossless byte-level BPE `token_ids` and their count, `n_tokens`. Null texts have no tokens."""
    encoded = byte_bpe.encode(
        docs, byte_bpe.read_ranks(queries.tokenizer_file(queries.BYTE_BPE_FILE))
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text", "token_offsets"
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
