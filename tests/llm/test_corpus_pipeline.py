from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldtally.llm import byte_bpe, queries
from fieldtally.llm.corpus import read_table, materialize
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_toxicity import LABELS_SCHEMA, text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(-5000, 70)


def write_tables(spark, corpus_dir, rows, labels) -> str:
    create_documents_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> list:
    """Return the input DataFrame followed by the output of each pipeline stage."""
    texts = [
        (doc_id, text(doc_id)) for doc_id in range(100, 900)
    ] + make_edge_case_rows(3000)
    texts += [
        (2001, generate_text(2001, 900)),
        (2002, generate_text(2001, 900)),
        (2003, generate_text(2001, 900) + " ka"),
    ]
    texts += [
        (doc_id, f"{generate_text(doc_id, 200)} {doc_id}{PASSAGE}{doc_id % 10}")
        for doc_id in (3001, 3002)
    ]
    rows = [
        (doc_id, text, None, ("web", "web", "web", "books", None)[i % 5], None)
        for i, (doc_id, text) in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 800)]
    corpus_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    return stage_dfs


def collect_doc_id_counts(docs_df) -> Counter:
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])


def test_toxicity_filter_and_deduplication_drop_only_expected_documents(results):
    assert collect_doc_id_counts(results[0]) - collect_doc_id_counts(
        results[1]
    ) == Counter(range(100, 900, 4))
    assert collect_doc_id_counts(results[1]) - collect_doc_id_counts(
        results[2]
    ) == Counter([2, 3, 6, 2002, 2003])


def test_repeat_removal_strips_only_shared_passage(results):
    changed_rows = collect_row_counts(
        results[3], "doc_id", "text"
    ) - collect_row_counts(results[2], "doc_id", "text")
    assert changed_rows == Counter(
        (doc_id, f"{generate_text(doc_id, 200)} {doc_id}{doc_id % 10}")
        for doc_id in (3001, 3002)
    )
    assert collect_doc_id_counts(results[3]) == collect_doc_id_counts(results[2])
    assert all(row.n_chars == len(row.text or "") for row in results[3].collect())


def test_source_mix_matches_target_weights(results):
    source_sizes_df = (
        results[4]
        .groupBy("source")
        .agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))))
        .orderBy(F.asc_nulls_last("source"))
    )
    word_counts = [size for _, size in source_sizes_df.collect()]
    assert [size / sum(word_counts) for size in word_counts] == pytest.approx(
        [1 / 6, 2 / 6, 3 / 6], abs=0.04
    )


def test_token_ids_decode_to_mixed_documents(results):
    ranks = byte_bpe.read_ranks(queries.tokenizer_file(queries.BYTE_BPE_FILE))
    decoded_df = results[5].withColumn(
        "text", byte_bpe.decoded("token_ids", ranks).cast("string")
    )
    assert collect_row_counts(decoded_df, "doc_id", "text") == collect_row_counts(
        results[4].withColumn("text", F.ifnull("text", F.lit(""))), "doc_id", "text"
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
