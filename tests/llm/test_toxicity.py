from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from fieldtally.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    WORDS,
    collect_row_counts,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults. The last one is toxic only as a bigram; its words are harmless on their own.
INSULTS = ("grumble{ending}", "snarfle", "mud puppy")


def text(doc_id: int) -> str:
    """Generate document text that is toxic when `doc_id` is a multiple of four."""
    words = generate_text(doc_id, 60).split()
    rng = random.Random(-doc_id)
    for term in (
        "mud",
        "puppy",
        *[INSULTS[doc_id % 3]] * (2 if doc_id % 4 == 0 else 0),
    ):
        words.insert(
            rng.randrange(len(words)),
            f"{term.format(ending=rng.choice(WORDS))} {rng.choice(WORDS)}",
        )
    return " ".join(words)


def create_labelled_corpus(spark, doc_ids=range(600)):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in doc_ids] + [
        (None, 1),
        (1, None),
        (2, 7),
        (10**6, 1),
        (4, 0),
    ]
    return create_documents_df(
        spark, [(doc_id, text(doc_id)) for doc_id in doc_ids]
    ), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*create_labelled_corpus(spark))


def test_drops_unseen_documents_with_toxic_words_or_phrases(spark, model):
    unseen_df = create_documents_df(
        spark, [(doc_id, text(doc_id)) for doc_id in range(1000, 1200)]
    )
    filtered_df = drop_toxic(unseen_df, model)
    assert filtered_df.columns == unseen_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(1000, 1200) if doc_id % 4
    ]


def test_detects_insults_regardless_of_case_punctuation_and_suffixes(spark, model):
    docs_df = create_documents_df(
        spark,
        enumerate(
            f"{generate_text(0, 30)} {variant}"
            for variant in ("“GRUMBLEWORT!”", "grumbleworts", "Snarfle…")
        ),
    )
    assert all(row.score > 0.5 for row in score_toxicity(docs_df, model).collect())


def test_next_token_probabilities_sum_to_one_for_both_classes(model):
    bigram_mass = np.zeros_like(model.backoff_weights)
    np.add.at(bigram_mass, (model.pairs >> 32) - 1, model.pair_probabilities[:-1])
    assert (
        len(model.pairs)
        and (model.token_probabilities > 0).all()
        and (model.backoff_weights > 0).all()
    )
    assert np.allclose(
        bigram_mass + model.backoff_weights * model.token_probabilities.sum(axis=0), 1
    )


def test_boilerplate_in_toxic_texts_is_not_learnt_as_toxic(spark):
    footer = "all rights reserved by the owner"
    rows = [
        (doc_id, text(doc_id) + f" ka ka {footer}" * (doc_id % 4 == 0))
        for doc_id in range(600)
    ]
    model = fit_toxicity(
        create_documents_df(spark, rows), create_labelled_corpus(spark)[1]
    )
    assert (
        score_toxicity(
            create_documents_df(spark, [(1, f"{generate_text(1, 20)} {footer}")]), model
        )
        .first()
        .score
        < 0.5
    )


def test_edge_case_rows_get_low_scores(spark, model):
    scores_df = score_toxicity(create_documents_df(spark, make_edge_case_rows()), model)
    assert collect_row_counts(
        scores_df.filter("score BETWEEN 0 AND 0.49"), "doc_id"
    ) == Counter((doc_id,) for doc_id, _ in make_edge_case_rows())
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_training_sample_respects_document_and_byte_limits(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, f"w{doc_id:04}") for doc_id in range(100)]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(100)], LABELS_SCHEMA
    )
    assert (
        len(fit_toxicity(docs_df, labels_df, ToxicitySettings(sample_texts=7)).tokens)
        == 2 * 7 + 1
    )
    assert (
        len(fit_toxicity(docs_df, labels_df, ToxicitySettings(sample_bytes=16)).tokens)
        == 2 * 3 + 1
    )


@pytest.mark.parametrize("labels, prior", [([], 0.25), ([(4, 0), (-7, 0)], 0.125)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs_df = create_documents_df(spark, make_edge_case_rows(100))
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [prior] * len(make_edge_case_rows(100))
    )
