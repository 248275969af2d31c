from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fieldtally.llm.context_tree import context_tree_scores
from fieldtally.llm.unigram import unigram_scores
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


class SequentialTree:
    """Reference implementation of context tree weighting (CTW) that updates one tree path per bit."""

    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_own = defaultdict(float)
        self.log_children = defaultdict(float)

    def log_probability(self, text: str, learn: bool) -> float:
        data = b"\xff" * self.depth + text.encode() + b"\xff"
        return sum(
            self._bit(
                f"{data[pos]:08b}"[:bit_index],
                data[pos - self.depth : pos],
                data[pos] >> 7 - bit_index & 1,
                learn,
            )
            for pos in range(self.depth, len(data))
            for bit_index in range(8)
        )

    def _bit(self, bit_prefix: str, context: bytes, bit: int, learn: bool) -> float:
        """Return the change in the root's weighted log-probability from adding this bit."""
        delta = 0.0
        for context_start in range(self.depth + 1):
            node = bit_prefix, context[context_start:]
            before = self.log_own[node], self.log_children[node]
            log_estimate = math.log(
                (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            )
            after = before[0] + log_estimate, before[1] + delta
            delta = (
                log_add_exp(*after) - log_add_exp(*before)
                if context_start
                else log_estimate
            )
            if learn:
                self.counts[node][bit] += 1
                self.log_own[node], self.log_children[node] = after
        return delta


def log_add_exp(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def is_training_doc(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id != 5


@pytest.mark.parametrize("depth, broadcast_keys", [(3, 0), (5, 200), (6, 10**6)])
def test_context_tree_scores_match_sequential_reference(
    strained_spark, depth, broadcast_keys
):
    rows = make_edge_case_rows(600)
    tree = SequentialTree(depth)
    for doc_id, text in rows:
        tree.log_probability(ascii_lower(text), learn=is_training_doc(doc_id))
    expected = sorted(
        tree.log_probability(ascii_lower(text), learn=False) / math.log(10)
        for _, text in rows
    )

    docs_df = create_documents_df(strained_spark, rows)
    scores = context_tree_scores(
        docs_df,
        F.col("doc_id") != 5,
        depth,
        fold_case=True,
        broadcast_keys=broadcast_keys,
    ).collect()
    assert sorted(row.log10_probability for row in scores) == pytest.approx(
        expected, rel=1e-8
    )
    assert Counter((row.doc.doc_id, row.n_bytes) for row in scores) == Counter(
        (doc_id, len((text or "").encode())) for doc_id, text in rows
    )


def test_unseen_prose_has_fewer_bits_per_byte_than_noise(spark):
    rows = [
        (0, generate_text(0, 300_000)),
        (1, generate_text(1, 100)),
        (2, generate_text(2, 100)[::-1]),
    ]
    scores = (
        context_tree_scores(create_documents_df(spark, rows), F.col("doc_id") == 0)
        .orderBy("doc")
        .collect()
    )
    assert scores[1].bits_per_byte < 1.3 and scores[2].bits_per_byte > 4


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scores_df = context_tree_scores(
        create_documents_df(spark, [(1, "abc"), (2, None)]), F.lit(False)
    )
    assert [row.bits_per_byte for row in scores_df.collect()] == pytest.approx([8, 8])


@pytest.mark.parametrize("broadcast_keys", [0, 37, 10**6])
def test_unigram_scores_are_independent_of_broadcast_limit(
    strained_spark, broadcast_keys
):
    rows = [*make_edge_case_rows(), (5, "unseen words, unseen")]
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for token in [*split_words(text), None]
    )
    expected = []
    for _, text in rows:
        frequencies = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in frequencies
        )
        expected.append(
            (len(frequencies), sum(map(bool, frequencies)), counts.total(), score)
        )

    scores_df = unigram_scores(
        create_documents_df(strained_spark, rows), F.col("doc_id") != 5, broadcast_keys
    )
    assert sorted(tuple(row) for row in scores_df.drop("doc").collect()) == list(
        map(pytest.approx, sorted(expected))
    )


@pytest.mark.parametrize("scores", [unigram_scores, context_tree_scores])
def test_empty_input_returns_no_rows(spark, scores):
    assert scores(create_documents_df(spark, []), F.lit(True)).collect() == []
