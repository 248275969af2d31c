"""Toxicity scoring with two Kneser-Ney language models, one trained on toxic texts and one on ordinary texts.

Each model uses absolute discounting to interpolate its class-specific bigram and unigram counts with a shared backoff
distribution:

    P_class(w | v) = bigram_class(v, w) + backoff_class(v) * (unigram_class(w) + backoff_class * P_shared(w))

All counts are continuation counts: an n-gram counts once per distinct preceding token. Duplicates and boilerplate
therefore count once, whereas an insult appears after many different words. An n-gram keeps class-specific counts only
if it is significantly more frequent in one class. Rare and neutral n-grams contribute all their counts to the shared
distribution, so sampling noise cannot outweigh the few discriminative words in a long text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.characters import NUMBER, byte_classes, class_table
from fieldtally.llm.corpus import (
    map_texts,
    repartition_if_small,
    materialize,
    text_bytes,
    text_slices,
)

_CLASSES = ("ordinary", "toxic")
# Longer words are split into tokens of this many bytes, so inflected forms of a word share their first token.
_TOKEN_BYTES = 6
_WORD_CONTINUATION_FLAG = 1 << 8 * _TOKEN_BYTES
_END_TOKEN = 0


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for training and scoring."""

    sample_texts: int = 10_000
    """Maximum number of distinct labelled training texts per class. Texts are sampled by content hash."""
    sample_bytes: int = 24 << 20
    """Maximum bytes of training text per class. This bounds the size of the model, which is sent to every executor."""
    discount: float = 0.75
    """Absolute discount subtracted from each count and redistributed to the lower-order model."""
    telling_ratio: float = 3.0
    """Frequency ratio between the classes that an n-gram must exceed to keep class-specific counts."""
    telling_sigmas: float = 3.0
    """Significance threshold for exceeding `telling_ratio`, in standard deviations."""
    evidence_tokens: int = 400
    """Length in tokens to which each text's log-likelihood ratio is scaled before it is added to the prior log-odds."""


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of both language models. Tables have one column per class and a final row for unseen n-grams."""

    tokens: np.ndarray
    token_probabilities: np.ndarray
    backoff_weights: np.ndarray
    pairs: np.ndarray
    pair_probabilities: np.ndarray
    prior_log_odds: float
    evidence_tokens: int


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit both models on a bounded sample of the texts labelled 1 or 0 in `labels` (`doc_id`, `toxic`).

    Other label values, null ids and labels without a matching document are ignored. Duplicate texts count once, as
    toxic if any copy is. If either class has no examples, the models are identical and every text's score is the
    smoothed fraction of toxic labels, which is 0.25 if there are no labels at all.
    """
    sample, prior = _training_sample(docs, labels, settings)
    trigrams = sample.mapInArrow(
        partial(_extract_trigrams, class_table()),
        "before long, previous long, token long, toxic int",
    )
    trigram_counts = trigrams.groupBy("before", "previous", "token").agg(
        F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic")
    )
    bigrams = materialize(_continuation_counts(trigram_counts, "previous", "token"))
    unigrams = materialize(_continuation_counts(bigrams, "token"))
    ordinary, toxic = unigrams.select(
        *(F.zeroifnull(F.sum(name)) for name in _CLASSES)
    ).first()
    is_discriminative = (
        _is_discriminative(toxic / ordinary, settings)
        if ordinary and toxic
        else F.lit(False)
    )

    discounted = [
        F.when(
            is_discriminative, F.greatest(F.col(name) - settings.discount, F.lit(0.0))
        ).otherwise(0.0)
        for name in _CLASSES
    ]
    tokens, *token_counts = _collect_numpy_columns(
        unigrams.select("token", *_CLASSES, *discounted)
    )
    contexts, *context_counts = _collect_numpy_columns(
        bigrams.groupBy("previous").sum(*_CLASSES)
    )
    previous, following, *pair_counts = _collect_numpy_columns(
        bigrams.filter(is_discriminative).select("previous", "token", *discounted)
    )

    index = arrays.KeyIndex(tokens)
    context_totals = np.zeros((len(tokens) + 1, 2))
    context_totals[index.find(contexts)] = np.column_stack(context_counts)
    pair_probabilities = _safe_proportions(
        np.column_stack(pair_counts), context_totals[index.find(previous)]
    )
    backoff_weights = np.ones_like(context_totals)
    np.subtract.at(backoff_weights, index.find(previous), pair_probabilities)
    return ToxicityModel(
        tokens=tokens,
        token_probabilities=_unigram_models(
            *np.hsplit(np.column_stack(token_counts), 2), context_totals.sum(axis=0)
        ),
        backoff_weights=backoff_weights,
        pairs=_pair_keys(index.find(previous), index.find(following)),
        pair_probabilities=np.vstack([pair_probabilities, np.zeros(2)]),
        prior_log_odds=math.log(prior / (1 - prior)),
        evidence_tokens=settings.evidence_tokens,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1], and both models' mean natural log-likelihood per token. Map-only.

    An end token is appended to every text, so null texts, empty texts and texts without words are scored on it alone.
    """
    return (
        repartition_if_small(docs)
        .select("doc_id", _score_column(docs, model).alias("scores"))
        .select("doc_id", "scores.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns."""
    return repartition_if_small(docs).filter(
        _score_column(docs, model)["score"] < threshold
    )


def _training_sample(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[DataFrame, float]:
    """Return the sampled texts with their labels, and the smoothed fraction of all labelled texts that are toxic."""
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    sizes = texts.select("doc_id", "draw", F.length("text").alias("size"))
    labelled = materialize(
        sizes.join(doc_labels, "doc_id")
        .groupBy("draw", "size")
        .agg(F.max("toxic").alias("toxic"))
    )
    prior = labelled.select(
        (F.count_if(F.col("toxic") == 1) + 0.5) / (F.count("*") + 2)
    ).first()[0]

    eligible = (
        labelled.filter(
            (F.col("size") <= settings.sample_bytes) & (F.col("toxic") == label)
        )
        for label in (0, 1)
    )
    ordinary, toxic = (
        candidates.orderBy("draw").limit(settings.sample_texts)
        for candidates in eligible
    )
    cumulative_sizes = ordinary.union(toxic).withColumn(
        "filled", F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    )
    sampled = cumulative_sizes.filter(F.col("filled") <= settings.sample_bytes).select(
        "draw", "toxic"
    )
    return (
        texts.join(F.broadcast(sampled), "draw").select("text", "toxic").distinct(),
        prior,
    )


def _tokenize(texts: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased alphanumeric tokens with their bytes packed into integers, and the token count per text."""
    lowercased = pc.utf8_lower(texts.view(pa.string())).view(pa.binary())
    data, text_offsets = arrays.flatten_binary(
        arrays.wrap_texts(lowercased, after=arrays.SEPARATOR)
    )
    starts, ends = (
        np.flatnonzero(np.diff(byte_classes(data, classes) <= NUMBER, prepend=False))
        .reshape(-1, 2)
        .T
    )
    n_subwords = -((starts - ends) // _TOKEN_BYTES)
    subword_index = arrays.concat_ranges(np.zeros_like(n_subwords), n_subwords)
    token_starts = starts.repeat(n_subwords) + subword_index * _TOKEN_BYTES
    widths = np.minimum(ends.repeat(n_subwords) - token_starts, _TOKEN_BYTES)
    tokens = (
        arrays.sliding_uint64(data)[token_starts].view(np.int64) & (1 << 8 * widths) - 1
        | (subword_index > 0) * _WORD_CONTINUATION_FLAG
    )
    bounds = np.searchsorted(token_starts, text_offsets)
    return np.insert(tokens, bounds[1:], _END_TOKEN), np.diff(bounds) + 1


def _extract_trigrams(
    classes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch["text"]):
            tokens, lengths = _tokenize(texts, classes)
            previous = np.roll(tokens, 1)
            second_previous = np.where(
                previous == _END_TOKEN, _END_TOKEN, np.roll(tokens, 2)
            )
            toxic = batch["toxic"][rows].to_numpy().repeat(lengths)
            yield pa.record_batch(
                {
                    "before": second_previous,
                    "previous": previous,
                    "token": tokens,
                    "toxic": toxic,
                }
            )


def _continuation_counts(higher_order_counts: DataFrame, *ngram_cols: str) -> DataFrame:
    """Count each higher-order n-gram once, split between the classes in proportion to its count in each."""
    total = F.col("ordinary") + F.col("toxic")
    return higher_order_counts.groupBy(*ngram_cols).agg(
        *(F.sum(F.col(name) / total).alias(name) for name in _CLASSES)
    )


def _is_discriminative(toxic_odds: float, settings: ToxicitySettings) -> Column:
    """Build a likelihood-ratio test of whether an n-gram favours either class by more than `telling_ratio`."""

    def is_overrepresented(count: Column, other_count: Column, odds: float) -> Column:
        expected = (count + other_count) / (1 + 1 / (odds * settings.telling_ratio))
        other_term = F.zeroifnull(
            other_count * F.log(other_count / (count + other_count - expected))
        )
        return (count > expected) & (
            2 * (count * F.log(count / expected) + other_term)
            > settings.telling_sigmas**2
        )

    ordinary, toxic = map(F.col, _CLASSES)
    return is_overrepresented(toxic, ordinary, toxic_odds) | is_overrepresented(
        ordinary, toxic, 1 / toxic_odds
    )


def _unigram_models(
    counts: np.ndarray, discounted_counts: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Compute per-class unigram probabilities, normalizing the class-specific counts by the total class size.

    Continuation counts of frequent words saturate as they run out of new predecessors, so normalizing by their sum
    would overestimate the fraction of toxic tokens in a toxic text.
    """
    class_probabilities = _safe_proportions(discounted_counts, class_sizes)
    shared = np.append((counts - discounted_counts).sum(axis=1), 0) + 0.5
    return np.vstack([class_probabilities, np.zeros(2)]) + np.outer(
        shared / shared.sum(), 1 - class_probabilities.sum(axis=0)
    )


def _collect_numpy_columns(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]


def _safe_proportions(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.divide(counts, totals, out=np.zeros_like(counts), where=counts > 0)


def _pair_keys(previous: np.ndarray, following: np.ndarray) -> np.ndarray:
    return previous + 1 << 32 | following + 1


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    classes = class_table()
    return map_texts(
        docs.sparkSession,
        lambda: partial(
            _score_slice,
            model,
            classes,
            arrays.KeyIndex(model.tokens),
            arrays.KeyIndex(model.pairs),
        ),
        "score double, toxic_log_likelihood double, ordinary_log_likelihood double",
    )


def _score_slice(
    model: ToxicityModel,
    classes: np.ndarray,
    tokens: arrays.KeyIndex,
    pairs: arrays.KeyIndex,
    texts: pa.Array,
) -> pa.Array:
    keys, lengths = _tokenize(texts, classes)
    token_ids = tokens.find(keys)
    previous_ids = np.roll(token_ids, 1)
    probabilities = model.backoff_weights.take(
        previous_ids, axis=0
    ) * model.token_probabilities.take(token_ids, axis=0)
    probabilities += model.pair_probabilities.take(
        pairs.find(_pair_keys(previous_ids, token_ids)), axis=0
    )
    ordinary, toxic = (
        np.add.reduceat(
            np.log(probabilities), arrays.lengths_to_offsets(lengths)[:-1]
        ).T
        / lengths
    )
    log_odds = model.prior_log_odds + model.evidence_tokens * (toxic - ordinary)
    score = np.exp(-np.logaddexp(0, -log_odds))
    return arrays.struct_array(
        score=score, toxic_log_likelihood=toxic, ordinary_log_likelihood=ordinary
    )
