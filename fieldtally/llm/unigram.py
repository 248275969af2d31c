"""A smoothed unigram language model, used as a baseline for more complex models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.tallies import MAX_BROADCAST_KEYS, count_keys, sum_over_keys

_END_TOKEN = 0


def unigram_scores(
    docs: DataFrame, learn_from: Column, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return each row's `doc` (see `doc_key`), `n_tokens`, `n_known`, `train_tokens` and `log10_probability`.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Tokens are identified by a
    64-bit hash. The model is trained on the rows matching `learn_from`: given N training tokens, V of them distinct,
    a token with count c has probability (c + 1/2) / (N + (V + 1) / 2). Training rows are not deduplicated.
    """
    counts = count_keys(docs, learn_from, _tokenize)
    is_known = F.col("learnt") > 0
    train_tokens, vocab_size = counts.select(
        F.zeroifnull(F.sum("learnt")), F.count_if(is_known)
    ).first()
    probability = (F.col("learnt") + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
    lookup = counts.select(
        "key",
        "seen",
        is_known.cast("long").alias("n_known"),
        F.log10(probability).alias("log10_probability"),
    )
    scores = sum_over_keys(docs, _tokenize, lookup, broadcast_keys).withColumnRenamed(
        "n_keys", "n_tokens"
    )
    return scores.select(
        "doc",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "log10_probability",
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, counts = arrays.split_words(texts)
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return (
        np.insert(
            hashes.view(np.int64)[encoded.indices.to_numpy()],
            np.cumsum(counts),
            _END_TOKEN,
        ),
        counts + 1,
    )
