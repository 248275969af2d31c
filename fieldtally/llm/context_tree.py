"""Language model scoring with byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is modelled as eight binary decisions. Each decision, given the preceding bits, has its own context tree: the
last byte, the last two, and so on. A node averages its Krichevsky-Trofimov (KT) estimate with the product of its
children's probabilities, which gives a weighted mixture over all prunings of the tree.

These probabilities depend only on counts, not on order, so the corpus is counted in parallel. The subtrees below
the last three bytes are weighted in separate tasks, as is each decision's top tree above them, which has at most
65,536 bottom-level nodes. No task holds a whole tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.corpus import materialize
from fieldtally.llm.tallies import MAX_BROADCAST_KEYS, count_keys, sum_over_keys

DEPTH = 5

_TOP_TREE_LEVELS = 3
_NGRAMS_PER_TASK = 200_000
_ROOT_SCHEMA = "task int, path long, zeros long, ones long, log_weighted double"
_TOP_TREE_SCHEMA = "path long, zero double, one double, left_over double"


class _Nodes(NamedTuple):
    """Tree nodes sorted by path. A path encodes the decision followed by the context, most recent byte first."""

    paths: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray | None


class _Mixture(NamedTuple):
    """Weighted probabilities of bits 0 and 1 from a range of levels, and the residual weight for deeper levels."""

    predicted: np.ndarray
    left_over: np.ndarray


def context_tree_scores(
    docs: DataFrame,
    learn_from: Column,
    depth: int = DEPTH,
    fold_case: bool = False,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score each row, returning `doc` (see `doc_key`), `n_bytes`, `log10_probability` and `bits_per_byte`.

    The model is trained on all rows matching `learn_from`, including duplicates, and then frozen. A text's
    probability includes an end marker, which also counts as a byte in `bits_per_byte`, so null and empty texts are
    scored too. Without training data, the code length is eight bits per byte. `fold_case` lowercases ASCII letters.

    `depth` is the maximum context length in bytes. A subtree holds at most 256^(depth - 2) n-grams for any corpus.
    """
    if not _TOP_TREE_LEVELS <= depth <= 6:
        raise ValueError(f"depth must be from {_TOP_TREE_LEVELS} to 6, not {depth}")
    extract = partial(_extract_ngrams, depth, fold_case)
    code_lengths = _code_lengths(count_keys(docs, learn_from, extract), depth)
    return sum_over_keys(docs, extract, code_lengths, broadcast_keys).select(
        "doc",
        (F.col("n_keys") - 1).alias("n_bytes"),
        (F.col("bits") * -math.log10(2)).alias("log10_probability"),
        (F.col("bits") / F.col("n_keys")).alias("bits_per_byte"),
    )


def _extract_ngrams(
    depth: int, fold_case: bool, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and its context into a little-endian integer. Separators pad the start and mark the end."""
    texts = arrays.ascii_lower(texts) if fold_case else texts
    data, offsets = arrays.flatten_binary(
        arrays.wrap_texts(texts, arrays.SEPARATOR * depth, arrays.SEPARATOR)
    )
    is_within_text = np.ones(len(data), bool)
    is_within_text[offsets[1:, None] - 1 - np.arange(depth)] = False
    ngrams = arrays.sliding_uint64(data) & np.uint64(256 ** (depth + 1) - 1)
    return ngrams[is_within_text].view(np.int64), np.diff(offsets) - depth


def _code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the code length (`bits`) of every n-gram in the corpus, including those unseen in training."""
    subtree_key = F.shiftright("key", 8 * (depth - _TOP_TREE_LEVELS)).bitwiseAND(
        256**_TOP_TREE_LEVELS - 1
    )
    num_tasks = max(
        counts.count() // _NGRAMS_PER_TASK,
        counts.sparkSession.sparkContext.defaultParallelism,
    )

    def assign_task(key: Column) -> Column:
        return F.pmod(F.hash(key), F.lit(num_tasks))

    def group_by_task(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_tasks, "task").groupBy("task")

    ngrams = counts.withColumn("task", assign_task(subtree_key))
    roots = materialize(
        group_by_task(ngrams).applyInArrow(
            lambda rows: _subtree_roots(rows, depth), _ROOT_SCHEMA
        )
    )
    parents = roots.groupBy("path").agg(
        *(F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted"))
    )
    decisions = group_by_task(
        parents.withColumn(
            "task", assign_task(F.shiftright("path", 8 * (_TOP_TREE_LEVELS - 1)))
        )
    )
    top_trees = (
        roots.select("task", "path")
        .distinct()
        .join(decisions.applyInArrow(_weight_top_tree, _TOP_TREE_SCHEMA), "path")
    )
    cogrouped = group_by_task(ngrams).cogroup(group_by_task(top_trees))
    return materialize(
        cogrouped.applyInArrow(
            lambda rows, top_tree: _compute_task_code_lengths(rows, top_tree, depth),
            "key long, seen long, bits double",
        )
    )


def _subtree_roots(ngrams: pa.Table, depth: int) -> pa.Table:
    """Return the roots of a task's subtrees, each keyed by its parent's path."""
    roots = pa.concat_tables(
        pa.table(
            [nodes.paths, *nodes.counts.T, nodes.log_weighted],
            ["path", "zeros", "ones", "log_weighted"],
        )
        for *_, nodes in _weight_subtrees(ngrams, depth)
    )
    return roots.add_column(0, "task", pa.repeat(ngrams["task"][0], len(roots)))


def _weight_top_tree(lowest: pa.Table) -> pa.Table:
    paths, zeros, ones, log_weighted, _ = (
        column.to_numpy() for column in lowest.sort_by("path").columns
    )
    mixture, _ = _weight_levels(
        _Nodes(paths, np.column_stack([zeros, ones]), log_weighted), _TOP_TREE_LEVELS
    )
    return pa.table(
        [paths, *mixture.predicted.T, mixture.left_over],
        ["path", "zero", "one", "left_over"],
    )


def _compute_task_code_lengths(
    ngrams: pa.Table, top_tree: pa.Table, depth: int
) -> pa.Table:
    top_tree = top_tree.sort_by("path")
    top_paths, p_zero, p_one, residual = (
        top_tree[name].to_numpy() for name in ("path", "zero", "one", "left_over")
    )
    code_lengths = np.zeros(len(ngrams))
    for order, paths, bits, subtree, _ in _weight_subtrees(ngrams, depth):
        node_ids = np.searchsorted(
            top_paths, paths >> 8 * (depth - _TOP_TREE_LEVELS + 1)
        )
        p_subtree = subtree.predicted[np.arange(len(bits)), bits]
        code_lengths[order] -= np.log2(
            np.where(bits, p_one[node_ids], p_zero[node_ids])
            + residual[node_ids] * p_subtree
        )
    return pa.table(
        {"key": ngrams["key"], "seen": ngrams["seen"], "bits": code_lengths}
    )


def _weight_subtrees(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, _Mixture, _Nodes]]:
    """For each bit position, yield the n-gram order by path, the sorted paths, bits and mixtures, and the roots."""
    byte, context = divmod(ngrams["key"].to_numpy(), 256**depth)
    for bit_index in range(8):
        paths = (256 + byte) >> bit_index + 1 << 8 * depth | context
        order = np.argsort(paths)
        bits = byte[order] >> bit_index & 1
        counts = (
            np.column_stack([1 - bits, bits]) * ngrams["learnt"].to_numpy()[order, None]
        )
        yield order, paths[order], bits, *_weight_levels(
            _Nodes(paths[order], counts, None), depth - _TOP_TREE_LEVELS + 1
        )


def _weight_levels(entries: _Nodes, num_levels: int) -> tuple[_Mixture, _Nodes]:
    """Weight `num_levels` tree levels bottom-up, aggregating entries with the same path into one node.

    Entries are a node's children, or a leaf's counts if `log_weighted` is None. Returns each entry's mixture over
    those levels, and the topmost nodes keyed by their parents' paths.
    """
    node_ids = np.arange(len(entries.paths))
    predicted = np.zeros((len(node_ids), 2))
    residual = np.ones(len(node_ids))
    for _ in range(num_levels):
        is_start = arrays.run_start_mask(entries.paths)
        starts = np.flatnonzero(is_start)
        node_ids = (np.cumsum(is_start) - 1)[node_ids]
        counts = np.add.reduceat(entries.counts, starts)
        log_kt = _log_kt(counts)
        if entries.log_weighted is None:
            log_weighted = log_kt
            kt_weight = np.ones(len(starts))
        else:
            log_sum = np.logaddexp(
                log_kt, np.add.reduceat(entries.log_weighted, starts)
            )
            log_weighted = log_sum - math.log(2)
            kt_weight = np.exp(log_kt - log_sum)
        estimates = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)
        weight = kt_weight[node_ids]
        predicted = (
            weight[:, None] * estimates[node_ids] + (1 - weight)[:, None] * predicted
        )
        residual *= 1 - weight
        entries = _Nodes(entries.paths[starts] >> 8, counts, log_weighted)
    return _Mixture(predicted, residual), entries


def _log_kt(counts: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a sequence with the given counts of zeros and ones."""
    values, inverse = np.unique(
        np.column_stack([counts + 0.5, counts.sum(axis=1) + 1]), return_inverse=True
    )
    lgamma_zeros, lgamma_ones, lgamma_total = (
        np.fromiter(map(math.lgamma, values), float)[inverse].reshape(-1, 3).T
    )
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)
