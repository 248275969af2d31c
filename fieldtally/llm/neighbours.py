"""Approximate nearest neighbour search by inner product, using a sharded graph index.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicates cannot cause skew. Each shard
has its own graph (see `pruned_graph`). Every query block searches every shard, and the per-shard top results are merged
by exact score.

Vector DataFrames have a long `vec_id` and a numeric array `embedding`; other columns are ignored. Rows are dropped if
the id is null, or if the vector is null, zero or contains a null or non-finite value. Rows are deduplicated by id,
keeping the lexicographically smallest vector. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.corpus import materialize
from fieldtally.llm.pruned_graph import beam_search, build_links

_NODE_SCHEMA = "length int, shard int, node int, vec_ids array<long>, embedding array<double>, links array<int>"
_QUERY_BATCH_SIZE = 128
# Above this limit, each task runs several (query block, shard) searches sequentially.
_MAX_TASKS = 100_000

# Maps a shard's points and links and a batch of queries to one row of candidate nodes per query, padded with -1.
_CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphSettings:
    """Parameters for building and searching the index."""

    shard_rows: int = 16_000
    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2
    """A candidate is pruned if it is this many times closer to an already selected neighbour than to the node."""
    search_beam: int = 256
    """Wider beams improve recall but take longer."""
    block_queries: int = 20_000


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Index all valid vectors. The result is a regular DataFrame of graph nodes that can be saved and reloaded.

    Identical vectors in a shard share one node, so duplicates neither use up each other's links nor fill the beam.
    """
    valid_vectors = _prepare_vectors(vectors)
    n_shards = _num_groups(valid_vectors, settings.shard_rows)
    sharded = valid_vectors.withColumn(
        "shard", F.pmod(F.hash("vec_id"), F.lit(n_shards))
    ).repartitionById(n_shards, "shard")
    return materialize(
        sharded.groupBy("shard", "length").applyInArrow(
            lambda rows: _build_shard_nodes(rows, settings), _NODE_SCHEMA
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return each query's top `k` matches, excluding its own id: `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the inner product of the original vectors, summed in order in double precision. Ties are broken by
    ascending id.
    """
    return _search_top_k(
        index,
        queries,
        k,
        settings,
        partial(beam_search, width=max(settings.search_beam, 2 * k)),
    )


def exact_search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Run the brute-force equivalent of `search`, which provides the ground truth for `recall`."""
    return _search_top_k(
        index,
        queries,
        k,
        settings,
        partial(_brute_force_candidates, width=max(settings.search_beam, 2 * k)),
    )


def recall(results: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours present in `results`, or 1 if `exact` is empty."""
    joined = exact.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.select(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = typed.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduplicated = valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return materialize(deduplicated.withColumn("length", F.size("embedding")))


def _num_groups(df: DataFrame, rows_per_group: int) -> int:
    return max(1, -(-df.count() // rows_per_group))


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings,
    candidate_fn: _CandidateGenerator,
) -> DataFrame:
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    valid_queries = _prepare_vectors(queries)
    n_blocks = _num_groups(valid_queries, settings.block_queries)
    n_shards = index.select(F.zeroifnull(F.max("shard")) + 1).first()[0]
    start_id = F.pmod(F.hash("vec_id"), F.lit(n_blocks)).cast("long") * n_shards
    replicated_queries = valid_queries.withColumn(
        "search", F.explode(F.sequence(start_id, start_id + n_shards - 1))
    )
    search_ids = F.sequence(
        F.col("shard").cast("long"), F.lit(n_blocks * n_shards - 1), F.lit(n_shards)
    )
    n_tasks = min(n_blocks * n_shards, _MAX_TASKS)
    grouped_queries, grouped_nodes = (
        df.withColumn("task", (F.col("search") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "search", "length")
        for df in (
            replicated_queries,
            index.withColumn("search", F.explode(search_ids)),
        )
    )
    shard_results = grouped_queries.cogroup(grouped_nodes).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, candidate_fn),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _build_shard_nodes(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    """Return a shard's distinct vectors, deterministically shuffled, with their ids and links."""
    rows = rows.sort_by("vec_id")
    vectors, inverse, counts = np.unique(
        _lists_to_matrix(rows["embedding"]),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    order = np.random.default_rng(0).permutation(len(vectors))
    links = build_links(
        vectors[order], settings.degree, settings.build_beam, settings.relaxation
    )
    ids = rows["vec_id"].to_numpy()[np.argsort(inverse.ravel(), kind="stable")]
    return pa.table(
        {
            "length": rows["length"][: len(order)],
            "shard": rows["shard"][: len(order)],
            "node": np.arange(len(order), dtype=np.int32),
            "vec_ids": arrays.list_array(ids, counts).take(order),
            "embedding": _matrix_to_lists(vectors[order]),
            "links": _matrix_to_lists(links),
        }
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, candidate_fn: _CandidateGenerator
) -> pa.Table:
    """Return each query's top `k` matches within one shard."""
    results = [
        pa.table(
            {
                "query_id": np.zeros(0, np.int64),
                "vec_id": np.zeros(0, np.int64),
                "score": np.zeros(0),
            }
        )
    ]
    if not len(query_block) or not len(shard):
        return results[0]
    query_block = query_block.sort_by("vec_id")
    shard = shard.sort_by("node")
    vectors = _lists_to_matrix(shard["embedding"])
    links = _lists_to_matrix(shard["links"])
    points = _as_float32(vectors)
    ids = shard["vec_ids"].combine_chunks()
    # Ties are broken by id, so only a node's first k + 1 ids can reach the top k.
    id_counts = np.append(np.minimum(ids.value_lengths().to_numpy(), k + 1), 0)
    for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
        batch = query_block.slice(start, _QUERY_BATCH_SIZE)
        queries = _lists_to_matrix(batch["embedding"])
        nodes = candidate_fn(points, links, _as_float32(queries, axis=1))
        scores = np.zeros(nodes.shape)
        for coordinates, query_coordinates in zip(vectors.T, queries.T):
            scores += coordinates[nodes] * query_coordinates[:, None]

        counts = id_counts[nodes]
        vec_ids = ids.values.to_numpy()[
            arrays.concat_ranges(ids.offsets.to_numpy()[nodes.ravel()], counts.ravel())
        ]
        query_ids = batch["vec_id"].to_numpy().repeat(counts.sum(axis=1))
        scores = scores.repeat(counts.ravel())
        order = np.lexsort((vec_ids, -scores, query_ids))
        order = order[vec_ids[order] != query_ids[order]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < k
        ]
        results.append(
            pa.table(
                {
                    "query_id": query_ids[top_k],
                    "vec_id": vec_ids[top_k],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)


def _brute_force_candidates(
    points: np.ndarray, _links: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    return np.argsort(queries @ points.T, axis=1)[:, -width:]


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return arrays.list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _as_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Cast to float32, scaling first to avoid overflow. Scaling preserves the ranking of inner products."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
