"""Per-shard proximity graph, built by greedy search and robust pruning (Subramanya et al., 2019).

Search and pruning are vectorized over batches, with node lists padded with -1. Nodes must be in random order: searches
use the first few as entry points, which must not be concentrated in one region of the graph.
"""

from __future__ import annotations

import numpy as np

from fieldtally.llm import arrays

_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4
# An adjacency list may exceed the degree by this factor before pruning, to amortize the cost over many reverse links.
_DEGREE_SLACK_FACTOR = 1.5


def build_links(
    vectors: np.ndarray, degree: int, beam_width: int, relaxation: float
) -> np.ndarray:
    """Build each vector's adjacency list for maximum inner product search.

    The distance between two vectors is the maximum possible inner product minus their inner product. For vectors of
    equal norm this is half the squared Euclidean distance; otherwise it biases links towards high-norm vectors, which
    are the likeliest results. Vectors are inserted in input order, in batches no larger than the current graph.
    """
    scaled = vectors / np.abs(vectors).max()
    points = (scaled / np.linalg.norm(scaled, axis=1).max()).astype(np.float32)
    links = np.full((len(points), int(degree * _DEGREE_SLACK_FACTOR)), -1, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        nodes = np.arange(
            n_inserted, min(n_inserted + min(n_inserted, _BATCH_SIZE), len(points))
        )
        candidates = beam_search(points[:n_inserted], links, points[nodes], beam_width)
        links[nodes, :degree] = _robust_prune(
            points, nodes, candidates, degree, relaxation
        )
        _add_reverse_links(points, links, nodes, degree, relaxation)
        n_inserted += len(nodes)
    return links


def beam_search(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the nodes expanded for each query. A search stops once the top `width` nodes seen are all expanded."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    entry_nodes = np.arange(max(width, _EXPANDED_PER_STEP), dtype=np.int32)
    beam = np.tile(
        np.where(entry_nodes < len(points), entry_nodes, -1), (len(queries), 1)
    )
    seen[rows, beam] = seen[:, -1] = True
    scores = _inner_products(points, beam, queries)
    unexpanded = beam >= 0
    expanded = []
    while unexpanded.any():
        to_expand = _top_k_indices(
            np.where(unexpanded, scores, -np.inf), _EXPANDED_PER_STEP
        )
        nodes = np.where(unexpanded[rows, to_expand], beam[rows, to_expand], -1)
        unexpanded[rows, to_expand] = False
        expanded.append(nodes)

        neighbours = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(
            len(queries), -1
        )
        neighbours = np.sort(np.where(seen[rows, neighbours], -1, neighbours), axis=1)
        neighbours[:, 1:][neighbours[:, 1:] == neighbours[:, :-1]] = -1
        neighbours = neighbours[:, (neighbours >= 0).any(axis=0)]
        seen[rows, neighbours] = True

        scores = np.hstack([scores, _inner_products(points, neighbours, queries)])
        top_k = _top_k_indices(scores, beam.shape[1])
        beam = np.hstack([beam, neighbours])[rows, top_k]
        unexpanded = np.hstack([unexpanded, neighbours >= 0])[rows, top_k]
        scores = scores[rows, top_k]
    return np.hstack(expanded)


def _robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select candidates nearest first, skipping any `relaxation` times closer to a selected one than to the node.

    A strict pass runs before the relaxed pass, so a cluster of near duplicates cannot displace long-range links.
    """
    rows = np.arange(len(nodes))
    distances = 1 - _inner_products(points, candidates, points[nodes])
    order = np.argsort(distances, axis=1)[:, : (candidates >= 0).sum(axis=1).max()]
    sorted_candidates = candidates[rows[:, None], order]
    distances = distances[rows[:, None], order]
    candidate_points = points[sorted_candidates]
    pairwise_distances = 1 - candidate_points @ candidate_points.transpose(0, 2, 1)

    selected = np.full((len(nodes), degree), -1, np.int32)
    counts = np.zeros(len(nodes), np.int64)
    available = sorted_candidates >= 0
    dist_to_selected = np.full(sorted_candidates.shape, np.inf, np.float32)
    for factor in (1, relaxation**2):
        while (
            eligible := available
            & (factor * dist_to_selected >= distances)
            & (counts < degree)[:, None]
        ).any():
            row = rows[eligible.any(axis=1)]
            nearest = eligible.argmax(axis=1)[row]
            selected[row, counts[row]] = sorted_candidates[row, nearest]
            counts[row] += 1
            available[row, nearest] = False
            dist_to_selected[row] = np.minimum(
                dist_to_selected[row], pairwise_distances[row, nearest]
            )
    return selected


def _add_reverse_links(
    points: np.ndarray,
    links: np.ndarray,
    nodes: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    """Add the new nodes to their neighbours' adjacency lists, and prune the lists that overflow."""
    row, column = np.nonzero(links[nodes] >= 0)
    order = np.argsort(links[nodes[row], column], kind="stable")
    targets, n_added = np.unique(links[nodes[row], column], return_counts=True)
    n_existing = (links[targets] >= 0).sum(axis=1)
    extended = np.pad(links[targets], ((0, 0), (0, n_added.max())), constant_values=-1)
    extended[
        arrays.lengths_to_run_ids(n_added), arrays.concat_ranges(n_existing, n_added)
    ] = nodes[row[order]]
    links[targets] = extended[:, : links.shape[1]]

    sizes = n_existing + n_added
    overflowing = np.argsort(sizes, kind="stable")[
        np.count_nonzero(sizes <= links.shape[1]) :
    ]
    for batch_slice in arrays.slice_by_size(sizes[overflowing], _BATCH_SIZE * degree):
        batch = overflowing[batch_slice]
        links[targets[batch]] = -1
        links[targets[batch], :degree] = _robust_prune(
            points, targets[batch], extended[batch], degree, relaxation
        )


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return np.where(
        nodes >= 0, (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0], -np.inf
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(scores, -k, axis=1)[:, -k:]
