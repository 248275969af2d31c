"""Connected components by iterative graph contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.joins import join_lookup
from fieldtally.session import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` label of each `node` that an edge (`left`, `right`) connects to another node.

    Each iteration relabels every node with the lowest-hash node among itself and its neighbours, which merges nodes
    and shrinks the graph by a constant factor. A chain of n nodes therefore needs about log n iterations. Each
    component is labelled with the ID of one of its nodes.
    """
    edges = materialize_as_parquet(_deduplicate_edges(edges))
    label_mappings = []
    while not edges.isEmpty():
        label_mappings.append(
            materialize_as_parquet(
                _label_by_min_neighbour(edges, seed=len(label_mappings))
            )
        )
        edges = materialize_as_parquet(
            _deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "left", label_mappings[-1]),
                    "right",
                    label_mappings[-1],
                )
            )
        )
    if not label_mappings:
        return edges.toDF("node", "component")
    labels = label_mappings.pop()
    while label_mappings:
        labels = materialize_as_parquet(
            _relabel_nodes(label_mappings.pop(), "component", labels)
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    non_loop_edges = edges.filter(F.col("left") != F.col("right"))
    return non_loop_edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    ).distinct()


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        F.struct(F.xxhash64(F.lit(seed), side).alias("draw"), F.col(side).alias("name"))
        for side in ("left", "right")
    )
    candidates = edges.select(
        F.least(*hashed_endpoints).alias("offer"),
        F.explode(F.array("left", "right")).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    relabelled = join_lookup(df, label_lookup, [column], "left").withColumn(
        column, F.coalesce("new_name", column)
    )
    return relabelled.select(*df.columns)
