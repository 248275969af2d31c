"""Greedy, all-or-nothing allocation of keys to competing claimants in priority order."""

from __future__ import annotations

from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.joins import join_lookup
from fieldtally.session import materialize_as_parquet

_DRIVER_BATCH_CLAIMS = 50_000


def find_rejected_claimants(
    claims: DataFrame, driver_batch_size: int = _DRIVER_BATCH_CLAIMS
) -> DataFrame:
    """Return the rejected claimants, given distinct (`claimant`, `turn`, `key`) rows with a unique turn per claimant.

    A claimant is granted all of its keys unless an earlier accepted claimant holds one, in which case it gets none.
    Each iteration accepts the claimants with the earliest turn on all of their keys and rejects those they conflict
    with. A long chain of conflicts would need one iteration per two claimants, so when progress is slow, the next
    iteration also resolves up to `driver_batch_size` of the earliest pending claims sequentially on the driver.
    """
    contested_keys = materialize_as_parquet(
        claims.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    pending = materialize_as_parquet(
        join_lookup(claims, contested_keys, ["key"], "left_semi")
    )
    rejected_dfs = [pending.select("claimant").limit(0)]
    pending_count, stalled = pending.count(), False
    while pending_count:
        accepted = _get_unblocked_claims(pending)
        if stalled:
            accepted = accepted.unionByName(
                join_lookup(
                    pending,
                    _resolve_batch_on_driver(pending, driver_batch_size),
                    ["claimant"],
                )
            ).distinct()
        key_holders = accepted.select("key", F.col("claimant").alias("holder"))
        resolved = materialize_as_parquet(
            join_lookup(pending, key_holders, ["key"], bounded_by=pending)
            .groupBy("claimant")
            .agg(F.bool_or(F.col("claimant") != F.col("holder")).alias("lost"))
        )
        rejected_dfs.append(resolved.filter("lost").select("claimant"))
        pending = materialize_as_parquet(
            join_lookup(pending, resolved, ["claimant"], "left_anti")
        )
        previous_count = pending_count
        pending_count = pending.count()
        stalled = pending_count * 2 > previous_count
    return reduce(DataFrame.union, rejected_dfs)


def _get_unblocked_claims(pending: DataFrame) -> DataFrame:
    """Return the claims of claimants that have the earliest pending turn on all of their keys."""
    earliest_turns = pending.groupBy("key").agg(F.min("turn").alias("front"))
    blocked = join_lookup(pending, earliest_turns, ["key"], bounded_by=pending).filter(
        F.col("turn") != F.col("front")
    )
    return join_lookup(
        pending,
        blocked.select("claimant").distinct(),
        ["claimant"],
        "left_anti",
        bounded_by=pending,
    )


def _resolve_batch_on_driver(pending: DataFrame, batch_size: int) -> DataFrame:
    batch = (
        pending.orderBy("turn").limit(batch_size).select("claimant", "key").collect()
    )
    queue = [
        (claimant, {claim.key for claim in claims})
        for claimant, claims in groupby(batch, itemgetter("claimant"))
    ]
    if len(batch) == batch_size:
        queue.pop()  # The last claimant may have more keys outside this batch.
    allocated_keys, accepted = set(), []
    for claimant, keys in queue:
        if allocated_keys.isdisjoint(keys):
            allocated_keys |= keys
            accepted.append(claimant)
    return pending.sparkSession.createDataFrame(
        pa.table({"claimant": accepted}), pending.select("claimant").schema
    )
