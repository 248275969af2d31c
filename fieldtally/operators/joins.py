"""Broadcast and salted joins for lookup tables of unknown size and potentially skewed join keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from fieldtally.functions.text import named, quote_identifier
from fieldtally.session import estimate_size_bytes, is_smaller_than

BROADCAST_BYTES_SETTING = "spark.fieldtally.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.fieldtally.hotKeyRows"

_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_DECOMPRESSION_FACTOR = 32
_DEFAULT_HOT_KEY_ROWS = 20_000
_SAMPLED_ROWS_PER_HOT_KEY = 40
_MAX_HOT_KEYS = 1_000
# Salts are hashed to partitions. With just one salt per partition, some would get several and others none.
_SALTS_PER_PARTITION = 4
_BYTES_PER_FIELD = 16
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_SALT_COL = "_salt"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast.

    Scans `df` to estimate its size from the row count and string lengths, unless its source files are already
    well below the threshold.
    """
    if _fits_broadcast_by_file_size(df):
        return True
    fields = [
        leaf
        for field in df.schema
        for leaf in _iter_leaf_fields(quote_identifier(field.name), field.dataType)
    ]
    string_cols = [
        F.col(path).cast("string")
        for path, data_type in fields
        if not isinstance(data_type, _FIXED_WIDTH_TYPES)
    ]
    row_count, *string_bytes = df.select(
        F.count("*"), *(F.sum(F.octet_length(col)) for col in string_cols)
    ).first()
    return row_count * len(fields) * _BYTES_PER_FIELD + sum(
        filter(None, string_bytes)
    ) <= _get_broadcast_threshold(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits. Sufficient when the other side of the join has unique keys, so no skew."""
    return F.broadcast(df) if fits_broadcast(df) else _disable_broadcast(df)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key, avoiding skew from hot keys.

    The lookup is broadcast if it is small; otherwise the join is salted. `how` is inner, left, left_semi or
    left_anti. The size check evaluates the lookup, so either materialize an expensive one or pass `bounded_by`, a
    cheap DataFrame with at least one row per lookup row, to use as an upper bound on its size.
    """
    if fits_broadcast(lookup if bounded_by is None else bounded_by):
        return df.join(F.broadcast(lookup), list(keys), how)
    return broadcast_or_salted_join(
        df, _disable_broadcast(lookup) if bounded_by is None else lookup, keys, how
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if file size alone shows that the lookup fits; otherwise use `skew_join`."""
    if _fits_broadcast_by_file_size(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return skew_join(df, lookup, keys, how)


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of `df`, replicating lookup rows for those keys only."""
    key_hash = F.xxhash64(*(named(key).cast("string") for key in keys))
    hot_key_hashes = _estimate_hot_key_hashes(df, key_hash)
    if not hot_key_hashes:
        return df.join(lookup, list(keys), how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(
        key_hash.isin(hot_key_hashes), num_partitions * _SALTS_PER_PARTITION
    ).otherwise(1)
    # Salt by input partition ID rather than a random number, so that a retried task gets the same salt.
    salted_df = df.withColumn(_SALT_COL, F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, _SALT_COL], how).drop(_SALT_COL)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def _fits_broadcast_by_file_size(df: DataFrame) -> bool:
    return is_smaller_than(df, _get_broadcast_threshold(df) // _DECOMPRESSION_FACTOR)


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark underestimates an oversized `df` and might otherwise auto-broadcast it."""
    return (
        df.hint("merge")
        if estimate_size_bytes(df) <= _get_broadcast_threshold(df)
        else df
    )


def _iter_leaf_fields(path: str, data_type: DataType) -> Iterator[tuple[str, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(
                f"{path}.{quote_identifier(field.name)}", field.dataType
            )
    else:
        yield path, data_type


def _estimate_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of hot keys found by sampling. Sampling error affects join balance, never the result."""
    hot_key_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
    counts = df.sample(fraction, seed=0).groupBy(key_hash.alias("key_hash")).count()
    hot_keys = (
        counts.filter(F.col("count") >= hot_key_threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return [row.key_hash for row in hot_keys.collect()]
