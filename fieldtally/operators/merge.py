"""Operators for merging a batch into a keyed table. Keys must be non-null and unique within a batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.text import named
from fieldtally.operators.joins import join_lookup
from fieldtally.session import estimate_size_bytes

_LONG_HISTORY_BYTES = 64 * 1024**2
_LARGE_TABLE_BYTES = 4 * 1024**3
_MAX_LISTED_FILES = 10_000


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the last row per key by `order` (nulls first), plus `extra_aggs`. Pre-aggregates before the shuffle."""
    return _deduplicate_by_key(df, keys, order, extra_aggs, F.max_by)


def get_earliest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key by `order` (nulls first), plus `extra_aggs`. Pre-aggregates before the shuffle."""
    return _deduplicate_by_key(df, keys, order, extra_aggs, F.min_by)


def prune_files_by_keys(
    table: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    min_bytes: int = _LARGE_TABLE_BYTES,
) -> DataFrame:
    """Prune a wide table, read directly from files, to the files that contain any key in `batch`.

    Finding the files scans only the key columns. Corrections mostly affect recent rows, so few files need to be read
    in full. The table is returned unchanged if it is smaller than `min_bytes` or too many files match.
    """
    if estimate_size_bytes(table) < min_bytes:
        return table
    path = F.col("_metadata.file_path")
    matching_files_df = (
        get_matching_rows(table.select(*keys, path), batch, keys)
        .select("file_path")
        .distinct()
    )
    files = [
        row.file_path
        for row in matching_files_df.limit(_MAX_LISTED_FILES + 1).collect()
    ]
    return table if len(files) > _MAX_LISTED_FILES else table.filter(path.isin(files))


def get_matching_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `target` rows whose key is in `batch`. For a small batch, the target is scanned but not shuffled."""
    batch_keys = batch.select(*keys).distinct()
    if (
        estimate_size_bytes(target) == 0
    ):  # Skip the batch size check when the target is empty.
        return target.join(batch_keys, list(keys), "left_semi")
    return join_lookup(target, batch_keys, keys, "left_semi")


def get_new_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `batch` rows whose key is not in `target`, i.e. the rows to insert into an append-only table."""
    existing_keys = target.select(*keys)
    # An anti join can only broadcast its right side, so first filter a large target down to the batch's keys.
    if estimate_size_bytes(existing_keys) > max(
        estimate_size_bytes(batch), _LONG_HISTORY_BYTES
    ):
        existing_keys = get_matching_rows(existing_keys, batch, keys)
    return batch.join(existing_keys, list(keys), "left_anti")


def insert_missing(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys and add any new columns, leaving existing rows unchanged (first write wins)."""
    return target.unionByName(
        get_new_rows(target, batch, keys), allowMissingColumns=True
    )


def replace_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert all `batch` rows, fully replacing existing rows with the same key (last write wins)."""
    return insert_missing(batch, target, keys)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Insert rows with new keys. For existing keys, update only the columns in `batch`, including with nulls.

    Columns in `insert_only`, such as a creation time, are taken from the batch for new keys only.
    """
    target_cols = [name for name in target.columns if name not in keys]
    batch_cols = [name for name in batch.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")

    def merge_column(name: str) -> Column:
        if name not in batch_cols:
            return old[name]
        if name not in target_cols:
            return new[name]
        use_new_value = old.isNull() if name in insert_only else new.isNotNull()
        return F.when(use_new_value, new[name]).otherwise(old[name])

    return (
        target.select(*keys, F.struct(*map(named, target_cols)).alias("_old"))
        .join(
            batch.select(*keys, F.struct(*map(named, batch_cols)).alias("_new")),
            list(keys),
            "full",
        )
        .select(
            *keys,
            *(
                merge_column(name).alias(name)
                for name in dict.fromkeys(target_cols + batch_cols)
            ),
        )
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    extra_aggs: Sequence[Column],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(named(name) for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(values, F.struct(*order)).alias("_row"), *extra_aggs
    )
    return deduplicated.select(*keys, "_row.*", *deduplicated.columns[len(keys) + 1 :])
