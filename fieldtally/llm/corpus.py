"""Shared Spark helpers for the corpus operators: reading texts, building join keys and staging results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.arrays import slice_by_size
from fieldtally.operators.joins import join_lookup
from fieldtally.session import estimate_size_bytes, materialize_as_parquet

BatchTransform = Callable[[pa.Array], pa.Array]

# Vectorized transforms use tens of bytes per byte of text. This limits worker memory and keeps arrays cache-friendly.
SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_FILE_SPLIT_BYTES = 4 << 20
_COPIES_PER_BLOCK = 10_000
# Small row groups bound reader memory, even when individual rows are large.
_STAGING_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 4,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def valid_text(text: Column | str = "text") -> Column:
    """Normalize text to the form every operator uses: non-null, valid UTF-8."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """Return `valid_text` cast to binary."""
    return valid_text(text).cast("binary")


def doc_key(*extra_cols: str) -> Column:
    """Build a document join key. Unlike `doc_id`, it is never null and distinguishes texts that share an id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        *extra_cols,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per inner array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small for Spark to split across all cores. Larger tables are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_size_bytes(df) < parallelism * _MIN_FILE_SPLIT_BYTES
        else df
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a table in the shared folder, where it survives executor loss, and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_cleanup = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_as_parquet(df, _STAGING_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_cleanup)


def shuffle_hash_join(
    df: DataFrame, results: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Shuffle hash join texts to `results`, which has one row per key and grows with the corpus.

    Both sides are shuffled regardless of size, but the texts are not sorted. Spark splits a hot key's skewed partition.
    """
    return df.join(results.hint("shuffle_hash"), key, how)


def text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Split a batch of binary texts into slices of about `target_bytes` bytes, keeping each text intact."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes):
        yield row_slice, texts[row_slice].cast(pa.binary())


def map_texts(
    spark: SparkSession,
    transform_factory: Callable[[], BatchTransform],
    result_type: str,
) -> Column:
    """Apply a vectorized transform to slices of the `text` column, passed as UTF-8 bytes.

    Each Python worker calls `transform_factory` once, so lookup tables and caches are reused across its tasks.
    """
    worker_cache = spark.sparkContext.broadcast({})

    def apply_transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "step" not in worker_cache.value:
            worker_cache.value["step"] = transform_factory()
        for batch in batches:
            for _, texts in text_slices(batch):
                yield worker_cache.value["step"](texts)

    # The transform is deterministic. Marking it nondeterministic stops the optimizer re-evaluating it for a filter.
    return F.arrow_udf(apply_transform, result_type).asNondeterministic()(text_bytes())


def resample(docs: DataFrame, key: Column, counts: DataFrame) -> DataFrame:
    """Downsample or upsample `docs` so that each `key` goes from `present` rows to `wanted` rows.

    `counts` has one row per key, with those three columns. Rows that share a key are repeated equally often.
    Any remainder is filled with copies of that key's row whose JSON sorts first.
    """
    keyed_df = docs.select(key.alias("key"), F.struct("*").alias("row"))
    factors = counts.filter(F.col("wanted") != F.col("present"))
    factors = materialize(
        factors.selectExpr(
            "key", "wanted div present AS each", "wanted % present AS remainder"
        )
    )
    repeated_df = _repeat_rows(
        shuffle_hash_join(keyed_df, factors, "key", "left"),
        F.coalesce("each", F.lit(1)),
    )
    remainders = factors.filter(F.col("remainder") > 0)
    if remainders.isEmpty():
        return repeated_df
    first_row = F.min_by("row", F.to_json("row")).alias("row")
    padding_df = (
        join_lookup(keyed_df, remainders, ["key"])
        .groupBy("key", "remainder")
        .agg(first_row)
    )
    blocks = padding_df.withColumn(
        "left", F.explode(F.sequence("remainder", F.lit(1), F.lit(-_COPIES_PER_BLOCK)))
    )
    return repeated_df.union(
        _repeat_rows(
            blocks.repartition("key", "left"), F.least("left", F.lit(_COPIES_PER_BLOCK))
        )
    )


def _repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    return df.select(
        "row", F.explode(F.array_repeat(F.lit(0), num_copies.cast("int")))
    ).select("row.*")
