"""Batch and streaming readers that map landed files to the feed table schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fieldtally.operators.ordering import with_row_number
from fieldtally.sources.schemas import TABLES

Reader = DataFrameReader | DataStreamReader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_files(spark: SparkSession, path: str | list[str], folder: str) -> DataFrame:
    """Read the files at `path` non-recursively into the `landed_files` schema, tagged with `folder`.

    File IDs are deterministic. A file redelivered with a new modification time is treated as a new file.
    """
    return _files(spark.read, path, folder)


def stream_files(
    spark: SparkSession, path: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the streaming equivalent of `read_files`."""
    return _files(_create_stream_reader(spark, files_per_batch), path, folder)


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exports in `<folder>/<form id>/` into the `pull_batches` schema.

    A `.json` file holds an array and becomes one batch. A `.jsonl` file is splittable, so it can be of any size:
    each distinct line becomes a single-record batch, and lines for the same submission are loaded in file order.
    """
    return exports_to_batches(_scan_exports(lambda: spark.read, folder))


def stream_exports(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the exports as a stream. Use `exports_to_batches` to convert each micro-batch to `pull_batches` rows."""
    return _scan_exports(partial(_create_stream_reader, spark, files_per_batch), folder)


def exports_to_batches(exports: DataFrame) -> DataFrame:
    """Assign batch IDs to files and lines, which must come directly from the scan. IDs are deterministic regardless
    of how a file is split, and increase in file order for lines of the same submission.
    """
    file_key = ["path", "form_id", "started_at"]
    array_batches = exports.filter(~F.col("is_line")).withColumn(
        "batch_id", F.xxhash64(*file_key, "body")
    )
    lines_with_position = exports.filter("is_line").withColumn(
        "place", F.struct("split_start", F.monotonically_increasing_id())
    )
    distinct_lines = lines_with_position.groupBy(*file_key, "body").agg(
        F.max("place").alias("place")
    )
    submission_hash = F.xxhash64(
        *file_key, F.coalesce(F.get_json_object("body", "$[0].KEY"), "body")
    )
    versioned_lines = with_row_number(
        distinct_lines.withColumn("submission", submission_hash),
        ["submission"],
        ["place"],
        "version",
    )
    line_batches = versioned_lines.withColumn(
        "batch_id", F.shiftright("submission", 1) + F.col("version")
    )
    columns = [
        "batch_id",
        "form_id",
        "started_at",
        F.lit(200).alias("http_status"),
        "body",
    ]
    return array_batches.select(columns).union(line_batches.select(columns))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a declared table from `<folder>/<name>.parquet`, either a single file or a folder receiving new files."""
    table = TABLES[name]
    schema = (
        spark.read.parquet(f"{folder}/{name}.parquet").schema
        if table.is_open
        else table.columns
    )
    # The file stream source rejects a direct path to a single file, but accepts a glob that matches it.
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{folder}/{{{name}.parquet}}")
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # The default maxFileAge skips files over a week older than the latest one. Raise it to keep late-arriving data.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _files(reader: Reader, path: str | list[str], folder: str) -> DataFrame:
    return reader.load(path, "binaryFile", _BINARY_FILE_SCHEMA).select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.lit(folder).alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        "content",
    )


def _scan_exports(reader_factory: Callable[[], Reader], folder: str) -> DataFrame:
    json_files = reader_factory().load(
        f"{folder}/*", "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter="*.json"
    )
    json_lines = (
        reader_factory()
        .text(f"{folder}/*", pathGlobFilter="*.jsonl")
        .filter(F.trim("value") != "")
    )
    line_as_array = F.concat(F.lit("["), "value", F.lit("]"))
    return _select_export_columns(
        json_files, F.col("content").cast("string"), is_line=False
    ).union(_select_export_columns(json_lines, line_as_array, is_line=True))


def _select_export_columns(files: DataFrame, body: Column, is_line: bool) -> DataFrame:
    path = F.col("_metadata.file_path")
    # The path is percent-encoded, but "+" is literal. Escape it so that url_decode does not turn it into a space.
    form_id = F.url_decode(
        F.replace(F.element_at(F.split(path, "/"), -2), F.lit("+"), F.lit("%2B"))
    )
    return files.select(
        path.alias("path"),
        form_id.alias("form_id"),
        F.col("_metadata.file_modification_time").alias("started_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.lit(is_line).alias("is_line"),
        body.alias("body"),
    )
