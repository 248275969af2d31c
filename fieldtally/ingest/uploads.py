"""Ingest tabular files uploaded by staff. Each file is appended, as string columns, to the table named after it."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.text import folder_name, safe_name, strip_whitespace
from fieldtally.operators.joins import join_lookup, broadcast_if_small
from fieldtally.operators.ordering import with_running_total
from fieldtally.operators.reshape import expand_map_column
from fieldtally.sources.tabular import decode_files, file_extension, explode_file_rows

UPLOAD_FOLDER = "uploads"

DELIMITED_EXTENSIONS = ("csv", "tsv")
WORKBOOK_EXTENSIONS = ("xlsx",)
LEGACY_EXTENSIONS = ("xls", "sav")
SUPPORTED_EXTENSIONS = (*DELIMITED_EXTENSIONS, *WORKBOOK_EXTENSIONS, *LEGACY_EXTENSIONS)

_MIN_COLUMNS = 2


def filter_upload_files(
    files: DataFrame, extensions: Collection[str] = SUPPORTED_EXTENSIONS
) -> DataFrame:
    """Return the files with the given extensions in the upload folder, excluding subfolders."""
    return files.filter(
        (F.col("folder") == UPLOAD_FOLDER)
        & file_extension("file_name").isin(*extensions)
    )


def validate_uploads(
    files: DataFrame, extensions: Collection[str] = SUPPORTED_EXTENSIONS
) -> DataFrame:
    """Decode the files selected by `filter_upload_files`, adding a `status` and, on failure, an `error`."""
    decoded = decode_files(
        filter_upload_files(files, extensions), file_extension("file_name")
    )
    shape_error = F.when(F.size("rows") == 0, "empty").when(
        F.size("header") < _MIN_COLUMNS, "too_few_columns"
    )
    is_valid = F.col("error").isNull()
    return decoded.withColumn("error", F.coalesce("error", shape_error)).select(
        "file_id",
        "file_name",
        safe_name(F.lower(F.regexp_replace("file_name", r"\.[^.]*\z", ""))).alias(
            "table_name"
        ),
        F.when(is_valid, "success").otherwise("failed").alias("status"),
        "error",
        F.when(is_valid, F.size("rows")).otherwise(0).cast("long").alias("row_count"),
        F.when(
            is_valid,
            F.transform("header", lambda name: safe_name(strip_whitespace(name))),
        ).alias("column_names"),
        F.when(is_valid, F.col("rows")).alias("rows"),
        "landed_at",
        "content",
    )


def upload_rows(uploads: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return the rows of valid uploads, numbered per table in landing order, continuing from `loaded_files`.

    Only the per-file row counts are sorted. Each row's ID is then its file's offset plus its row number in the file.
    """
    valid_uploads = uploads.filter(F.col("status") == "success")
    stored_counts = loaded_files.groupBy("table_name").agg(
        F.sum("row_count").alias("stored_rows")
    )
    row_counts = valid_uploads.select("table_name", "landed_at", "file_id", "row_count")
    totals = with_running_total(
        row_counts, ["table_name"], ["landed_at", "file_id"], "row_count"
    )
    offset = F.zeroifnull("stored_rows") + F.col("running_total") - F.col("row_count")
    offsets = join_lookup(totals, stored_counts, ["table_name"], "left").select(
        "file_id", offset.alias("offset")
    )
    uploads_with_offsets = valid_uploads.join(
        broadcast_if_small(offsets), "file_id", "left"
    )
    return explode_file_rows(
        uploads_with_offsets, "table_name", "file_id", "column_names", "offset"
    ).select(
        "table_name",
        (F.col("offset") + F.col("row_no")).alias("file_row_id"),
        "file_id",
        "column_names",
        "cells",
        folder_name("table_name").alias("upload_table"),
    )


def upload_cells(uploads: DataFrame) -> DataFrame:
    """Explode valid uploads into one row per cell, with 1-based row and column numbers."""
    rows = explode_file_rows(uploads, "file_id", "table_name", "column_names")
    return rows.select("*", F.posexplode("cells").alias("index", "value")).select(
        "file_id",
        "table_name",
        "row_no",
        (F.col("index") + 1).alias("column_no"),
        F.get("column_names", "index").alias("column_name"),
        "value",
    )


def upload_table(rows: DataFrame, table_name: str) -> DataFrame:
    """Build one uploaded table with the union of its files' columns, filling missing columns with null."""
    df = rows.filter(
        (F.col("upload_table") == folder_name(F.lit(table_name)))
        & (F.col("table_name") == table_name)
    )
    cells = F.map_from_arrays(
        F.transform("column_names", _deduplicate_column_name), "cells"
    )
    return expand_map_column(
        df.select(F.col("file_row_id").alias("_file_row_id"), cells.alias("cells")),
        "cells",
    )


def _deduplicate_column_name(name: Column, index: Column) -> Column:
    """Suffix duplicate names: `name`, `name.1` and so on. Sanitized names contain no dots, so these cannot collide."""
    prior_count = F.size(
        F.filter(F.slice("column_names", 1, index), lambda other: other == name)
    )
    return F.when(prior_count == 0, name).otherwise(F.concat_ws(".", name, prior_count))
