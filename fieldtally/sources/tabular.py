"""Decode tabular files in parallel, with per-file error reporting.

Spark's CSV reader is unsuitable: files in the same folder have different headers, and an unclosed quote must reject
only the file that contains it.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.session import repartition_small_scan
from fieldtally.sources import decoders, legacy

cloudpickle.register_pickle_by_value(decoders)
cloudpickle.register_pickle_by_value(legacy)

_DECODED_SCHEMA = "error string, header array<string>, rows array<array<string>>"


def file_extension(file_name: Column | str) -> Column:
    """Return the lowercase extension after the last dot, or an empty string if there is no dot."""
    return F.lower(F.regexp_extract(file_name, r"\.([^.]*)\z", 1))


def decode_files(files_df: DataFrame, extension: Column) -> DataFrame:
    """Add each file's `header` and `rows` as strings, or an `error` on failure: `unreadable` or `decoder_missing`."""
    decode_udf = F.udf(
        decoders.decode, _DECODED_SCHEMA, useArrow=True
    ).asNondeterministic()
    decoded_df = repartition_small_scan(files_df, "file_id").withColumn(
        "_decoded", decode_udf("content", extension)
    )
    return decoded_df.select(*files_df.columns, "_decoded.*")


def explode_file_rows(
    decoded_df: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode decoded files into data rows with `passthrough_cols`, a 1-based `row_no` and a `cells` array."""
    rows_df = decoded_df.select(
        *passthrough_cols, F.posexplode("rows").alias("row_no", "cells")
    )
    return rows_df.withColumn("row_no", F.col("row_no") + 1)


def parse_csv_rows(files_df: DataFrame) -> DataFrame:
    """Parse CSV files into data rows with a 1-based `row_no`. An unreadable file yields one row with its `error`."""
    rows_df = decode_files(files_df, F.lit("csv")).select(
        "*", F.posexplode_outer("rows").alias("row_no", "cells")
    )
    return rows_df.filter(F.isnotnull("cells") | F.isnotnull("error")).withColumn(
        "row_no", F.col("row_no") + 1
    )


def get_cell_by_name(column_name: str) -> Column:
    """Look up a cell in a `parse_csv_rows` row by header name. Return null if the file has no such column."""
    return F.get("cells", F.array_position("header", column_name).cast("int") - 1)
