"""Parse and validate sample frames, which list each respondent's expected location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import as_integer, as_number
from fieldtally.functions.text import empty_to_null
from fieldtally.operators.claims import find_rejected_claimants
from fieldtally.operators.joins import join_lookup, broadcast_or_salted_join
from fieldtally.session import materialize
from fieldtally.sources.schemas import TABLES
from fieldtally.sources.tabular import decode_files

_KEY = TABLES["respondent_locations"].key
_COLUMN_COUNT = 7
_COORDINATE_TYPE = "decimal(9,6)"


def parse_frame_files(files: DataFrame) -> DataFrame:
    """Parse sample frame CSV files by column position, cast to the table's types, and add `is_valid`.

    A file without data rows yields one placeholder row with `is_row` false, so every file gets a validation result.
    """
    rows = decode_files(files, F.lit("csv")).withColumn(
        "cells", F.explode_outer("rows")
    )
    respondent, form, client, latitude, longitude, location, tolerance = (
        F.get("cells", i) for i in range(_COLUMN_COUNT)
    )
    required_columns = {
        "respondent_id": empty_to_null(respondent),
        "form_id": empty_to_null(form),
        "client_schema": empty_to_null(client),
        "expected_lat": as_number(latitude, _COORDINATE_TYPE),
        "expected_lon": as_number(longitude, _COORDINATE_TYPE),
        "tolerance_metres": as_integer(tolerance),
    }
    is_row = F.col("cells").isNotNull()
    is_complete = ~F.array_contains(F.array(*map(F.isnull, required_columns)), True)
    return rows.withColumns(required_columns).select(
        "file_id",
        *required_columns,
        empty_to_null(location).alias("location_name"),
        F.col("landed_at").alias("created_at"),
        is_row.alias("is_row"),
        (
            F.array_size("header").eqNullSafe(_COLUMN_COUNT) & (is_complete | ~is_row)
        ).alias("is_valid"),
    )


def validate_frame_files(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each file's `status` (`invalid`, `duplicate_key` or `loaded`) and `rows_loaded`.

    A key is a duplicate if it repeats within a file, is already stored, or appears in an earlier file that was loaded.
    """
    files = rows.groupBy("file_id").agg(
        F.bool_and("is_valid").alias("is_valid"), F.count_if("is_row").alias("rows")
    )
    key_counts = materialize(
        rows.filter("is_row and is_valid")
        .groupBy(*_KEY, "file_id", "created_at")
        .count()
    )
    duplicates = key_counts.filter(F.col("count") > 1)
    stored = broadcast_or_salted_join(
        key_counts, locations.select(*_KEY), _KEY, "left_semi"
    )
    ineligible = materialize(
        files.filter("not is_valid")
        .select("file_id")
        .union(duplicates.unionByName(stored).select("file_id"))
        .distinct()
    )

    claims = join_lookup(key_counts, ineligible, ["file_id"], "left_anti").select(
        F.col("file_id").alias("claimant"),
        F.struct("created_at", "file_id").alias("turn"),
        F.struct(*_KEY).alias("key"),
    )
    rejected = ineligible.union(find_rejected_claimants(claims)).withColumn(
        "refused", F.lit(True)
    )
    status = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.col("refused"), "duplicate_key")
        .otherwise("loaded")
    )
    return files.join(rejected, "file_id", "left").select(
        "file_id",
        status.alias("status"),
        F.when(status == "loaded", F.col("rows")).otherwise(0).alias("rows_loaded"),
    )


def select_accepted_locations(rows: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Return the location rows from files that passed validation."""
    loaded = file_statuses.filter(F.col("status") == "loaded").select("file_id")
    return join_lookup(rows.filter("is_row"), loaded, ["file_id"], "left_semi").drop(
        "file_id", "is_row", "is_valid"
    )
