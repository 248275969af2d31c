"""Parse and merge quota files, which set each client's interview targets per state and wave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import as_integer
from fieldtally.functions.text import empty_to_null, normalize_whitespace
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.merge import get_latest_rows, upsert
from fieldtally.sources.schemas import TABLES
from fieldtally.sources.tabular import parse_csv_rows, get_cell_by_name

DEFAULT_WAVE = "default"

# Values of the `active` column that parse as true. An empty value also defaults to true.
TRUTHY_VALUES = ("1", "true", "yes", "y", "active")

_KEY = TABLES["state_quotas"].key


def parse_quota_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Parse quota CSV files, fill in defaults, and set a rejection `reason` on invalid rows.

    An unreadable file yields one row with a `reason` and a null `row_no`.
    """
    rows = parse_csv_rows(files).select(
        "file_id",
        "file_name",
        "landed_at",
        "error",
        "row_no",
        _get_cell_value("form_id").alias("form_id"),
        _get_cell_value("client_schema").alias("client_schema"),
        _get_cell_value("state_name").alias("state_name"),
        F.coalesce(_get_cell_value("wave_name"), F.lit(DEFAULT_WAVE)).alias(
            "wave_name"
        ),
        as_integer(_get_cell_value("quota_target")).alias("quota_target"),
        F.coalesce(
            F.lower(_get_cell_value("active")).isin(*TRUTHY_VALUES), F.lit(True)
        ).alias("active"),
        _get_cell_value("notes").alias("notes"),
    )
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("form_id").isNull(), "missing_form_id")
        .when(F.col("state_name").isNull(), "missing_state_name")
        .when(F.col("client_schema").isNull(), "missing_client_schema")
        .when(
            F.col("quota_target").isNull() | (F.col("quota_target") < 0),
            "bad_quota_target",
        )
    )
    registered_schemas = registry.select(
        "form_id", F.col("client_schema").alias("registered_schema")
    )
    return (
        join_lookup(rows, registered_schemas, ["form_id"], "left")
        .withColumn("client_schema", F.coalesce("client_schema", "registered_schema"))
        .withColumn("reason", reason)
        .drop("error", "registered_schema")
    )


def merge_quotas(quotas: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert rows from accepted files into the quota table, keeping the latest row per key."""
    latest = get_latest_rows(
        rows,
        _KEY,
        ["landed_at", "file_id", "row_no"],
        F.min("landed_at").alias("created_at"),
    )
    updated_at = F.col("landed_at").alias("updated_at")
    batch = latest.select(
        *_KEY, "quota_target", "active", "notes", "created_at", updated_at
    )
    return upsert(quotas, batch, _KEY, insert_only=["created_at"])


def _get_cell_value(column: str) -> Column:
    """Return a column's value with whitespace normalized, or null if it is empty or the column is missing."""
    return empty_to_null(normalize_whitespace(get_cell_by_name(column)))
