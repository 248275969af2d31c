"""Parse and merge registry files, which list each form, its client and whether it is active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.documents import parse_members_column
from fieldtally.functions.text import empty_to_null, identifier
from fieldtally.operators.merge import get_latest_rows, upsert
from fieldtally.operators.reshape import with_computed_columns

# An active form is expected to sync daily, and is considered stale after 30 hours.
EXPECTED_INTERVAL_MINUTES = 1440
MAX_LAG_MINUTES = 1800


def active_forms(registry: DataFrame) -> DataFrame:
    """Return the forms that are still being collected, checked and reported on."""
    return registry.filter("active")


def parse_registry_files(files: DataFrame) -> DataFrame:
    """Parse each JSON registry file into one row per form, setting a rejection `reason` on invalid entries.

    An entry is either a settings object or a string used as both the client and schema name. A file that is not a
    JSON object yields one row with a `reason` and a null `row_no`.
    """
    members = with_computed_columns(
        files, members=parse_members_column("content")
    ).select(
        "file_id",
        "file_name",
        "landed_at",
        F.isnull("members").alias("unreadable"),
        F.posexplode_outer("members").alias("index", "entry"),
    )
    entries = members.withColumn("form_id", F.col("entry.name")).filter(
        F.col("unreadable") | F.isnotnull("form_id")
    )

    schema = identifier(
        F.coalesce(
            _get_setting("schema"),
            _get_setting("client"),
            F.concat(F.lit("client_"), "form_id"),
        )
    )
    name_columns = {
        "client": F.coalesce(identifier(_get_setting("client")), schema),
        "client_schema": schema,
        "table_name": identifier("form_id"),
    }
    reason = (
        F.when(F.col("unreadable"), "not_a_json_object")
        .when(F.isnull("entry.text") & F.isnull("entry.settings"), "bad_entry")
        .when(F.array_contains(F.array(*name_columns), ""), "empty_name")
    )
    is_inactive = F.array_contains("entry.switched_off", "active")
    return entries.withColumns(name_columns).select(
        "file_id",
        "file_name",
        "landed_at",
        (F.col("index") + 1).alias("row_no"),
        "form_id",
        *name_columns,
        (~is_inactive).alias("active"),
        reason.alias("reason"),
    )


def merge_registry(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert entries from accepted files into the registry, taking all settings from each form's latest entry."""
    batch = get_latest_rows(
        entries, ["form_id"], ["landed_at", "file_id", "row_no"]
    ).select(
        "form_id",
        "client",
        "client_schema",
        "table_name",
        "active",
        F.lit(False).alias("coded_states"),
        F.when(F.col("active"), MAX_LAG_MINUTES).alias("max_lag_minutes"),
        F.col("landed_at").alias("registered_at"),
        F.col("landed_at").alias("updated_at"),
    )
    return upsert(
        registry, batch, ["form_id"], insert_only=["coded_states", "registered_at"]
    )


def freshness_rules(registry: DataFrame) -> DataFrame:
    """Return a freshness rule for each active form with a maximum lag configured. Inactive forms have no rule."""
    interval = F.lit(EXPECTED_INTERVAL_MINUTES).alias("expected_interval_minutes")
    return (
        active_forms(registry)
        .select("form_id", interval, "max_lag_minutes")
        .dropna(subset="max_lag_minutes")
    )


def _get_setting(name: str) -> Column:
    return empty_to_null(F.coalesce("entry.text", F.col("entry.settings")[name]))
