"""Schema drift detection for fields added to a form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.documents import ascii_json_list
from fieldtally.ingest.feeds import DELIVERY_ORDER, has_elements
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.merge import get_latest_rows, replace_rows
from fieldtally.sources.schemas import TABLES

_HASH_DIGITS = 16


def version_hash(manifest: Column | str) -> Column:
    """Compute the truncated SHA-256 hash of a sorted list of field names."""
    return F.substring(F.sha2(ascii_json_list(manifest), 256), 1, _HASH_DIGITS)


def schema_fingerprints(deliveries: DataFrame) -> DataFrame:
    """Return the sorted field names across all objects in each non-empty delivery, along with their hash."""
    field_names = F.array_distinct(
        F.flatten(F.array_compact(F.transform("elements.texts", F.map_keys)))
    )
    return (
        deliveries.filter(has_elements())
        .select(
            "form_id",
            *DELIVERY_ORDER,
            F.sort_array(field_names).alias("column_manifest"),
        )
        .withColumn("version_hash", version_hash("column_manifest"))
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the current schema version of each form.

    Versions registered by a load have a `revision`, because a late delivery can add fields with an earlier timestamp.
    Imported versions have no revision and are ordered by `detected_at`, with nulls treated as the latest.
    """
    sort_keys = [
        "revision",
        F.col("detected_at").isNull(),
        "detected_at",
        "version_hash",
    ]
    return get_latest_rows(versions, ["form_id"], sort_keys)


def detect_schema_drift(fingerprints: DataFrame, versions: DataFrame) -> DataFrame:
    """Return a `baseline` or `extended` event for each delivery that adds new fields to its form.

    Rather than replaying deliveries sequentially, this attributes each new field to its earliest delivery, so the
    window that accumulates known fields processes at most one row per form and field.
    """
    empty_array = F.array().cast("array<string>")
    stored_versions = latest_versions(versions).select(
        "form_id",
        F.struct("version_hash", "column_manifest", "revision").alias("stored"),
    )
    stored_fields = F.coalesce("stored.column_manifest", empty_array)
    distinct_schemas = fingerprints.groupBy("form_id", "column_manifest").agg(
        F.min(F.struct(*DELIVERY_ORDER)).alias("delivery")
    )
    events = (
        join_lookup(distinct_schemas, stored_versions, ["form_id"], "left")
        .withColumn("name", F.explode(F.array_except("column_manifest", stored_fields)))
        .groupBy("form_id", "name")
        .agg(
            F.min_by(
                F.struct("delivery", "column_manifest", "stored"), "delivery"
            ).alias("first")
        )
        .groupBy("form_id", "first.delivery", "first.column_manifest", "first.stored")
        .agg(F.sort_array(F.collect_list("name")).alias("added_columns"))
    )

    form_window = Window.partitionBy("form_id").orderBy("delivery")
    previously_added = F.flatten(
        F.collect_list("added_columns").over(
            form_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    return (
        events.withColumn("known", F.array_union(stored_fields, previously_added))
        .withColumn(
            "new_manifest", F.sort_array(F.array_union("known", "added_columns"))
        )
        .withColumn("new_hash", version_hash("new_manifest"))
        .withColumn(
            "old_hash",
            F.coalesce(F.lag("new_hash").over(form_window), "stored.version_hash"),
        )
        .select(
            "delivery.*",
            "form_id",
            F.when(F.col("old_hash").isNull(), "baseline")
            .otherwise("extended")
            .alias("event"),
            "old_hash",
            "new_hash",
            "added_columns",
            F.sort_array(F.array_except("known", "column_manifest")).alias(
                "omitted_columns"
            ),
            "new_manifest",
            (F.zeroifnull("stored.revision") + F.row_number().over(form_window)).alias(
                "revision"
            ),
        )
    )


def schema_mismatches(fingerprints: DataFrame, versions: DataFrame) -> DataFrame:
    """Return deliveries whose fields differ from the current version, for forms with a strict schema."""
    current_versions = latest_versions(versions).select(
        "form_id", F.col("version_hash").alias("expected_hash")
    )
    return join_lookup(fingerprints, current_versions, ["form_id"]).filter(
        F.col("version_hash") != F.col("expected_hash")
    )


def register_versions(versions: DataFrame, drift_events: DataFrame) -> DataFrame:
    """Upsert the resulting schema of each drift event into the version table."""
    new_versions = drift_events.select(
        "form_id",
        F.col("new_hash").alias("version_hash"),
        F.col("new_manifest").alias("column_manifest"),
        F.col("arrived_at").alias("detected_at"),
        "revision",
    )
    return replace_rows(versions, new_versions, TABLES["form_versions"].key)
