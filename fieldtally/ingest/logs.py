"""Build rows for the three append-only logs: the raw archive, the dead-letter queue and the audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.text import folder_name, map_text_values
from fieldtally.functions.times import timestamp_literal, midnight, utc_day
from fieldtally.ingest.feeds import ACCEPTED, LOAD_ERROR, has_elements
from fieldtally.operators.joins import join_lookup
from fieldtally.sources.schemas import DELIVERY_KEY

# Uploads have no client or form, so they are logged under these placeholder names.
UPLOAD_CLIENT = "internal"
UPLOAD_FORM = "uploads"

# Error messages for the outcomes that need manual investigation. Unauthenticated payloads are never stored.
DEAD_LETTER_ERRORS = {
    "http_error": "the download timed out or was refused",
    "malformed": "the body is not valid UTF-8 JSON",
    "not_array": "the body is not a JSON array",
    "missing_key": "the body does not start with a record that has a KEY",
}


def build_delivery_archive_rows(deliveries: DataFrame) -> DataFrame:
    """Build archive rows for accepted deliveries from `with_client`, skipping empty downloads."""
    should_archive = (F.col("outcome") == ACCEPTED) & (
        (F.col("source") == "push") | has_elements()
    )
    return _with_archive_folders(deliveries.filter(should_archive))


def build_upload_archive_rows(uploads: DataFrame) -> DataFrame:
    """Build archive rows for the uploaded files that passed validation."""
    loaded = uploads.filter(F.col("status") == "success")
    renamed = loaded.withColumnsRenamed(
        {"file_id": "source_id", "landed_at": "arrived_at", "content": "payload"}
    )
    return _with_archive_folders(
        renamed.withColumns(
            {
                "source": F.lit("upload"),
                "client": F.lit(UPLOAD_CLIENT),
                "form_id": F.lit(UPLOAD_FORM),
            }
        )
    )


def archive_listing(archive: DataFrame) -> DataFrame:
    """List the archive entries with the size and checksum of each stored payload."""
    return archive.select(
        "source",
        "source_id",
        "client",
        "form_id",
        "arrived_at",
        F.octet_length("payload").cast("long").alias("size_bytes"),
        F.sha2("payload", 256).alias("sha256"),
    )


def dead_letters(deliveries: DataFrame) -> DataFrame:
    """Build pending dead letters for the deliveries from `with_client` that could not be loaded."""
    return deliveries.filter(
        F.col("outcome").isin(*DEAD_LETTER_ERRORS, LOAD_ERROR)
    ).select(
        "source",
        "source_id",
        "form_id",
        "client_schema",
        F.col("outcome").alias("reason"),
        F.lit("pending").alias("status"),
        F.col("arrived_at").alias("received_at"),
        F.coalesce("error", map_text_values("outcome", DEAD_LETTER_ERRORS)).alias(
            "error"
        ),
        "payload",
        F.lit(0).alias("retry_count"),
        F.lit(None).cast("timestamp").alias("retried_at"),
    )


def filter_replayable(queue: DataFrame) -> DataFrame:
    """Return the pending dead letters whose payload is valid but failed to load."""
    return queue.filter(
        (F.col("status") == "pending") & (F.col("reason") == LOAD_ERROR)
    )


def apply_retry_results(
    queue: DataFrame, deliveries: DataFrame, as_of: datetime
) -> DataFrame:
    """Update the dead-letter queue with the outcomes of retried deliveries. Failed retries stay pending."""
    attempts = deliveries.select(
        *DELIVERY_KEY, "outcome", F.col("error").alias("new_error")
    )
    was_retried = F.isnotnull("outcome")
    updates = {
        "status": F.when(F.col("outcome") == ACCEPTED, "replayed").otherwise(
            F.col("status")
        ),
        "error": F.coalesce("new_error", "error"),
        "retry_count": F.col("retry_count") + was_retried.cast("int"),
        "retried_at": F.when(was_retried, timestamp_literal(as_of)).otherwise(
            F.col("retried_at")
        ),
    }
    return (
        join_lookup(queue, attempts, DELIVERY_KEY, "left")
        .withColumns(updates)
        .select(queue.columns)
    )


def with_backlog_count(queue: DataFrame) -> DataFrame:
    """Add `backlog`, the number of pending dead letters for each row's form."""
    backlogs = queue.groupBy("form_id").agg(
        F.count_if(F.col("status") == "pending").alias("backlog")
    )
    return join_lookup(queue, backlogs, ["form_id"]).select(*queue.columns, "backlog")


def schema_change_events(drift: DataFrame) -> DataFrame:
    """Build audit entries for the schema drift events that added columns to a known form."""
    detail = ["old_hash", "new_hash", "added_columns", "omitted_columns"]
    return drift.filter(F.col("event") == "extended").select(
        *_audit_entry(
            "schema_change",
            F.col("source"),
            "source_id",
            F.col("form_id"),
            F.col("arrived_at"),
            detail,
        )
    )


def file_ingest_events(uploads: DataFrame) -> DataFrame:
    """Build audit entries for both successful and failed file uploads."""
    detail = ["file_name", "row_count", "status", "error"]
    return uploads.select(
        *_audit_entry(
            "file_ingest",
            F.lit("upload"),
            "file_id",
            F.lit(UPLOAD_CLIENT),
            F.col("landed_at"),
            detail,
        )
    )


def growth_events(alerts: DataFrame) -> DataFrame:
    """Build audit entries for dataset growth alerts."""
    detail = ["dataset", "growth_pct", "size_bytes", "previous_bytes"]
    return alerts.select(
        *_audit_entry(
            "high_db_growth",
            F.lit("size_log"),
            "entry_id",
            F.lit(None),
            midnight("logged_on"),
            detail,
        )
    )


def _audit_entry(
    action: str,
    source: Column,
    id_column: str,
    schema_name: Column,
    created_at: Column,
    detail_columns: list[str],
) -> list[Column]:
    return [
        F.lit(action).alias("action"),
        F.col(id_column).alias("source_id"),
        schema_name.cast("string").alias("schema_name"),
        created_at.alias("created_at"),
        F.to_json(F.struct(*detail_columns), {"ignoreNullFields": "false"}).alias(
            "detail"
        ),
        source.alias("source"),
    ]


def _with_archive_folders(payloads: DataFrame) -> DataFrame:
    """Add the archive's partition columns. Form IDs are untrusted input, so they are sanitized for use in paths."""
    return payloads.select(
        "source",
        "source_id",
        "client",
        "form_id",
        "arrived_at",
        "payload",
        folder_name(F.coalesce("client", F.lit("unregistered"))).alias("client_folder"),
        folder_name("form_id").alias("form_folder"),
        F.substring(utc_day("arrived_at").cast("string"), 1, len("yyyy-mm")).alias(
            "month"
        ),
    )
