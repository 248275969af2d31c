"""Queries for the pull and push ingestion feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.ingest import drift, feeds, logs, uploads
from fieldtally.ingest.cursors import advance_sync_state
from fieldtally.ingest.form_tables import with_answer_list
from fieldtally.ingest.profile import profile_fields
from fieldtally.ingest.repeats import item_listing, prefilter_repeat_deliveries
from fieldtally.plans import load
from fieldtally.plans.quality import audit_dataset_growth
from fieldtally.queries.snapshot import (
    read_pull_deliveries,
    read_push_deliveries,
    tables,
)
from fieldtally.session import materialize
from fieldtally.sources.submissions import read_submissions
from fieldtally.sources.warehouse import Changes, Warehouse


def pull_sync_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load of all pull batches and return all stored submissions."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load.sync_pulls(warehouse, warehouse.read("pull_batches"))
    return with_answer_list(read_submissions(warehouse))


def incremental_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approved and rejected records that an incremental pull needs, based on each form's sync cursor."""
    warehouse = Warehouse.scratch(spark, data_dir)
    records = feeds.incremental_slice(
        read_pull_deliveries(warehouse),
        warehouse.read("sync_state"),
        statuses=["approved", "rejected"],
    )
    return _select_with_batch_id(
        records,
        "position",
        "form_id",
        "submission_uuid",
        "submitted_at",
        "since",
        "review_status",
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pull payload field as a scalar, repeat group or likely multi-select, with supporting evidence."""
    return profile_fields(read_pull_deliveries(Warehouse.scratch(spark, data_dir)))


def schema_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull batch's column manifest and its hash, to identify batches with the same schema."""
    fingerprints = drift.schema_fingerprints(
        read_pull_deliveries(Warehouse.scratch(spark, data_dir))
    )
    return _select_with_batch_id(
        fingerprints, "form_id", "column_manifest", "version_hash"
    )


def schema_drift_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and audit schema changes from pull batches that add columns, and return the drift events."""
    warehouse = Warehouse.scratch(spark, data_dir)
    events = load.detect_drift(warehouse, read_pull_deliveries(warehouse))
    warehouse.commit(load.build_drift_changes(warehouse, events))
    return _select_with_batch_id(
        events,
        "form_id",
        "event",
        "old_hash",
        "new_hash",
        "added_columns",
        "omitted_columns",
    )


def schema_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pull batches that differ from the registered schema and would fail strict schema enforcement."""
    warehouse = Warehouse.scratch(spark, data_dir)
    mismatches = drift.schema_mismatches(
        drift.schema_fingerprints(read_pull_deliveries(warehouse)),
        warehouse.read("form_versions"),
    )
    return _select_with_batch_id(mismatches, "form_id", "version_hash", "expected_hash")


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every accepted pull, push and delimited upload, and list the archive with sizes and checksums."""
    warehouse = Warehouse.scratch(spark, data_dir)
    deliveries = feeds.with_client(
        _union_feeds(warehouse), warehouse.read("registered_forms")
    )
    files = uploads.validate_uploads(
        warehouse.read("landed_files"), uploads.DELIMITED_EXTENSIONS
    )
    payloads = logs.build_delivery_archive_rows(deliveries).unionByName(
        logs.build_upload_archive_rows(files)
    )
    warehouse.commit(warehouse.additions(raw_archive=payloads))
    return logs.archive_listing(warehouse.read("raw_archive"))


def repeat_group_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load repeat groups from the pull feed into child tables and return the items as first written."""
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.commit(
        load.repeat_changes(
            warehouse, prefilter_repeat_deliveries(read_pull_deliveries(warehouse))
        )
    )
    return (
        item_listing(warehouse.read("repeat_items"))
        .drop("source")
        .withColumnRenamed("source_id", "batch_id")
    )


def sync_state_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each form's sync cursor and run status from its pull attempts, and return them with attempt counts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    new_state = materialize(
        advance_sync_state(
            warehouse.read("sync_state"),
            feeds.build_delivery_log(read_pull_deliveries(warehouse)),
        )
    )
    warehouse.commit(Changes(replace={"sync_state": new_state}))
    return new_state


def dead_letter_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter the pulls and pushes that cannot be loaded, and list them with reasons and backlog per form."""
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.commit(load.dead_letter_changes(warehouse, _union_feeds(warehouse)))
    return logs.with_backlog_count(
        warehouse.read("dead_letters").drop(
            "error", "payload", "retry_count", "retried_at"
        )
    )


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record schema changes, delimited uploads and growth alerts in the audit log, and return the log."""
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.commit(load.schema_changes(warehouse, read_pull_deliveries(warehouse)))
    files = uploads.validate_uploads(
        warehouse.read("landed_files"), uploads.DELIMITED_EXTENSIONS
    )
    warehouse.commit(warehouse.additions(audit_log=logs.file_ingest_events(files)))
    audit_dataset_growth(warehouse)
    return warehouse.read("audit_log").drop("source")


def feed_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submission states delivered by only one of the two feeds, to detect data loss in either."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return feeds.feed_differences(
        read_pull_deliveries(warehouse), read_push_deliveries(warehouse)
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forms and review statuses whose record counts differ between the pull and push feeds."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return feeds.reconcile_feeds(
        read_pull_deliveries(warehouse), read_push_deliveries(warehouse)
    )


def arrival_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine pull batches, push requests and landed files into a single arrival log for tracing ingestion."""
    return feeds.build_arrival_log(
        *tables(spark, data_dir, "pull_batches", "push_requests", "landed_files")
    )


def latest_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record and delivery count for each submission across both feeds."""
    return feeds.latest_records(_union_feeds(Warehouse.scratch(spark, data_dir)))


def _union_feeds(warehouse: Warehouse) -> DataFrame:
    return read_pull_deliveries(warehouse).unionByName(read_push_deliveries(warehouse))


def _select_with_batch_id(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumnRenamed("source_id", "batch_id").select("batch_id", *columns)
