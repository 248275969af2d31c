"""Warehouse table definitions. Reporting tables are not declared here; they keep the schema they were built with."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's DDL schema, primary key and partition columns.

    An open table (`is_open`) allows additional columns; `columns` is then its initial schema, before any data arrives.
    """

    columns: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    is_open: bool = False


SUBMISSION_KEY = ("form_id", "submission_uuid")
DELIVERY_KEY = ("source", "source_id")

# Columns added to `submissions` at load time: a map of answers without a dedicated column, and load metadata.
OTHER_ANSWERS = "other_answers"
REVISION = "_revision"
FORM_FOLDER = "form_folder"

_SUBMISSION_SCHEMA = (
    "form_id string, submission_uuid string, review_status string, updated_at timestamp"
)
_FILE_SCHEMA = "file_id bigint, folder string, file_name string, landed_at timestamp, content binary"
_RUN_SCHEMA = (
    "source string, source_id bigint, form_id string, arrived_at timestamp, outcome string, record_count bigint, "
    "skipped_elements bigint"
)

TABLES = {
    # Feeds
    "pull_batches": Table(
        "batch_id bigint, form_id string, started_at timestamp, http_status int, body string",
        ("batch_id",),
    ),
    "push_requests": Table(
        "request_id bigint, form_id string, received_at timestamp, body binary, signature string, token string",
        ("request_id",),
    ),
    "landed_files": Table(_FILE_SCHEMA, ("file_id",)),
    "legacy_files": Table(_FILE_SCHEMA, ("file_id",)),
    "boundary_files": Table(_FILE_SCHEMA, ("file_id",)),
    "size_history": Table(
        "entry_id bigint, dataset string, logged_on date, size_bytes bigint",
        ("entry_id",),
    ),
    # Submissions
    "submissions": Table(
        _SUBMISSION_SCHEMA, SUBMISSION_KEY, partition_by=(FORM_FOLDER,), is_open=True
    ),
    "superseded": Table(
        f"form_id string, submission_uuid string, {REVISION} int",
        (*SUBMISSION_KEY, REVISION),
    ),
    "record_writes": Table(
        "form_id string, submission_uuid string, arrived_at timestamp, source string, source_id bigint, "
        "position int, columns array<string>, answers map<string,string>, form_folder string",
        (*DELIVERY_KEY, "position"),
        partition_by=(FORM_FOLDER,),
    ),
    "repeat_items": Table(
        "form_id string, group_name string, parent_uuid string, repeat_index int, source string, source_id bigint, "
        "answers map<string,string>, child_table string",
        ("form_id", "group_name", "parent_uuid", "repeat_index"),
        partition_by=("child_table",),
    ),
    "upload_rows": Table(
        "table_name string, file_row_id bigint, file_id bigint, column_names array<string>, cells array<string>, "
        "upload_table string",
        ("table_name", "file_row_id"),
        partition_by=("upload_table",),
    ),
    # Control tables
    "registered_forms": Table(
        "form_id string, client string, client_schema string, table_name string, active boolean, "
        "coded_states boolean, max_lag_minutes int, registered_at timestamp, updated_at timestamp",
        ("form_id",),
    ),
    "freshness_rules": Table(
        "form_id string, expected_interval_minutes int, max_lag_minutes int",
        ("form_id",),
    ),
    "sync_state": Table(
        "form_id string, last_successful_sync timestamp, last_run_status string, updated_at timestamp",
        ("form_id",),
    ),
    "form_versions": Table(
        "form_id string, version_hash string, column_manifest array<string>, detected_at timestamp, revision int",
        ("form_id", "version_hash"),
    ),
    "state_quotas": Table(
        "form_id string, client_schema string, state_name string, wave_name string, quota_target int, "
        "active boolean, notes string, created_at timestamp, updated_at timestamp",
        ("form_id", "client_schema", "state_name", "wave_name"),
    ),
    "gps_boundaries": Table(
        "region string, state_code string, min_lat decimal(9,6), max_lat decimal(9,6), min_lon decimal(9,6), "
        "max_lon decimal(9,6), file_id bigint",
        ("region",),
    ),
    "respondent_locations": Table(
        "respondent_id string, form_id string, client_schema string, expected_lat decimal(9,6), "
        "expected_lon decimal(9,6), location_name string, tolerance_metres int, created_at timestamp",
        ("respondent_id", "form_id", "client_schema"),
    ),
    # Data quality
    "qc_flags": Table(
        "flag_id bigint, submission_uuid string, client_schema string, form_id string, flag_type string, "
        "severity string, detail string, flagged_at timestamp, flag_count bigint",
        ("flag_id",),
    ),
    "enumerator_scores": Table(
        "form_id string, client_schema string, enumerator_id string, total_submissions bigint, total_flags bigint, "
        "critical_flags bigint, high_flags bigint, medium_flags bigint, quality_score double, computed_at timestamp",
        ("form_id", "enumerator_id"),
    ),
    "qc_coverage": Table(
        "form_id string, flag_type string, status string", ("form_id", "flag_type")
    ),
    "report_test_failures": Table(
        "table_name string, test_name string, scope string, value string, failing_rows bigint",
        ("table_name", "test_name", "scope", "value"),
    ),
    # Logs. Jobs also use these to track which inputs they have already processed.
    "deliveries": Table(_RUN_SCHEMA, DELIVERY_KEY),
    "deciding_runs": Table(_RUN_SCHEMA, DELIVERY_KEY),
    "unreported_forms": Table("form_id string", ("form_id",)),
    "push_receipts": Table(
        "request_id bigint, form_id string, client_schema string, outcome string, http_status int, "
        "record_count bigint",
        ("request_id",),
    ),
    "raw_archive": Table(
        "source string, source_id bigint, client string, form_id string, arrived_at timestamp, payload binary, "
        "client_folder string, form_folder string, month string",
        (*DELIVERY_KEY, "form_id", "arrived_at"),
        partition_by=("client_folder", "form_folder", "month"),
    ),
    "dead_letters": Table(
        "source string, source_id bigint, form_id string, client_schema string, reason string, status string, "
        "received_at timestamp, error string, payload binary, retry_count int, retried_at timestamp",
        DELIVERY_KEY,
    ),
    "audit_log": Table(
        "action string, source_id bigint, schema_name string, created_at timestamp, detail string, source string",
        ("action", *DELIVERY_KEY),
    ),
    "upload_files": Table(
        "file_id bigint, file_name string, table_name string, status string, error string, row_count bigint, "
        "column_names array<string>",
        ("file_id",),
    ),
    "failed_uploads": Table(
        "file_id bigint, file_name string, landed_at timestamp, error string, content binary",
        ("file_id",),
    ),
    "rejected_files": Table(
        "kind string, file_id bigint, file_name string, row_no int, reason string",
        ("kind", "file_id"),
    ),
    "frame_files": Table(
        "file_id bigint, status string, rows_loaded bigint", ("file_id",)
    ),
    # Streaming monitors
    "status_history": Table(
        "form_id string, submission_uuid string, arrived_at timestamp, source string, source_id bigint, "
        "position int, submission_date date, review_status string",
        (*DELIVERY_KEY, "position"),
    ),
    "daily_status": Table(
        "form_id string, submission_date date, total_submissions bigint, approved_submissions bigint, "
        "rejected_submissions bigint, pending_or_unknown_submissions bigint",
        ("form_id", "submission_date"),
    ),
    "phone_sightings": Table(
        "form_id string, phone string, submission_day date, submission_uuid string, updated_at timestamp",
        ("form_id", "phone", "submission_day", "submission_uuid"),
    ),
    "phone_alerts": Table(
        "form_id string, phone string, submission_day date, submission_count bigint, first_uuid string, "
        "alerted_at timestamp",
        ("form_id", "phone", "submission_day"),
    ),
}
