"""Streaming queries that process all available input and return the persisted results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.ingest.form_tables import with_answer_list
from fieldtally.ingest.uploads import DELIMITED_EXTENSIONS
from fieldtally.operators.merge import get_matching_rows
from fieldtally.plans.nightly import run_summary, stock
from fieldtally.queries.snapshot import get_report_time, get_push_secret
from fieldtally.sources.landing import stream_table
from fieldtally.sources.schemas import SUBMISSION_KEY
from fieldtally.sources.submissions import read_submissions
from fieldtally.sources.warehouse import Warehouse
from fieldtally.streaming import ingestion, monitors


def push_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive or quarantine each push request's body, and return its outcome and HTTP status."""
    warehouse = Warehouse.scratch(spark, data_dir)
    ingestion.stream_push_intake(
        warehouse,
        stream_table(spark, data_dir, "push_requests"),
        get_push_secret(spark),
    )
    return warehouse.read("push_receipts")


def push_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load push requests and return each written submission's stored state, with the number of requests that wrote it."""
    warehouse = Warehouse.scratch(spark, data_dir)
    ingestion.stream_push_load(
        warehouse,
        stream_table(spark, data_dir, "push_requests"),
        get_push_secret(spark),
    )
    written_submissions = get_matching_rows(
        read_submissions(warehouse), warehouse.read("record_writes"), SUBMISSION_KEY
    )
    write_counts = (
        warehouse.read("record_writes")
        .groupBy(*SUBMISSION_KEY)
        .agg(F.count_distinct("source_id").alias("writes"))
    )
    return with_answer_list(written_submissions).join(
        write_counts, list(SUBMISSION_KEY)
    )


def file_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV and TSV files from the upload directory, and return the validation result for every file."""
    warehouse = Warehouse.scratch(spark, data_dir)
    ingestion.stream_uploads(
        warehouse, stream_table(spark, data_dir, "landed_files"), DELIMITED_EXTENSIONS
    )
    return warehouse.read("upload_files")


def daily_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts by form, day and review status. Corrections reclassify a submission without double counting it."""
    warehouse = Warehouse.scratch(spark, data_dir)
    monitors.stream_daily_status(
        warehouse, stream_table(spark, data_dir, "pull_batches")
    )
    return warehouse.read("daily_status")


def duplicate_phone_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for valid phone numbers that appear in a second interview for the same form and day."""
    warehouse = Warehouse.scratch(spark, data_dir)
    monitors.stream_phone_alerts(
        warehouse, stream_table(spark, data_dir, "submissions")
    )
    return warehouse.read("phone_alerts")


def continuous_qc_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, QC and reporting for each micro-batch of both feeds, and summarise the changes per active form."""
    warehouse = Warehouse.scratch(spark, data_dir)
    baseline = stock(warehouse)
    batches, requests = (
        stream_table(spark, data_dir, feed)
        for feed in ("pull_batches", "push_requests")
    )
    ingestion.stream_quality_control(
        warehouse,
        batches,
        requests,
        get_push_secret(spark),
        clock=lambda: get_report_time(spark),
    )
    return run_summary(warehouse, baseline, get_report_time(spark))
