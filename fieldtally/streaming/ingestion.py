"""Streaming ingestion of push requests, pull batches and uploaded files."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.ingest import feeds, uploads
from fieldtally.operators.merge import get_matching_rows
from fieldtally.operators.reshape import union_by_name
from fieldtally.plans import load
from fieldtally.plans.imports import load_uploads
from fieldtally.plans.nightly import check_and_report
from fieldtally.session import materialize
from fieldtally.settings import FIELD_NAMES, THRESHOLDS, FieldNames, Thresholds
from fieldtally.sources.landing import exports_to_batches
from fieldtally.sources.schemas import DELIVERY_KEY
from fieldtally.sources.submissions import collect_form_ids
from fieldtally.sources.warehouse import Warehouse
from fieldtally.streaming.runner import run_stream


def stream_push_intake(
    warehouse: Warehouse,
    requests_df: DataFrame,
    secret: str,
    trigger_interval: str | None = None,
) -> None:
    """Write a receipt for each push request, archive accepted requests and dead-letter malformed ones."""

    def process_batch(batch_df: DataFrame) -> None:
        registry_df = warehouse.read("registered_forms")
        deliveries_df = materialize(
            feeds.parse_push_deliveries(
                warehouse.unseen("push_receipts", batch_df), registry_df, secret
            )
        )
        warehouse.commit(
            warehouse.additions(
                push_receipts=feeds.push_receipts(
                    feeds.with_client(deliveries_df, registry_df)
                )
            ),
            load.archive_changes(warehouse, deliveries_df),
            load.dead_letter_changes(warehouse, deliveries_df),
        )

    run_stream(warehouse, "push_intake", requests_df, process_batch, trigger_interval)


def stream_push_load(
    warehouse: Warehouse,
    requests_df: DataFrame,
    secret: str,
    trigger_interval: str | None = None,
) -> None:
    """Load authenticated, valid push requests into the form tables, using the same logic as pull batches."""

    def process_batch(batch_df: DataFrame) -> None:
        load.load_deliveries(
            warehouse, load.get_new_push_deliveries(warehouse, batch_df, secret)
        )

    run_stream(warehouse, "push_load", requests_df, process_batch, trigger_interval)


def stream_pull_load(
    warehouse: Warehouse, exports_df: DataFrame, trigger_interval: str | None = None
) -> None:
    """Load files from `stream_exports` as they arrive. Unlike the batch load, this does not reread loaded files."""
    run_stream(
        warehouse,
        "pull_load",
        exports_df,
        lambda batch_df: load.sync_pulls(warehouse, exports_to_batches(batch_df)),
        trigger_interval,
    )


def stream_uploads(
    warehouse: Warehouse,
    files_df: DataFrame,
    extensions: Collection[str] = uploads.SUPPORTED_EXTENSIONS,
    trigger_interval: str | None = None,
) -> None:
    """Validate, archive, load and audit each file that arrives in the upload folder."""
    uploads_df = uploads.filter_upload_files(files_df, extensions)
    run_stream(
        warehouse,
        "uploads",
        uploads_df,
        lambda batch_df: load_uploads(warehouse, batch_df, extensions),
        trigger_interval,
    )


def stream_quality_control(
    warehouse: Warehouse,
    pull_batches_df: DataFrame,
    push_requests_df: DataFrame,
    secret: str,
    clock: Callable[[], datetime],
    thresholds: Thresholds = THRESHOLDS,
    field_names: FieldNames = FIELD_NAMES,
    trigger_interval: str | None = None,
) -> None:
    """Load each micro-batch of both feeds, then run quality checks and reports for the forms that received records.

    Every micro-batch refreshes the health status of all forms, so a failed or empty pull is visible immediately.
    """

    def load_and_check(batch_df: DataFrame) -> None:
        pull_df, push_df = (
            batch_df.dropna(subset=feed).select(f"{feed}.*")
            for feed in ("pull", "push")
        )
        deliveries_df = union_by_name(
            [
                load.get_new_pull_deliveries(warehouse, pull_df),
                load.get_new_push_deliveries(warehouse, push_df, secret),
            ]
        )
        load.load_deliveries(warehouse, deliveries_df)
        check_and_report(
            warehouse,
            clock(),
            _get_forms_with_records(warehouse, batch_df),
            thresholds,
            field_names,
        )

    combined_df = union_by_name(
        [
            pull_batches_df.select(F.struct("*").alias("pull")),
            push_requests_df.select(F.struct("*").alias("push")),
        ]
    )
    run_stream(
        warehouse, "quality_control", combined_df, load_and_check, trigger_interval
    )


def _get_forms_with_records(warehouse: Warehouse, batch_df: DataFrame) -> list[str]:
    """Return the IDs of the forms that received records in this micro-batch.

    Uses the delivery log, so records loaded by an earlier attempt are also counted.
    """
    source = F.when(F.col("pull").isNotNull(), "pull").otherwise("push").alias("source")
    keys_df = batch_df.select(
        source, F.coalesce("pull.batch_id", "push.request_id").alias("source_id")
    )
    loaded_df = get_matching_rows(
        warehouse.read("deliveries").filter(F.col("record_count") > 0),
        keys_df,
        DELIVERY_KEY,
    )
    return collect_form_ids(loaded_df)
