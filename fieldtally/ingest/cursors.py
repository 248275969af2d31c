"""Per-form sync state: the download cursor and last run status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.ingest.feeds import ACCEPTED, DELIVERY_ORDER
from fieldtally.operators.merge import get_latest_rows, replace_rows
from fieldtally.sources.schemas import DELIVERY_KEY


def advance_sync_state(sync_state: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Update the sync state from the delivery log, adding `runs`, `failed_runs` and `skipped_elements` counts.

    Every run updates the status, but only runs that returned records advance the cursor. The cursor is set to the
    run's start time so that records submitted during a slow load are not skipped.
    """
    sort_key = F.struct(*DELIVERY_ORDER)
    status = (
        F.when(F.col("outcome") != ACCEPTED, "failed")
        .when(F.col("record_count") == 0, "success_no_data")
        .otherwise("success")
    )
    run_stats = delivery_log.groupBy("form_id").agg(
        F.max(F.when(status == "success", F.col("arrived_at"))).alias("cursor"),
        F.max_by(status, sort_key).alias("status"),
        F.max("arrived_at").alias("attempted_at"),
        F.count("*").alias("runs"),
        F.count_if(status == "failed").alias("failed_runs"),
        F.sum("skipped_elements").alias("skipped_elements"),
    )
    return sync_state.join(run_stats, "form_id", "full").select(
        "form_id",
        F.coalesce("cursor", "last_successful_sync").alias("last_successful_sync"),
        F.coalesce("status", "last_run_status").alias("last_run_status"),
        F.coalesce("attempted_at", "updated_at").alias("updated_at"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("runs", "failed_runs", "skipped_elements")
        ),
    )


def latest_sync_runs(existing_runs: DataFrame, new_runs: DataFrame) -> DataFrame:
    """Merge existing and new runs, keeping each form's latest run with records and its latest run without.

    These two runs give the same cursor and status as the form's full log. A retry replaces the failed attempt.
    """
    all_runs = replace_rows(existing_runs, new_runs, DELIVERY_KEY).withColumn(
        "has_records", F.col("record_count") > 0
    )
    return get_latest_rows(all_runs, ["form_id", "has_records"], DELIVERY_ORDER).drop(
        "has_records"
    )
