"""Operational health reports: QC flag trends, data freshness and a per-project overview."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.numbers import percent, rounded_ratio
from fieldtally.functions.times import (
    MICROS_PER_MINUTE,
    timestamp_literal,
    micros_between,
    utc_day,
)
from fieldtally.ingest.registry import EXPECTED_INTERVAL_MINUTES, active_forms
from fieldtally.quality.flags import count_flags

WEEK = timedelta(days=7)


def qc_flag_summary(flags: DataFrame) -> DataFrame:
    """Count flags by form, type, severity and day, with two rolling totals per form and type.

    `rolling_7d_count` spans seven rows regardless of date, to match existing dashboard behaviour.
    `calendar_7d_count` spans seven calendar days. Both windows operate on one row per day and severity.
    """
    partition_cols = ["form_id", "client_schema", "flag_type"]
    daily_counts = flags.groupBy(
        *partition_cols, "severity", utc_day("flagged_at").alias("flag_date")
    ).agg(
        count_flags().alias("flag_count"),
        F.count_distinct("submission_uuid").alias("affected_submissions"),
    )
    frame_bounds = (1 - WEEK.days, 0)
    row_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.asc_nulls_last("flag_date"), "severity")
        .rowsBetween(*frame_bounds)
    )
    range_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.unix_date("flag_date"))
        .rangeBetween(*frame_bounds)
    )
    return daily_counts.withColumns(
        {
            "rolling_7d_count": F.sum("flag_count").over(row_window),
            "calendar_7d_count": F.when(
                F.col("flag_date").isNotNull(), F.sum("flag_count").over(range_window)
            ),
        }
    )


def last_run_failed() -> Column:
    """Check whether a form's latest sync failed."""
    return F.col("last_run_status").eqNullSafe("failed")


def last_run_succeeded() -> Column:
    """Check whether a form's latest sync succeeded, with or without new data."""
    return F.col("last_run_status").isin("success", "success_no_data")


def never_synced() -> Column:
    """Check whether a form has never had a sync that returned data."""
    return F.col("last_successful_sync").isNull()


def sync_health(
    registry: DataFrame,
    sync_state: DataFrame,
    as_of: datetime,
    agreed_limits: bool = False,
) -> DataFrame:
    """Report data freshness per active form. The SLA is one day or, with `agreed_limits`, the form's registered limit.

    A run with no new data does not advance the sync cursor, but still confirms that the data is up to date.
    """
    default_max_lag = F.lit(EXPECTED_INTERVAL_MINUTES)
    max_lag = (
        F.coalesce("max_lag_minutes", default_max_lag)
        if agreed_limits
        else default_max_lag
    )
    forms = active_forms(registry).select(
        "form_id", "client", max_lag.alias("max_lag_minutes")
    )

    no_new_data = F.col("last_run_status") == "success_no_data"
    last_success_at = F.when(no_new_data, F.col("updated_at")).otherwise(
        F.col("last_successful_sync")
    )
    lag_micros = micros_between(last_success_at, timestamp_literal(as_of))
    is_sla_breached = lag_micros.isNull() | (
        lag_micros > F.col("max_lag_minutes").cast("long") * MICROS_PER_MINUTE
    )
    status = (
        F.when(last_run_failed(), "failed")
        .when(is_sla_breached, "stale")
        .when(last_run_succeeded(), "healthy")
        .otherwise("attention")
    )
    return forms.join(sync_state, "form_id", "left").select(
        "form_id",
        "client",
        "last_run_status",
        "last_successful_sync",
        F.col("updated_at").alias("last_attempted_at"),
        rounded_ratio(lag_micros, F.lit(MICROS_PER_MINUTE), 0)
        .cast("long")
        .alias("minutes_since_last_success"),
        "max_lag_minutes",
        is_sla_breached.alias("is_sla_breached"),
        status.alias("health_status"),
    )


def compute_form_counts(
    submission_counts: DataFrame, flags: DataFrame, as_of: datetime
) -> DataFrame:
    """Count flags per form and join them with `total_submissions` from `submission_counts`."""
    flag_counts = flags.groupBy("form_id").agg(
        *(count_expr.alias(name) for name, count_expr in _flag_counts(as_of).items())
    )
    return submission_counts.join(flag_counts, "form_id", "full")


def refresh_form_counts(
    overview: DataFrame, flags: DataFrame, as_of: datetime
) -> DataFrame:
    """Refresh the `compute_form_counts` output for forms unchanged since a stored overview, reading only the last week's flags."""
    recent_counts = (
        flags.filter(_is_recent(as_of))
        .groupBy("form_id")
        .agg(count_flags().alias("qc_flags_last_7d"))
    )
    stored_counts = overview.select(
        "form_id", "total_submissions", *_flag_counts(as_of)
    ).drop("qc_flags_last_7d")
    return stored_counts.join(recent_counts, "form_id", "left")


def executive_overview(
    health: DataFrame, form_counts: DataFrame, versions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per form in `health` with its volume, freshness, flags, schema versions and overall status."""
    flag_count_cols = list(_flag_counts(as_of))
    schema_stats = versions.groupBy("form_id").agg(
        F.count("*").alias("schema_version_count"),
        F.max("detected_at").alias("schema_last_seen_at"),
    )

    synced_within_sla = last_run_succeeded() & ~F.col("is_sla_breached")
    status = (
        F.when(synced_within_sla & (F.col("total_submissions") == 0), "healthy_empty")
        .when(synced_within_sla, "healthy")
        .when(last_run_failed(), "failed")
        .when(never_synced(), "not_synced")
        .otherwise("attention")
    )
    return (
        health.join(form_counts, "form_id", "left")
        .join(schema_stats, "form_id", "left")
        .fillna(0, ["total_submissions", *flag_count_cols, "schema_version_count"])
        .select(
            "form_id",
            "client",
            "total_submissions",
            "last_run_status",
            "last_successful_sync",
            "minutes_since_last_success",
            "max_lag_minutes",
            "is_sla_breached",
            *flag_count_cols,
            percent(F.col("flagged_submissions"), F.col("total_submissions")).alias(
                "flagged_submission_rate_pct"
            ),
            "schema_version_count",
            "schema_last_seen_at",
            status.alias("executive_status"),
        )
    )


def _flag_counts(as_of: datetime) -> dict[str, Column]:
    return {
        "total_qc_flags": count_flags(),
        "critical_qc_flags": count_flags(F.col("severity") == "critical"),
        "high_qc_flags": count_flags(F.col("severity") == "high"),
        "qc_flags_last_7d": count_flags(_is_recent(as_of)),
        "flagged_submissions": F.count_distinct("submission_uuid"),
    }


def _is_recent(as_of: datetime) -> Column:
    return F.col("flagged_at") >= timestamp_literal(as_of - WEEK)
