"""Star schema for dashboards: three dimension tables, the fact tables that reference them, and two summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import percent, rounded_mean, safe_add, total
from fieldtally.functions.text import mask, title_case
from fieldtally.functions.times import timestamp_literal
from fieldtally.operators.merge import get_earliest_rows
from fieldtally.operators.questions import QuestionResolver
from fieldtally.operators.reshape import cross_join_totals
from fieldtally.reports import bands
from fieldtally.reports.health import last_run_failed, last_run_succeeded, never_synced
from fieldtally.reports.progress import STATUS_COUNT_COLUMNS, states_behind_quota
from fieldtally.settings import FIELD_NAMES, UNKNOWN, FieldNames

# State keys that represent missing data on a dashboard.
PLACEHOLDER_STATES = ("unknown", "no quota loaded", "no quota or submissions yet")
UNKNOWN_ENUMERATOR = "Unknown Enumerator"


def with_dimension_keys(report: DataFrame) -> DataFrame:
    """Convert a report to a fact table by adding `project_name` and, if it has `state_name`, `state_key`."""
    keys = [title_case(F.translate("form_id", "_", " ")).alias("project_name")]
    if "state_name" in report.columns:
        keys.append(F.lower(_normalize_state_name()).alias("state_key"))
    return report.select("form_id", *keys, *report.drop("form_id").columns)


def dim_project(overview: DataFrame) -> DataFrame:
    """Extend the executive overview with each project's display name and its data, sync and dashboard status."""
    has_data = F.col("total_submissions") > 0
    is_sla_breached = F.col("is_sla_breached")
    sync_status = (
        F.when(last_run_failed() & has_data, "loaded_last_sync_failed")
        .when(last_run_failed(), "failed")
        .when(never_synced(), "not_synced")
        .when(is_sla_breached, "stale")
        .when(last_run_succeeded(), "healthy")
        .otherwise("attention")
    )
    status_with_data = (
        F.when(last_run_failed(), "loaded - sync needs attention")
        .when(is_sla_breached, "loaded - stale sync")
        .otherwise("loaded - healthy")
    )
    status_without_data = (
        F.when(last_run_failed(), "no data - sync failed")
        .when(never_synced(), "no data - not synced")
        .otherwise("no data")
    )
    return with_dimension_keys(overview).withColumns(
        {
            "data_status": F.when(has_data, "loaded").otherwise("empty"),
            "sync_status": sync_status,
            "dashboard_status": F.when(has_data, status_with_data).otherwise(
                status_without_data
            ),
        }
    )


def dim_state(quota: DataFrame) -> DataFrame:
    """Deduplicate quota and reported state names in `quota_vs_achievement` to one key and display name per state."""
    state_names = quota.select(
        F.explode(F.array_compact(F.array("state_name", "reported_state"))).alias(
            "state_name"
        )
    )
    return (
        state_names.groupBy(F.lower(_normalize_state_name()).alias("state_key"))
        .agg(F.min(title_case(_normalize_state_name())).alias("state_name"))
        .withColumn("is_real_state", ~F.col("state_key").isin(*PLACEHOLDER_STATES))
    )


def dim_enumerator(
    submissions: DataFrame, names: FieldNames = FIELD_NAMES
) -> DataFrame:
    """Return the most frequent name per form and device or user key, preferring known names over missing ones."""
    questions = QuestionResolver(submissions)
    key_columns = ["form_id", "enumerator_key"]
    name_counts = submissions.groupBy(
        "form_id",
        F.coalesce(questions.first_answered(names.enumerator), F.lit(UNKNOWN)).alias(
            "enumerator_key"
        ),
        F.coalesce(
            questions.first_answered(names.enumerator_name), F.lit(UNKNOWN)
        ).alias("enumerator_name"),
    ).agg(F.count("*").alias("submission_count"))
    order_by = [
        F.col("enumerator_name") == UNKNOWN,
        -F.col("submission_count"),
        "enumerator_name",
    ]
    return with_dimension_keys(get_earliest_rows(name_counts, key_columns, order_by))


def fact_enumerator_scorecard(
    scorecard: DataFrame, enumerators: DataFrame
) -> DataFrame:
    """Enrich the scorecard with names from `dim_enumerator` and a quality band for each score."""
    name_lookup = enumerators.filter(F.col("enumerator_name") != UNKNOWN).select(
        "form_id", F.col("enumerator_key").alias("enumerator_id"), "enumerator_name"
    )
    enriched = scorecard.join(name_lookup, ["form_id", "enumerator_id"], "left").fillna(
        UNKNOWN_ENUMERATOR, "enumerator_name"
    )
    return with_dimension_keys(enriched).withColumn(
        "quality_band", bands.quality_band(F.col("quality_score"))
    )


def fact_duplicates(duplicates: DataFrame, full_mask_max_length: int = 4) -> DataFrame:
    """Return duplicate respondents with a severity, masking identifiers to keep phone numbers out of dashboards."""
    return with_dimension_keys(duplicates).select(
        "form_id",
        "project_name",
        "state_key",
        "state_name",
        mask("respondent", full_mask_max_length).alias("respondent_reference"),
        "enumerator_names",
        "enumerator_count",
        "submission_count",
        "duplicate_count",
        bands.assign_band(F.col("duplicate_count"), bands.DUPLICATE_SEVERITIES).alias(
            "duplicate_severity"
        ),
    )


def project_risk_summary(
    projects: DataFrame,
    quota: DataFrame,
    duplicates: DataFrame,
    scores: DataFrame,
    approval: DataFrame,
    health: DataFrame,
) -> DataFrame:
    """Roll up the facts to one row per project in `dim_project`, with a risk score from 0 to 100 and a risk band."""
    rollups = [
        quota.groupBy("form_id").agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "quota_target",
                    "achieved_submissions",
                    "remaining_to_quota",
                )
            ),
            states_behind_quota(),
        ),
        duplicates.groupBy("form_id").agg(
            F.sum("duplicate_count").alias("duplicate_count"),
            F.count_distinct("respondent_reference").alias("duplicated_respondents"),
        ),
        scores.groupBy("form_id").agg(
            F.count("*").alias("enumerator_count"),
            rounded_mean(F.col("quality_score"), 2).alias("avg_quality_score"),
            F.count_if(bands.needs_review("quality_score")).alias(
                "enumerators_needing_review"
            ),
        ),
        approval.groupBy("form_id").agg(
            F.count("*").alias("states_with_submissions"),
            rounded_mean(F.col("approval_rate_pct"), 2).alias(
                "avg_state_approval_rate"
            ),
            F.count_if(bands.needs_review("approval_rate_pct")).alias(
                "states_needing_review"
            ),
        ),
    ]
    summary = projects.select(
        "form_id",
        "project_name",
        "total_submissions",
        "data_status",
        "sync_status",
        "dashboard_status",
        "total_qc_flags",
        "critical_qc_flags",
        "high_qc_flags",
        "flagged_submission_rate_pct",
    ).join(
        health.select("form_id", "health_status", "is_sla_breached"), "form_id", "left"
    )
    for rollup in rollups:
        count_columns = [
            name for name, data_type in rollup.dtypes if data_type == "bigint"
        ]
        summary = summary.join(rollup, "form_id", "left").fillna(0, count_columns)
    return summary.withColumn("operational_risk_score", _risk_score()).withColumn(
        "operational_risk_band",
        bands.assign_band(F.col("operational_risk_score"), bands.RISK_BANDS),
    )


def kpi_snapshot(
    quota: DataFrame, risk_summary: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a single row of portfolio totals. The achievement rate includes interviews in states without a quota."""
    project = F.col("project_name")
    quota_totals = quota.agg(
        total("quota_target").alias("total_quota"),
        *(
            total(name).alias(name)
            for name in ("achieved_submissions", *STATUS_COUNT_COLUMNS)
        ),
        percent(F.sum("achieved_submissions"), F.sum("quota_target")).alias(
            "achievement_rate_pct"
        ),
        total("remaining_to_quota").alias("remaining_to_quota"),
        states_behind_quota(),
    )
    project_totals = risk_summary.agg(
        F.count_distinct(project).alias("active_projects"),
        F.count_distinct(F.when(F.col("total_submissions") > 0, project)).alias(
            "loaded_projects"
        ),
        *(
            total(name).alias(name)
            for name in ("total_qc_flags", "critical_qc_flags", "high_qc_flags")
        ),
        total("duplicate_count").alias("duplicate_count"),
        *(
            total(name).alias(name)
            for name in ("enumerators_needing_review", "states_needing_review")
        ),
        F.zeroifnull(F.max("operational_risk_score")).alias("max_project_risk_score"),
        F.count_if(bands.is_high_risk("operational_risk_band")).alias(
            "high_risk_projects"
        ),
    )
    return cross_join_totals(quota_totals, project_totals).select(
        timestamp_literal(as_of).alias("snapshot_at"), "*"
    )


def _risk_score() -> Column:
    """Sum the points for each risk factor that applies to a project. The maximum score is 100."""
    sync_status = F.col("sync_status")
    return safe_add(
        F.when(F.col("is_sla_breached"), 25),
        F.when(sync_status.isin("failed", "loaded_last_sync_failed"), 20).when(
            sync_status == "stale", 10
        ),
        F.when(F.col("critical_qc_flags") > 0, 20).when(F.col("high_qc_flags") > 0, 10),
        F.when(F.col("states_behind_quota") > 0, 15),
        F.when(F.col("duplicate_count") > 0, 10),
        F.when(F.col("enumerators_needing_review") > 0, 10),
    )


def _normalize_state_name() -> Column:
    return F.regexp_replace(F.trim("state_name"), r"\s+", " ")
