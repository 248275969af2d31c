"""Queries for the reporting tables, the star schema and the jobs that write them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldtally.plans import nightly, publish
from fieldtally.plans.reports import build_reports, check_report_keys
from fieldtally.plans.views import create_form_views
from fieldtally.queries.snapshot import get_report_time, reports
from fieldtally.reports import respondents
from fieldtally.session import run_concurrently
from fieldtally.sources.warehouse import Warehouse


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pull batches, run quality control, rebuild the reports and return a run summary per active form."""
    warehouse = Warehouse.scratch(spark, data_dir)
    baseline = nightly.stock(warehouse)
    nightly.run_night(warehouse, warehouse.read("pull_batches"), get_report_time(spark))
    return nightly.run_summary(warehouse, baseline, get_report_time(spark))


def report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the form views, write and test all reports, and return each report's row count and key violations."""
    warehouse = Warehouse.scratch(spark, data_dir)
    build_task = partial(build_reports, warehouse, get_report_time(spark))
    run_concurrently(
        spark, {"reports": build_task, "views": partial(create_form_views, warehouse)}
    )
    return check_report_keys(warehouse)


def star_schema_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return row counts per table and project, marking projects with no dimension row."""
    return publish.count_rows_by_project(_build_published_warehouse(spark, data_dir))


def star_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return its table and column catalog for dashboard authors."""
    return _build_published_warehouse(spark, data_dir).read("catalog")


def harmonized_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions from all active forms, with form-specific question names mapped to a common schema."""
    return reports(spark, data_dir).harmonized


def response_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per interview with its review status, timestamps and duration."""
    return reports(spark, data_dir).response_facts


def daily_response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's daily volume, rejection rate and mean interview duration."""
    return reports(spark, data_dir).daily_response_stats


def brand_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily awareness and preference scores for forms with brand questions."""
    return reports(spark, data_dir).brand_tracker


def project_daily_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active form's daily submission counts by review status."""
    return reports(spark, data_dir).project_daily_submissions


def achievements_by_interviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submission totals per interviewer, form and state."""
    return reports(spark, data_dir).achievements_by_interviewer


def quota_vs_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's quota with its achieved interviews to show where a project is behind target."""
    return reports(spark, data_dir).quota_vs_achievement


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submission volume and approval rate per form and state."""
    return reports(spark, data_dir).regional_performance


def duplicate_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return respondents interviewed more than once per form and state, matched by phone with a fallback to name."""
    return reports(spark, data_dir).duplicate_respondents


def approx_respondent_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct respondent counts by project, by client and overall."""
    return respondents.approx_respondent_reach(reports(spark, data_dir).harmonized)


def qc_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged flag counts per form, type, severity and day, with weekly totals."""
    return reports(spark, data_dir).qc_flag_summary


def sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active form's data freshness and whether its daily sync is late or failing."""
    return reports(spark, data_dir).sync_health.drop("max_lag_minutes")


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per active form with volume, freshness, flag and schema version metrics."""
    return reports(spark, data_dir).executive_overview


def dim_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project dimension: display name, statuses and flag counts for each active project."""
    return reports(spark, data_dir).dim_project.select(
        "form_id",
        "project_name",
        "total_submissions",
        "data_status",
        "sync_status",
        "dashboard_status",
        "is_sla_breached",
        "total_qc_flags",
        "critical_qc_flags",
        "high_qc_flags",
        "flagged_submission_rate_pct",
    )


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state dimension: a canonical key and display name per state, so one slicer covers all spellings."""
    return reports(spark, data_dir).dim_state


def dim_enumerator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enumerator dimension: the preferred display name for each device or user key in a project."""
    return reports(spark, data_dir).dim_enumerator


def fact_state_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quota progress keyed by the project and state dimensions."""
    return reports(spark, data_dir).fact_state_quota


def fact_project_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily status counts keyed by the project dimension."""
    return reports(spark, data_dir).fact_project_daily


def fact_qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily flag counts keyed by the project dimension."""
    return reports(spark, data_dir).fact_qc_summary


def fact_regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state volumes and approval bands keyed by the project and state dimensions."""
    return reports(spark, data_dir).fact_regional_performance


def fact_sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data freshness metrics keyed by the project dimension."""
    return reports(spark, data_dir).fact_sync_health


def fact_enumerator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enumerator scores with display names and quality bands."""
    return reports(spark, data_dir).fact_enumerator_scorecard.select(
        "form_id",
        "project_name",
        "enumerator_id",
        "enumerator_name",
        "total_submissions",
        "total_flags",
        "quality_score",
        "flag_rate",
        "rank_in_form",
        "quality_band",
    )


def fact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate respondents and their severity, with PII masked for use in dashboards."""
    return reports(spark, data_dir).fact_duplicates


def project_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's risk score with the underlying quota, duplicate, quality and freshness metrics."""
    return reports(spark, data_dir, shared=True).project_risk_summary.select(
        "form_id",
        "project_name",
        "sync_status",
        "quota_target",
        "achieved_submissions",
        "remaining_to_quota",
        "states_behind_quota",
        "duplicate_count",
        "duplicated_respondents",
        "avg_quality_score",
        "enumerators_needing_review",
        "avg_state_approval_rate",
        "states_needing_review",
        "is_sla_breached",
        "operational_risk_score",
        "operational_risk_band",
    )


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio-wide KPIs as a single row."""
    return reports(spark, data_dir, shared=True).kpi_snapshot


def _build_published_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir)
    publish.publish_star_schema(warehouse, get_report_time(spark))
    return warehouse
