"""Queries for dashboard measures and cards."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fieldtally.functions.times import to_utc_date
from fieldtally.operators.reshape import GRAIN_COLUMNS, explode_grains
from fieldtally.queries.snapshot import reports
from fieldtally.reports import dashboards, measures, project_tables, star

TREND_PERIOD = timedelta(days=90)

_SCORECARD_LEADING_COLUMNS = (
    "place",
    "form_id",
    "enumerator_id",
    "total_submissions",
    "total_flags",
)
_SCORECARD_TRAILING_COLUMNS = ("flag_rate", "quality_score", "rank_in_form")


def quota_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quota targets, achievements and rates by project, by state and overall."""
    return measures.quota_measures(
        _explode_project_state_grains(reports(spark, data_dir).fact_state_quota),
        GRAIN_COLUMNS,
    )


def quota_gap_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by interviews remaining to quota, to help allocate field teams."""
    return measures.quota_gap_rank(reports(spark, data_dir).quota_vs_achievement)


def portfolio_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate project, flag, freshness and risk measures by client and overall."""
    model = reports(spark, data_dir, shared=True)
    return dashboards.portfolio_measures(
        model.dim_project, model.sync_health, model.project_risk_summary
    )


def daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dated, approved and rejected submissions by project, by client and overall."""
    daily_counts = reports(spark, data_dir).project_daily_submissions
    return measures.daily_measures(
        explode_grains(daily_counts, project="form_id", client="client_schema"),
        GRAIN_COLUMNS,
    )


def daily_portfolio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily submission counts across all projects, zero-filling missing dates in the last 90 days."""
    model = reports(spark, data_dir)
    today = to_utc_date(model.as_of)
    return dashboards.daily_portfolio_trend(
        model.project_daily_submissions, today - TREND_PERIOD, today
    )


def duplicate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate duplicate interviews by project, by state and overall."""
    return measures.duplicate_measures(
        _explode_project_state_grains(reports(spark, data_dir).fact_duplicates),
        GRAIN_COLUMNS,
    )


def enumerator_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate enumerator headcount and quality measures by project, by quality band and overall."""
    model = reports(spark, data_dir)
    scorecard = star.fact_enumerator_scorecard(
        model.enumerator_scores, model.dim_enumerator
    )
    return measures.enumerator_measures(
        explode_grains(scorecard, project="form_id", band="quality_band"), GRAIN_COLUMNS
    )


def regional_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate state coverage and performance measures by project, by state and overall."""
    state_approval = star.with_dimension_keys(reports(spark, data_dir).state_approval)
    return measures.regional_measures(
        _explode_project_state_grains(state_approval), GRAIN_COLUMNS
    )


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive dashboard KPIs as a single row."""
    model = reports(spark, data_dir)
    return dashboards.executive_kpis(
        model.executive_overview, model.quota_vs_achievement
    )


def executive_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return executive dashboard chart data: volume and quota by project, last week's flags and the daily trend."""
    model = reports(spark, data_dir)
    return dashboards.executive_breakdowns(
        model.executive_overview,
        model.quota_vs_achievement,
        model.project_daily_submissions,
        model.qc_flag_summary,
        model.as_of,
    )


def qc_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the QC dashboard's flag total and breakdowns by severity, form, day, type and for the last week."""
    model = reports(spark, data_dir)
    return dashboards.qc_overview(model.qc_flag_summary, model.as_of)


def field_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field team headcount, workload and mean quality score, per project and overall."""
    return dashboards.field_team_summary(reports(spark, data_dir).enumerator_scores)


def top_enumerators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 highest-scoring enumerators."""
    top_ranked = dashboards.top_enumerators(
        reports(spark, data_dir).enumerator_scorecard
    )
    return top_ranked.select(*_SCORECARD_LEADING_COLUMNS, *_SCORECARD_TRAILING_COLUMNS)


def enumerators_needing_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 enumerators whose flags have the highest priority for supervisor review."""
    review_queue = dashboards.enumerators_needing_review(
        reports(spark, data_dir).enumerator_scorecard
    )
    return review_queue.select(
        *_SCORECARD_LEADING_COLUMNS,
        "critical_flags",
        "high_flags",
        *_SCORECARD_TRAILING_COLUMNS,
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of enumerator scores for each project."""
    return dashboards.score_distribution(reports(spark, data_dir).enumerator_scores)


def project_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each project dashboard."""
    model = reports(spark, data_dir)
    return dashboards.project_kpis(
        model.executive_overview,
        model.quota_vs_achievement,
        model.duplicate_respondents,
    )


def project_detail_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project dashboard's detail chart data, with a placeholder for each empty chart."""
    model = reports(spark, data_dir)
    return dashboards.project_detail_cards(
        model.forms,
        model.quota_vs_achievement,
        model.achievements_by_interviewer,
        model.project_daily_submissions,
        model.duplicate_respondents,
        model.enumerator_scores,
        model.qc_flag_summary,
        model.as_of,
    )


def project_quota_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project dashboard's quota table, or a placeholder if it has no rows."""
    model = reports(spark, data_dir)
    return dashboards.project_quota_table(model.forms, model.quota_vs_achievement)


def project_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project dashboard's state performance table, or a placeholder if it has no submissions."""
    model = reports(spark, data_dir)
    return dashboards.project_state_table(model.forms, model.regional_performance)


def project_interviewer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project dashboard's interview counts per interviewer, or a placeholder if it has no submissions."""
    model = reports(spark, data_dir)
    return project_tables.interviewer_table(
        model.forms, model.achievements_by_interviewer
    )


def project_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project dashboard's daily totals, or a placeholder if it has no dated submissions."""
    model = reports(spark, data_dir)
    return project_tables.daily_table(
        model.forms, model.project_daily_submissions, model.as_of
    )


def project_duplicates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project dashboard's duplicate respondents, or a placeholder if it has none."""
    model = reports(spark, data_dir)
    return project_tables.duplicates_table(model.forms, model.duplicate_respondents)


def project_scorecard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project dashboard's enumerator scorecard, or a placeholder if it has no enumerators."""
    model = reports(spark, data_dir)
    return project_tables.scorecard_table(model.forms, model.enumerator_scorecard)


def project_flags_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project dashboard's flags by day, type and severity, or a placeholder if it has none."""
    model = reports(spark, data_dir)
    return project_tables.flags_table(model.forms, model.qc_flag_summary, model.as_of)


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's breakdown of approved, rejected and pending submissions."""
    model = reports(spark, data_dir)
    return dashboards.status_mix(model.forms, model.project_daily_submissions)


def _explode_project_state_grains(fact: DataFrame) -> DataFrame:
    return explode_grains(fact, project="form_id", state="state_key")
