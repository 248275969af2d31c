"""Metrics for the cards on the executive, flag, field team and project dashboards."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import percent, rounded_mean, total
from fieldtally.functions.times import to_utc_date
from fieldtally.ingest.quotas import DEFAULT_WAVE
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.reshape import (
    GRAIN_COLUMNS,
    explode_grains,
    date_spine,
    cross_join_totals,
    union_by_name,
    top_n_rows,
    unpivot,
)
from fieldtally.quality.scores import MAX_SCORE
from fieldtally.reports import measures
from fieldtally.reports.health import WEEK
from fieldtally.reports.progress import STATUS_COUNT_COLUMNS, states_behind_quota
from fieldtally.session import materialize

NO_SUBMISSIONS = "No submissions yet"
NO_DUPLICATES = "No duplicates found"
NO_FLAGS = "No QC flags"

# Grouping columns for each card on the flag dashboard.
FLAG_CARD_GROUPINGS = {
    "total": (),
    "severity": ("severity",),
    "form": ("form_id", "severity"),
    "day": ("flag_date", "severity"),
    "type": ("form_id", "flag_type", "severity"),
    "recent": ("form_id", "severity"),
}


def executive_kpis(overview: DataFrame, quota: DataFrame) -> DataFrame:
    """Compute the eight executive KPIs. The achievement rate only counts interviews in states that have a quota."""
    project_totals = overview.agg(
        total("total_submissions").alias("total_submissions"),
        F.count_if(F.col("total_submissions") > 0).alias("projects_with_data"),
        F.count_if(~F.col("executive_status").isin("healthy", "healthy_empty")).alias(
            "projects_needing_attention"
        ),
        total("total_qc_flags").alias("total_qc_flags"),
    )
    quota_totals = quota.agg(
        total("quota_target").alias("total_quota"),
        total("achieved_submissions").alias("achieved_submissions"),
        _quota_achievement_rate(),
        states_behind_quota(),
    )
    return cross_join_totals(project_totals, quota_totals)


def executive_breakdowns(
    overview: DataFrame,
    quota: DataFrame,
    daily: DataFrame,
    flag_summary: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return data points for the four executive dashboard charts, as `chart`, `label`, `series` and `value`."""
    recent_flags = flag_summary.filter(_is_recent(as_of))
    series_specs = [
        (
            "submissions_by_project",
            overview,
            "form_id",
            F.lit("submissions"),
            "total_submissions",
        ),
        ("quota_by_project", quota, "form_id", F.lit("target"), "quota_target"),
        (
            "quota_by_project",
            quota,
            "form_id",
            F.lit("achieved"),
            "achieved_submissions",
        ),
        ("recent_flags", recent_flags, "form_id", F.col("severity"), "flag_count"),
        (
            "daily_trend",
            daily,
            "submission_date",
            F.lit("submissions"),
            "total_submissions",
        ),
    ]
    group_cols = ("chart", "label", "series")
    points = union_by_name(
        report.select(
            F.lit(chart), F.col(label_col).cast("string"), series, value_col
        ).toDF(*group_cols, "value")
        for chart, report, label_col, series, value_col in series_specs
    )
    return points.groupBy(*group_cols).agg(total("value").alias("value"))


def portfolio_measures(
    projects: DataFrame, health: DataFrame, risks: DataFrame
) -> DataFrame:
    """Compute project, sync and risk measures by client and overall."""
    risks = risks.join(health.select("form_id", "client"), "form_id")
    return (
        measures.project_measures(
            explode_grains(projects, client="client"), GRAIN_COLUMNS
        )
        .join(
            measures.sync_measures(
                explode_grains(health, client="client"), GRAIN_COLUMNS
            ),
            list(GRAIN_COLUMNS),
        )
        .join(
            measures.risk_measures(
                explode_grains(risks, client="client"), GRAIN_COLUMNS
            ),
            list(GRAIN_COLUMNS),
        )
    )


def daily_portfolio_trend(daily: DataFrame, start: date, end: date) -> DataFrame:
    """Sum daily submissions across all projects, zero-filling missing dates from `start` (inclusive) to `end` (exclusive)."""
    calendar = date_spine(
        daily.sparkSession, start, end, name="submission_date"
    ).withColumn("in_period", F.lit(True))
    daily_totals = measures.daily_measures(daily, ["submission_date"]).join(
        calendar, "submission_date", "full"
    )
    return daily_totals.fillna(0).fillna(False)


def qc_overview(flag_summary: DataFrame, as_of: datetime) -> DataFrame:
    """Compute all flag dashboard cards in a single pass. Dimensions outside a card's grouping set are null.

    `affected_submissions` sums daily counts, so a submission is counted once per type, severity and day.
    """
    dimensions = ("form_id", "flag_date", "flag_type", "severity")

    def build_grouping_key(card: str) -> Column:
        dimension_cols = (
            F.when(F.lit(name in FLAG_CARD_GROUPINGS[card]), F.col(name)).alias(name)
            for name in dimensions
        )
        return F.struct(F.lit(card).alias("card"), *dimension_cols)

    card_rows = flag_summary.select(
        F.inline(F.array(*map(build_grouping_key, FLAG_CARD_GROUPINGS))),
        "flag_count",
        "affected_submissions",
        "rolling_7d_count",
        _is_recent(as_of).alias("is_recent"),
    )
    empty_total = flag_summary.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("card")
    )
    return (
        union_by_name(
            [
                card_rows.filter((F.col("card") != "recent") | F.col("is_recent")),
                empty_total,
            ]
        )
        .groupBy("card", *dimensions)
        .agg(
            total("flag_count").alias("flags"),
            total("affected_submissions").alias("affected_submissions"),
            F.zeroifnull(F.max("rolling_7d_count")).alias("max_rolling_7d_count"),
        )
    )


def field_team_summary(scorecard: DataFrame) -> DataFrame:
    """Summarise field team size, workload and mean quality, per project and overall."""
    return (
        explode_grains(scorecard, project="form_id")
        .groupBy(*GRAIN_COLUMNS)
        .agg(
            F.count_distinct("enumerator_id").alias("enumerators"),
            F.sum("total_submissions").alias("total_submissions"),
            F.sum("total_flags").alias("total_flags"),
            rounded_mean(F.col("quality_score"), 2).alias("avg_quality_score"),
            rounded_mean(F.col("flag_rate"), 4).alias("avg_flag_rate"),
        )
    )


def top_enumerators(scorecard: DataFrame, limit: int = 25) -> DataFrame:
    """Return the highest-scoring enumerators across all projects, breaking ties by highest submission count."""
    order_by = [
        F.desc("quality_score"),
        F.desc("total_submissions"),
        "form_id",
        "enumerator_id",
    ]
    return top_n_rows(scorecard, order_by, limit)


def enumerators_needing_review(scorecard: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top flagged enumerators, ranked by critical flags, then high flags, then flag rate."""
    order_by = [
        F.desc("critical_flags"),
        F.desc("high_flags"),
        F.desc("flag_rate"),
        "form_id",
        "enumerator_id",
    ]
    return top_n_rows(scorecard.filter(F.col("total_flags") > 0), order_by, limit)


def score_distribution(scorecard: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Count enumerators per form and equal-width score bucket. The maximum score falls in an extra overflow bucket."""
    bucket = F.width_bucket(
        F.zeroifnull("quality_score"), F.lit(0), F.lit(MAX_SCORE), num_buckets
    ).cast("int")
    return scorecard.groupBy("form_id", bucket.alias("score_bucket")).agg(
        F.count("*").alias("enumerators")
    )


def project_kpis(
    overview: DataFrame, quota: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Compute the KPIs for each project's dashboard."""
    duplicate_counts = duplicates.groupBy("form_id").agg(
        F.sum("duplicate_count").alias("duplicate_count")
    )
    quota_totals = quota.groupBy("form_id").agg(
        F.sum("achieved_submissions").alias("achieved_submissions"),
        F.sum("quota_target").alias("quota_target"),
        _quota_achievement_rate(),
        F.sum("remaining_to_quota").alias("remaining_to_quota"),
        states_behind_quota(),
    )
    return (
        overview.select(
            "form_id", "total_submissions", "executive_status", "total_qc_flags"
        )
        .join(duplicate_counts, "form_id", "left")
        .join(quota_totals, "form_id", "left")
        .fillna(
            0,
            [
                "duplicate_count",
                *quota_totals.drop("form_id", "achievement_rate_pct").columns,
            ],
        )
    )


def project_detail_cards(
    forms: DataFrame,
    quota: DataFrame,
    achievements: DataFrame,
    daily: DataFrame,
    duplicates: DataFrame,
    scores: DataFrame,
    flag_summary: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build the seven detail charts for each project in `forms`, with a label and two values per row.

    Empty charts get a placeholder row so that the dashboard can explain why there is no data.
    """
    count_cols = ("total_submissions", "approved_submissions")
    states_with_quota = quota.filter("has_quota").select(
        "form_id", "state_name", "quota_target", "achieved_submissions"
    )
    cards = {
        "quota": (states_with_quota, "No quota loaded"),
        "state": (
            achievements.groupBy("form_id", "state_name").sum(*count_cols),
            NO_SUBMISSIONS,
        ),
        "interviewer": (
            achievements.groupBy("form_id", "interviewer").sum(*count_cols),
            NO_SUBMISSIONS,
        ),
        "daily": (
            daily.select(
                "form_id", F.col("submission_date").cast("string"), *count_cols
            ),
            to_utc_date(as_of).isoformat(),
        ),
        "duplicates": (
            duplicates.select(
                "form_id", "state_name", "submission_count", "duplicate_count"
            ),
            NO_DUPLICATES,
        ),
        "scorecard": (
            scores.select(
                "form_id", "enumerator_id", "total_submissions", "total_flags"
            ),
            NO_SUBMISSIONS,
        ),
        "flags": (
            flag_summary.select(
                "form_id", "flag_type", "flag_count", "affected_submissions"
            ),
            NO_FLAGS,
        ),
    }
    card_rows = union_by_name(
        chart.toDF("form_id", "label", "first_value", "second_value").withColumn(
            "card", F.lit(card)
        )
        for card, (chart, _) in cards.items()
    )
    placeholder_labels = F.create_map(
        *(F.lit(text) for card, (_, label) in cards.items() for text in (card, label))
    )
    placeholders = forms.select(
        "form_id", F.explode(placeholder_labels).alias("card", "label")
    )
    filled_rows = with_placeholders(
        card_rows, placeholders, ["form_id", "card"]
    ).fillna(0)
    return filled_rows.select(
        "form_id", "card", "label", "first_value", "second_value", "is_placeholder"
    )


def project_quota_table(forms: DataFrame, quota: DataFrame) -> DataFrame:
    """Build the quota table for each project's dashboard, including states without a quota."""
    count_cols = ["achieved_submissions", "approved_submissions"]
    progress_cols = ("achievement_rate_pct", "remaining_to_quota", "quota_status")
    quota_rows = quota.select(
        "form_id",
        "state_name",
        "wave_name",
        "quota_target",
        *count_cols,
        *progress_cols,
    )
    defaults = {
        "state_name": "No quota or submissions yet",
        "wave_name": DEFAULT_WAVE,
        "quota_status": "no_data",
    }
    placeholders = forms.select(
        "form_id", *(F.lit(value).alias(name) for name, value in defaults.items())
    )
    return with_placeholders(quota_rows, placeholders, ["form_id"]).fillna(
        0, count_cols
    )


def project_state_table(forms: DataFrame, regional: DataFrame) -> DataFrame:
    """Build the state performance table for each project's dashboard."""
    placeholders = forms.select("form_id", F.lit(NO_SUBMISSIONS).alias("state_name"))
    zero_fill_cols = [
        "total_submissions",
        "approved_submissions",
        "rejected_submissions",
        "rank_by_volume",
    ]
    state_rows = regional.drop("client_schema", "approval_band")
    return with_placeholders(state_rows, placeholders, ["form_id"]).fillna(
        0, zero_fill_cols
    )


def with_placeholders(
    df: DataFrame, placeholders: DataFrame, join_keys: list[str]
) -> DataFrame:
    """For each key in `placeholders`, return the matching rows of `df`, or else the placeholder, marked by `is_placeholder`."""
    matched_rows = materialize(
        join_lookup(df, placeholders.select(*join_keys), join_keys, "left_semi")
    )
    unmatched_placeholders = placeholders.join(
        matched_rows.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return union_by_name(
        [
            matched_rows.withColumn("is_placeholder", F.lit(False)),
            unmatched_placeholders.withColumn("is_placeholder", F.lit(True)),
        ]
    )


def status_mix(forms: DataFrame, daily: DataFrame) -> DataFrame:
    """Return three rows per project in `forms`, counting its dated submissions as approved, rejected or pending/unknown."""
    labels = ("approved", "rejected", "pending/unknown")
    status_totals = daily.groupBy("form_id").agg(
        *(
            F.sum(count_col).alias(label)
            for count_col, label in zip(STATUS_COUNT_COLUMNS, labels)
        )
    )
    projects = forms.select("form_id").join(status_totals, "form_id", "left").fillna(0)
    return unpivot(projects, ["form_id"], "status", "submissions", cast_to="long")


def _quota_achievement_rate() -> Column:
    achieved_with_quota = F.sum(
        F.when(F.col("has_quota"), F.col("achieved_submissions"))
    )
    return percent(achieved_with_quota, F.sum("quota_target")).alias(
        "achievement_rate_pct"
    )


def _is_recent(as_of: datetime) -> Column:
    return F.col("flag_date") >= F.lit(to_utc_date(as_of) - WEEK)
