"""Fieldwork progress reports by day, interviewer and state, and against quota targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import percent
from fieldtally.functions.text import empty_to_null, title_case
from fieldtally.ingest.quotas import DEFAULT_WAVE
from fieldtally.operators.ordering import with_rank
from fieldtally.operators.reshape import with_computed_columns
from fieldtally.reports.bands import quality_band

ON_TRACK_PERCENT = 80
STATUS_COUNT_COLUMNS = (
    "approved_submissions",
    "rejected_submissions",
    "pending_or_unknown_submissions",
)

_PROJECT_KEY = ("form_id", "client_schema")


def status_counts(weight: Column | int = 1) -> list[Column]:
    """Return aggregates for total submissions and counts by normalized `review_status`, weighted by `weight`."""
    approved, rejected = (
        F.col("review_status").eqNullSafe(status) for status in ("approved", "rejected")
    )
    conditions = {
        "total_submissions": F.lit(True),
        **dict(zip(STATUS_COUNT_COLUMNS, (approved, rejected, ~approved & ~rejected))),
    }
    return [
        F.sum(F.when(condition, weight).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]


def project_daily_submissions(harmonized: DataFrame) -> DataFrame:
    """Return status counts per form and day, excluding submissions without a date."""
    dated = with_computed_columns(
        harmonized, submission_date=F.col("submission_date")
    ).dropna(subset="submission_date")
    return dated.groupBy(*_PROJECT_KEY, "submission_date").agg(*status_counts())


def achievements_by_interviewer(harmonized: DataFrame) -> DataFrame:
    """Return status counts, missing-value counts and the submission date range per form, state and interviewer."""
    return harmonized.groupBy(*_PROJECT_KEY, "state_name", "interviewer").agg(
        *status_counts(),
        F.count_if("state_missing").alias("missing_state_count"),
        F.count_if("interviewer_missing").alias("missing_interviewer_count"),
        *_date_range(),
    )


def state_totals(harmonized: DataFrame, merge_spellings: bool = False) -> DataFrame:
    """Return status counts and the submission date range per form and state.

    Unless `merge_spellings` is set, case variants of a state get separate rows, each compared with the full quota.
    """
    if merge_spellings:
        harmonized = harmonized.withColumn("state_name", title_case("state_name"))
    return harmonized.groupBy(*_PROJECT_KEY, "state_name").agg(
        *status_counts(), *_date_range()
    )


def quota_vs_achievement(totals: DataFrame, quotas: DataFrame) -> DataFrame:
    """Compare active quotas with `state_totals` using a full outer join that matches states case-insensitively.

    Submissions do not record their wave, so every wave of a state is measured against all of its interviews.
    """
    state_join_key = F.lower(F.trim("state_name")).alias("state_match")
    targets = quotas.filter("active").select(
        *_PROJECT_KEY,
        state_join_key,
        "state_name",
        "wave_name",
        F.col("quota_target").cast("long"),
        "notes",
    )
    reported = totals.select("*", state_join_key).withColumnRenamed(
        "state_name", "reported_state"
    )

    target = F.col("quota_target")
    achieved = F.zeroifnull("total_submissions")
    status = (
        F.when(target.isNull(), "no_quota")
        .when(achieved == 0, "not_started")
        .when(achieved >= target, "met")
        .when(achieved * 100 >= target * ON_TRACK_PERCENT, "on_track")
        .otherwise("behind")
    )
    return targets.join(reported, [*_PROJECT_KEY, "state_match"], "full").select(
        *_PROJECT_KEY,
        F.coalesce("state_name", "reported_state").alias("state_name"),
        F.coalesce("wave_name", F.lit(DEFAULT_WAVE)).alias("wave_name"),
        "reported_state",
        target,
        achieved.alias("achieved_submissions"),
        *(F.zeroifnull(name).alias(name) for name in STATUS_COUNT_COLUMNS),
        percent(achieved, target).alias("achievement_rate_pct"),
        (target - F.least(achieved, target)).alias("remaining_to_quota"),
        status.alias("quota_status"),
        target.isNotNull().alias("has_quota"),
        F.col("reported_state").isNotNull().alias("has_achievement"),
        "first_submission_date",
        "latest_submission_date",
        empty_to_null("notes").alias("quota_notes"),
    )


def states_behind_quota() -> Column:
    """Return an aggregate that counts the `quota_vs_achievement` rows below their target."""
    return F.count_if(F.col("remaining_to_quota") > 0).alias("states_behind_quota")


def state_approval(totals: DataFrame) -> DataFrame:
    """Return review status counts and the approval rate for each state in `state_totals`."""
    approval_rate = percent(
        F.col("approved_submissions"), F.col("total_submissions")
    ).alias("approval_rate_pct")
    count_columns = (
        "total_submissions",
        "approved_submissions",
        "rejected_submissions",
    )
    return totals.select(*_PROJECT_KEY, "state_name", *count_columns, approval_rate)


def regional_performance(approval: DataFrame) -> DataFrame:
    """Extend `state_approval` with each state's rank by volume within its form and its approval band."""
    ranked = with_rank(approval, ["form_id"], "total_submissions", "rank_by_volume")
    return ranked.withColumn("approval_band", quality_band(F.col("approval_rate_pct")))


def _date_range() -> list[Column]:
    return [
        F.min("submission_date").alias("first_submission_date"),
        F.max("submission_date").alias("latest_submission_date"),
    ]
