"""Typed interview-level facts and their daily aggregates, covering all stored forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import as_number, percent, rounded_ratio
from fieldtally.functions.times import (
    MICROS_PER_MINUTE,
    as_time,
    micros_between,
    utc_day,
)
from fieldtally.operators.questions import QuestionResolver
from fieldtally.operators.reshape import with_computed_columns
from fieldtally.reports.harmonize import with_clean_status
from fieldtally.settings import FIELD_NAMES, FieldNames
from fieldtally.sources.schemas import SUBMISSION_KEY

BRAND_SCORE_FIELDS = ("awareness_score", "preference_score")


def response_facts(
    submissions: DataFrame, names: FieldNames = FIELD_NAMES
) -> DataFrame:
    """Return review status, parsed timestamps and duration per interview. Clock errors can make durations negative."""
    questions = QuestionResolver(submissions)
    facts = with_clean_status(submissions).select(
        *SUBMISSION_KEY,
        "review_status",
        "review_status_clean",
        "is_approved",
        "is_rejected",
        "updated_at",
        questions[names.device].alias("device_id"),
        as_time(questions[names.received]).alias("submitted_at"),
        as_time(questions[names.completed]).alias("completed_at"),
        as_time(questions[names.started]).alias("started_at"),
        as_time(questions[names.ended]).alias("ended_at"),
    )
    return facts.withColumn(
        "survey_duration_minutes",
        micros_between("started_at", "ended_at") / MICROS_PER_MINUTE,
    )


def daily_response_stats(facts: DataFrame) -> DataFrame:
    """Return submission counts, rejection rate and mean interview duration per form and day."""
    duration_micros = micros_between("started_at", "ended_at").cast("decimal(20,0)")
    dated = with_computed_columns(
        facts, submission_date=utc_day("submitted_at"), micros=duration_micros
    ).dropna(subset="submission_date")
    duration_divisor = F.count("micros").cast("decimal(20,0)") * MICROS_PER_MINUTE
    return dated.groupBy("form_id", "submission_date").agg(
        F.count("*").alias("total_submissions"),
        F.count_if("is_approved").alias("approved_submissions"),
        F.count_if("is_rejected").alias("rejected_submissions"),
        percent(F.count_if("is_rejected"), F.count("*")).alias("rejection_rate_pct"),
        rounded_ratio(F.sum("micros"), duration_divisor, 2).alias(
            "avg_duration_minutes"
        ),
    )


def brand_tracker(
    submissions: DataFrame,
    score_fields: Sequence[str] = BRAND_SCORE_FIELDS,
    names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Return daily response counts, approval rate and mean scores for forms that contain any of `score_fields`."""
    questions = QuestionResolver(submissions)
    responses = with_clean_status(
        questions.with_layout(score_fields).filter(questions.asks_any(score_fields))
    )
    dated = with_computed_columns(
        responses, report_date=utc_day(as_time(questions[names.received]))
    ).dropna(subset="report_date")
    return dated.groupBy("form_id", "report_date").agg(
        F.count("*").alias("total_responses"),
        F.count_if("is_approved").alias("approved_responses"),
        percent(F.count_if("is_approved"), F.count("*")).alias("approval_rate_pct"),
        *(
            F.avg(as_number(questions[score])).alias(f"avg_{score}")
            for score in score_fields
        ),
    )
