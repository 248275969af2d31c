"""Consistency audits of the stored tables. Audits list issues for a data manager to review and raise no flags."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import as_number
from fieldtally.functions.text import trim_to_null, named
from fieldtally.functions.times import as_time, to_utc_date
from fieldtally.ingest.form_tables import answer_columns
from fieldtally.ingest.registry import active_forms
from fieldtally.operators import validation
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.questions import QuestionResolver
from fieldtally.operators.reshape import union_by_name, unpivot
from fieldtally.operators.validation import ValidationRule
from fieldtally.quality.phones import PLACEHOLDER_PHONES
from fieldtally.session import materialize
from fieldtally.settings import FIELD_NAMES, FieldNames
from fieldtally.sources.schemas import OTHER_ANSWERS, SUBMISSION_KEY

ANSWER_RULES = (
    validation.accepted_range("age_range", "age", 18, 99, read=as_number),
    validation.accepted_range(
        "household_size_range", "household_size", 1, 30, read=as_number
    ),
    ValidationRule(
        "spend_within_income",
        "amount_spent",
        lambda spent: as_number(spent) <= as_number("income"),
    ),
    validation.not_accepted_values(
        "income_denied", "income", ["-99", "refused", "n/a"]
    ),
    validation.not_empty_string("name_not_empty", "int_name"),
)


def find_answer_rule_violations(
    submissions: DataFrame, rules: Sequence[ValidationRule] = ANSWER_RULES
) -> DataFrame:
    """Return one row per submission and violated rule, with the invalid answer."""
    return validation.find_violations(submissions, rules, SUBMISSION_KEY)


def check_column_completeness(
    submissions: DataFrame, min_fill_rate: float = 0.95
) -> DataFrame:
    """Return each form's answer columns that are empty, constant, or have a fill rate below `min_fill_rate`.

    A first pass finds candidate columns without shuffling the answers, using hashes to detect constants. Only the
    candidates' answers are then shuffled for the exact distinct count.
    """
    question_key = ["form_id", "column_name"]
    answers = submissions.select("form_id", *map(named, answer_columns(submissions)))
    unpivoted = unpivot(answers, ["form_id"], "column_name").dropna(subset="value")
    if OTHER_ANSWERS in submissions.columns:
        unpivoted = unpivoted.union(
            submissions.select("form_id", F.explode(OTHER_ANSWERS))
        )
    unpivoted = unpivoted.withColumn("value", trim_to_null("value"))

    value_hash = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    column_stats = unpivoted.groupBy(*question_key).agg(
        F.count("value").alias("filled_count"),
        F.min(value_hash).eqNullSafe(F.max(value_hash)).alias("looks_constant"),
    )
    fill_rate = F.col("filled_count") / F.col("row_count")
    row_counts = submissions.groupBy("form_id").agg(F.count("*").alias("row_count"))
    candidates = materialize(
        column_stats.join(row_counts, "form_id").filter(
            F.col("looks_constant") | (fill_rate < min_fill_rate)
        )
    )

    grouped = join_lookup(
        unpivoted, candidates.select(*question_key), question_key, "left_semi"
    ).groupBy(*question_key)
    return (
        candidates.join(
            grouped.agg(F.count_distinct("value").alias("distinct_count")), question_key
        )
        .select(
            *question_key,
            "row_count",
            "filled_count",
            "distinct_count",
            fill_rate.alias("filled_share"),
            (F.col("filled_count") == 0).alias("no_value"),
            (F.col("distinct_count") == 1).alias("is_constant"),
            (fill_rate < min_fill_rate).alias("is_sparse"),
        )
        .filter("no_value or is_constant or is_sparse")
    )


def detect_enumerator_habits(
    submissions: DataFrame,
    min_interviews: int = 5,
    min_phone_fill_rate: float = 0.9,
    names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Return enumerators with a suspicious pattern (`habit`) across at least `min_interviews` interviews in a form.

    The patterns are `never_located` (no latitude), `same_duration` (constant duration) and `few_phones` (too many
    missing or placeholder phones). For `same_duration`, only interviews with a duration count towards the minimum.
    """
    questions = QuestionResolver(submissions)
    group_key = ["form_id", "enumerator_id"]
    phone = F.lower(F.trim(questions.first_asked(names.phone)))
    interviews = materialize(
        questions.with_layout([*names.enumerator, names.latitude, *names.phone]).select(
            "form_id",
            questions.first_asked(names.enumerator).alias("enumerator_id"),
            questions.asks_any([names.latitude]).alias("asks_point"),
            questions.asks_any(names.phone).alias("asks_phone"),
            as_number(questions[names.latitude]).alias("latitude"),
            as_number(questions[names.duration]).alias("duration"),
            F.when(~phone.isin(*PLACEHOLDER_PHONES), phone).alias("phone"),
        )
    )
    habits = {
        "never_located": validation.at_least_one(
            interviews.filter("asks_point"), "latitude", group_key
        ),
        "same_duration": validation.not_constant(interviews, "duration", group_key),
        "few_phones": validation.not_null_proportion(
            interviews.filter("asks_phone"), "phone", min_phone_fill_rate, by=group_key
        ),
    }
    findings = union_by_name(
        enumerators.select(*group_key, F.lit(habit).alias("habit"))
        for habit, enumerators in habits.items()
    )
    interview_counts = interviews.groupBy(*group_key).agg(
        F.count("*").alias("interviews"), F.count("duration").alias("timed")
    )
    sample_size = F.when(F.col("habit") == "same_duration", F.col("timed")).otherwise(
        F.col("interviews")
    )
    return (
        findings.join(interview_counts, group_key)
        .filter(sample_size >= min_interviews)
        .drop("timed")
    )


def reconcile_sample_frames(
    submissions: DataFrame,
    locations: DataFrame,
    registry: DataFrame,
    names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Compare row counts between each registered form's submissions and sample frame, in total and per respondent."""
    questions = QuestionResolver(submissions)
    respondent = questions.first_asked(names.respondent_id).alias("respondent_id")
    visits = questions.with_layout(names.respondent_id).select("form_id", respondent)
    sample_frame = join_lookup(
        locations,
        registry.select("form_id", "client_schema"),
        ["form_id", "client_schema"],
        "left_semi",
    )

    visit_count = F.col("left_rows")
    frame_count = F.col("right_rows")
    return (
        validation.compare_counts(visits, sample_frame, ["form_id", "respondent_id"])
        .groupBy("form_id")
        .agg(
            F.sum(visit_count).alias("submission_rows"),
            F.sum(frame_count).alias("frame_rows"),
            F.abs(F.sum(visit_count - frame_count)).alias("row_difference"),
            validation.row_excess(F.sum(visit_count), F.sum(frame_count)).alias(
                "excess"
            ),
            F.count_if((visit_count > 0) & (visit_count != frame_count)).alias(
                "only_in_submissions"
            ),
            F.count_if((frame_count > 0) & (visit_count != frame_count)).alias(
                "only_in_frame"
            ),
        )
        .join(registry, "form_id", "left_semi")
    )


def find_overlapping_interviews(
    submissions: DataFrame, names: FieldNames = FIELD_NAMES
) -> DataFrame:
    """Return interviews that have an invalid time range or overlap the next interview on the same device."""
    questions = QuestionResolver(submissions)
    sessions = submissions.select(
        *SUBMISSION_KEY,
        trim_to_null(questions[names.device]).alias("device_id"),
        as_time(questions[names.started]).alias("started_at"),
        as_time(questions[names.ended]).alias("ended_at"),
    ).dropna(subset="device_id")
    violations = validation.mutually_exclusive_ranges(
        sessions, "started_at", "ended_at", ["device_id"], SUBMISSION_KEY
    )
    return violations.withColumnRenamed("next_start", "next_started_at")


def find_stalled_fieldwork(
    harmonized: DataFrame, as_of: datetime, max_idle_days: int = 7
) -> DataFrame:
    """Return interviewers whose latest submission to a form is more than `max_idle_days` old."""
    today = to_utc_date(as_of)
    cutoff = F.lit(today - timedelta(days=max_idle_days))
    idle = validation.recency(
        harmonized, "submission_date", cutoff, ["form_id", "interviewer"]
    )
    return idle.withColumn(
        "days_idle", F.datediff(F.lit(today), "latest")
    ).withColumnRenamed("latest", "latest_submission_date")


def find_orphan_references(
    submissions: DataFrame, flags: DataFrame, registry: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find flags without a submission, submissions without an active form, and respondents not in the sample frame."""
    respondents = submissions.select(
        "form_id", QuestionResolver(submissions)["respondent_id"].alias("respondent_id")
    )
    relations = {
        "flag_submission": (
            flags.filter(F.col("severity") != "low"),
            submissions,
            SUBMISSION_KEY,
        ),
        "submission_form": (submissions, active_forms(registry), ("form_id",)),
        "submission_frame": (respondents, locations, ("form_id", "respondent_id")),
    }
    return union_by_name(
        validation.relationships(child, parent, keys).select(
            F.lit(relation).alias("relation"),
            "form_id",
            F.col(keys[-1]).alias("missing_value"),
            F.col("row_count").alias("child_rows"),
        )
        for relation, (child, parent, keys) in relations.items()
    )


def find_repeated_visits(
    submissions: DataFrame,
    id_columns: Sequence[str] = ("respondent_id", "household_id"),
) -> DataFrame:
    """Return combinations of raw ids that occur more than once in a form."""
    questions = QuestionResolver(submissions)
    visits = submissions.select(
        "form_id", *(questions[name].alias(name) for name in id_columns)
    )
    return validation.unique_combination(visits, visits.columns).withColumnRenamed(
        "row_count", "visit_count"
    )
