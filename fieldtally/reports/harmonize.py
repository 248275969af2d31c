"""Normalize forms with different schemas into the common schema used by reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.text import trim_to_null, extract_digits, named
from fieldtally.functions.times import as_time, utc_day
from fieldtally.ingest.form_tables import SYSTEM_COLUMNS, answer_columns, other_answers
from fieldtally.ingest.registry import active_forms
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.questions import QuestionResolver
from fieldtally.operators.reshape import expand_map_column
from fieldtally.settings import FIELD_NAMES, UNKNOWN, FieldNames
from fieldtally.sources.schemas import OTHER_ANSWERS


def harmonize(
    submissions: DataFrame,
    registry: DataFrame,
    boundaries: DataFrame,
    field_names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Return one row per submission of an active form, with its date, status, state, interviewer and respondent.

    State and interviewer use the first candidate question answered in the row. Date and respondent use the first
    candidate present in the form, even if the row leaves it unanswered. Forms without a submission time fall back
    to the device timestamp (ISO format only), and forms without either fall back to the load timestamp.
    """
    resolver = QuestionResolver(submissions)
    date_questions = get_date_questions(field_names)
    forms = active_forms(registry).select(
        "form_id", F.struct("client_schema", "coded_states").alias("_form")
    )
    questions_without_layout = resolver.without_layout(
        [
            field_names.state_code,
            *date_questions,
            *field_names.phone,
            *field_names.respondent_name,
        ]
    )
    form_lookup = (
        forms.join(resolver.layout(questions_without_layout), "form_id")
        if questions_without_layout
        else forms
    )
    enriched = join_lookup(submissions, form_lookup, ["form_id"], bounded_by=forms)

    uses_state_codes = F.col("_form.coded_states") & resolver.asks_any(
        [field_names.state_code]
    )
    state_code = F.when(
        uses_state_codes,
        F.regexp_replace(trim_to_null(resolver[field_names.state_code]), "^0+", ""),
    )
    state_lookup = boundaries.groupBy(F.col("state_code").alias("_code")).agg(
        F.min("region").alias("_decoded")
    )
    enriched = join_lookup(
        enriched.withColumn("_code", state_code), state_lookup, ["_code"], "left"
    )

    reported_state = resolver.first_answered(field_names.state)
    state = F.when(
        uses_state_codes,
        F.coalesce("_decoded", resolver.first_answered(field_names.undecoded_state)),
    ).otherwise(reported_state)
    interviewer = resolver.first_answered(field_names.interviewer)
    submitted_at = F.coalesce(
        as_time(
            resolver.first_asked(date_questions),
            allow_month_form=resolver.asks_any(field_names.submitted),
        ),
        F.when(~resolver.asks_any(date_questions), F.col("updated_at")),
    )
    respondent = F.coalesce(
        extract_digits(resolver.first_asked(field_names.phone)),
        F.lower(trim_to_null(resolver.first_asked(field_names.respondent_name))),
    )
    return enriched.select(
        "form_id",
        "_form.client_schema",
        "submission_uuid",
        utc_day(submitted_at).alias("submission_date"),
        F.coalesce(F.lower(trim_to_null("review_status")), F.lit("unknown")).alias(
            "review_status"
        ),
        F.coalesce(state, F.lit(UNKNOWN)).alias("state_name"),
        F.coalesce(interviewer, F.lit(UNKNOWN)).alias("interviewer"),
        respondent.alias("respondent"),
        reported_state.isNull().alias("state_missing"),
        interviewer.isNull().alias("interviewer_missing"),
    )


def get_date_questions(field_names: FieldNames) -> tuple[str, ...]:
    """Return the candidate questions for the submission date, most reliable first."""
    return *field_names.submitted, field_names.started, field_names.ended


def clean_status_columns() -> dict[str, Column]:
    """Return expressions for `review_status_clean` ("approved", "rejected" or null), `is_approved` and `is_rejected`."""
    status = F.lower("review_status")
    return {
        "review_status_clean": F.when(status.isin("approved", "rejected"), status),
        "is_approved": status == "approved",
        "is_rejected": status == "rejected",
    }


def with_clean_status(submissions: DataFrame) -> DataFrame:
    """Add the columns from `clean_status_columns`."""
    return submissions.withColumns(clean_status_columns())


def build_form_table(submissions: DataFrame, form_id: str) -> DataFrame:
    """Return a form's submissions with one column per question. The table is empty before the form's first load."""
    form_submissions = submissions.filter(F.col("form_id") == form_id)
    questions = answer_columns(submissions)
    _, *non_null_counts = form_submissions.agg(
        F.count("*"), *(F.count(named(name)) for name in questions)
    ).first()
    populated_cols = (
        named(name) for name, count in zip(questions, non_null_counts) if count
    )
    return expand_map_column(
        form_submissions.select(
            *SYSTEM_COLUMNS,
            *populated_cols,
            other_answers(form_submissions).alias(OTHER_ANSWERS),
        ),
        OTHER_ANSWERS,
    )
