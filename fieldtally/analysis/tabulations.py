"""Frequency tables, cross-tabulations and long-format answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.ingest.form_tables import answer_columns, other_answers, other_questions
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.questions import QuestionResolver
from fieldtally.operators.reshape import count_value_frequencies, pivot, unpivot
from fieldtally.session import materialize
from fieldtally.settings import UNKNOWN
from fieldtally.sources.schemas import OTHER_ANSWERS, SUBMISSION_KEY


def answers_long(submissions: DataFrame) -> DataFrame:
    """Unpivot to one row per submission and question in its form, including unanswered questions."""
    questions = QuestionResolver(submissions)
    question_names = answer_columns(submissions)
    # Wrap each answer in an array to distinguish unanswered questions (kept) from those not in the form (dropped).
    wrapped_answers = (
        F.when(questions.asks_any([name]), F.array(questions[name])).alias(name)
        for name in question_names
    )
    wide_df = questions.with_layout(question_names).select(
        *SUBMISSION_KEY, *wrapped_answers
    )
    long_df = unpivot(wide_df, SUBMISSION_KEY, cast_to="array<string>").dropna(
        subset="value"
    )
    long_df = long_df.withColumn("value", F.col("value")[0])
    return (
        long_df.union(_unpivot_other_answers(submissions))
        if OTHER_ANSWERS in submissions.columns
        else long_df
    )


def answer_frequencies(submissions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count each raw answer to `fields` per form and field, most frequent first."""
    questions = QuestionResolver(submissions)
    answers = submissions.select(
        "form_id", *(questions[name].alias(name) for name in fields)
    )
    return count_value_frequencies(
        unpivot(answers, ["form_id"]), "value", by=["form_id", "field_name"]
    )


def choice_crosstab(
    submissions: DataFrame,
    question: str,
    choices: Sequence[str],
    prefix: str,
    state_fields: Sequence[str] = ("state", "reg"),
) -> DataFrame:
    """Count respondents per choice of a multi-select question, by form and state, for forms that include it."""
    questions = QuestionResolver(submissions)
    answers = (
        questions.with_layout([question])
        .filter(questions.asks_any([question]))
        .select(
            "form_id",
            F.coalesce(questions.first_answered(state_fields), F.lit(UNKNOWN)).alias(
                "state_name"
            ),
            F.split(questions[question], " ").alias("picked"),
        )
    )
    group_keys = ["form_id", "state_name"]
    respondent_count = F.count("*").alias("respondents")
    return pivot(
        answers,
        group_keys,
        "picked",
        choices,
        respondent_count,
        matches=F.array_contains,
        prefix=prefix,
    )


def _unpivot_other_answers(submissions: DataFrame) -> DataFrame:
    joined = join_lookup(
        submissions, materialize(other_questions(submissions)), ["form_id"]
    )
    question_map = F.map_from_arrays("other_questions", "other_questions")
    answer_map = F.map_zip_with(
        question_map, other_answers(submissions), lambda _key, _question, answer: answer
    )
    return joined.select(*SUBMISSION_KEY, F.explode(answer_map))
