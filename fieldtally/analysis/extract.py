"""Analyst-facing extracts of survey answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import EXACT_DECIMAL_TYPE, as_number, safe_subtract
from fieldtally.functions.text import surrogate_key
from fieldtally.functions.urls import url_host, url_parameter, url_path
from fieldtally.operators.questions import QuestionResolver
from fieldtally.operators.reshape import blanks_to_null, select_except
from fieldtally.settings import FIELD_NAMES, FieldNames
from fieldtally.sources.schemas import OTHER_ANSWERS, SUBMISSION_KEY


def analyst_extract(
    submissions: DataFrame, field_names: FieldNames = FIELD_NAMES
) -> DataFrame:
    """Add hashed keys and derived amounts, convert blanks to null, and drop PII (ids, names, phones, coordinates).

    `respondent_key` links a respondent's rows. It is an unsalted hash, so anyone with the sampling frame can reverse it.
    """
    questions = QuestionResolver(submissions)
    income, spent, household_size = (
        questions[name] for name in ("income", "amount_spent", "household_size")
    )
    enriched = submissions.withColumns(
        {
            "row_key": surrogate_key(*SUBMISSION_KEY),
            "respondent_key": surrogate_key(
                "form_id", questions["respondent_id"], questions["household_id"]
            ),
            "income_left": safe_subtract(
                as_number(income, EXACT_DECIMAL_TYPE),
                as_number(spent, EXACT_DECIMAL_TYPE),
            ).cast("double"),
            "spend_per_person": F.try_divide(
                as_number(spent), as_number(household_size)
            ),
        }
    )
    pii_columns = [
        *field_names.respondent_id,
        *field_names.respondent_name,
        *field_names.phone,
        field_names.latitude,
        field_names.longitude,
    ]
    if OTHER_ANSWERS in submissions.columns:
        pii_keys = [name.lower() for name in pii_columns]
        filtered_answers = F.map_filter(
            OTHER_ANSWERS, lambda name, text: ~name.isin(pii_keys) & (text != "")
        )
        enriched = enriched.withColumn(OTHER_ANSWERS, filtered_answers)
    return blanks_to_null(select_except(enriched, pii_columns), keep=SUBMISSION_KEY)


def attachment_url_parts(
    submissions: DataFrame, question: str = "photo_url", parameter: str = "size"
) -> DataFrame:
    """Extract the host, path and one query parameter from each attachment URL."""
    url = QuestionResolver(submissions)[question]
    return submissions.filter(url != "").select(
        *SUBMISSION_KEY,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        url_parameter(url, parameter).alias(f"{parameter}_param"),
    )
