"""Detect duplicate phone numbers within the same form and day."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.times import utc_day
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.questions import QuestionResolver
from fieldtally.operators.reshape import top_n_per_key, with_computed_columns
from fieldtally.session import materialize
from fieldtally.settings import FIELD_NAMES, PLACEHOLDERS, FieldNames
from fieldtally.sources.schemas import SUBMISSION_KEY

PHONE_GROUP_KEY = ("form_id", "phone", "submission_day")
PLACEHOLDER_PHONES = ("", *PLACEHOLDERS)


def extract_phone_records(
    submissions: DataFrame,
    *extra_columns: Column | str,
    ignore: Collection[str] = (),
    names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Return each submission's raw `phone` and `submission_day`, if both are set and the phone is not in `ignore`."""
    questions = QuestionResolver(submissions)
    phone = questions[names.checked_phone]
    with_phone = submissions.filter(
        phone.isNotNull() & ~F.lower(F.trim(phone)).isin(list(ignore))
    )
    phone_records = with_phone.select(
        *SUBMISSION_KEY,
        phone.alias("phone"),
        *extra_columns,
        questions.time(names.checked_date).alias("time"),
    )
    return (
        with_computed_columns(phone_records, submission_day=utc_day("time"))
        .drop("time")
        .dropna(subset="submission_day")
    )


def flag_duplicate_phones(
    submissions: DataFrame,
    ignore: Collection[str] = (),
    names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Return submissions that share a form, phone and day, each with its match count and smallest matching UUID.

    Each match counts as one flag. Counting matches instead of listing pairs keeps the output linear in group size.
    """
    duplicates = _shared(extract_phone_records(submissions, ignore=ignore, names=names))
    key = F.col("submission_uuid")
    return join_lookup(
        duplicates, _get_first_two_per_group(duplicates, key), PHONE_GROUP_KEY
    ).select(
        *SUBMISSION_KEY,
        "phone",
        "submission_day",
        (F.col("submission_count") - 1).alias("match_count"),
        F.when(key == F.col("first"), F.col("second"))
        .otherwise(F.col("first"))
        .alias("matched_uuid"),
    )


def count_duplicate_phone_matches(
    submissions: DataFrame, names: FieldNames = FIELD_NAMES
) -> DataFrame:
    """Count total and same-enumerator matches for each submission with a duplicate, non-placeholder phone.

    Any two rows with the same form, phone and day are a matching pair, so the result identifies every pair without
    generating all k * (k - 1) combinations.
    """
    questions = QuestionResolver(submissions)
    enumerator = questions.first_asked(names.enumerator).alias("enumerator_id")
    with_layout = questions.with_layout(names.enumerator)
    duplicates = _shared(
        extract_phone_records(
            with_layout, enumerator, ignore=PLACEHOLDER_PHONES, names=names
        )
    )
    enumerator_matches = duplicates.groupBy(*PHONE_GROUP_KEY, "enumerator_id").agg(
        (F.count("*") - 1).alias("own_matches")
    )
    return join_lookup(
        duplicates, enumerator_matches, [*PHONE_GROUP_KEY, "enumerator_id"], "left"
    ).select(
        *PHONE_GROUP_KEY,
        "submission_uuid",
        "enumerator_id",
        (F.col("group_size") - 1).alias("match_count"),
        F.zeroifnull("own_matches").alias("same_enumerator_matches"),
    )


def phone_alerts(phone_records: DataFrame) -> DataFrame:
    """Return one alert per duplicate group, with the first loaded submission's UUID and the second's load time."""
    load_order = F.struct(
        F.col("updated_at").isNull().alias("undated"), "updated_at", "submission_uuid"
    )
    return _get_first_two_per_group(_shared(phone_records), load_order).select(
        *PHONE_GROUP_KEY,
        "submission_count",
        F.col("first.submission_uuid").alias("first_uuid"),
        F.col("second.updated_at").alias("alerted_at"),
    )


def _shared(phone_records: DataFrame) -> DataFrame:
    """Return the phone records in groups of two or more, with their `group_size`."""
    group_sizes = phone_records.groupBy(*PHONE_GROUP_KEY).agg(
        F.count("*").alias("group_size")
    )
    return materialize(
        join_lookup(
            phone_records,
            materialize(group_sizes.filter(F.col("group_size") > 1)),
            PHONE_GROUP_KEY,
        )
    )


def _get_first_two_per_group(duplicates: DataFrame, sort_key: Column) -> DataFrame:
    """Return each group's `submission_count` and its two smallest `sort_key` values as `first` and `second`."""
    first_two = top_n_per_key(duplicates, PHONE_GROUP_KEY, [sort_key], count=2).groupBy(
        *PHONE_GROUP_KEY
    )
    submission_count = F.max("group_size").alias("submission_count")
    return materialize(
        first_two.agg(
            submission_count,
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("second"),
        )
    )
