"""Merge delivered records into the form tables, which are stored together in one table of string answers.

The table's original questions, and those used by checks and reports, have dedicated columns to allow column
pruning. All other questions share one map column, so no single form can make the shared table too wide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.text import name_value_pairs, named
from fieldtally.ingest.feeds import DELIVERY_ORDER, RECORD_ORDER
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.merge import get_latest_rows
from fieldtally.operators.reshape import collect_distinct_names, with_computed_columns
from fieldtally.session import materialize
from fieldtally.settings import STANDARD_QUESTIONS
from fieldtally.sources.schemas import OTHER_ANSWERS, REVISION, SUBMISSION_KEY

SYSTEM_COLUMNS = (*SUBMISSION_KEY, "review_status", "updated_at")

_RESERVED_FIELDS = ("key", "form_id", "submission_uuid", "updated_at")


def record_writes(deliveries: DataFrame) -> DataFrame:
    """Build one write per record: its `answers` and its delivery's `columns`, all of which it sets, even to null."""
    parsed = F.transform(
        "elements",
        lambda element: F.struct(
            element["key"].alias("key"), _extract_answers(element).alias("answers")
        ),
    )
    rows = with_computed_columns(
        deliveries.select("form_id", *DELIVERY_ORDER, "elements"), elements=parsed
    )
    columns = F.array_distinct(
        F.flatten(F.transform(F.array_compact("elements.answers"), F.map_keys))
    )
    return (
        rows.withColumn("columns", columns)
        .select(
            "form_id",
            *DELIVERY_ORDER,
            "columns",
            F.posexplode("elements").alias("position", "record"),
        )
        .select(
            "form_id",
            F.col("record.key").alias("submission_uuid"),
            *RECORD_ORDER,
            "columns",
            "record.answers",
        )
        .dropna(subset="submission_uuid")
    )


def apply_writes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the next revision of each submission in `writes`, merged with its `stored` row if there is one.

    Each column takes its value from the latest write whose delivery had that column, or else keeps the stored value,
    regardless of input order. Every write sets the status, defaulting to `unknown` if its delivery had none.
    """
    stored_columns = ["review_status", *answer_columns(stored)]
    missing_questions = sorted(
        STANDARD_QUESTIONS.difference(map(str.lower, stored_columns))
    )
    columns = [
        *stored_columns,
        *collect_distinct_names(
            writes, F.array_intersect("columns", F.lit(missing_questions))
        ),
    ]
    lower_names = [name.lower() for name in columns]

    old_struct = F.struct(*map(named, stored_columns)).alias("old")
    old_rows = stored.select(
        *SUBMISSION_KEY, REVISION, old_struct, other_answers(stored).alias("old_others")
    )
    # Build the array after the join: the optimizer estimates any array as tiny and would broadcast these rows.
    old_values = F.array(*(F.col("old")[name] for name in stored_columns))
    rows = with_computed_columns(
        _build_patches(writes).join(old_rows, list(SUBMISSION_KEY), "left"),
        old=old_values,
    )

    def merge_value(name: Column, index: Column) -> Column:
        fallback = F.when(index == 0, "unknown").otherwise(F.get("old", index))
        return F.coalesce(
            F.try_element_at("answers", name),
            F.when(~F.array_contains("cleared", name), fallback),
        )

    # Use one transform for all columns: an expression per column generates code too large for the JVM to compile.
    values = F.transform(F.lit(lower_names), merge_value)
    status, *answers = (
        F.col("values")[index].alias(name) for index, name in enumerate(columns)
    )
    return rows.withColumn("values", values).select(
        *SUBMISSION_KEY,
        status,
        F.col("arrived_at").alias("updated_at"),
        *answers,
        _merge_other_answers(lower_names).alias(OTHER_ANSWERS),
        F.zeroifnull(F.col(REVISION) + 1).alias(REVISION),
    )


def answer_columns(submissions: DataFrame) -> list[str]:
    """Return the names of the dedicated answer columns, one per question."""
    return [
        name
        for name in submissions.columns
        if name not in (*SYSTEM_COLUMNS, OTHER_ANSWERS, REVISION)
    ]


def other_answers(submissions: DataFrame) -> Column:
    """Return the map of answers that have no dedicated column. The map is never null."""
    empty_map = F.create_map().cast("map<string,string>")
    return (
        F.coalesce(OTHER_ANSWERS, empty_map)
        if OTHER_ANSWERS in submissions.columns
        else empty_map
    )


def other_questions(submissions: DataFrame) -> DataFrame:
    """Collect the questions without a dedicated column into sorted `other_questions`, for each form that has any."""
    names = submissions.select(
        "form_id", F.explode(F.map_keys(other_answers(submissions))).alias("name")
    )
    return names.groupBy("form_id").agg(
        F.sort_array(F.collect_set("name")).alias("other_questions")
    )


def with_answer_list(submissions: DataFrame) -> DataFrame:
    """Combine all answers, regardless of the current schema, into `answers`: a sorted array of `name=value`."""
    unanswered = F.lit("")
    others = other_answers(submissions)
    pairs = (
        F.concat(F.lit(f"{name}="), named(name))
        for name in sorted(answer_columns(submissions))
    )
    answers = F.array_remove(
        F.array(unanswered, *(F.coalesce(pair, unanswered) for pair in pairs)),
        unanswered,
    )
    all_answers = F.concat(
        answers, name_value_pairs(F.map_keys(others), F.map_values(others))
    )
    return submissions.select(
        *SYSTEM_COLUMNS, F.sort_array(all_answers).alias("answers")
    )


def _merge_other_answers(columns: list[str]) -> Column:
    """Remove the `cleared` keys from the stored map and upsert the new `answers` that are not in `columns`."""
    cleared = F.filter("cleared", lambda name: ~name.isin(columns))
    new = F.map_filter("answers", lambda name, _: ~name.isin(columns))
    old = F.coalesce("old_others", F.create_map())
    retained = F.map_zip_with(
        old,
        F.map_from_arrays(cleared, cleared),
        lambda _, v, marker: F.when(marker.isNull(), v),
    )
    merged = F.map_zip_with(
        retained, new, lambda _, old_value, new_value: F.coalesce(new_value, old_value)
    )
    return F.map_filter(merged, lambda _, value: value.isNotNull())


def _build_patches(writes: DataFrame) -> DataFrame:
    """Reduce each submission's writes to one patch: the `answers` to set and the `cleared` columns to set to null.

    A patch is the latest write plus the columns present only in earlier writes. Both parts use map-side aggregation,
    so no task has to collect the full history of a frequently corrected submission.
    """
    latest = materialize(
        get_latest_rows(
            writes, SUBMISSION_KEY, RECORD_ORDER, F.count("*").alias("writes")
        )
    )
    covered_columns = F.array_append("columns", "review_status").alias("covered")
    corrected = latest.filter(F.col("writes") > 1).select(
        *SUBMISSION_KEY, covered_columns
    )
    earlier_cells = (
        join_lookup(writes, corrected, SUBMISSION_KEY)
        .withColumn("name", F.explode(F.array_except("columns", "covered")))
        .select(
            *SUBMISSION_KEY,
            *RECORD_ORDER,
            "name",
            F.try_element_at("answers", "name").alias("value"),
        )
    )
    earlier_answers = (
        get_latest_rows(earlier_cells, [*SUBMISSION_KEY, "name"], RECORD_ORDER)
        .groupBy(*SUBMISSION_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias(
                "leftovers"
            )
        )
    )
    answers = F.coalesce(F.map_concat("answers", "leftovers"), "answers")
    null_columns = F.map_keys(F.map_filter(answers, lambda _, value: value.isNull()))
    cleared = F.concat(F.array_except("columns", F.map_keys("answers")), null_columns)
    patches = latest.join(earlier_answers, list(SUBMISSION_KEY), "left")
    return patches.select(
        *SUBMISSION_KEY,
        "arrived_at",
        answers.alias("answers"),
        cleared.alias("cleared"),
    )


def _extract_answers(record: Column) -> Column:
    """Extract a record's answer fields, keyed by lowercase name. Arrays go to child tables instead."""
    scalars = F.map_filter(
        record["texts"],
        lambda name, _: F.isnull(record["arrays"][name])
        & ~F.lower(name).isin(*_RESERVED_FIELDS),
    )
    return F.when(
        F.isnotnull(record["key"]),
        F.transform_keys(scalars, lambda name, _: F.lower(name)),
    )
