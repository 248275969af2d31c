"""Respondent reports: duplicate respondents and approximate distinct counts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.reshape import (
    GRAIN_COLUMNS,
    explode_grains,
    with_computed_columns,
)
from fieldtally.settings import PLACEHOLDERS

# An HLL sketch with 2^15 buckets uses at most 32 KB and has a standard error below 1%.
_SKETCH_BITS = 15


def duplicate_respondents(
    harmonized: DataFrame, placeholders: Collection[str] = PLACEHOLDERS
) -> DataFrame:
    """Return respondents interviewed more than once within a form and state, with the interviewers involved.

    Interviewer sets are combined map-side, so they grow with team size rather than with the number of interviews.
    """
    respondent_counts = (
        _filter_identified_respondents(harmonized, placeholders)
        .groupBy("form_id", "client_schema", "state_name", "respondent")
        .agg(
            F.count("*").alias("submission_count"),
            F.collect_set("interviewer").alias("interviewers"),
        )
    )
    return (
        respondent_counts.filter(F.col("submission_count") > 1)
        .withColumns(
            {
                "duplicate_count": F.col("submission_count") - 1,
                "enumerator_names": F.array_join(F.sort_array("interviewers"), "; "),
                "enumerator_count": F.size("interviewers").cast("long"),
            }
        )
        .drop("interviewers")
    )


def approx_respondent_reach(
    harmonized: DataFrame, placeholders: Collection[str] = PLACEHOLDERS
) -> DataFrame:
    """Return interview counts and approximate distinct respondent counts by project, by client and overall.

    One HLL sketch is built per form and merged for the coarser grains, which avoids shuffling respondent values.
    """
    form_sketches = (
        _filter_identified_respondents(harmonized, placeholders)
        .groupBy("form_id", "client_schema")
        .agg(
            F.count("*").alias("interviews"),
            F.hll_sketch_agg("respondent", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        explode_grains(form_sketches, project="form_id", client="client_schema")
        .groupBy(*GRAIN_COLUMNS)
        .agg(
            F.sum("interviews").alias("interviews"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("respondents"),
        )
    )


def _filter_identified_respondents(
    harmonized: DataFrame, placeholders: Collection[str]
) -> DataFrame:
    respondent = F.col("respondent")
    is_identified = respondent.isNotNull() & ~respondent.isin(*placeholders)
    return with_computed_columns(harmonized, respondent=respondent).filter(
        is_identified
    )
