"""Enumerator quality scores based on the QC flags logged against their submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import rounded_ratio, total
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.ordering import with_rank
from fieldtally.operators.questions import QuestionResolver
from fieldtally.quality.flags import count_flags
from fieldtally.settings import FIELD_NAMES, FieldNames
from fieldtally.sources.schemas import SUBMISSION_KEY

# Scores start at MAX_SCORE and each flag deducts its severity's penalty. Low-severity flags have no penalty.
MAX_SCORE = 100
SEVERITY_PENALTIES = {"critical": 10, "high": 5, "medium": 2}


def filter_current_client_flags(flags: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the flags for the registered `forms`, excluding those logged under a different client."""
    return join_lookup(
        flags,
        forms.select("form_id", "client_schema"),
        ["form_id", "client_schema"],
        "left_semi",
    )


def score_enumerators(
    submissions: DataFrame,
    forms: DataFrame,
    flags: DataFrame,
    names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Compute submission counts, flag counts by severity and `quality_score` per enumerator and form in `forms`."""
    count_exprs = {"total_flags": count_flags()}
    count_exprs |= {
        f"{severity}_flags": count_flags(F.col("severity") == severity)
        for severity in SEVERITY_PENALTIES
    }
    flags_by_submission = filter_current_client_flags(flags, forms).groupBy(
        *SUBMISSION_KEY
    )
    flag_counts = flags_by_submission.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )

    resolver = QuestionResolver(submissions)
    enumerator = resolver.first_asked(names.enumerator).alias("enumerator_id")
    interviews = (
        resolver.with_layout(names.enumerator)
        .select(*SUBMISSION_KEY, enumerator)
        .dropna(subset="enumerator_id")
    )
    penalty = sum(
        F.col(f"{severity}_flags") * points
        for severity, points in SEVERITY_PENALTIES.items()
    )
    return (
        join_lookup(interviews, forms.select("form_id", "client_schema"), ["form_id"])
        .join(flag_counts, list(SUBMISSION_KEY), "left")
        .groupBy("form_id", "client_schema", "enumerator_id")
        .agg(
            F.count("*").alias("total_submissions"),
            *(total(name).alias(name) for name in count_exprs),
        )
        .withColumn(
            "quality_score", F.greatest(MAX_SCORE - penalty, F.lit(0)).cast("double")
        )
    )


def with_flag_rate(scores: DataFrame) -> DataFrame:
    """Add `flag_rate` (flags per submission), which unlike the quality score is normalized by submission volume."""
    return scores.withColumn(
        "flag_rate", rounded_ratio(F.col("total_flags"), F.col("total_submissions"), 4)
    )


def enumerator_scorecard(scores: DataFrame) -> DataFrame:
    """Add `flag_rate` and `rank_in_form` to the enumerator scores."""
    return with_rank(
        with_flag_rate(scores), ["form_id"], "quality_score", "rank_in_form"
    )
