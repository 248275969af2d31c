"""Checks for outlier answers and rejected submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.joins import join_lookup
from fieldtally.operators.questions import QuestionResolver
from fieldtally.operators.reshape import unpivot
from fieldtally.session import materialize
from fieldtally.settings import FIELD_NAMES, THRESHOLDS, FieldNames
from fieldtally.sources.schemas import SUBMISSION_KEY

# Floating-point error in a standard deviation varies with partitioning. Round z-scores so it cannot trigger a flag.
_ROUNDING_DIGITS = 10


def flag_outliers(
    submissions: DataFrame,
    z_threshold: float = THRESHOLDS.outlier_z,
    names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Return one row per numeric answer more than `z_threshold` sample standard deviations from its per-form mean."""
    questions = QuestionResolver(submissions)
    measures = submissions.select(
        *SUBMISSION_KEY,
        *(questions.number(name).alias(name) for name in names.measures),
    )
    values = unpivot(measures, SUBMISSION_KEY, "field", cast_to="double").dropna(
        subset="value"
    )

    stddev = F.when(F.min("value") < F.max("value"), F.stddev_samp("value"))
    field_stats = values.groupBy("form_id", "field").agg(
        F.avg("value").alias("mean"), stddev.alias("deviation")
    )
    z_score = F.try_divide(F.col("value") - F.col("mean"), F.col("deviation"))
    rounded_z_score = F.round(z_score, _ROUNDING_DIGITS)
    return (
        join_lookup(values, materialize(field_stats), ["form_id", "field"])
        .filter((F.abs(z_score) > z_threshold) & (F.abs(rounded_z_score) > z_threshold))
        .select(
            *SUBMISSION_KEY,
            "field",
            "value",
            F.round(rounded_z_score, 2).alias("z_score"),
        )
    )


def flag_rejections(
    submissions: DataFrame, any_case: bool = False, names: FieldNames = FIELD_NAMES
) -> DataFrame:
    """Return submissions rejected in the collection console, with their enumerator."""
    questions = QuestionResolver(submissions)
    status = F.lower("review_status") if any_case else F.col("review_status")
    rejected = questions.with_layout(names.enumerator).filter(status == "rejected")
    enumerator = questions.first_asked(names.enumerator).alias("enumerator_id")
    return rejected.select(*SUBMISSION_KEY, enumerator, "review_status")
