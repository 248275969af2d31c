"""Predict rejection risk from past review outcomes so supervisors can review the riskiest interviews first."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import as_number, total
from fieldtally.functions.text import trim_to_null
from fieldtally.functions.times import as_time, micros_between
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.quantiles import exact_percentile
from fieldtally.operators.questions import QuestionResolver
from fieldtally.quality.phones import PLACEHOLDER_PHONES
from fieldtally.session import materialize
from fieldtally.settings import FIELD_NAMES, FieldNames
from fieldtally.sources.schemas import SUBMISSION_KEY

HOLDOUT_SUFFIXES = ("0", "1", "2", "3")

_RISK_INDICATORS = ("pace", "lacks_point", "lacks_phone")
# Pace is an interview's duration in tenths of its form's median, capped at the median.
_NORMAL_PACE_BUCKET = 10
_MISSING_PACE_BUCKET = _NORMAL_PACE_BUCKET + 1
_L2_PENALTY_ROWS = 2.0


def predict_rejection_risk(
    submissions: DataFrame, names: FieldNames = FIELD_NAMES
) -> DataFrame:
    """Return the rejection probability for unreviewed submissions and a 25% holdout of the reviewed ones.

    The risk indicators are discrete, so training data of any size aggregates to a few dozen patterns with counts.
    A logistic regression weighted by those counts is equivalent to one fitted on individual rows, takes a single
    pass over the data, and is deterministic.
    """
    indicators = _with_risk_indicators(submissions, names)
    is_train = F.col("split") == "train"
    patterns = materialize(
        indicators.groupBy(*_RISK_INDICATORS).agg(
            F.count_if(is_train & (F.col("label") == 0)).alias("approved"),
            F.count_if(is_train & (F.col("label") == 1)).alias("rejected"),
        )
    )
    scored = join_lookup(
        indicators.filter(~is_train), _predict_pattern_risks(patterns), _RISK_INDICATORS
    )
    return scored.select(*SUBMISSION_KEY, "split", "label", "risk")


def _with_risk_indicators(submissions: DataFrame, names: FieldNames) -> DataFrame:
    """Return each submission's label, split and risk indicators. No indicator is derived from any review status."""
    questions = QuestionResolver(submissions)
    status = F.lower(trim_to_null("review_status"))
    label = F.when(status == "rejected", 1).when(status == "approved", 0)
    is_holdout = F.substring("submission_uuid", -1, 1).isin(*HOLDOUT_SUFFIXES)
    start, end = (as_time(questions[name]) for name in (names.started, names.ended))
    has_coordinates = (
        as_number(questions[names.latitude]) * as_number(questions[names.longitude])
        != 0
    ).eqNullSafe(True)
    has_phone = (
        F.lower(F.trim(questions.first_asked(names.phone)))
        .isin(*PLACEHOLDER_PHONES)
        .eqNullSafe(False)
    )
    indicators = materialize(
        questions.with_layout([names.latitude, *names.phone]).select(
            *SUBMISSION_KEY,
            label.alias("label"),
            F.when(label.isNull(), "unreviewed")
            .when(is_holdout, "holdout")
            .otherwise("train")
            .alias("split"),
            F.coalesce(
                as_number(questions[names.duration]), micros_between(start, end) / 1e6
            ).alias("seconds"),
            (questions.asks_any([names.latitude]) & ~has_coordinates).alias(
                "lacks_point"
            ),
            (questions.asks_any(names.phone) & ~has_phone).alias("lacks_phone"),
        )
    )
    medians = materialize(
        exact_percentile(indicators, ["form_id"], "seconds", 0.5, "median")
    )
    raw_bucket = F.floor(
        F.try_divide(F.col("seconds") * _NORMAL_PACE_BUCKET, F.col("median"))
    )
    pace = F.when(
        raw_bucket >= 0, F.least(raw_bucket, F.lit(_NORMAL_PACE_BUCKET))
    ).otherwise(_MISSING_PACE_BUCKET)
    return join_lookup(indicators, medians, ["form_id"], "left").withColumn(
        "pace", pace
    )


def _predict_pattern_risks(patterns: DataFrame) -> DataFrame:
    approved, rejected = patterns.agg(total("approved"), total("rejected")).first()
    if not approved or not rejected:
        return patterns.select(
            *_RISK_INDICATORS,
            F.lit((rejected + 1) / (approved + rejected + 2)).alias("risk"),
        )

    features = _build_features()
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        patterns.withColumns(features)
    )
    examples = vectors.select(
        *_RISK_INDICATORS,
        "features",
        F.posexplode(F.array("approved", "rejected")).alias("label", "rows"),
    )
    l2_penalty = _L2_PENALTY_ROWS / (approved + rejected)
    regression = LogisticRegression(
        weightCol="rows", regParam=l2_penalty, standardization=False
    )
    # There are fewer than 100 examples, so use one sorted partition to make floating-point sums deterministic.
    model = regression.fit(
        examples.filter(F.col("rows") > 0)
        .coalesce(1)
        .sortWithinPartitions(*_RISK_INDICATORS, "label")
    )
    return model.transform(vectors).select(
        *_RISK_INDICATORS, vector_to_array("probability")[1].alias("risk")
    )


def _build_features() -> dict[str, Column]:
    """Build feature columns. Pace is encoded cumulatively, not one-hot, so rare buckets share neighbours' weights."""
    pace_features = {
        f"under_{bucket}": F.col("pace") < bucket
        for bucket in range(1, _NORMAL_PACE_BUCKET + 1)
    }
    missing_indicators = {name: F.col(name) for name in ("lacks_point", "lacks_phone")}
    return (
        pace_features
        | {"untimed": F.col("pace") == _MISSING_PACE_BUCKET}
        | missing_indicators
    )
