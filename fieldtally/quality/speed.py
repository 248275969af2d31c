"""Speeder detection: flag interviews that are too short to have been conducted properly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.times import utc_day
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.quantiles import exact_percentile, running_percentile
from fieldtally.operators.questions import QuestionResolver
from fieldtally.operators.reshape import with_computed_columns
from fieldtally.session import materialize
from fieldtally.settings import FIELD_NAMES, THRESHOLDS, FieldNames
from fieldtally.sources.schemas import SUBMISSION_KEY

_DURATION_COL = "duration_seconds"
_THRESHOLD_COL = "p10_threshold"


def flag_speeders(
    submissions: DataFrame,
    percentile: float = THRESHOLDS.speed_percentile,
    names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Return submissions whose duration is strictly below the exact `percentile` for their form."""
    durations = _parse_durations(submissions, names)
    thresholds = materialize(
        exact_percentile(
            durations, ["form_id"], _DURATION_COL, percentile, _THRESHOLD_COL
        )
    )
    return join_lookup(durations, thresholds, ["form_id"]).filter(
        F.col(_DURATION_COL) < F.col(_THRESHOLD_COL)
    )


def replay_speed_flags(
    submissions: DataFrame,
    percentile: float = THRESHOLDS.speed_percentile,
    names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Replay the speed check for each load date and return each flag with the first run that would have raised it.

    The threshold changes as submissions arrive but flags are never retracted, so `still_below` indicates whether
    the duration is also below the latest threshold.
    """
    durations = _parse_durations(
        submissions, names, utc_day("updated_at").alias("day")
    ).dropna(subset="day")
    thresholds = running_percentile(
        durations, ["form_id"], "day", _DURATION_COL, percentile, _THRESHOLD_COL
    )
    # The collected array is bounded: at most one run per form and calendar day, regardless of submission volume.
    runs_by_form = thresholds.groupBy("form_id").agg(
        F.sort_array(F.collect_list(F.struct("day", _THRESHOLD_COL))).alias("runs"),
        F.max(_THRESHOLD_COL).alias("highest"),
        F.max_by(_THRESHOLD_COL, "day").alias("latest"),
    )
    duration = F.col(_DURATION_COL)
    candidates = join_lookup(durations, materialize(runs_by_form), ["form_id"]).filter(
        duration < F.col("highest")
    )
    matching_runs = F.filter(
        "runs",
        lambda run: (run["day"] >= F.col("day")) & (duration < run[_THRESHOLD_COL]),
    )
    return (
        with_computed_columns(candidates, run=F.get(matching_runs, 0))
        .dropna(subset="run")
        .select(
            *SUBMISSION_KEY,
            _DURATION_COL,
            F.col("run.day").alias("flagged_on"),
            f"run.{_THRESHOLD_COL}",
            (duration < F.col("latest")).alias("still_below"),
        )
    )


def approx_duration_percentiles(
    submissions: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90),
    accuracy: int = 1000,
    names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Estimate duration percentiles per form in one pass using a mergeable sketch with rank error 1 / `accuracy`."""
    percentile_expr = F.percentile_approx(
        _DURATION_COL, [percentile / 100 for percentile in percentiles], accuracy
    )
    durations = _parse_durations(submissions, names)
    form_stats = durations.groupBy("form_id").agg(
        F.count("*").alias("duration_count"), percentile_expr.alias("at")
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "at")).alias(
        "percentile", _DURATION_COL
    )
    return form_stats.select("*", exploded).select(
        "form_id", "percentile", "duration_count", _DURATION_COL
    )


def _parse_durations(
    submissions: DataFrame, names: FieldNames, *extra_cols: Column
) -> DataFrame:
    parsed = submissions.select(
        *SUBMISSION_KEY,
        *extra_cols,
        QuestionResolver(submissions).number(names.duration).alias(_DURATION_COL),
    )
    return with_computed_columns(
        parsed, **{_DURATION_COL: F.col(_DURATION_COL)}
    ).dropna(subset=_DURATION_COL)
