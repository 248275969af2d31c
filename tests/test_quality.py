"""Boundary cases of the quality checks, and rejection model performance on the holdout set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldtally.quality import answers, audits, locations, phones, speed
from fieldtally.quality.flags import QualityChecks
from fieldtally.quality.rejection_risk import HOLDOUT_SUFFIXES, predict_rejection_risk
from fieldtally.quality.scores import score_enumerators
from fieldtally.settings import FieldNames, Thresholds
from tests.support import (
    minutes_from_now,
    form,
    create_df,
    collect_sorted_rows,
    submissions,
)

KEY = "submission_uuid"


def test_submissions_with_same_phone_all_match_each_other(spark):
    df = submissions(
        spark, *[{"respondent_phone": "", "submission_date": "2026-03-05"}] * 3
    )
    flags = collect_sorted_rows(
        phones.flag_duplicate_phones(df), KEY, "match_count", "matched_uuid"
    )
    assert flags == [("u0", 2, "u1"), ("u1", 2, "u0"), ("u2", 2, "u0")]
    assert phones.flag_duplicate_phones(df, ignore=phones.PLACEHOLDER_PHONES).isEmpty()


@pytest.mark.parametrize(("per_match", "flags"), [(True, 2), (False, 1)])
def test_duplicate_phone_is_flagged_per_match_or_once(spark, per_match, flags):
    df = submissions(
        spark, *[{"respondent_phone": "1", "submission_date": "2026-03-05"}] * 3
    )
    lookups = create_df(spark, "gps_boundaries", []), create_df(
        spark, "respondent_locations", []
    )
    thresholds = Thresholds(flag_per_phone_match=per_match)
    checks = QualityChecks(
        df, create_df(spark, "registered_forms", [form("f")]), *lookups, thresholds
    )
    assert (
        collect_sorted_rows(checks.findings(["duplicate_phone"]), "flag_count")
        == [flags] * 3
    )


def test_speeders_are_strictly_below_interpolated_percentile(spark):
    varied_rows = [{"Secs": str(n)} for n in (10, 20, 30, 40)]
    constant_rows = [{"form_id": "g", "Secs": "0.1"}] * 4
    flags = speed.flag_speeders(
        submissions(spark, *varied_rows, *constant_rows),
        names=FieldNames(duration="secs"),
    )
    assert collect_sorted_rows(flags, KEY, "p10_threshold") == [("u0", 13.0)]


def test_replayed_speed_flag_persists_when_threshold_decreases(spark):
    loads = [(0, "100"), (0, "200"), (1, "1"), (1, "2")]
    df = submissions(
        spark,
        *(
            {"updated_at": minutes_from_now(1440 * day), "duration_seconds": seconds}
            for day, seconds in loads
        ),
    )
    flags = collect_sorted_rows(
        speed.replay_speed_flags(df), KEY, "flagged_on", "p10_threshold", "still_below"
    )
    assert flags == [
        ("u0", minutes_from_now(0).date(), 110.0, False),
        ("u2", minutes_from_now(1440).date(), 1.3, True),
    ]


def test_five_interviews_at_same_location_flag_all_enumerator_submissions(spark):
    location = {"latitude": "10", "longitude": "5"}
    at_threshold = [{"deviceid": "five", **location}] * 5
    below_threshold = [{"deviceid": "four", **location}] * 4
    df = submissions(spark, *at_threshold, {"deviceid": "five"}, *below_threshold)
    assert (
        collect_sorted_rows(
            locations.flag_clustered_enumerators(df), "enumerator_id", "located_count"
        )
        == [("five", 5)] * 6
    )


def test_outliers_strictly_exceed_three_standard_deviations(spark):
    ages = {
        "ten": [0] * 10 + [100],
        "nine": [0] * 9 + [100],
        "three": [0.1] * 17 + [0.4, -0.2],
        "equal": [0.1] * 30,
    }
    df = submissions(
        spark,
        *(
            {"form_id": form_id, "age": str(age)}
            for form_id, values in ages.items()
            for age in values
        ),
    )
    assert collect_sorted_rows(
        answers.flag_outliers(df.repartition(7)), "form_id", "field", "z_score"
    ) == [("ten", "age", 3.02)]


def test_rejection_status_is_case_sensitive_by_default(spark):
    df = submissions(
        spark, {"review_status": "rejected"}, {"review_status": "REJECTED"}
    )
    assert collect_sorted_rows(answers.flag_rejections(df), KEY, "enumerator_id") == [
        ("u0", None)
    ]
    assert answers.flag_rejections(df, any_case=True).count() == 2


def test_same_duration_habit_requires_five_timed_interviews(spark):
    durations = {
        "once": ["60", None, None, None, "n/a"],
        "always": ["60"] * 5,
        "varied": ["60"] * 4 + ["61"],
    }
    df = submissions(
        spark,
        *(
            {"deviceid": device_id, "duration_seconds": n}
            for device_id in durations
            for n in durations[device_id]
        ),
    )
    assert collect_sorted_rows(audits.detect_enumerator_habits(df)) == [
        ("f", "always", "same_duration", 5)
    ]


def test_scores_are_weighted_by_severity_and_clamped_at_zero(spark):
    base_flag = {"form_id": "f", "client_schema": "client_acme"}
    flags = [
        base_flag | {KEY: "u0", "severity": severity}
        for severity in ("critical", "high", "medium", "low")
    ]
    flags += [base_flag | {KEY: "u1", "severity": "critical", "flag_count": 11}]
    flags += [
        base_flag | {KEY: "u2", "severity": "high", "client_schema": "client_before"}
    ]
    df = submissions(
        spark, {"username": "each"}, {"username": "many"}, {"username": "clean"}
    )
    scores = score_enumerators(
        df,
        create_df(spark, "registered_forms", [form("f")]),
        create_df(spark, "qc_flags", flags),
    )
    expected = [("clean", 0, 100), ("each", 4, 83), ("many", 11, 0)]
    assert (
        collect_sorted_rows(scores, "enumerator_id", "total_flags", "quality_score")
        == expected
    )


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.1" / "submissions.parquet"))


@pytest.fixture(scope="module")
def risks(history):
    return predict_rejection_risk(history)


def compute_roc_auc(scores, labels) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_holdout_risks_are_calibrated_and_outperform_duration_baseline(history, risks):
    seconds = F.col("duration_seconds").try_cast("double").alias("seconds")
    durations = history.select("form_id", KEY, seconds)
    holdout = (
        risks.where("split = 'holdout'").join(durations, ["form_id", KEY]).toPandas()
    )
    assert holdout.label.value_counts().min() >= 200
    assert holdout.risk.mean() == pytest.approx(holdout.label.mean(), abs=0.03)
    baseline_auc = compute_roc_auc(-holdout.seconds.fillna(float("inf")), holdout.label)
    assert compute_roc_auc(holdout.risk, holdout.label) > baseline_auc + 0.05


def test_risks_are_independent_of_holdout_labels_and_partitioning(history, risks):
    is_approved_holdout = F.substring(KEY, -1, 1).isin(*HOLDOUT_SUFFIXES) & (
        F.col("review_status") == "approved"
    )
    flipped_df = history.withColumn(
        "review_status",
        F.when(is_approved_holdout, "rejected").otherwise(F.col("review_status")),
    )
    assert collect_sorted_rows(
        predict_rejection_risk(flipped_df.repartition(5)).drop("label")
    ) == collect_sorted_rows(risks.drop("label"))


def test_risk_defaults_to_half_without_training_data(spark):
    df = submissions(spark, {"review_status": "rejected"}, {"review_status": "pending"})
    assert collect_sorted_rows(
        predict_rejection_risk(df), "split", "label", "risk"
    ) == [("holdout", 1, 0.5), ("unreviewed", None, 0.5)]
