"""Queries that detect suspicious interviews and data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.plans import quality
from fieldtally.quality import (
    answers,
    audits,
    data_tests,
    links,
    locations,
    phones,
    scores,
    speed,
    storage,
)
from fieldtally.quality.rejection_risk import predict_rejection_risk
from fieldtally.queries.snapshot import get_report_time, reports, table, tables
from fieldtally.sources.schemas import SUBMISSION_KEY
from fieldtally.sources.warehouse import Warehouse


def quality_control_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all QC checks on the active forms, log the flags, rescore the enumerators and return the new flags."""
    new_flags = quality.run_quality_control(
        Warehouse.scratch(spark, data_dir), get_report_time(spark)
    )
    return new_flags.select(
        "form_id",
        "client_schema",
        "submission_uuid",
        "flag_type",
        "field",
        "severity",
        "flag_count",
    )


def qc_check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which checks can run on each active form, so that a lack of flags is not mistaken for clean data."""
    return quality.build_quality_checks(Warehouse.scratch(spark, data_dir)).coverage()


def enumerator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute enumerator scores for the active forms from the flag log, store them and return them ranked."""
    warehouse = Warehouse.scratch(spark, data_dir)
    quality.refresh_scores(warehouse, get_report_time(spark))
    return scores.enumerator_scorecard(
        warehouse.read("enumerator_scores").drop("computed_at")
    )


def flag_duplicate_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag submissions that share a phone number within the same form and day."""
    return phones.flag_duplicate_phones(table(spark, data_dir, "submissions"))


def duplicate_phone_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions that share a valid phone number and day, with counts of same-enumerator matches."""
    return phones.count_duplicate_phone_matches(table(spark, data_dir, "submissions"))


def flag_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag interviews whose duration is below the 10th percentile for their form."""
    return speed.flag_speeders(table(spark, data_dir, "submissions"))


def speed_flag_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed flags that historical nightly runs would have raised, for backfilling the flag log."""
    return speed.replay_speed_flags(table(spark, data_dir, "submissions"))


def approx_speed_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th duration percentiles per form in a single pass."""
    return speed.approx_duration_percentiles(table(spark, data_dir, "submissions"))


def flag_out_of_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag interviews whose GPS location is outside their reported region."""
    return locations.flag_out_of_region(
        *tables(spark, data_dir, "submissions", "gps_boundaries")
    )


def flag_wrong_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag interviews whose distance from the respondent's sample frame location exceeds the tolerance."""
    inputs = tables(
        spark, data_dir, "submissions", "respondent_locations", "registered_forms"
    )
    detail_cols = (
        "respondent_id",
        "location_name",
        "distance_metres",
        "tolerance_metres",
    )
    return locations.flag_wrong_location(*inputs).select(*SUBMISSION_KEY, *detail_cols)


def flag_clustered_enumerators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag all submissions from enumerators with tightly clustered GPS locations, a sign of fabricated interviews."""
    return locations.flag_clustered_enumerators(table(spark, data_dir, "submissions"))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag numeric answers more than three standard deviations from their form's mean."""
    return answers.flag_outliers(table(spark, data_dir, "submissions"))


def flag_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions rejected in the collection console, with their enumerator."""
    return answers.flag_rejections(table(spark, data_dir, "submissions")).drop(
        "review_status"
    )


def linked_respondent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of interviews linked by shared phone numbers or respondent IDs."""
    return links.find_linked_groups(table(spark, data_dir, "submissions"))


def rejection_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rejection probability for unreviewed interviews and for a holdout set used to evaluate the model."""
    return predict_rejection_risk(table(spark, data_dir, "submissions"))


def growth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and return the size log entries where a dataset grew by more than 10%."""
    return quality.audit_dataset_growth(Warehouse.scratch(spark, data_dir))


def size_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find size log entries that skip or repeat a day, indicating a missed or duplicate backup run."""
    return storage.find_size_log_gaps(table(spark, data_dir, "size_history"))


def declared_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null, unique and accepted-value tests on the submissions and flag log, and return the failures."""
    failures = data_tests.run_data_tests(
        Warehouse.scratch(spark, data_dir).read, data_tests.SOURCE_TESTS
    )
    return failures.drop("table_name").withColumnRenamed("scope", "form_id")


def answer_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers that violate range, consistency, deny-list or required-field rules."""
    return audits.find_answer_rule_violations(table(spark, data_dir, "submissions"))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions whose answers are always missing, constant or often blank, suggesting a form design issue."""
    return audits.check_column_completeness(table(spark, data_dir, "submissions"))


def enumerator_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enumerators with no recorded locations, a constant duration or a low phone number capture rate."""
    return audits.detect_enumerator_habits(table(spark, data_dir, "submissions"))


def frame_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each form's interviews against its sample frame."""
    inputs = tables(
        spark, data_dir, "submissions", "respondent_locations", "registered_forms"
    )
    return audits.reconcile_sample_frames(*inputs)


def overlapping_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interviews that have invalid timestamps or overlap the next interview on the same device."""
    return audits.find_overlapping_interviews(table(spark, data_dir, "submissions"))


def stalled_fieldwork(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interviewers with no submissions to a project for more than a week."""
    return audits.find_stalled_fieldwork(
        reports(spark, data_dir).harmonized, get_report_time(spark)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations: flags, forms and respondents that reference a missing row."""
    inputs = tables(
        spark,
        data_dir,
        "submissions",
        "qc_flags",
        "registered_forms",
        "respondent_locations",
    )
    return audits.find_orphan_references(*inputs)


def repeated_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find respondents or households visited more than once for the same form."""
    return audits.find_repeated_visits(table(spark, data_dir, "submissions"))
