"""Tests that extreme but valid numbers and timestamps produce correct results without failing a job."""

from __future__ import annotations

from datetime import date

import pytest

from fieldtally.analysis.extract import analyst_extract
from fieldtally.quality.locations import flag_clustered_enumerators
from fieldtally.quality.speed import flag_speeders
from fieldtally.reports.responses import daily_response_stats, response_facts
from fieldtally.sources.warehouse import Changes, Warehouse
from tests.support import collect_sorted_rows, submissions

HUGE_NUMBER = "999999999999999"


def test_cluster_centre_is_correct_for_extreme_coordinates(spark):
    df = submissions(
        spark,
        *[{"deviceid": "d", "latitude": HUGE_NUMBER, "longitude": f"-{HUGE_NUMBER}.5"}]
        * 8,
    ).coalesce(1)
    centres = (
        flag_clustered_enumerators(df).select("centre_lat", "centre_lon").distinct()
    )
    assert collect_sorted_rows(centres) == [
        (float(HUGE_NUMBER), -float(HUGE_NUMBER) - 0.5)
    ]


def test_high_precision_decimals_are_parsed_as_numbers(spark):
    df = submissions(
        spark,
        {
            "income": f"{HUGE_NUMBER}.{'9' * 60}",
            "amount_spent": f"0.{'0' * 20}4",
            "household_size": "2",
        },
    )
    assert collect_sorted_rows(
        analyst_extract(df), "income_left", "spend_per_person"
    ) == [(1e15, 2e-21)]


def test_shorter_of_two_nearly_equal_durations_is_flagged(spark):
    df = submissions(
        spark,
        {"duration_seconds": HUGE_NUMBER},
        {"duration_seconds": f"{HUGE_NUMBER}.25"},
    )
    assert collect_sorted_rows(flag_speeders(df), "submission_uuid") == ["u0"]


def test_extreme_timestamps_can_be_stored_and_aggregated(spark):
    timestamps = {
        "submissiondate": "Jan 1, 1000",
        "starttime": "0001-01-01",
        "endtime": "9999-12-31T23:59:00Z",
    }
    warehouse = Warehouse.scratch(spark)
    warehouse.commit(
        Changes(
            replace={"facts": response_facts(submissions(spark, *[timestamps] * 40))}
        )
    )
    expected_minutes = ((date.max - date.min).days + 1) * 1440 - 1
    stats = collect_sorted_rows(
        daily_response_stats(warehouse.read("facts")),
        "submission_date",
        "avg_duration_minutes",
    )
    assert stats == [(date(1000, 1, 1), pytest.approx(expected_minutes, abs=0.001))]
