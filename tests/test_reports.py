"""Boundary cases and options of the reports, with manually calculated expected values.

The names and phone numbers are synthetic.
"""

from __future__ import annotations

import pytest

from fieldtally.analysis.extract import analyst_extract
from fieldtally.reports import dashboards, health, progress
from fieldtally.reports.harmonize import harmonize
from fieldtally.settings import FIELD_NAMES, FieldNames
from tests.support import (
    NOW,
    minutes_from_now,
    form,
    create_df,
    collect_sorted_rows,
    submissions,
)

MINUTES_PER_DAY = 1440


def harmonized(spark, *rows: dict, names: FieldNames = FIELD_NAMES):
    registry = create_df(
        spark, "registered_forms", [form("f"), form("coded", coded_states=True)]
    )
    state_codes = create_df(
        spark, "gps_boundaries", [{"region": "Alder", "state_code": "25"}]
    )
    return harmonize(submissions(spark, *rows), registry, state_codes, names)


def test_state_codes_are_decoded_only_for_forms_that_use_them(spark):
    coded_rows = [{"form_id": "coded", "sta": code} for code in ("025", "99", "0")]
    states = collect_sorted_rows(
        harmonized(spark, *coded_rows, {"sta": "025"}), "submission_uuid", "state_name"
    )
    assert states == [("u0", "Alder"), ("u1", "99"), ("u2", "0"), ("u3", "025")]


def test_custom_field_names_match_case_insensitively(spark):
    names = FieldNames(state=("PROVINCE",), phone=("Mobile",), respondent_name=("who",))
    answers = {"Province": " A ", "MOBILE": "+999 801-22"}, {
        "MOBILE": "n/a",
        "Who": " Ada ",
    }
    df = harmonized(spark, *answers, names=names)
    assert collect_sorted_rows(df, "state_name", "respondent") == [
        ("A", "99980122"),
        ("Unknown", "ada"),
    ]


def test_quota_status_boundaries(spark):
    cases = {
        "a": (None, 3),
        "b": (10, 0),
        "c": (10, 7),
        "d": (10, 8),
        "e": (10, 10),
        "f": (0, 0),
        "g": (0, 1),
    }
    interviews = (
        {"state": state.upper()}
        for state, (_, achieved) in cases.items()
        for _ in range(achieved)
    )
    quotas = [
        ("f", "client_acme", state, "w", target, target is not None)
        for state, (target, _) in cases.items()
    ]
    totals = progress.state_totals(harmonized(spark, *interviews))
    report = progress.quota_vs_achievement(
        totals, create_df(spark, "state_quotas", quotas)
    )
    assert collect_sorted_rows(
        report, "state_name", "remaining_to_quota", "quota_status"
    ) == [
        ("A", None, "no_quota"),
        ("b", 10, "not_started"),
        ("c", 3, "behind"),
        ("d", 2, "on_track"),
        ("e", 0, "met"),
        ("f", 0, "not_started"),
        ("g", 0, "met"),
    ]


def test_state_spellings_can_be_merged(spark):
    totals = progress.state_totals(
        harmonized(spark, {"state": "alder"}, {"state": "ALDER"}), merge_spellings=True
    )
    assert collect_sorted_rows(totals, "state_name", "total_submissions") == [
        ("Alder", 2)
    ]


def test_rolling_count_uses_row_window_and_calendar_count_uses_date_range(spark):
    flags = create_df(
        spark,
        "qc_flags",
        [
            {
                "submission_uuid": "u",
                "flagged_at": minutes_from_now(day * MINUTES_PER_DAY),
            }
            for day in (0, 6, 7, 20)
        ],
    )
    totals = collect_sorted_rows(
        health.qc_flag_summary(flags), "rolling_7d_count", "calendar_7d_count"
    )
    assert totals == [(1, 1), (2, 2), (3, 2), (4, 1)]


@pytest.mark.parametrize(
    ("agreed_limits", "status"), [(False, "stale"), (True, "healthy")]
)
def test_freshness_threshold_is_one_day_or_form_max_lag(spark, agreed_limits, status):
    registry = create_df(spark, "registered_forms", [form("f", max_lag_minutes=1800)])
    sync_state = create_df(
        spark,
        "sync_state",
        [("f", minutes_from_now(-1500), "success", minutes_from_now(-1500))],
    )
    assert collect_sorted_rows(
        health.sync_health(registry, sync_state, NOW, agreed_limits), "health_status"
    ) == [status]


def test_maximum_score_has_separate_bucket(spark):
    scores = create_df(
        spark,
        "form_id string, quality_score double",
        [("f", score) for score in (None, 20, 99, 100)],
    )
    assert collect_sorted_rows(
        dashboards.score_distribution(scores), "score_bucket"
    ) == [1, 2, 5, 6]


def test_extract_drops_pii_columns_case_insensitively_and_keeps_other_answers(spark):
    extract = analyst_extract(
        submissions(
            spark, {"RPN": "1", "Latitude": "2", "respondent_name": "Ada", "q1.x": ""}
        )
    )
    assert not {"RPN", "Latitude", "respondent_name"} & set(extract.columns)
    assert collect_sorted_rows(extract, "`q1.x`", "income_left") == [(None, 0)]
