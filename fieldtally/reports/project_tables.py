"""Full-width tables for the project dashboard.

Each table covers all projects in `forms`. Projects without data get a placeholder row so that the dashboard can explain
why the table is empty. Passing `project` filters the table to that project and sorts it in display order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.times import to_utc_date
from fieldtally.reports.dashboards import (
    NO_DUPLICATES,
    NO_FLAGS,
    NO_SUBMISSIONS,
    with_placeholders,
)

_STATUS_COUNT_COLUMNS = (
    "total_submissions",
    "approved_submissions",
    "rejected_submissions",
)


def interviewer_table(
    forms: DataFrame, achievements: DataFrame, project: str | None = None
) -> DataFrame:
    """Return submission counts per interviewer across all states, highest total first."""
    df = achievements.groupBy("form_id", "interviewer").agg(
        *(F.sum(name).alias(name) for name in _STATUS_COUNT_COLUMNS)
    )
    return _build_project_table(
        forms,
        df,
        {"interviewer": NO_SUBMISSIONS},
        project,
        [F.desc("total_submissions"), "interviewer"],
    )


def daily_table(
    forms: DataFrame, daily: DataFrame, as_of: datetime, project: str | None = None
) -> DataFrame:
    """Return daily submission counts in date order. Days without submissions are not filled in."""
    df = daily.select("form_id", "submission_date", *_STATUS_COUNT_COLUMNS)
    return _build_project_table(
        forms, df, {"submission_date": to_utc_date(as_of)}, project, ["submission_date"]
    )


def duplicates_table(
    forms: DataFrame, duplicates: DataFrame, project: str | None = None
) -> DataFrame:
    """Return duplicate respondents, highest count first. They are left unmasked so that supervisors can call them back;
    use `fact_duplicates` for all other audiences.
    """
    df = duplicates.select(
        "form_id", "state_name", "respondent", "submission_count", "duplicate_count"
    )
    order_by = [F.desc("duplicate_count"), "state_name", "respondent"]
    return _build_project_table(
        forms, df, {"state_name": NO_DUPLICATES}, project, order_by
    )


def scorecard_table(
    forms: DataFrame, scorecard: DataFrame, project: str | None = None
) -> DataFrame:
    """Return the full enumerator scorecard in rank order."""
    count_columns = (
        "total_submissions",
        "total_flags",
        "critical_flags",
        "high_flags",
        "medium_flags",
    )
    df = scorecard.select(
        "form_id",
        "enumerator_id",
        *count_columns,
        "flag_rate",
        "quality_score",
        "rank_in_form",
    )
    order_by = ["rank_in_form", F.desc("total_submissions"), "enumerator_id"]
    return _build_project_table(
        forms, df, {"enumerator_id": NO_SUBMISSIONS}, project, order_by
    )


def flags_table(
    forms: DataFrame,
    flag_summary: DataFrame,
    as_of: datetime,
    project: str | None = None,
) -> DataFrame:
    """Return flag counts by day, type and severity, latest first. Flags under a former client get separate rows."""
    count_columns = ("flag_count", "affected_submissions", "rolling_7d_count")
    df = flag_summary.select(
        "form_id", "flag_date", "flag_type", "severity", *count_columns
    )
    placeholder_values = {
        "flag_date": to_utc_date(as_of),
        "flag_type": NO_FLAGS,
        "severity": "low",
    }
    return _build_project_table(
        forms,
        df,
        placeholder_values,
        project,
        [F.desc("flag_date"), "severity", "flag_type"],
    )


def _build_project_table(
    forms: DataFrame,
    df: DataFrame,
    placeholder_values: Mapping[str, object],
    project: str | None,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add placeholder rows for empty projects, with counts set to 0 and other unspecified columns left null."""
    if project is not None:
        forms, df = (frame.filter(F.col("form_id") == project) for frame in (forms, df))
    placeholders = forms.select(
        "form_id",
        *(F.lit(value).alias(name) for name, value in placeholder_values.items()),
    )
    count_columns = [name for name, data_type in df.dtypes if data_type == "bigint"]
    table = with_placeholders(df, placeholders, ["form_id"]).fillna(0, count_columns)
    return table if project is None else table.orderBy(*order_by)
