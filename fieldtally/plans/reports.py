"""Rebuild the reporting tables and run data tests on the stored results."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import total
from fieldtally.operators.reshape import union_by_name
from fieldtally.operators.validation import accepted_values, not_null
from fieldtally.quality.data_tests import TableTests, run_data_tests
from fieldtally.reports.measures import QUOTA_STATUS_SORT
from fieldtally.reports.model import Reports
from fieldtally.session import run_concurrently
from fieldtally.settings import FIELD_NAMES, FieldNames
from fieldtally.sources.schemas import SUBMISSION_KEY
from fieldtally.sources.warehouse import Changes, Warehouse, StagedWrite

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportSpec:
    """A report's constraints and upstream dependencies. Dependencies are rebuilt with the report to stay consistent."""

    key: tuple[str, ...] = ()
    filled: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    values: Mapping[str, Collection[str]] = field(default_factory=dict)
    depends_on: tuple[str, ...] = ()

    def tests(self, table: str) -> TableTests:
        rules = [not_null(f"{column}_not_null", column) for column in self.filled]
        rules += [
            accepted_values(f"{column}_accepted", column, values)
            for column, values in self.values.items()
        ]
        return TableTests(
            table, rules, {f"{column}_unique": column for column in self.unique}
        )


REPORTS = {
    "response_facts": ReportSpec(
        SUBMISSION_KEY,
        filled=("submission_uuid", "is_approved"),
        unique=("submission_uuid",),
        values={"review_status_clean": ("approved", "rejected")},
    ),
    "daily_response_stats": ReportSpec(
        ("form_id", "submission_date"),
        filled=("submission_date",),
        depends_on=("response_facts",),
    ),
    "brand_tracker": ReportSpec(
        ("form_id", "report_date"), filled=("form_id",), depends_on=("response_facts",)
    ),
    "project_daily_submissions": ReportSpec(
        ("form_id", "submission_date"), filled=("form_id", "submission_date")
    ),
    "achievements_by_interviewer": ReportSpec(
        ("form_id", "state_name", "interviewer"),
        filled=("form_id", "state_name", "interviewer"),
    ),
    "quota_vs_achievement": ReportSpec(
        ("form_id", "client_schema", "state_name", "wave_name", "reported_state"),
        filled=("form_id", "state_name", "achieved_submissions", "quota_status"),
        values={"quota_status": tuple(QUOTA_STATUS_SORT)},
        depends_on=("achievements_by_interviewer",),
    ),
    "regional_performance": ReportSpec(
        ("form_id", "state_name"),
        filled=("state_name",),
        depends_on=("achievements_by_interviewer",),
    ),
    "duplicate_respondents": ReportSpec(
        ("form_id", "state_name", "respondent"), filled=("form_id", "duplicate_count")
    ),
    "enumerator_scorecard": ReportSpec(
        ("form_id", "enumerator_id"), filled=("enumerator_id", "quality_score")
    ),
    "qc_flag_summary": ReportSpec(
        ("form_id", "client_schema", "flag_type", "severity", "flag_date"),
        filled=("flag_date", "flag_count"),
        values={"severity": ("critical", "high", "medium", "low")},
    ),
    "sync_health": ReportSpec(("form_id",), filled=("form_id",), unique=("form_id",)),
    "executive_overview": ReportSpec(
        ("form_id",), filled=("form_id", "executive_status"), unique=("form_id",)
    ),
}

# These reports depend on the current time and change with every download attempt, even one that returns no data.
TIME_DEPENDENT_REPORTS = ("sync_health", "executive_overview")


def build_reports(
    warehouse: Warehouse,
    as_of: datetime,
    only: Iterable[str] | None = None,
    names: FieldNames = FIELD_NAMES,
) -> list[str]:
    """Rebuild the selected reports (default: all) and their dependencies in one commit, then run their data tests.

    Test failures are logged and stored in `report_test_failures`, but do not roll back the build.
    Returns the names of the rebuilt reports.
    """
    selected = _with_dependencies(REPORTS if only is None else only)
    _write_reports(Reports(warehouse, as_of, names, shared=True), selected, None)
    record_test_failures(warehouse, {name: REPORTS[name] for name in selected})
    return selected


def refresh_reports(
    warehouse: Warehouse,
    as_of: datetime,
    forms: Collection[str],
    names: FieldNames = FIELD_NAMES,
) -> None:
    """Incrementally refresh every report for the changed `forms`, and update freshness for all forms.

    Other forms' submissions are not read and their rows are not rewritten. Data tests span all forms, so they are
    deferred to the next full build. Falls back to a full build if any report does not exist yet.
    """
    if all(map(warehouse.has, REPORTS)):
        reports = Reports(warehouse, as_of, names, shared=bool(forms), only_forms=forms)
        _write_reports(reports, REPORTS if forms else TIME_DEPENDENT_REPORTS, forms)
    else:
        build_reports(warehouse, as_of, names=names)


def record_test_failures(
    warehouse: Warehouse, tables: Mapping[str, ReportSpec]
) -> None:
    """Run the data tests declared for `tables`, store the failures and log a warning per failing test."""
    failures = run_data_tests(
        warehouse.read, [spec.tests(name) for name, spec in tables.items()]
    )
    is_retested = F.col("table_name").isin(*tables)
    retained_failures = warehouse.read("report_test_failures").filter(~is_retested)
    warehouse.commit(
        Changes(
            replace={"report_test_failures": retained_failures.unionByName(failures)}
        )
    )
    failures_by_test = (
        warehouse.read("report_test_failures")
        .filter(is_retested)
        .groupBy("table_name", "test_name")
    )
    for table, test, row_count in sorted(
        failures_by_test.sum("failing_rows").collect()
    ):
        log.warning("%s: %s fails for %d row(s)", table, test, row_count)


def check_report_keys(
    warehouse: Warehouse, names: Iterable[str] = REPORTS
) -> DataFrame:
    """Count total rows, rows with a null key column and duplicate keys for each stored report."""
    row_count, names = F.col("count"), list(names)
    keys = (
        warehouse.read(name).select(
            F.lit(name), F.array(*map(_cast_to_string, REPORTS[name].key))
        )
        for name in names
    )
    key_counts = (
        reduce(DataFrame.union, keys)
        .toDF("table_name", "key")
        .groupBy("table_name", "key")
        .count()
    )
    all_tables = warehouse.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(names)).alias("table_name")
    )
    return (
        union_by_name([key_counts, all_tables])
        .groupBy("table_name")
        .agg(
            total(row_count).alias("row_count"),
            total(F.when(F.exists("key", F.isnull), row_count)).alias("null_key_rows"),
            F.count_if(row_count > 1).alias("repeated_keys"),
        )
    )


def _cast_to_string(column: str) -> Column:
    return F.col(column).cast("string")


def _write_reports(
    reports: Reports, selected: Collection[str], forms: Collection[str] | None
) -> None:
    """Write reports concurrently and commit them together. `daily_response_stats` reads the staged `response_facts`."""
    warehouse = reports.warehouse

    def write_report(name: str) -> list[StagedWrite]:
        writes = [
            warehouse.write(
                name,
                getattr(reports, name),
                True,
                None if name in TIME_DEPENDENT_REPORTS else forms,
            )
        ]
        if name == "response_facts" and "daily_response_stats" in selected:
            reports.response_facts = warehouse.read_written(*writes)
            writes += write_report("daily_response_stats")
        return writes

    tasks = {
        name: partial(write_report, name)
        for name in selected
        if name != "daily_response_stats"
    }
    warehouse.commit(
        *(
            staged_write
            for writes in run_concurrently(warehouse.spark, tasks).values()
            for staged_write in writes
        )
    )


def _with_dependencies(names: Iterable[str]) -> list[str]:
    ordered: list[str] = []
    for name in names:
        if name not in REPORTS:
            raise ValueError(
                f"unknown report {name!r}; choose from {', '.join(REPORTS)}"
            )
        ordered += [*_with_dependencies(REPORTS[name].depends_on), name]
    return list(dict.fromkeys(ordered))
