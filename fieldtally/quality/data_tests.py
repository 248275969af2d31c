"""Declarative data tests, defined per table and column, that can run against any set of tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.reshape import union_by_name
from fieldtally.operators.validation import (
    ValidationRule,
    accepted_values,
    not_null,
    unique,
    find_violations,
)

# The review statuses that the collection console writes.
CONSOLE_STATUSES = (
    "approved",
    "rejected",
    "unknown",
    "APPROVED",
    "REJECTED",
    "UNKNOWN",
)


@dataclass(frozen=True)
class TableTests:
    """Tests for one table: row-level `rules` with failures counted per `scope`, and `unique` columns by test name."""

    table: str
    rules: Sequence[ValidationRule] = ()
    unique: Mapping[str, str] = field(default_factory=dict)
    scope: str | None = None


SOURCE_TESTS = (
    TableTests(
        "submissions",
        rules=[
            not_null("status_not_null", "review_status"),
            accepted_values("status_accepted", "review_status", CONSOLE_STATUSES),
        ],
        unique={"uuid_unique": "submission_uuid"},
        scope="form_id",
    ),
    TableTests(
        "qc_flags",
        rules=[not_null("flag_time_not_null", "flagged_at")],
        scope="form_id",
    ),
)


def run_data_tests(
    read_table: Callable[[str], DataFrame], table_tests: Iterable[TableTests]
) -> DataFrame:
    """Return the `failing_rows` count per table, test, scope and failing value. Nulls appear as empty strings."""
    failures = union_by_name(
        failures.select(F.lit(tests.table).alias("table_name"), "*")
        for tests in table_tests
        for failures in _iter_test_failures(read_table(tests.table), tests)
    )
    grouped = failures.fillna("").groupBy("table_name", "test_name", "scope", "value")
    return grouped.agg(F.sum("failing_rows").alias("failing_rows"))


def _iter_test_failures(table: DataFrame, tests: TableTests) -> Iterator[DataFrame]:
    if tests.rules:
        scope = (F.col(tests.scope).cast("string") if tests.scope else F.lit("")).alias(
            "scope"
        )
        violations = find_violations(
            table, tests.rules, [scope, F.lit(1).alias("failing_rows")]
        )
        yield violations.withColumnRenamed("rule_name", "test_name")
    for name, column in tests.unique.items():
        yield unique(table, column).select(
            F.lit(name).alias("test_name"),
            F.lit("").alias("scope"),
            F.col(column).cast("string").alias("value"),
            F.col("row_count").alias("failing_rows"),
        )
