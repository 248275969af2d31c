"""Tests for the data quality checks, the report build and the nightly pipeline that runs them."""

from __future__ import annotations

import json
from datetime import date

import pytest

from fieldtally.plans import quality, separate_tables
from fieldtally.reports import measures
from fieldtally.sources.warehouse import Warehouse
from tests.support import (
    minutes_from_now,
    form,
    create_df,
    collect_sorted_rows,
    write_tables,
)

# The phone number is synthetic test data.
BASE_ANSWERS = {
    "respondent_phone": "0999111222",
    "submission_date": "2026-03-05",
    "deviceid": "d1",
    "state": "Alder",
}
OLD_FLAG = (
    7,
    "a",
    "client_acme",
    "f",
    "duplicate_phone",
    "low",
    "{}",
    minutes_from_now(-60),
    None,
)


class FailingWarehouse(Warehouse):
    """Warehouse that fails on writes to the table named by `broken`."""

    broken: str | None = None

    def write(self, name, *args):
        if name == self.broken:
            raise RuntimeError("stopped")
        return super().write(name, *args)


def test_reports_from_separate_tables_resolve_columns_per_table(spark, tmp_path):
    tables = {
        "f": (
            "KEY string, RPN string, Phone string, RN string",
            [("a", None, "1", "Ada"), ("b", None, "2", "ada")],
        ),
        "g": ("submission_uuid string, StartTime string", [("c", "2026-03-05")]),
    }
    for name, table in tables.items():
        create_df(spark, *table).write.parquet(
            str(tmp_path / "forms/client_schema=client_acme" / f"table_name={name}")
        )
    seed_dir = write_tables(
        tmp_path / "seed", registered_forms=[form("f"), form("g"), form("absent")]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed_dir)
    separate_tables.build_reports_from_tables(warehouse, str(tmp_path / "forms"))
    assert collect_sorted_rows(separate_tables.summarize_table_reports(warehouse)) == [
        ("absent", False, None, None, None, 0, 0, 0, 0, 0, 0),
        ("f", True, None, "RPN", "RN", 2, 2, 2, 1, 0, 1),
        ("g", True, "StartTime", None, None, 1, 1, 1, 1, 1, 0),
    ]
