"""Compare built-in queries with their SQL or Python references on sample, edge-case and empty warehouses."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right

import pytest

from fieldtally.queries import get_all_queries
from fieldtally.queries.sql import load_sql, list_sql_names
from tests import by_hand
from tests.by_hand import fetch_rows
from tests.support import connect_duckdb

QUERIES = get_all_queries()
SQL_REFERENCE_QUERIES = sorted(QUERIES.keys() & list_sql_names())
PYTHON_REFERENCE_QUERIES = sorted(QUERIES.keys() & vars(by_hand).keys())
FREE_FORM_COLUMNS = {
    "audit_events": ["detail"],
    "rejected_control_files": ["row_no", "reason"],
}


@pytest.fixture(params=["sample", "awkward", "empty"])
def snapshot(request, snapshots):
    return snapshots[request.param]


@pytest.fixture
def db(snapshot):
    with connect_duckdb(snapshot.folder) as connection:
        yield connection


@pytest.mark.parametrize("name", ["audit_events"])
def test_audit_details_contain_required_keys(snapshot, name):
    required_keys = {
        "schema_change": {"old_hash", "new_hash", "added_columns", "omitted_columns"},
        "file_ingest": {"file_name", "row_count", "status", "error"},
        "high_db_growth": {"growth_pct", "size_bytes"},
    }
    for event in snapshot.result(name).to_pylist():
        assert required_keys[event["action"]] <= json.loads(event["detail"]).keys()


@pytest.mark.parametrize("name", ["approx_speed_thresholds"])
def test_approx_percentile_rank_error_is_within_one_percent(snapshot, db, name):
    durations_sql = f"SELECT form_id, duration_seconds_number::DOUBLE AS seconds FROM ({load_sql('typed_submissions')})"
    per_form_sql = f"SELECT form_id, list(seconds ORDER BY seconds) FROM ({durations_sql}) WHERE seconds NOT NULL GROUP BY ALL"
    durations = dict(db.execute(per_form_sql).fetchall())
    rows = snapshot.result(name).to_pylist()
    assert {(row["form_id"], row["percentile"]) for row in rows} == {
        (f, p) for f in durations for p in (10, 50, 90)
    }
    for row in rows:
        values = durations[row["form_id"]]
        fraction = row["percentile"] / 100
        assert (
            row["duration_count"] == len(values) and row["duration_seconds"] in values
        )
        assert (
            bisect_left(values, row["duration_seconds"])
            <= (fraction + 0.01) * len(values) + 1
        )
        assert (
            bisect_right(values, row["duration_seconds"])
            >= (fraction - 0.01) * len(values) - 1
        )


@pytest.mark.parametrize("name", ["approx_respondent_reach"])
def test_approx_reach_is_close_to_exact_count(snapshot, db, name):
    exact = {
        (row["grain"], row["member"]): row
        for row in fetch_rows(db, load_sql("exact_respondent_reach"))
    }
    estimates = {
        (row["grain"], row["member"]): row for row in snapshot.result(name).to_pylist()
    }
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert row["interviews"] == exact[key]["interviews"]
        assert row["respondents"] == pytest.approx(
            exact[key]["respondents"], rel=0.05, abs=3
        )
