"""Helpers for building test data and comparing results."""

from __future__ import annotations

import hashlib
import hmac
import io
import json
import math
import re
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtally.queries.snapshot import SAMPLE_REPORT_TIME, SAMPLE_SECRET
from fieldtally.sources.schemas import TABLES

NOW = SAMPLE_REPORT_TIME

SEED_TABLES = (
    "submissions",
    "pull_batches",
    "push_requests",
    "landed_files",
    "qc_flags",
    "respondent_locations",
    "size_history",
    "registered_forms",
    "sync_state",
    "form_versions",
    "state_quotas",
    "gps_boundaries",
    "boundary_files",
)


def minutes_from_now(minutes: float) -> datetime:
    return NOW + timedelta(minutes=minutes)


def create_arrow_table(schema: str, rows: list) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of a table in `TABLES`."""
    schema = TABLES[schema].columns if schema in TABLES else schema
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def submission_schema(questions) -> str:
    system_ddl = TABLES["submissions"].columns
    answer_columns = (
        name
        for name in dict.fromkeys(questions)
        if not re.search(rf"\b{name} ", system_ddl)
    )
    return ", ".join([system_ddl, *(f"`{name}` string" for name in answer_columns)])


def submissions(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create submissions with only the given answers. `form_id` defaults to `f` and `submission_uuid` to `u<n>`."""
    keyed_rows = [
        {"form_id": "f", "submission_uuid": f"u{index}", **row}
        for index, row in enumerate(rows)
    ]
    return create_df(
        spark, submission_schema(name for row in rows for name in row), keyed_rows
    )


def write_table(path: Path, name: str, rows: list, questions=None) -> None:
    schema = TABLES[name].columns
    if name == "submissions":
        schema = submission_schema(
            questions or (column for row in rows for column in row)
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


def write_tables(directory: Path, **tables: list) -> str:
    for name, rows in tables.items():
        write_table(directory / f"{name}.parquet", name, rows)
    return str(directory)


def form(form_id: str, **settings) -> dict:
    """Build a `registered_forms` row."""
    defaults = {
        "client": "acme",
        "client_schema": "client_acme",
        "active": True,
        "coded_states": False,
    }
    return {
        "form_id": form_id,
        "table_name": form_id,
        "registered_at": NOW,
        "updated_at": NOW,
        **defaults,
        **settings,
    }


def make_batch(
    batch_id: int,
    minute: float,
    body,
    form_id: str = "f",
    http_status: int | None = 200,
) -> tuple:
    """Build a `pull_batches` row. The body is serialized as JSON unless it is a string or None."""
    return (
        batch_id,
        form_id,
        minutes_from_now(minute),
        http_status,
        body if isinstance(body, str | None) else json.dumps(body),
    )


def sign_body(body: bytes, secret: str = SAMPLE_SECRET) -> str:
    return hmac.new(secret.encode(), body, hashlib.sha256).hexdigest()


def make_request(
    request_id: int, minute: float, body, form_id: str = "f", **credentials
) -> dict:
    """Build a `push_requests` row, with a valid signature unless `credentials` are given."""
    body = body if isinstance(body, bytes) else json.dumps(body).encode()
    row = {
        "request_id": request_id,
        "form_id": form_id,
        "received_at": minutes_from_now(minute),
        "body": body,
    }
    return row | (credentials or {"signature": sign_body(body)})


def make_xlsx(rows: list[list | None], styles: str | None = None) -> bytes:
    """Build an XLSX file. Use None to omit a cell or row, and an (attributes, inner XML) tuple for a custom cell."""
    shared_strings = list(
        dict.fromkeys(
            value for row in rows for value in row or () if isinstance(value, str)
        )
    )

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            value = ('t="s"', f"<v>{shared_strings.index(value)}</v>")
        attributes, inner_xml = (
            value if isinstance(value, tuple) else ("", f"<v>{value}</v>")
        )
        return f'<c r="{address}" {attributes}>{inner_xml}</c>'

    xml_by_row = {
        row_number: "".join(
            render_cell(f"{chr(65 + col_index)}{row_number}", value)
            for col_index, value in enumerate(row)
            if value is not None
        )
        for row_number, row in enumerate(rows, start=1)
        if row is not None
    }
    parts = {
        "xl/workbook.xml": '<workbook xmlns="urn:a" xmlns:r="urn:b"><sheets><sheet r:id="first"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<links><link Id="first" Target="worksheets/data.xml"/></links>',
        "xl/worksheets/data.xml": '<worksheet xmlns="urn:a"><sheetData>'
        + "".join(
            f'<row r="{row_number}">{row_xml}</row>'
            for row_number, row_xml in xml_by_row.items()
        )
        + "</sheetData></worksheet>",
        "xl/sharedStrings.xml": "<sst>"
        + "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
        + "</sst>",
        "xl/styles.xml": styles,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            if text:
                archive.writestr(name, text)
    return buffer.getvalue()


def connect_duckdb(directory: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each seed table in `directory`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SEED_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'")
    return connection


def collect_dicts(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect rows as dicts with timestamps in UTC, regardless of the session or system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {
            name: value.astimezone(UTC) if getattr(value, "tzinfo", None) else value
            for name, value in row.items()
        }
        for row in (table if isinstance(table, list) else table.to_pylist())
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if there is only one column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_sort_key,
    )
    return [row[0] if len(row) == 1 else row for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that columns match in order and rows match in any order. Doubles are compared with a tolerance."""
    actual, expected = (
        sorted(collect_dicts(rows), key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        normalized_row = {
            name: expected_row[name] if _is_close(value, expected_row[name]) else value
            for name, value in actual_row.items()
        }
        assert normalized_row == expected_row
    assert len(actual) == len(expected)


def _is_close(left, right) -> bool:
    return (
        isinstance(left, float)
        and right is not None
        and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    )


def _sort_key(values) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in values
    ]
