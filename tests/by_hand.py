"""Row-by-row reference implementations for queries that cannot be expressed as a single SQL statement."""

from __future__ import annotations

import hashlib
import html
import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa

from fieldtally.plans.publish import STAR_SCHEMA
from fieldtally.plans.reports import REPORTS
from fieldtally.queries.sql import load_sql


def fetch_rows(db, sql: str) -> list[dict]:
    return db.sql(sql).to_arrow_table().to_pylist()


def schema_fingerprints(db) -> list[dict]:
    fingerprints = []
    for row in _fetch_accepted_batches(db):
        names = sorted(
            {
                name
                for element in json.loads(row["body"])
                if isinstance(element, dict)
                for name in element
            }
        )
        fingerprint = {
            "column_manifest": names,
            "version_hash": _hash_field_names(names),
        }
        fingerprints.append(_select_columns(row, "batch_id", "form_id") | fingerprint)
    return fingerprints


def schema_drift_log(db) -> list[dict]:
    versions = fetch_rows(
        db, "FROM form_versions ORDER BY detected_at NULLS LAST, version_hash"
    )
    current_schemas = {
        row["form_id"]: (row["version_hash"], set(row["column_manifest"]))
        for row in versions
    }
    events = []
    for row in schema_fingerprints(db):
        old_hash, known_columns = current_schemas.get(row["form_id"], (None, set()))
        columns = set(row["column_manifest"])
        if columns - known_columns:
            current_schemas[row["form_id"]] = (
                _hash_field_names(columns | known_columns),
                columns | known_columns,
            )
            events.append(
                _select_columns(row, "batch_id", "form_id")
                | {"event": "extended" if old_hash else "baseline"}
                | {
                    "old_hash": old_hash,
                    "new_hash": _hash_field_names(columns | known_columns),
                }
                | {
                    "added_columns": sorted(columns - known_columns),
                    "omitted_columns": sorted(known_columns - columns),
                }
            )
    return events


def schema_mismatches(db) -> list[dict]:
    versions = fetch_rows(
        db, "FROM form_versions ORDER BY detected_at NULLS LAST, version_hash"
    )
    current_hashes = {row["form_id"]: row["version_hash"] for row in versions}
    return [
        _select_columns(row, "batch_id", "form_id", "version_hash")
        | {"expected_hash": current_hashes[row["form_id"]]}
        for row in schema_fingerprints(db)
        if current_hashes.get(row["form_id"]) not in (None, row["version_hash"])
    ]


def file_drop_stream(db) -> list[dict]:
    columns = (
        "file_id",
        "file_name",
        "table_name",
        "status",
        "error",
        "row_count",
        "column_names",
    )
    return [_select_columns(file, *columns) for file in _parse_delimited_uploads(db)]


def upload_table_rows(db) -> list[dict]:
    row_counts, rows = Counter(), []
    for file in _parse_delimited_uploads(db):
        for row in file["rows"]:
            row_counts[file["table_name"]] += 1
            cells = [
                f"{name}={value}" for name, value in zip(file["column_names"], row)
            ]
            row_key = {
                "table_name": file["table_name"],
                "file_row_id": row_counts[file["table_name"]],
            }
            rows.append(row_key | {"file_id": file["file_id"], "cells": cells})
    return rows


def workbook_upload_cells(db) -> list[dict]:
    cells = []
    for file in _files(db, "uploads", r"\.xlsx"):
        sheet = _read_sheet(file["content"])
        header = sheet[0] if sheet and len(sheet[0]) > 1 else {}
        for row_no, row in enumerate(sheet[1:], start=1):
            for column_no, (letter, name) in enumerate(header.items(), start=1):
                cells.append(
                    {
                        "file_id": file["file_id"],
                        "table_name": _sanitize_name(file["file_name"][:-5].lower()),
                    }
                    | {"row_no": row_no, "column_no": column_no}
                    | {
                        "column_name": _sanitize_name(name.strip()),
                        "value": row.get(letter, ""),
                    }
                )
    return cells


def raw_archive(db) -> list[dict]:
    clients = {
        row["form_id"]: row["client"] for row in fetch_rows(db, "FROM registered_forms")
    }
    pushes = fetch_rows(
        db, f"FROM ({load_sql('push_outcomes')}) WHERE outcome = 'accepted'"
    )
    pulls = _fetch_accepted_batches(db)
    payloads = [
        ("pull", b["batch_id"], b["form_id"], b["started_at"], b["body"].encode())
        for b in pulls
    ]
    payloads += [
        ("push", r["request_id"], r["form_id"], r["received_at"], r["body"])
        for r in pushes
    ]
    payloads += [
        ("upload", f["file_id"], "uploads", f["landed_at"], f["content"])
        for f in _parse_delimited_uploads(db)
        if f["rows"]
    ]
    return [
        {
            "source": source,
            "source_id": source_id,
            "client": "internal" if source == "upload" else clients.get(form_id),
        }
        | {"form_id": form_id, "arrived_at": arrived_at}
        | {"size_bytes": len(payload), "sha256": hashlib.sha256(payload).hexdigest()}
        for source, source_id, form_id, arrived_at, payload in payloads
    ]


def audit_events(db) -> list[dict]:
    """Return the expected audit log, excluding the JSON detail."""
    start_times = {
        row["batch_id"]: row["started_at"] for row in _fetch_accepted_batches(db)
    }
    alerts = fetch_rows(
        db,
        f"SELECT entry_id, logged_on::TIMESTAMPTZ AS night FROM ({load_sql('growth_alerts')})",
    )
    schema_changes = (
        event for event in schema_drift_log(db) if event["event"] == "extended"
    )
    events = [
        ("schema_change", e["batch_id"], e["form_id"], start_times[e["batch_id"]])
        for e in schema_changes
    ]
    events += [
        ("file_ingest", file["file_id"], "internal", file["landed_at"])
        for file in _parse_delimited_uploads(db)
    ]
    events += [
        ("high_db_growth", alert["entry_id"], None, alert["night"]) for alert in alerts
    ]
    return [
        dict(zip(("action", "source_id", "schema_name", "created_at"), event))
        for event in events
    ]


def quota_import(db) -> list[dict]:
    rows = fetch_rows(db, "SELECT * EXCLUDE (created_at) FROM state_quotas")
    rows += [row for _, file_rows in _parse_quota_files(db) for row in file_rows or ()]
    return list({tuple(row.values())[:4]: row for row in rows}.values())


def registry_sync(db) -> list[dict]:
    rows = fetch_rows(
        db,
        "SELECT form_id, client, client_schema, table_name, active, max_lag_minutes FROM registered_forms",
    )
    rows += [
        row for _, file_rows in _parse_registry_files(db) for row in file_rows or ()
    ]
    return list({row["form_id"]: row for row in rows}.values())


def rejected_control_files(db) -> list[dict]:
    """Return the expected rejected files, excluding the first invalid row and the rejection reason."""
    files_by_kind = {
        "quotas": _parse_quota_files(db),
        "registry": _parse_registry_files(db),
    }
    return [
        {"kind": kind} | _select_columns(file, "file_id", "file_name")
        for kind, files in files_by_kind.items()
        for file, rows in files
        if rows is None
    ]


def boundary_import(db) -> list[dict]:
    bbox_columns = ("min_lat", "max_lat", "min_lon", "max_lon")
    rows = [row | {"file_id": None} for row in fetch_rows(db, "FROM gps_boundaries")]
    for file in fetch_rows(
        db,
        "FROM boundary_files WHERE folder = 'boundaries' ORDER BY landed_at, file_id",
    ):
        header, *lines = _read_delimited(file["content"]) or [[]]
        file_rows = [
            defaultdict(str, zip(header, line), file_id=file["file_id"])
            for line in lines
        ]
        if all(
            row["region"]
            and row["state_code"]
            and all(_is_coordinate(row[column]) for column in bbox_columns)
            for row in file_rows
        ):
            rows += file_rows
    return [
        _select_columns(row, "region", "state_code")
        | {column: float(_round_degrees(row[column])) for column in bbox_columns}
        | _select_columns(row, "file_id")
        for row in {row["region"]: row for row in rows}.values()
    ]


def sample_frame_load(db) -> list[dict]:
    existing_keys = {
        tuple(row.values())[:3] for row in fetch_rows(db, "FROM respondent_locations")
    }
    results = []
    for file in _files(db, "frames"):
        header, *rows = _read_delimited(file["content"]) or [[]]
        keys = {tuple(row[:3]) for row in rows}
        if len(header) != 7 or not all(map(_is_valid_sample_frame_row, rows)):
            status = "invalid"
        elif len(keys) < len(rows) or keys & existing_keys:
            status = "duplicate_key"
        else:
            status = "loaded"
            existing_keys |= keys
        results.append(
            {
                "file_id": file["file_id"],
                "status": status,
                "rows_loaded": len(rows) * (status == "loaded"),
            }
        )
    return results


def linked_respondent_groups(db) -> list[dict]:
    keys_by_identifier = defaultdict(list)
    identifiers_by_key = defaultdict(list)
    for row in fetch_rows(db, "FROM submissions"):
        key = row["form_id"], row["submission_uuid"]
        phone = re.sub(
            "[^0-9]",
            "",
            _first_non_blank_answer(row, "rpn", "respondent_phone", "phone"),
        )
        if len(phone) >= 7 and phone not in ("0" * 10, "0" * 11, "08000000000"):
            identifiers_by_key[key].append(phone)
        if respondent_id := _first_non_blank_answer(
            row, "respondent_id", "household_id"
        ).lower():
            identifiers_by_key[key].append((row["form_id"], respondent_id))
        for identifier in identifiers_by_key[key]:
            keys_by_identifier[identifier].append(key)

    rows = []
    for min_key in sorted(identifiers_by_key):
        component, frontier = set(), list(identifiers_by_key[min_key])
        while frontier:
            for member in keys_by_identifier.pop(frontier.pop(), ()):
                component.add(member)
                frontier += identifiers_by_key[member]
        rows += [
            (*member, *min_key, len(component))
            for member in component
            if len(component) > 1
        ]
    return [
        dict(
            zip(
                (
                    "form_id",
                    "submission_uuid",
                    "group_form_id",
                    "group_uuid",
                    "group_size",
                ),
                row,
            )
        )
        for row in rows
    ]


def report_build(db) -> list[dict]:
    table_stats = []
    for name, report in REPORTS.items():
        key_counts = Counter(
            db.execute(
                f"SELECT {', '.join(report.key)} FROM ({load_sql(name)})"
            ).fetchall()
        )
        table_stats.append(
            {"table_name": name, "row_count": key_counts.total()}
            | {
                "null_key_rows": sum(
                    count for key, count in key_counts.items() if None in key
                )
            }
            | {"repeated_keys": sum(count > 1 for count in key_counts.values())}
        )
    return table_stats


def star_schema_publish(db) -> list[dict]:
    project_counts = {
        name: Counter(row.get("project_name") for row in fetch_rows(db, load_sql(name)))
        for name in STAR_SCHEMA
    }
    return [
        {"table_name": name, "project_name": project or "", "row_count": count}
        | {
            "in_dimension": (
                None if project is None else project in project_counts["dim_project"]
            )
        }
        for name, counts in project_counts.items()
        for project, count in (counts or {None: 0}).items()
    ]


def catalog_entries(db) -> list[dict]:
    """Return the minimum expected catalog entries. The stored tables may have additional columns."""
    tables = {name: db.sql(load_sql(name)).to_arrow_table() for name in STAR_SCHEMA}
    return [
        {"table_name": name, "column_name": column, "row_count": len(table)}
        for name, table in tables.items()
        for column in table.column_names
    ]


def continuous_qc_stream(db) -> list[dict]:
    """Return the result of a nightly run over both feeds, since they arrive in a single micro-batch."""
    return _run_nightly_stages(db, "both")


def nightly_run(db) -> list[dict]:
    return _run_nightly_stages(db, "pull")


def _run_nightly_stages(db, feed: str) -> list[dict]:
    """Run the SQL for the three stages in order, redefining the views so each stage reads the previous one's output."""
    initial_counts = Counter(
        row["form_id"] for row in fetch_rows(db, "SELECT form_id FROM submissions")
    )
    schema = db.sql("FROM submissions LIMIT 0").to_arrow_table().schema
    loaded = fetch_rows(
        db, f"FROM ({load_sql('merged_submissions')}) WHERE feed = '{feed}'"
    )
    merged = [
        row | dict(pair.split("=", 1) for pair in row["answers"]) for row in loaded
    ]
    db.register("merged", pa.Table.from_pylist(merged, schema))
    db.execute("CREATE OR REPLACE VIEW submissions AS FROM merged")
    db.execute(f"CREATE TABLE findings AS {load_sql('quality_control_run')}")
    exploded_flags_sql = "SELECT *, unnest(range(flag_count)) AS flag_id FROM findings"
    db.execute(
        f"CREATE TABLE log AS FROM qc_flags UNION ALL BY NAME {exploded_flags_sql}"
    )
    db.execute("CREATE OR REPLACE VIEW qc_flags AS FROM log")

    def aggregate_by_form(agg_expr: str, table: str) -> dict:
        source = table if table == "findings" else f"({load_sql(table)})"
        return dict(
            db.execute(
                f"SELECT form_id, {agg_expr} FROM {source} GROUP BY form_id"
            ).fetchall()
        )

    new_flags = aggregate_by_form("sum(flag_count)", "findings")
    scores = aggregate_by_form(
        "(200 * sum(quality_score::BIGINT) + count(*)) // (2 * count(*)) / 100",
        "enumerator_scorecard",
    )
    duplicates = aggregate_by_form("sum(duplicate_count)", "duplicate_respondents")
    remaining = aggregate_by_form("sum(remaining_to_quota)", "quota_vs_achievement")
    overview_sql = f"SELECT form_id, total_submissions, total_qc_flags FROM ({load_sql('executive_overview')})"
    return [
        {
            "form_id": form_id,
            "total_submissions": row_count,
            "inserted": row_count - initial_counts[form_id],
        }
        | {
            "new_flags": new_flags.get(form_id, 0),
            "total_flags": flag_count,
            "avg_quality_score": scores.get(form_id),
        }
        | {
            "duplicate_count": duplicates.get(form_id, 0),
            "remaining_to_quota": remaining.get(form_id) or 0,
        }
        for form_id, row_count, flag_count in db.execute(overview_sql).fetchall()
    ]


def _select_columns(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def _hash_field_names(names) -> str:
    return hashlib.sha256(json.dumps(sorted(names)).encode()).hexdigest()[:16]


def _sanitize_name(name: str) -> str:
    return re.sub("[^A-Za-z0-9_]", "_", name)


def _first_non_blank_answer(row: dict, *names: str) -> str:
    return next(filter(None, ((row[name] or "").strip(" ") for name in names)), "")


def _fetch_accepted_batches(db) -> list[dict]:
    return fetch_rows(
        db,
        f"FROM ({load_sql('pull_outcomes')}) WHERE outcome = 'accepted' ORDER BY started_at, batch_id",
    )


def _files(db, folder: str, ending: str = "") -> list[dict]:
    files = fetch_rows(
        db, f"FROM landed_files WHERE folder = '{folder}' ORDER BY landed_at, file_id"
    )
    return [
        file for file in files if re.search(rf"{ending}\Z", file["file_name"].lower())
    ]


def _read_delimited(content: bytes, delimiter: str = ",") -> list[list[str]] | None:
    """Return the header and the data rows padded to its width, or None if the file cannot be parsed."""
    try:
        text = content.decode().removeprefix("\N{BYTE ORDER MARK}") + "\n"
    except UnicodeDecodeError:
        return None
    field_pattern = re.compile(
        rf'(?:"((?:[^"]|"")*+)"|(?!"))([^{delimiter}\r\n]*)({delimiter}|\r?\n)'
    )
    rows, row, offset = [], [], 0
    while offset < len(text):
        if not (match := field_pattern.match(text, offset)):
            return None
        offset, (quoted, unquoted, terminator) = match.end(), match.groups()
        if row or unquoted or quoted is not None or terminator == delimiter:
            row.append((quoted or "").replace('""', '"') + unquoted)
        if row and terminator != delimiter:
            rows, row = [*rows, row], []
    if any(len(row) > len(rows[0]) for row in rows):
        return None
    return [row + [""] * (len(rows[0]) - len(row)) for row in rows]


def _read_sheet(content: bytes) -> list[dict[str, str]]:
    """Return each worksheet row as a mapping from column letter to cell text."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared_strings = re.findall(
        r"<si><t[^>]*>(.*?)</t></si>",
        archive.read("xl/sharedStrings.xml").decode(),
        re.DOTALL,
    )
    sheet_xml = archive.read(
        next(name for name in archive.namelist() if "worksheets" in name)
    ).decode()
    return [
        {
            letter: (
                html.unescape(shared_strings[int(value)])
                if 't="s"' in attributes
                else value
            )
            for letter, attributes, value in re.findall(
                r'<c r="([A-Z]+)\d+"([^>]*)><v>(.*?)</v>', row
            )
        }
        for row in re.findall("<row[^>]*>(.*?)</row>", sheet_xml)
    ]


def _parse_delimited_uploads(db) -> list[dict]:
    uploads = []
    for file in _files(db, "uploads", r"\.[ct]sv"):
        name = file["file_name"].lower()
        rows = _read_delimited(file["content"], "\t" if name.endswith(".tsv") else ",")
        error = None
        if rows is None:
            error = "unreadable"
        elif len(rows) < 2:
            error = "empty"
        elif len(rows[0]) < 2:
            error = "too_few_columns"
        uploads.append(
            file
            | {
                "table_name": _sanitize_name(name[:-4]),
                "status": "failed" if error else "success",
                "error": error,
            }
            | {
                "rows": [] if error else rows[1:],
                "row_count": 0 if error else len(rows) - 1,
            }
            | {
                "column_names": (
                    None
                    if error
                    else [_sanitize_name(column.strip()) for column in rows[0]]
                )
            }
        )
    return uploads


def _is_integer(text: str, low: int) -> bool:
    return (
        bool(re.fullmatch("[+-]?[0-9]+", text.strip(" "))) and low <= int(text) < 2**31
    )


def _round_degrees(degrees: str | Decimal) -> Decimal:
    return Decimal(degrees).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def _is_coordinate(text: str) -> bool:
    return (
        bool(re.fullmatch(r"[+-]?[0-9]{1,15}(\.[0-9]+)?", text.strip(" ")))
        and abs(_round_degrees(text)) < 1000
    )


def _is_valid_sample_frame_row(row: list[str]) -> bool:
    return (
        all(row[:3])
        and _is_coordinate(row[3])
        and _is_coordinate(row[4])
        and _is_integer(row[6], -(2**31))
    )


def _parse_quota_files(db):
    """Yield `(file, rows)` for each quota file, where `rows` is None if the file is rejected."""
    schemas = {
        row["form_id"]: row["client_schema"]
        for row in fetch_rows(db, "FROM registered_forms")
    }
    for file in _files(db, "quotas"):
        table, rows = _read_delimited(file["content"]), []
        for line in (table or [])[1:]:
            record = defaultdict(
                str, zip(table[0], (" ".join(value.split()) for value in line))
            )
            schema = record["client_schema"] or schemas.get(record["form_id"])
            if (
                record["form_id"]
                and record["state_name"]
                and schema
                and _is_integer(record["quota_target"], 0)
            ):
                rows.append(
                    {
                        "form_id": record["form_id"],
                        "client_schema": schema,
                        "state_name": record["state_name"],
                    }
                    | {
                        "wave_name": record["wave_name"] or "default",
                        "quota_target": int(record["quota_target"]),
                    }
                    | {
                        "active": record["active"].lower()
                        in ("", "1", "true", "yes", "y", "active")
                    }
                    | {
                        "notes": record["notes"] or None,
                        "updated_at": file["landed_at"],
                    }
                )
        yield file, rows if table is not None and len(rows) == len(table[1:]) else None


def _parse_registry_files(db):
    """Yield `(file, forms)` for each registry file, where `forms` is None if the file is rejected."""

    def parse_entry(form_id: str, settings) -> dict:
        settings = (
            {"client": settings, "schema": settings}
            if isinstance(settings, str)
            else settings
        )
        schema = settings.get("schema") or settings.get("client") or f"client_{form_id}"
        names = {
            "client": settings.get("client") or schema,
            "client_schema": schema,
            "table_name": form_id,
        }
        names = {
            column: "_".join(re.findall("[A-Za-z0-9]+", name)).lower()
            for column, name in names.items()
        }
        if not all(names.values()):
            raise ValueError("a name is empty")
        active = settings.get("active") is not False
        return {
            "form_id": form_id,
            **names,
            "active": active,
            "max_lag_minutes": 1800 if active else None,
        }

    for file in _files(db, "registry"):
        try:
            yield file, [
                parse_entry(*item)
                for item in json.loads(file["content"].decode()).items()
            ]
        except (ValueError, AttributeError):
            yield file, None
