"""A small edge-case warehouse: skewed keys, ties, boundary values, unusual names, and malformed payloads and files.

All data is synthetic, including the phone numbers, the tokens and the corrupted text.
Values are sampled from small pools so that they collide often.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from fieldtally.queries.snapshot import SAMPLE_SECRET
from tests.support import (
    NOW,
    SEED_TABLES,
    minutes_from_now,
    make_batch,
    form,
    make_request,
    sign_body,
    make_xlsx,
    write_table,
)

MINUTES_PER_DAY = 1440

TIMES = (
    "Mar 5, 2026 1:02:03 PM",
    "Mar 5, 2026",
    "Mar 5, 2026 12:00:00 AM",
    "Mar 24, 2026 11:59:59 PM",
    "2026-03-05",
    " 2026-03-05 13:02:03 ",
    "2026-03-06T00:30:00+01:00",
    "2026-03-05T13:32:03.300Z",
    "2026-03-25",
    "1969-12-31 23:59:59",
    "2026-03-31T23:50:00Z",
    "2026-04-02T08:00:00-05:30",
    "2026-02-30",
    "Feb 30, 2026",
    "05/03/2026",
    "2026-3-5",
    "",
)
NUMBERS = (
    "0",
    "1",
    "2",
    "5",
    " 18 ",
    "30",
    "31",
    "+17.5",
    "99",
    "-99",
    "007",
    "1,200",
    "NaN",
    "1e3",
    "5.",
    "n/a",
    "",
)
PHONES = (
    "0999111222",
    "0999111222",
    "0999-111-222",
    " 0999333444",
    "+999555",
    "0",
    " NONE ",
    "08000000000",
    "x",
    "",
)
STATES = (
    "Alder",
    "alder",
    " ALDER ",
    "Ömra-del o'sur",
    "ömra-DEL O'SUR",
    "Two  Words",
    "two\twords",
    "unknown",
    " ",
    "",
)
PEOPLE = (
    "Ada",
    "ada ",
    "Émile",
    "abcde",
    "Unknown",
    "n/a",
    "Zoë 🙂 Long-Name",
    "  ",
    "",
)
KEYS = ("hot", "hot", "hot", "e1", " e1", "E2", "Unknown", "")
IDS = ("r1", "r1", "R1", " r2", "r3", "r4", "r5", "r6", "")

ANSWERS = {
    **dict.fromkeys(
        ("submissiondate", "completiondate", "starttime", "endtime", "submission_date"),
        TIMES,
    ),
    **dict.fromkeys(("deviceid", "username", "enumerator_id"), KEYS),
    **dict.fromkeys(("int_name", "respondent_name", "rn"), PEOPLE),
    **dict.fromkeys(("state", "reg", "region", "lga", "ward"), STATES),
    **dict.fromkeys(("respondent_id", "household_id"), IDS),
    **dict.fromkeys(("respondent_phone", "rpn", "phone"), PHONES),
    **dict.fromkeys(
        ("duration_seconds", "income", "amount_spent", "household_size", "age"), NUMBERS
    ),
    **dict.fromkeys(("awareness_score", "preference_score"), NUMBERS),
    "sta": ("1", "001", " 02 ", "0", "99", ""),
    "latitude": (
        "10",
        "10.000001",
        "10.002",
        "11",
        "11.000001",
        "0",
        "-91",
        "north",
        "",
    ),
    "longitude": ("-40", "-40.000003", "-39", "0", "181", ""),
    "brands_known": (
        "zolvex",
        "zolvex zolvex  oxmel",
        "Zolvex tarnoo,velqua",
        " yendle other",
        "",
    ),
    "photo_url": (
        "https://a.example:8080/x/y.jpg?v=1&size=big",
        "a.example?size=",
        "android-app://app.example/p?maxsize=2size=3",
        "http://http://a.example/",
        "photo.jpg",
        " ",
        "",
    ),
    "comments": ("a=b", "line\nbreak", " ", ""),
}

SPECIAL_CHARS_FORM = "ünï_form 2nd/o'x"
QUESTIONS = {
    "big_form": list(ANSWERS),
    "coded": [
        "sta",
        "reg",
        "lga",
        "rpn",
        "rn",
        "household_id",
        "deviceid",
        "latitude",
        "longitude",
        "submission_date",
    ],
    "Clock-Only": [
        "starttime",
        "endtime",
        "username",
        "phone",
        "ward",
        "duration_seconds",
        "preference_score",
    ],
    "end_only": ["endtime", "state", "respondent_id", "brands_known", "age"],
    "bare": [],
    "closed": [
        "submission_date",
        "respondent_phone",
        "enumerator_id",
        "latitude",
        "longitude",
        "respondent_id",
    ],
    "unlisted": ["submissiondate", "deviceid", "duration_seconds"],
    SPECIAL_CHARS_FORM: [
        "region",
        "int_name",
        "deviceid",
        "respondent_name",
        "latitude",
        "longitude",
    ],
}
FORMS = ["big_form"] * 4 + list(QUESTIONS)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    submissions = _submissions(rng)
    tables = {
        "submissions": submissions,
        "pull_batches": _random_batches(rng),
        "push_requests": _random_requests(rng),
        "landed_files": _files(rng),
        "qc_flags": _random_flags(rng, submissions),
        "size_history": _random_sizes(rng),
        **_random_control_tables(rng),
        "boundary_files": _random_boundary_files(rng),
    }
    for name, rows in tables.items():
        write_table(
            folder / f"{name}.parquet", name, rng.sample(rows, len(rows)), ANSWERS
        )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name in SEED_TABLES:
        write_table(folder / f"{name}.parquet", name, [], ANSWERS)
    return str(folder)


def _random_status(rng: Random) -> str | None:
    return rng.choice(
        ["approved"] * 6
        + ["APPROVED", "rejected", "REJECTED", "rejected ", "pending", "", None]
    )


def _submissions(rng: Random) -> list[dict]:
    rows = {}
    for i in range(500):
        form_id = rng.choice(FORMS)
        row = {name: rng.choice([*ANSWERS[name], None]) for name in QUESTIONS[form_id]}
        if row.get("duration_seconds"):
            row["duration_seconds"] = rng.choice(
                [row["duration_seconds"], f"{rng.uniform(-20, 900):.1f}"]
            )
        updated_at = rng.choice(
            [minutes_from_now(-MINUTES_PER_DAY * days) for days in range(1, 9)]
            + [minutes_from_now(-0.001), None]
        )
        rows[form_id, f"u{i % 450}"] = row | {
            "review_status": _random_status(rng),
            "updated_at": updated_at,
        }
    for i in range(6):
        clustered_row = {
            "latitude": f"-10.00000{i % 2}",
            "longitude": f"20.00000{i}",
            "enumerator_id": "at home",
        }
        rows["big_form", f"home{i}"] = clustered_row | {
            "income": "123456789012345.5" if i == 0 else None
        }
    rows["big_form", "home without a point"] = {"enumerator_id": "at home"}
    for i in range(5):
        rows["big_form", f"hasty{i}"] = {
            "enumerator_id": "hasty",
            "duration_seconds": "60",
            "latitude": "n/a",
        }
    for i in range(40):
        phone = f"0999{i // 2 * 37 % 101:04}"
        household_id = f"c{(i + 1) // 2}"
        rows["big_form", f"chain{i}"] = {"phone": phone, "household_id": household_id}
    return [
        {"form_id": form_id, "submission_uuid": key, **row}
        for (form_id, key), row in rows.items()
    ]


def _random_element(rng: Random):
    if rng.random() < 0.12:
        return rng.choice(
            [7, None, "text", [], {"KEY": 5, "stray": 1}, {"KEY": None}, {"key": "u1"}]
        )
    item = {
        "Name": rng.choice(PEOPLE),
        "n": rng.randint(0, 3),
        "gone": None,
        "tags": ["a", 1],
        "at": {"x": True},
    }
    export_names = {"submissiondate": "SubmissionDate", "rpn": "RPN"}
    fields = {
        export_names.get(name, name): rng.choice([*values, None])
        for name, values in ANSWERS.items()
    } | {
        "members": rng.choice(
            [[item], [5, item, {}], [], "[]", '[{"Name": "text"}]', None]
        ),
        "crew-list": [item],
        "age": rng.choice([41, True, "41", ["41"]]),
    }
    rare_fields = {
        "q1.other": "a b",
        "Roof `Type`": "tin",
        "año 🙂": 1,
        'say "hi"\\': "x",
    }
    rare_fields |= {"form_id": "reserved", "Updated_At": "reserved"}
    common_fields = (
        "SubmissionDate",
        "submission_date",
        "starttime",
        "members",
        "crew-list",
        "age",
    )
    record = {
        name: value
        for name, value in fields.items()
        if rng.random() < (0.6 if name in common_fields else 0.2)
    }
    record |= {
        name: value for name, value in rare_fields.items() if rng.random() < 0.05
    }
    if rng.random() < 0.6:
        record["review_status"] = _random_status(rng)
    return record | {
        "KEY": rng.choice(
            ["u1", "u1", "u1", *(f"u{i}" for i in range(2, 14)), "new", ""]
        )
    }


def _random_body(rng: Random) -> str:
    text = json.dumps(
        [_random_element(rng) for _ in range(rng.randint(0, 5))],
        ensure_ascii=rng.random() < 0.5,
    )
    return rng.choice(
        [text] * 20
        + [f" {text}\n", text[:-1], text + "]", text + " x", "", "null", '"ping"', "{}"]
    )


def _random_batches(rng: Random) -> list[tuple]:
    form_ids = [*FORMS, "no_rows", "never seen"]
    statuses = [200] * 12 + [500, None]
    rows = [
        make_batch(
            batch_id,
            rng.randrange(8),
            _random_body(rng),
            rng.choice(form_ids),
            rng.choice(statuses),
        )
        for batch_id in range(90)
    ]
    return [*rows, make_batch(90, 0, None, "big_form")]


def _random_requests(rng: Random) -> list[dict]:
    rows = []
    for request_id in range(120):
        body = rng.choice(
            [_random_body(rng), json.dumps(_random_element(rng))]
        ).encode()
        body = b'{"KEY": "\xff"}' if request_id % 40 == 0 else body
        invalid_credentials = [
            {"signature": sign_body(body).upper()},
            {"signature": sign_body(body, "another secret"), "token": SAMPLE_SECRET},
            {"token": "wrong"},
            {"token": None},
        ]
        credentials = rng.choice(
            [{}] * 12
            + [{"signature": "", "token": SAMPLE_SECRET}] * 3
            + invalid_credentials
        )
        form_id = rng.choice([*FORMS, "BIG_FORM", "../big_form", "no_rows"])
        rows += [
            make_request(request_id, rng.randrange(8), body, form_id, **credentials)
        ] * rng.choice([1, 1, 1, 3])
    return rows


def _files(rng: Random) -> list[tuple]:
    delimited_contents = [
        b"a,b\n1,2\n1,2\n",
        b"\xef\xbb\xbf a ,\xc3\xa9 b\t,c\r\n007,NA\r\n\r\n,,\r\n",
        b'a,b\n"x\ny","say ""hi"""',
        b"a,a\n1,2\n",
        b"a\tb\n1\t\n",
        b"\n\na,b\n \n",
        b"a,b\n",
        b"",
        b"a\n1\n",
        b"a,b\n1,2,3\n",
        b'a,b\n1,"2\n',
        b"a,b\n\xff,2\n",
    ]
    workbooks = [
        make_xlsx(
            [
                [" a ", "b <%>", "c"],
                ["007", 12, None],
                [None, "x\ny ", ""],
                ["007", 12, None],
            ]
        ),
        make_xlsx([["a"], ["1"]]),
        make_xlsx([["a", "b"]]),
        b"not a workbook",
    ]
    file_names = [
        "Log.csv",
        "Log.csv",
        "LOG.CSV",
        "log.tsv",
        "v1.2 é.csv",
        ".csv",
        "log.csv.bak",
        "csv",
    ]
    files = [
        ("uploads", rng.choice(file_names), content)
        for content in delimited_contents * 4
    ]
    files += [
        ("uploads/_failed", "log.csv", delimited_contents[0]),
        *(("uploads", "Log.XLSX", workbook) for workbook in workbooks),
    ]
    files += [("quotas", "q.csv", _random_quota_file(rng)) for _ in range(25)] + [
        ("quotas", "q.csv", b"")
    ]
    files += [
        ("frames", "f.csv", _random_sample_frame_file(rng)) for _ in range(40)
    ] + [("frames", "f.csv", b"")]
    files += [("registry", "forms.json", _random_registry_file(rng)) for _ in range(25)]
    rng.shuffle(files)
    return [
        (i, folder, name, minutes_from_now(rng.randrange(10)), content)
        for i, (folder, name, content) in enumerate(files)
    ]


def _choose_mostly_valid(rng: Random, valid_values: list, invalid_values: list):
    return rng.choice(invalid_values if rng.random() < 0.04 else valid_values)


def _random_boundary_files(rng: Random) -> list[tuple]:
    coordinate_pool = (
        ["1", " -2.5 ", "+0.0000005", "999.9999994"],
        ["", "999.9999995", "1e2", "x"],
    )
    pools = {
        "region": (["Alder", "alder", " Alder", "New"], [""]),
        "state_code": (["1", "01"], ["", '"open']),
    }
    pools |= {
        name: coordinate_pool
        for name in ("min_lat", "max_lat", "min_lon", "max_lon", "further")
    }

    def generate_csv() -> bytes:
        header = rng.sample(list(pools), rng.choice([6, 7, 7, 7]))
        rows = (
            [_choose_mostly_valid(rng, *pools[name]) for name in header]
            for _ in range(rng.randint(0, 3))
        )
        return "\n".join(map(",".join, [header, *rows])).encode()

    folders = ["boundaries"] * 5 + ["boundaries/old"]
    return [
        (
            i,
            rng.choice(folders),
            "b.csv",
            minutes_from_now(rng.randrange(4)),
            generate_csv() if i else b"",
        )
        for i in range(30)
    ]


def _random_quota_file(rng: Random) -> bytes:
    pools = {
        "form_id": (["big_form", " closed\t", "coded"], ["", "unlisted"]),
        "state_name": (["Alder", "alder", '" Two \n Words"'], [" "]),
        "quota_target": (
            ["0", "+5", " 070 ", "2147483647"],
            ["-1", "2.5", "2147483648", "", '"open'],
        ),
        "client_schema": (["", "client_acme", "client_old"], [""]),
        "wave_name": (["", "wave  2"], [""]),
        "active": (["", "YES", " y", "0", "paused"], [""]),
        "notes": (["", '"a, b"'], [""]),
    }
    header = [
        name for name in rng.sample(list(pools), len(pools)) if rng.random() < 0.92
    ]
    rows = [
        [_choose_mostly_valid(rng, *pools[name]) for name in header]
        for _ in range(rng.randrange(4))
    ]
    return "\r\n".join(map(",".join, [header, *rows])).encode()


def _random_sample_frame_file(rng: Random) -> bytes:
    pools = [
        ([f"n{i}" for i in range(40)], ["r1", ""]),
        (["big_form"], ["big_form "]),
        (["client_acme"], ["client_old"]),
        (["10.5", " -999.9999994 ", "0.0000005"], ["999.9999995", "1e1", ""]),
        (["-40"], ["west"]),
        (["", '"Plot 1, north"'], ["a,b"]),
        (["200", "-5"], ["2.0", "2147483648"]),
    ]
    rows = [
        ",".join(_choose_mostly_valid(rng, *pool) for pool in pools)
        for _ in range(rng.randrange(4))
    ]
    return "\n".join(
        [_choose_mostly_valid(rng, ["a,b,c,d,e,f,g"], ["a,b,c,d,e,f,g,h"]), *rows]
    ).encode()


def _random_registry_file(rng: Random) -> bytes:
    form_id_pool = ["big_form", "closed", "_New Form.2_", "é1"], ["--"]
    settings = [
        {},
        {"active": False},
        {"active": "false", "client": "", "schema": "_A__b_"},
        {"client": "Zoë"},
    ]
    entry_pool = ["Acme & Co.", *settings], [5, None, "é", [""]]
    pairs = (
        (
            _choose_mostly_valid(rng, *form_id_pool),
            _choose_mostly_valid(rng, *entry_pool),
        )
        for _ in range(rng.randrange(4))
    )
    text = (
        "{"
        + ", ".join(f"{json.dumps(name)}: {json.dumps(entry)}" for name, entry in pairs)
        + "}"
    )
    return rng.choice(
        [text] * 12 + [text[:-1], text + "}", f"[{text}]", "null", "{'a': 'b'}"]
    ).encode()


def _random_flags(rng: Random, submissions: list[dict]) -> list[tuple]:
    flag_types = [
        "duplicate_phone",
        "speed_violation",
        "statistical_outlier",
        "console_rejected",
        "manual_note",
    ]
    timestamps = [
        minutes_from_now(-MINUTES_PER_DAY * days)
        for days in (1, 2, 6, 7, 8, 9, 13, 14, 30)
    ] + [minutes_from_now(-7 * MINUTES_PER_DAY - 0.001), None]
    flags = []
    for flag_id in range(200):
        row = rng.choice(
            [submissions[0], rng.choice(submissions), rng.choice(submissions)]
        )
        submission_uuid = _choose_mostly_valid(
            rng, [row["submission_uuid"]], ["orphan"]
        )
        client_schema = _choose_mostly_valid(rng, ["client_acme"], ["client_old"])
        schema_and_form = client_schema, _choose_mostly_valid(
            rng, [row["form_id"]], ["no_rows", "gone_form"]
        )
        type_and_severity = rng.choice(flag_types), rng.choice(
            ["critical", "high", "medium", "low", "low"]
        )
        flags.append(
            (
                flag_id,
                submission_uuid,
                *schema_and_form,
                *type_and_severity,
                rng.choice(['{"field": "age"}', "{}"]),
                rng.choice(timestamps),
            )
        )
    return flags


def _random_sizes(rng: Random) -> list[tuple]:
    sizes = [100, 110, 111, 121, 0, -5, None, 8 * 10**18, 88 * 10**17 + 1]
    return [
        (
            entry_id,
            rng.choice(["hot", "hot", "a", "b", f"single{entry_id}"]),
            day,
            rng.choice(sizes),
        )
        for entry_id in range(150)
        for day in [date(2026, 1, 1) + timedelta(days=rng.randrange(60))]
    ]


def _random_control_tables(rng: Random) -> dict[str, list]:
    bbox = tuple(map(Decimal, ("10", "11", "-40", "-39")))
    sync_states = {
        "big_form": (minutes_from_now(0), "success", minutes_from_now(0)),
        "coded": (minutes_from_now(-1500), "success", minutes_from_now(-1500)),
        "Clock-Only": (
            minutes_from_now(-MINUTES_PER_DAY - 0.5),
            "failed",
            minutes_from_now(-1),
        ),
        "end_only": (None, "success_no_data", minutes_from_now(-MINUTES_PER_DAY)),
        "bare": (minutes_from_now(0.5), None, None),
        "no_rows": (None, "failed", minutes_from_now(-1)),
        "idle": (minutes_from_now(-1), "success", minutes_from_now(-1)),
        "closed": (minutes_from_now(-5), "never_run", None),
    }
    return {
        "registered_forms": [
            *map(
                form,
                [
                    "big_form",
                    "Clock-Only",
                    "bare",
                    SPECIAL_CHARS_FORM,
                    "no_rows",
                    "idle",
                    "Idle",
                ],
            ),
            form("coded", coded_states=True, max_lag_minutes=1800, client="other"),
            form(
                "end_only",
                coded_states=True,
                max_lag_minutes=10,
                client_schema="client_new",
            ),
            form("closed", active=False),
        ],
        "sync_state": [
            (form_id, *sync_state) for form_id, sync_state in sync_states.items()
        ],
        "form_versions": [
            ("big_form", "aa", ["KEY", "age"], minutes_from_now(-5)),
            ("big_form", "bb", ["members", "KEY", "KEY"], minutes_from_now(-5)),
            ("coded", "cc", ["KEY"], None),
            ("coded", "dd", ["KEY", "age"], minutes_from_now(-1)),
            ("bare", "ee", [], minutes_from_now(-1)),
        ],
        "state_quotas": [
            (
                form_id,
                client_schema,
                state,
                wave,
                rng.choice([0, 5, 10, 20, 160]),
                rng.random() < 0.85,
                notes,
                NOW,
                NOW,
            )
            for form_id in ("big_form", "coded", "closed", "end_only", "quota_only")
            for client_schema, wave, notes in [
                ("client_acme", "w1", ""),
                ("client_acme", "w2", "late"),
                ("client_old", "w1", None),
            ]
            for state in rng.sample([*STATES, "No quota loaded"], 4)
        ],
        "gps_boundaries": [
            ("Alder", "1", *bbox),
            ("Birch", "1", *bbox),
            ("Ömra-del o'sur", "2", *bbox),
        ],
        "respondent_locations": [
            (
                respondent_id,
                form_id,
                client_schema,
                Decimal("10"),
                Decimal("-40"),
                rng.choice(["Plot", None]),
                tolerance,
                None,
            )
            for form_id in ("big_form", "coded", "closed", "no_rows", "unlisted")
            for client_schema in ("client_acme", "client_old")
            for respondent_id, tolerance in [
                ("r1", 222),
                ("r3", 0),
                ("r4", 223),
                ("", 200),
                ("never visited", 200),
            ]
        ],
    }
