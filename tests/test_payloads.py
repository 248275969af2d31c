"""Payload validity and parsed text depend only on the JSON. The malformed and oversized payloads are synthetic."""

from __future__ import annotations

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldtally.ingest import feeds
from fieldtally.ingest.form_tables import with_answer_list
from fieldtally.ingest.registry import parse_registry_files
from fieldtally.ingest.repeats import item_listing
from fieldtally.plans.load import sync_pulls
from fieldtally.queries.snapshot import SAMPLE_SECRET
from fieldtally.sources.payloads import parse_document
from fieldtally.sources.submissions import read_submissions
from fieldtally.sources.warehouse import Warehouse
from tests.support import (
    minutes_from_now,
    make_batch,
    form,
    create_df,
    make_request,
    collect_sorted_rows,
    write_tables,
)

SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)
JSON_FRAGMENTS = st.sampled_from(
    [
        "",
        *"[]{},:\"\\'-.eE01 \n\x00﻿",
        ',"x":1',
        "NaN",
        "Infinity",
        "//",
        "\\ud800",
        "\\u12",
    ]
)
DEEP_NESTING_MARKER = "<deep>"
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
SCALAR_PATTERN = (
    rf"{STRING_PATTERN}|true|false|null|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
)


def is_json(text: str) -> bool:
    """Validate text against RFC 8259 by reducing tokens: strings to `s`, other values to `v`, invalid characters to `?`."""
    symbols = {'"': "s", " ": "", "\t": "", "\n": "", "\r": ""} | {
        char: char for char in "[]{},:"
    }
    tokens = re.finditer(
        rf"({SCALAR_PATTERN}|[][{{}},: \t\n\r])|.", text, re.ASCII | re.DOTALL
    )
    reduced = "".join(
        symbols.get(token[1][0], "v") if token[1] else "?" for token in tokens
    )
    changed = True
    while changed:
        reduced, changed = re.subn(
            r"\[([sv](,[sv])*)?]|\{(s:[sv](,s:[sv])*)?}", "v", reduced
        )
    return reduced in ("s", "v")


@settings(max_examples=500, deadline=None)
@given(VALUES, st.floats(0, 1), st.integers(0, 2), JSON_FRAGMENTS)
def test_mutated_payload_validity_matches_json_grammar(
    value, relative_position, delete_count, fragment
):
    text = json.dumps(value, ensure_ascii=False)
    start = round(relative_position * len(text))
    mutated = text[:start] + fragment + text[start + delete_count :]
    assert (parse_document(mutated.encode())["kind"] is not None) == is_json(mutated)


@given(VALUES)
def test_parsed_text_is_string_content_or_compact_json(value):
    (element,) = parse_document(json.dumps({"answer": value}, indent=1).encode())[
        "elements"
    ]
    compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    assert element["texts"] == {
        "answer": value if isinstance(value, str | None) else compact_json
    }


@settings(max_examples=200, deadline=None)
@given(VALUES, st.floats(0, 1), st.integers(0, 2), JSON_FRAGMENTS)
def test_payload_validity_is_independent_of_nesting_depth(
    value, relative_position, delete_count, fragment
):
    text = json.dumps(
        [value, DEEP_NESTING_MARKER, value, {"k": DEEP_NESTING_MARKER}],
        ensure_ascii=False,
    )
    start = round(relative_position * len(text))
    mutated = text[:start] + fragment + text[start + delete_count :]
    shallow, deep = (
        mutated.replace(f'"{DEEP_NESTING_MARKER}"', "[" * depth + "]" * depth)
        for depth in (1, 4_000)
    )
    assert (parse_document(deep.encode())["kind"] is not None) == is_json(shallow)


@pytest.mark.parametrize("depth", [400, 1_001, 30_000])
def test_deeply_nested_answer_text_is_preserved(depth):
    answer = '{"a":[1.50,"]}\\"",' * depth + "[],{}" + "]}" * depth
    (element,) = parse_document(
        f'[{{"KEY": "k", "deep": {answer.replace(",", ", ")}}}]'.encode()
    )["elements"]
    assert element["texts"] == {"KEY": "k", "deep": answer}
    for malformed in (
        answer[:-1],
        answer + "]",
        f"[{answer},NaN]",
        f"[NaN,{answer}]",
        answer.replace("[],", "NaN,"),
    ):
        assert parse_document(malformed.encode()) == {"kind": None}


def test_rejected_deliveries_skip_payload_parsing(spark, monkeypatch):
    def fail_on_payload(payload):
        return (
            {"kind": None}
            if payload is None
            else pytest.fail("a refused body was parsed")
        )

    monkeypatch.setattr("fieldtally.sources.payloads.parse_document", fail_on_payload)
    pulls = create_df(spark, "pull_batches", [make_batch(1, 0, "[]")]).withColumn(
        "http_status", F.lit(500)
    )
    pushes = create_df(spark, "push_requests", [make_request(1, 0, b"[]")])
    registry, other_registry = (
        create_df(spark, "registered_forms", [form(form_id)]) for form_id in "fg"
    )
    assert collect_sorted_rows(feeds.parse_pull_deliveries(pulls), "outcome") == [
        "http_error"
    ]
    assert collect_sorted_rows(
        feeds.parse_push_deliveries(pushes, registry, SAMPLE_SECRET[::-1]), "outcome"
    ) == ["unauthorized"]
    assert collect_sorted_rows(
        feeds.parse_push_deliveries(pushes, other_registry, SAMPLE_SECRET), "outcome"
    ) == ["unknown_form"]


def test_payload_with_trailing_members_is_malformed(spark):
    registry = create_df(spark, "registered_forms", [form("f")])
    pushes = create_df(
        spark, "push_requests", [make_request(1, 0, b'{"KEY":"a"},"age":"30"')]
    )
    pulls = create_df(spark, "pull_batches", [make_batch(1, 0, '[{"KEY":"a"}],"x":1')])
    files = create_df(
        spark,
        "landed_files",
        [
            (
                1,
                "registry",
                "forms.json",
                minutes_from_now(0),
                b'{"g":"acme"},"h":"beta"',
            )
        ],
    )
    assert collect_sorted_rows(
        feeds.parse_push_deliveries(pushes, registry, SAMPLE_SECRET), "outcome"
    ) == ["malformed"]
    assert collect_sorted_rows(feeds.parse_pull_deliveries(pulls), "outcome") == [
        "malformed"
    ]
    assert collect_sorted_rows(parse_registry_files(files), "form_id", "reason") == [
        (None, "not_a_json_object")
    ]


def test_stored_answers_preserve_source_representation(spark, tmp_path):
    body = r"""[{"KEY": "a", "n": 10.0, "m": 1.50, "e": -1E+2, "o": {"z": 1, "a": 2.0}, "twice": {"a": 1, "a": 2},
        "half": "\ud83d 😀 \\ud83d", "kids": [{"kg": 3.10, "toys": [1.0, "é"]}]}]"""
    warehouse = Warehouse(spark, str(tmp_path))
    sync_pulls(warehouse, create_df(spark, "pull_batches", [make_batch(1, 0, body)]))
    assert collect_sorted_rows(
        with_answer_list(read_submissions(warehouse)), "answers"
    ) == [
        [
            "e=-1E+2",
            "half=� 😀 \\ud83d",
            "m=1.50",
            "n=10.0",
            'o={"z":1,"a":2.0}',
            'twice={"a":2}',
        ]
    ]
    assert collect_sorted_rows(
        item_listing(warehouse.read("repeat_items")), "answers"
    ) == [["kg=3.10", 'toys=[1.0,"é"]']]


@pytest.mark.parametrize(
    ("records", "fields", "characters"),
    [
        pytest.param(1_400, 1, 100_000, id="140 MB"),
        pytest.param(2, 1, 20_000_001, id="long"),
        pytest.param(2, 10_001, 1, id="wide"),
    ],
)
def test_oversized_batch_loads_alongside_small_batch(
    spark, tmp_path, records, fields, characters
):
    answers = {f"q{index:05}": "x" * characters for index in range(fields)}
    batches = [
        make_batch(1, 0, [{"KEY": str(key), **answers} for key in range(records)]),
        make_batch(2, 0, [{"KEY": "a", "q": 1}], "g"),
    ]
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        write_tables(tmp_path / "seed", pull_batches=batches),
    )
    assert sync_pulls(warehouse, warehouse.read("pull_batches")) == {}
    cells = with_answer_list(read_submissions(warehouse)).select(
        "form_id", F.explode("answers").alias("cell")
    )
    length_counts = cells.groupBy("form_id", F.length("cell")).count()
    assert collect_sorted_rows(length_counts) == [
        ("f", len("q00000=") + characters, records * fields),
        ("g", len("q=1"), 1),
    ]
