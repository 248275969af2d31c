"""Edge case tests for column expressions."""

from __future__ import annotations

import hashlib
import json
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldtally.functions import documents, numbers, text, times, urls
from fieldtally.functions.geo import EARTH_RADIUS_MILES, haversine
from fieldtally.functions.signatures import hmac_sha256, signing_key
from tests.support import collect_dicts, create_df, sign_body

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate(spark, function, inputs, types="string") -> list:
    """Apply a column function to each input. Inputs are tuples if the function takes multiple columns."""
    column_types = types.split(", ")
    rows = [value if len(column_types) > 1 else (value,) for value in inputs]
    df = create_df(
        spark,
        ", ".join(
            f"c{index} {column_type}" for index, column_type in enumerate(column_types)
        ),
        rows,
    )
    return [
        row["result"]
        for row in collect_dicts(
            df.select(function(*map(F.col, df.columns)).alias("result"))
        )
    ]


def assert_maps(spark, function, cases: dict, types="string") -> None:
    assert dict(zip(cases, evaluate(spark, function, cases, types))) == cases


def test_as_number_accepts_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["1,200", "NaN", "1e3", ".5", "5.", "5\n", "\t5", "٥", "1" * 16, "", None]
    )
    assert_maps(
        spark,
        numbers.as_number,
        {" +007.50 ": 7.5, "-99": -99.0, "9" * 15: 1e15 - 1, **invalid_cases},
    )


def test_as_integer_accepts_only_32_bit_integers(spark):
    assert_maps(
        spark,
        numbers.as_integer,
        {"+070": 70, "-2147483648": -(2**31), "2147483648": None, "2.0": None},
    )


def test_percent_rounds_half_up_and_handles_zero_denominator(spark):
    cases = {
        (23, 160): 14.38,
        (-23, 160): -14.38,
        (0, 5): 0.0,
        (1, 0): None,
        (1, None): None,
    }
    assert_maps(spark, numbers.percent, cases, "long, long")


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 4000)), min_size=30
    )
)
def test_rounded_ratio_matches_decimal_arithmetic(spark, pairs):
    expected = [
        float(
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for numerator, denominator in pairs
    ]
    assert (
        evaluate(
            spark,
            lambda numerator, denominator: numbers.rounded_ratio(
                numerator, denominator, 2
            ),
            pairs,
            "long, long",
        )
        == expected
    )


def test_safe_arithmetic_treats_null_as_zero(spark):
    assert_maps(
        spark,
        numbers.safe_add,
        {(1, None, 3): 4, (None, None, None): 0},
        "int, int, int",
    )
    assert_maps(
        spark,
        numbers.safe_subtract,
        {(None, 2, 3): -5, (9, None, 3): 6},
        "int, int, int",
    )


def test_timestamps_are_parsed_as_utc_regardless_of_session_time_zone(strained_spark):
    cases = {
        "May 5, 2026 1:02:03 PM": datetime(2026, 5, 5, 13, 2, 3, tzinfo=UTC),
        " May 05, 2026 12:00:01 AM ": datetime(2026, 5, 5, 0, 0, 1, tzinfo=UTC),
        "May 5, 2026": datetime(2026, 5, 5, tzinfo=UTC),
        "2026-05-05": datetime(2026, 5, 5, tzinfo=UTC),
        "2026-09-27 02:30:00": datetime(2026, 9, 27, 2, 30, tzinfo=UTC),
        "2026-05-05T00:30:00.25+01:00": datetime(
            2026, 5, 4, 23, 30, 0, 250_000, tzinfo=UTC
        ),
    }
    invalid_inputs = [
        "05/05/2026",
        "2026-02-30",
        "Feb 30, 2026",
        "May 5, 2026 13:00:00 PM",
        "2026-05-05 10:00",
        "2026",
        "now",
    ]
    cases[None] = None
    assert_maps(strained_spark, times.as_time, cases | dict.fromkeys(invalid_inputs))


def test_utc_day_is_correct_before_and_after_epoch(strained_spark):
    cases = {
        "2026-05-05T23:59:59.999Z": date(2026, 5, 5),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert_maps(
        strained_spark, lambda value: times.utc_day(times.as_time(value)), cases
    )


def test_title_case_capitalizes_after_any_separator(spark):
    cases = {
        "dravo-KESH": "Dravo-Kesh",
        "sarn'adu": "Sarn'Adu",
        "2ND wave": "2nd Wave",
        "ömra🙂é": "Ömra🙂É",
        "": "",
    }
    assert_maps(spark, text.title_case, cases)


def test_names_are_sanitized(spark):
    assert_maps(spark, text.safe_name, {"score (%)": "score____", "é🙂": "__"})
    assert_maps(spark, text.identifier, {"_Acme & Co._": "acme_co", "--": ""})
    assert_maps(
        spark, text.folder_name, {"../up": "___up", "": hashlib.md5(b"").hexdigest()}
    )


# The phone number is synthetic test data.
def test_mask_redacts_middle_characters(spark):
    assert_maps(
        spark,
        text.mask,
        {"abcd": "****", "abcde": "abc*de", "09991234567": "099******67"},
    )
    assert_maps(spark, lambda value: text.mask(value, hide_up_to=5), {"abcde": "*****"})


def test_surrogate_key_can_distinguish_null_from_empty_string(spark):
    cases = {
        ("a", None): hashlib.md5(b"a-<null>").hexdigest(),
        ("", 1): hashlib.md5(b"-1").hexdigest(),
    }
    assert_maps(
        spark,
        lambda *values: text.surrogate_key(*values, null_text="<null>"),
        cases,
        "string, int",
    )


def test_urls_are_parsed_with_or_without_scheme(spark):
    cases = {
        "https://a.example:80/x/y.jpg?v=1&size=big&w=2": [
            "a.example:80",
            "x/y.jpg",
            "big",
        ],
        "a.example?size=": ["a.example", "", None],
        "photo.jpg": ["photo.jpg", "photo.jpg", None],
    }
    extractors = (
        urls.url_host,
        urls.url_path,
        lambda url: urls.url_parameter(url, "size"),
    )
    assert_maps(
        spark, lambda url: F.array(*(extract(url) for extract in extractors)), cases
    )


def test_haversine_handles_short_distances_antipodes_and_nulls(spark):
    def compute_distances(lat, lon, other_lat, other_lon):
        points = (lat, lon), (other_lat, other_lon)
        return F.array(
            F.round(haversine(*points), 1),
            F.round(haversine(*points, EARTH_RADIUS_MILES)),
        )

    cases = {
        (10, 5, 10.002, 5): [222.4, 0],
        (12, 0, -12, 180): [20015086.8, 12444],
        (10, None, 10, 5): [None, None],
    }
    assert_maps(spark, compute_distances, cases, "double, double, double, double")


@few_examples
@given(st.lists(st.lists(st.text()), min_size=20))
def test_ascii_json_list_matches_json_dumps(spark, lists):
    lists = [*lists, ['"\\\b\f\n\r\t\x00\x7f/', "año 🙂"]]
    assert evaluate(spark, documents.ascii_json_list, lists, "array<string>") == list(
        map(json.dumps, lists)
    )


# The secrets are synthetic test data.
@pytest.mark.parametrize("secret", ["test-key", "longer than one block " * 4])
def test_hmac_matches_stdlib_and_does_not_leak_key_in_query_plan(spark, secret, capsys):
    signature_df = create_df(spark, "body binary", [(b"\xff{}",)]).select(
        hmac_sha256(F.col("body"), signing_key(spark, secret))
    )
    assert signature_df.first()[0] == sign_body(b"\xff{}", secret)
    signature_df.explain(extended=True)
    plan = capsys.readouterr().out
    assert secret not in plan and "36363636" not in plan
