"""Deployment settings: question field names, quality check thresholds and the push secret."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

PUSH_SECRET_SETTING = "spark.fieldtally.push.secret"

# Placeholder values that enumerators enter when a respondent gives no phone number or name.
PLACEHOLDERS = (
    "0",
    "00",
    "0000000000",
    "00000000000",
    "08000000000",
    "none",
    "no",
    "nil",
    "na",
    "n/a",
    "unknown",
)

UNKNOWN = "Unknown"


@dataclass(frozen=True)
class FieldNames:
    """Field name aliases for each question across forms, in priority order. Matching is case-insensitive."""

    state: tuple[str, ...] = ("state", "sta", "reg", "region", "lga", "ward")
    state_code: str = "sta"
    undecoded_state: tuple[str, ...] = ("sta", "reg", "state", "region")
    interviewer: tuple[str, ...] = (
        "int_name",
        "interviewer_id",
        "enumerator_id",
        "enumeratorid",
        "deviceid",
        "username",
    )
    enumerator: tuple[str, ...] = (
        "enumerator_id",
        "enumeratorid",
        "deviceid",
        "username",
    )
    enumerator_name: tuple[str, ...] = (
        "int_name",
        "interviewer_name",
        "enumerator_name",
    )
    submitted: tuple[str, ...] = (
        "submissiondate",
        "submission_date",
        "submitted_at",
        "submissiondatetime",
    )
    phone: tuple[str, ...] = (
        "rpn",
        "resp_num",
        "respondent_phone",
        "phone",
        "phone_number",
    )
    respondent_name: tuple[str, ...] = (
        "rn",
        "resp_name",
        "respondent_name",
        "respondent_id",
        "household_id",
        "hh_id",
        "case_id",
    )
    respondent_id: tuple[str, ...] = (
        "respondent_id",
        "respondent_uuid",
        "household_id",
        "hh_id",
        "case_id",
    )

    # Metadata fields that the collection app populates under the same name in every form.
    device: str = "deviceid"
    started: str = "starttime"
    ended: str = "endtime"
    completed: str = "completiondate"
    received: str = "submissiondate"

    # Each quality check input is read from a single designated column.
    checked_phone: str = "respondent_phone"
    checked_date: str = "submission_date"
    duration: str = "duration_seconds"
    latitude: str = "latitude"
    longitude: str = "longitude"
    region: str = "region"
    measures: tuple[str, ...] = ("income", "amount_spent", "household_size", "age")

    def questions(self) -> list[str]:
        """Return all configured field names, lowercased and deduplicated."""
        groups = (
            [names] if isinstance(names, str) else names
            for names in vars(self).values()
        )
        return list(dict.fromkeys(name.lower() for group in groups for name in group))


@dataclass(frozen=True)
class Thresholds:
    """Thresholds and options for the quality checks."""

    speed_percentile: float = 0.10
    cluster_min_located: int = 5
    cluster_radius_metres: float = 50.0
    outlier_z: float = 3.0
    ignored_phones: tuple[str, ...] = ()
    flag_per_phone_match: bool = True
    rejections_in_any_case: bool = False


FIELD_NAMES = FieldNames()
THRESHOLDS = Thresholds()

# These questions are loaded into dedicated columns.
STANDARD_QUESTIONS = frozenset(FIELD_NAMES.questions())


def read_settings(path: str) -> tuple[Thresholds, FieldNames]:
    """Override the defaults from a file like `{"thresholds": {"outlier_z": 4}, "field_names": {"region": "zone"}}`."""
    overrides = json.loads(Path(path).read_text(encoding="utf-8"))
    thresholds = overrides.pop("thresholds", {})
    names = overrides.pop("field_names", {})
    if overrides:
        raise ValueError(f"unknown settings in {path}: {', '.join(overrides)}")
    return Thresholds(**thresholds), FieldNames(**names)


def push_secret(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the secret shared with the collection server. Spark redacts settings with "secret" in their name."""
    secret = spark.conf.get(PUSH_SECRET_SETTING, None) or fallback
    if not secret:
        raise RuntimeError(
            f"set {PUSH_SECRET_SETTING} to authenticate pushed submissions"
        )
    return secret
