"""Streams that keep a live figure current. The result never depends on the order of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.documents import field_text
from fieldtally.functions.text import trim_to_null
from fieldtally.functions.times import as_time, utc_day
from fieldtally.ingest.feeds import RECORD_ORDER, parse_pull_deliveries, explode_records
from fieldtally.operators.merge import (
    get_latest_rows,
    get_matching_rows,
    get_new_rows,
    replace_rows,
)
from fieldtally.operators.reshape import union_by_name
from fieldtally.quality.phones import (
    PHONE_GROUP_KEY,
    PLACEHOLDER_PHONES,
    phone_alerts,
    extract_phone_records,
)
from fieldtally.reports.progress import STATUS_COUNT_COLUMNS, status_counts
from fieldtally.session import materialize
from fieldtally.settings import FIELD_NAMES, FieldNames
from fieldtally.sources.schemas import SUBMISSION_KEY, TABLES
from fieldtally.sources.submissions import collect_form_ids, filter_by_forms
from fieldtally.sources.warehouse import Changes, Warehouse
from fieldtally.streaming.runner import run_stream

# The exported fields that can date a record, most trusted first.
SUBMISSION_DATE_FIELDS = ("SubmissionDate", "submission_date", "starttime")


def stream_daily_status(
    warehouse: Warehouse, batches: DataFrame, every: str | None = None
) -> None:
    """Keep `daily_status`, the submissions per form, day and review status, current as downloads arrive."""
    run_stream(
        warehouse,
        "daily_status",
        batches,
        lambda batch: update_daily_status(warehouse, batch),
        every,
    )


def update_daily_status(warehouse: Warehouse, batches: DataFrame) -> None:
    """Count each record that is its submission's newest so far, and take back the count of the one it supersedes."""
    day = utc_day(
        F.coalesce(
            *(as_time(field_text("record", name)) for name in SUBMISSION_DATE_FIELDS)
        )
    )
    status = F.lower(trim_to_null(field_text("record", "review_status")))
    states = explode_records(parse_pull_deliveries(batches)).select(
        *SUBMISSION_KEY,
        *RECORD_ORDER,
        day.alias("submission_date"),
        status.alias("review_status"),
    )
    arrived = materialize(get_latest_rows(states, SUBMISSION_KEY, RECORD_ORDER))
    history = get_matching_rows(
        warehouse.read("status_history"), arrived, SUBMISSION_KEY
    )
    state = F.struct(*RECORD_ORDER, "submission_date", "review_status")
    counted = history.groupBy(*SUBMISSION_KEY).agg(F.max(state).alias("counted"))
    supersedes = F.col("counted").isNull() | (state > F.col("counted"))
    newer = arrived.join(counted, list(SUBMISSION_KEY), "left").filter(supersedes)

    moves = union_by_name(
        [
            newer.select(
                "form_id", "submission_date", "review_status", F.lit(1).alias("change")
            ),
            newer.select(
                "form_id",
                "counted.submission_date",
                "counted.review_status",
                F.lit(-1).alias("change"),
            ),
        ]
    )
    key = TABLES["daily_status"].key
    changes = (
        moves.dropna(subset="submission_date")
        .groupBy(*key)
        .agg(*status_counts(F.col("change")))
    )
    totals = (
        union_by_name([warehouse.read("daily_status"), changes])
        .groupBy(*key)
        .agg(
            *(
                F.sum(count).alias(count)
                for count in ("total_submissions", *STATUS_COUNT_COLUMNS)
            )
        )
        .filter(F.col("total_submissions") > 0)
    )
    warehouse.commit(
        Changes(replace={"daily_status": totals}, append={"status_history": newer})
    )


def stream_phone_alerts(
    warehouse: Warehouse,
    submissions: DataFrame,
    names: FieldNames = FIELD_NAMES,
    every: str | None = None,
) -> None:
    """Keep `phone_alerts` current: one alert for each real phone number that a form meets twice in a day."""
    # Columns are not pruned through a micro-batch function, so the wide rows are narrowed while they are a stream.
    sightings = extract_phone_records(
        submissions, "updated_at", ignore=PLACEHOLDER_PHONES, names=names
    )
    run_stream(
        warehouse,
        "phone_alerts",
        sightings,
        lambda batch: update_phone_alerts(warehouse, batch),
        every,
    )


def update_phone_alerts(warehouse: Warehouse, sightings: DataFrame) -> None:
    """Record these `phone_sightings`, and work out afresh the alerts of just the phones and days they touch."""
    arrived = materialize(sightings)
    # Sightings are appended roughly in date order, so this range lets the scan skip most of their files.
    days = F.col("submission_day").between(
        *arrived.agg(F.min("submission_day"), F.max("submission_day")).first()
    )
    history = get_matching_rows(
        warehouse.read("phone_sightings").filter(days), arrived, PHONE_GROUP_KEY
    )
    new = get_new_rows(history, arrived, TABLES["phone_sightings"].key)
    alerts = phone_alerts(union_by_name([history, new]))
    forms = collect_form_ids(alerts)
    merged = replace_rows(
        filter_by_forms(warehouse.read("phone_alerts"), forms),
        alerts,
        TABLES["phone_alerts"].key,
    )
    warehouse.commit(
        Changes(replace={"phone_alerts": merged}, forms=forms),
        Changes(append={"phone_sightings": new}),
    )
