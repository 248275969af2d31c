"""Normalization of the pull and push submission feeds to a common schema.

A *delivery* is a downloaded batch or a push request. It has `source`, `source_id`, `form_id`, `arrived_at`, the raw
`payload` and an `outcome`, plus parsed `elements` if the outcome is `accepted` or an `error` if it is `load_error`.
A *record* is an element that is a JSON object with a string `KEY`.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions import documents
from fieldtally.functions.documents import field_text
from fieldtally.functions.signatures import is_authentic, signing_key
from fieldtally.functions.text import trim_to_null, map_text_values
from fieldtally.functions.times import as_time
from fieldtally.operators import validation
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.merge import get_latest_rows
from fieldtally.operators.reshape import (
    union_by_name,
    union_relations,
    with_computed_columns,
)
from fieldtally.session import materialize, repartition_small_scan
from fieldtally.sources.schemas import SUBMISSION_KEY

ACCEPTED = "accepted"
LOAD_ERROR = "load_error"

DELIVERY_ORDER = ("arrived_at", "source", "source_id")
RECORD_ORDER = (*DELIVERY_ORDER, "position")

HTTP_STATUS = {
    ACCEPTED: 202,
    "unknown_form": 400,
    "malformed": 400,
    "unauthorized": 401,
    "missing_key": 422,
}

_STATUS_WILDCARDS = {"all", "*"}
_DELIVERY_COLUMNS = (
    "source",
    "source_id",
    "form_id",
    "arrived_at",
    "payload",
    "outcome",
    "elements",
    "error",
)


def parse_pull_deliveries(batches: DataFrame) -> DataFrame:
    """Parse and validate downloaded batches. A valid batch is a JSON array that is empty or starts with a record."""
    renamed = repartition_small_scan(batches, "batch_id").withColumnsRenamed(
        {"batch_id": "source_id", "started_at": "arrived_at"}
    )
    rejection_reason = F.when(~F.col("http_status").eqNullSafe(200), "http_error")
    outcome = (
        F.when(F.isnull("document.kind"), "malformed")
        .when(F.col("document.kind") != "array", "not_array")
        .when((F.size("document.elements") > 0) & ~_starts_with_record(), "missing_key")
        .otherwise(ACCEPTED)
    )
    return _parse_deliveries(
        renamed.withColumn("payload", F.col("body").cast("binary")),
        F.lit("pull"),
        rejection_reason,
        outcome,
    )


def parse_push_deliveries(
    requests: DataFrame, registry: DataFrame, secret: str
) -> DataFrame:
    """Deduplicate push requests by `request_id`, then authenticate, route and validate them.

    A single object is treated as a one-element array. A JSON scalar, such as a ping, is accepted with no elements.
    Unauthenticated bodies are never parsed, so a sender without the secret cannot exhaust task memory through parsing.
    """
    active_forms = registry.filter(
        F.col("active") & F.col("form_id").rlike(r"^[A-Za-z0-9_-]+\z")
    )
    known_forms = active_forms.select("form_id", F.lit(True).alias("known"))
    routed = join_lookup(
        requests.dropDuplicates(["request_id"]), known_forms, ["form_id"], "left"
    )
    key = signing_key(requests.sparkSession, secret)
    auth_checked = routed.select(
        F.col("request_id").alias("source_id"),
        "form_id",
        F.col("received_at").alias("arrived_at"),
        F.col("body").alias("payload"),
        "known",
        is_authentic(F.col("body"), F.col("signature"), F.col("token"), key).alias(
            "authentic"
        ),
    )
    rejection_reason = F.when(~F.col("authentic"), "unauthorized").when(
        F.isnull("known"), "unknown_form"
    )
    outcome = (
        F.when(F.isnull("document.kind"), "malformed")
        .when(
            (F.col("document.kind") != "scalar") & ~_starts_with_record(), "missing_key"
        )
        .otherwise(ACCEPTED)
    )
    return _parse_deliveries(auth_checked, F.lit("push"), rejection_reason, outcome)


def deliveries_from_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Rebuild deliveries from dead letters that were accepted but failed to load."""
    renamed = dead_letters.withColumnRenamed("received_at", "arrived_at")
    return _parse_deliveries(renamed, F.col("source"), F.lit(None), F.lit(ACCEPTED))


def mark_deliveries_failed(
    deliveries: DataFrame, errors_by_form: Mapping[str, str]
) -> DataFrame:
    """Mark non-empty deliveries for the given forms as `load_error` and attach each form's error message."""
    if not errors_by_form:
        return deliveries
    is_loadable = F.isnull("error")
    return deliveries.withColumn(
        "error", F.when(has_elements(), map_text_values("form_id", errors_by_form))
    ).withColumns(
        {
            "outcome": F.when(is_loadable, F.col("outcome")).otherwise(LOAD_ERROR),
            "elements": F.when(is_loadable, F.col("elements")),
        }
    )


def has_elements() -> Column:
    """Check whether a delivery was accepted and has at least one element."""
    return F.size("elements.key") > 0


def explode_records(deliveries: DataFrame) -> DataFrame:
    """Explode deliveries to one row per parsed `record`, with its key and 0-based `position` in `elements`."""
    elements = deliveries.select(
        "form_id", *DELIVERY_ORDER, F.posexplode("elements").alias("position", "record")
    )
    return elements.withColumn("submission_uuid", F.col("record.key")).dropna(
        subset="submission_uuid"
    )


def build_delivery_log(deliveries: DataFrame) -> DataFrame:
    """Build one log row per delivery with its outcome, `record_count` and `skipped_elements`."""
    record_count = F.array_size(F.array_compact("elements.key"))
    with_counts = deliveries.withColumn(
        "record_count", F.zeroifnull(record_count).cast("long")
    )
    skipped_count = F.zeroifnull(F.array_size("elements.key")) - F.col("record_count")
    return with_counts.withColumn("skipped_elements", skipped_count).drop(
        "payload", "elements", "error"
    )


def with_client(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `client` and `client_schema` from the form registry. Both are null for unregistered forms."""
    return join_lookup(
        deliveries,
        registry.select("form_id", "client", "client_schema"),
        ["form_id"],
        "left",
    )


def push_receipts(deliveries: DataFrame) -> DataFrame:
    """Build push responses from `with_client` output. Unauthorized and unknown-form requests have no client."""
    is_routed = ~F.col("outcome").isin("unauthorized", "unknown_form")
    return build_delivery_log(deliveries).select(
        F.col("source_id").alias("request_id"),
        "form_id",
        F.when(is_routed, F.col("client_schema")).alias("client_schema"),
        "outcome",
        map_text_values("outcome", HTTP_STATUS).alias("http_status"),
        "record_count",
    )


def incremental_slice(
    deliveries: DataFrame,
    sync_state: DataFrame,
    overlap_minutes: int = 10,
    statuses: str | Collection[str] = (),
) -> DataFrame:
    """Return records submitted since their form's cursor, with a lookback overlap to catch late uploads.

    Records with no parseable timestamp or no form cursor always pass the time filter. `statuses` is a collection or
    comma-separated list of review statuses to keep; an empty value, `all` or `*` disables the status filter.
    """
    cutoff = F.col("last_successful_sync") - F.lit(timedelta(minutes=overlap_minutes))
    submitted_at = F.coalesce(
        *(
            as_time(field_text("record", name))
            for name in ("SubmissionDate", "submission_date")
        )
    )
    records = join_lookup(
        explode_records(deliveries),
        sync_state.select("form_id", cutoff.alias("since")),
        ["form_id"],
        "left",
    )
    records = with_computed_columns(
        records,
        submitted_at=submitted_at,
        review_status=F.lower(trim_to_null(field_text("record", "review_status"))),
    )
    incremental = records.filter(
        ~(F.col("submitted_at") < F.col("since")).eqNullSafe(True)
    )

    raw_statuses = statuses.split(",") if isinstance(statuses, str) else statuses
    allowed = {status.strip().lower() for status in raw_statuses} - {""}
    return (
        incremental
        if not allowed or allowed & _STATUS_WILDCARDS
        else incremental.filter(F.col("review_status").isin(sorted(allowed)))
    )


def latest_records(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each submission, with its raw review status and `deliveries` count."""
    statuses = _record_statuses(deliveries)
    latest = get_latest_rows(
        statuses, SUBMISSION_KEY, RECORD_ORDER, F.count("*").alias("deliveries")
    )
    return latest.select(
        *SUBMISSION_KEY,
        "source",
        "source_id",
        "arrived_at",
        "review_status",
        "deliveries",
    )


def feed_differences(pulled: DataFrame, pushed: DataFrame) -> DataFrame:
    """Return the (submission, review status) pairs that appear in only one of the two feeds."""
    columns = [*SUBMISSION_KEY, "review_status"]
    return validation.equality(
        _record_statuses(pulled),
        _record_statuses(pushed),
        columns,
        sides=("pull", "push"),
    )


def reconcile_feeds(
    pulled: DataFrame,
    pushed: DataFrame,
    expected: Literal["equal", "pull_ahead"] = "equal",
) -> DataFrame:
    """Reconcile record counts between the feeds, returning each failed check with its `test_name` and both counts.

    With `expected="equal"`, `record_count` flags count mismatches per form and `status_count` per form and review
    status. Use `pull_ahead` when only some devices push: it flags forms whose pulled count does not exceed their
    pushed count.
    """
    form_keys = ["form_id"]
    status_keys = ["form_id", "review_status"]
    push_df, pull_df = (
        materialize(_record_statuses(feed).select(*status_keys))
        for feed in (pushed, pulled)
    )
    failures = {
        "equal": {
            "record_count": validation.equal_rowcount(push_df, pull_df, form_keys),
            "status_count": validation.cardinality_equality(
                push_df, pull_df, status_keys
            ),
        },
        "pull_ahead": {
            "pull_ahead": union_by_name(
                [
                    validation.fewer_rows_than(push_df, pull_df, form_keys),
                    push_df.limit(0),
                ]
            )
        },
    }[expected]
    all_failures = union_by_name(
        df.withColumn("test_name", F.lit(name)) for name, df in failures.items()
    )
    return all_failures.select(
        "test_name",
        *status_keys,
        F.col("left_rows").alias("pushed"),
        F.col("right_rows").alias("pulled"),
    )


def build_arrival_log(
    batches: DataFrame, requests: DataFrame, files: DataFrame
) -> DataFrame:
    """Union all batches, requests and files, valid or not, into one log with sizes but no payloads or credentials."""

    def normalize_feed(
        feed: DataFrame, id_column: str, time_column: str, payload_column: str
    ) -> DataFrame:
        size_bytes = F.octet_length(payload_column).cast("long").alias("size_bytes")
        renamed = feed.withColumnsRenamed(
            {id_column: "source_id", time_column: "arrived_at"}
        )
        return renamed.select("*", size_bytes).drop(payload_column)

    sources = {
        "pull": normalize_feed(batches, "batch_id", "started_at", "body"),
        "push": normalize_feed(
            requests, "request_id", "received_at", "body"
        ).dropDuplicates(["source_id"]),
        "file": normalize_feed(files, "file_id", "landed_at", "content"),
    }
    return union_relations(sources, exclude=["signature", "token"])


def _record_statuses(deliveries: DataFrame) -> DataFrame:
    return (
        explode_records(deliveries)
        .withColumn("review_status", field_text("record", "review_status"))
        .drop("record")
    )


def _starts_with_record() -> Column:
    return F.isnotnull(F.get("document.elements", 0)["key"])


def _parse_deliveries(
    df: DataFrame, source: Column, rejection_reason: Column, outcome: Column
) -> DataFrame:
    """Parse each `payload` once into `document` and evaluate `outcome` on it, unless `rejection_reason` is set."""
    document = documents.parse_document_column(
        F.when(rejection_reason.isNull(), F.col("payload"))
    )
    validated = with_computed_columns(df, document=document).withColumn(
        "outcome", F.coalesce(rejection_reason, outcome)
    )
    elements = F.when(F.col("outcome") == ACCEPTED, F.col("document.elements"))
    new_columns = {
        "source": source,
        "elements": elements,
        "error": F.lit(None).cast("string"),
    }
    return validated.withColumns(new_columns).select(*_DELIVERY_COLUMNS)
