"""Load pull and push deliveries into a warehouse, either end to end or as individual steps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.ingest import feeds, logs
from fieldtally.ingest.cursors import advance_sync_state, latest_sync_runs
from fieldtally.ingest.drift import (
    register_versions,
    detect_schema_drift,
    schema_fingerprints,
)
from fieldtally.ingest.form_tables import apply_writes, record_writes
from fieldtally.ingest.repeats import repeat_items
from fieldtally.operators.merge import get_matching_rows, get_new_rows
from fieldtally.session import (
    run_concurrently,
    estimate_size_bytes,
    materialize,
    materialize_as_parquet,
)
from fieldtally.sources.schemas import SUBMISSION_KEY
from fieldtally.sources.submissions import (
    read_current_revisions,
    collect_form_ids,
    with_form_partition,
    filter_by_forms,
    read_pruned_by_keys,
    read_submissions,
)
from fieldtally.sources.warehouse import Changes, Warehouse, StagedWrite

log = logging.getLogger(__name__)

T = TypeVar("T")
LoadStep = Callable[[Warehouse, DataFrame], Changes]

_MAX_ERROR_LENGTH = 2_000


def sync_pulls(
    warehouse: Warehouse, batches: DataFrame, forms: Collection[str] | None = None
) -> dict[str, str]:
    """Run the scheduled load of downloaded batches for `forms` (default: all). Returns errors by form ID."""
    return load_deliveries(
        warehouse, get_new_pull_deliveries(warehouse, filter_by_forms(batches, forms))
    )


def get_new_pull_deliveries(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Return deliveries from new batches. Batches that are already loaded are filtered out before parsing.

    Exported line IDs are hashes that can collide across billions of rows, so the key includes the form and start time.
    """
    logged = _read_logged_deliveries(warehouse, "pull").withColumnsRenamed(
        {"source_id": "batch_id", "arrived_at": "started_at"}
    )
    return feeds.parse_pull_deliveries(
        get_new_rows(logged, batches, ["batch_id", "form_id", "started_at"])
    )


def get_new_push_deliveries(
    warehouse: Warehouse, requests: DataFrame, secret: str
) -> DataFrame:
    """Return deliveries from push requests that have not been loaded yet."""
    logged = _read_logged_deliveries(warehouse, "push").withColumnRenamed(
        "source_id", "request_id"
    )
    new_requests = get_new_rows(logged, requests, ["request_id"])
    return feeds.parse_push_deliveries(
        new_requests, warehouse.read("registered_forms"), secret
    )


def load_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> dict[str, str]:
    """Archive, quarantine, version, merge and log deliveries in a single commit.

    `deliveries` comes from `get_new_pull_deliveries`, `get_new_push_deliveries` or both.

    The commit is atomic, so a cursor never advances without its rows and an interrupted load is safe to rerun.
    If any step fails for a form, its rows and cursor stay unchanged and its deliveries go to the dead-letter queue
    for `replay_dead_letters`; all other forms still load. Returns errors by form ID.
    """
    return _load(warehouse, deliveries, dead_letter_changes)


def replay_dead_letters(
    warehouse: Warehouse, as_of: datetime, forms: Collection[str] | None = None
) -> dict[str, str]:
    """Replay valid deliveries queued by a failed load, as if they had arrived in order. Returns new errors by form ID.

    Non-retryable dead letters, such as malformed payloads, stay pending for manual review.
    """
    replayable = logs.filter_replayable(
        filter_by_forms(warehouse.read("dead_letters"), forms)
    )
    return _load(
        warehouse,
        feeds.deliveries_from_dead_letters(replayable),
        partial(_build_retry_changes, as_of),
    )


def sync_status(warehouse: Warehouse) -> DataFrame:
    """Return the submission count, dead-letter counts by status and cursor for each form that has had a sync run."""
    submission_counts = (
        read_submissions(warehouse)
        .groupBy("form_id")
        .agg(F.count("*").alias("total_submissions"))
    )
    dlq_counts = (
        F.count_if(F.col("status") == status).alias(f"{status}_letters")
        for status in ("pending", "replayed")
    )
    cursors = warehouse.read("sync_state").select(
        "form_id", "last_run_status", "last_successful_sync"
    )
    status = warehouse.read("deciding_runs").select("form_id").distinct()
    for metrics in (
        submission_counts,
        warehouse.read("dead_letters").groupBy("form_id").agg(*dlq_counts),
        cursors,
    ):
        status = status.join(metrics, "form_id", "left")
    return status.fillna(0)


def form_changes(warehouse: Warehouse, deliveries: DataFrame) -> Changes:
    """Build changes that upsert the form tables by appending a new revision of each affected submission.

    Each affected submission's write history is merged with the new writes, so late-arriving deliveries are
    applied as if they had arrived in order.
    """
    writes = materialize_as_parquet(record_writes(deliveries))
    forms = collect_form_ids(writes)
    history = _get_affected_rows(
        read_pruned_by_keys(warehouse, "record_writes", forms, writes), writes
    )
    affected = _get_affected_rows(
        read_current_revisions(warehouse, forms, covering=writes), writes
    )
    merged = apply_writes(affected, writes.unionByName(history.select(writes.columns)))
    appends = {
        "submissions": with_form_partition(merged),
        "superseded": affected,
        "record_writes": with_form_partition(writes),
    }
    return Changes(append=appends, forms=forms) if forms else Changes()


def detect_drift(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Return deliveries with schema drift: questions that are missing from the current form versions."""
    return materialize(
        detect_schema_drift(
            schema_fingerprints(deliveries), warehouse.read("form_versions")
        )
    )


def build_drift_changes(warehouse: Warehouse, drift: DataFrame) -> Changes:
    """Build changes that register the evolved schemas and record each schema change in the audit log."""
    return Changes(
        replace={
            "form_versions": register_versions(warehouse.read("form_versions"), drift)
        },
        append={
            "audit_log": warehouse.unseen("audit_log", logs.schema_change_events(drift))
        },
    )


def schema_changes(warehouse: Warehouse, deliveries: DataFrame) -> Changes:
    """Detect schema drift and build the changes that record it."""
    return build_drift_changes(warehouse, detect_drift(warehouse, deliveries))


def repeat_changes(warehouse: Warehouse, deliveries: DataFrame) -> Changes:
    """Build changes that append new repeat items to the child tables. Existing items are never updated."""
    return warehouse.additions(repeat_items=repeat_items(deliveries))


def archive_changes(warehouse: Warehouse, deliveries: DataFrame) -> Changes:
    """Build changes that archive the accepted payloads byte for byte."""
    enriched = feeds.with_client(deliveries, warehouse.read("registered_forms"))
    return warehouse.additions(raw_archive=logs.build_delivery_archive_rows(enriched))


def dead_letter_changes(warehouse: Warehouse, deliveries: DataFrame) -> Changes:
    """Build changes that add failed deliveries to the dead-letter queue."""
    enriched = feeds.with_client(deliveries, warehouse.read("registered_forms"))
    return warehouse.additions(dead_letters=logs.dead_letters(enriched))


def cursor_changes(warehouse: Warehouse, deliveries: DataFrame) -> Changes:
    """Build changes that log the delivery attempts and update each form's cursor and sync status.

    The new state is derived from these attempts and the form's two runs stored in the `deciding_runs` table.
    Rejected pushes do not count as sync runs because anyone can send one.
    """
    entries = feeds.build_delivery_log(deliveries)
    runs = entries.filter(
        (F.col("source") == "pull")
        | F.col("outcome").isin(feeds.ACCEPTED, feeds.LOAD_ERROR)
    )
    latest_runs = materialize(latest_sync_runs(warehouse.read("deciding_runs"), runs))
    return Changes(
        replace={
            "sync_state": advance_sync_state(warehouse.read("sync_state"), latest_runs),
            "deciding_runs": latest_runs,
        },
        append={"deliveries": entries},
    )


def _get_affected_rows(existing: DataFrame, writes: DataFrame) -> DataFrame:
    """Return existing rows for the submissions in `writes`, materialized so that reuse does not rescan the table."""
    rows = get_matching_rows(existing, writes, SUBMISSION_KEY)
    return materialize(rows) if estimate_size_bytes(existing) else rows


def _build_retry_changes(
    as_of: datetime, warehouse: Warehouse, deliveries: DataFrame
) -> Changes:
    forms = collect_form_ids(deliveries)
    dead_letters = logs.apply_retry_results(
        filter_by_forms(warehouse.read("dead_letters"), forms), deliveries, as_of
    )
    return Changes(replace={"dead_letters": dead_letters}, forms=forms)


def _load(
    warehouse: Warehouse, deliveries: DataFrame, dead_letter_step: LoadStep
) -> dict[str, str]:
    parsed = materialize_as_parquet(deliveries)
    outcome_counts = dict(parsed.groupBy("outcome").count().collect())
    log.info("new deliveries by outcome: %s", outcome_counts)
    if not outcome_counts:
        return {}
    steps = (
        schema_changes,
        repeat_changes,
        archive_changes,
        cursor_changes,
        dead_letter_step,
    )
    errors: dict[str, str] = {}
    while True:
        # Write the form tables first to avoid rerunning the other steps if the write fails for some forms.
        loadable = feeds.mark_deliveries_failed(parsed, errors)
        try:
            form_writes, write_errors = _append_by_form(
                warehouse, form_changes(warehouse, loadable)
            )
        except Exception as error:
            errors |= _attribute_error_to_forms(
                warehouse, form_changes, loadable, error
            )
            continue
        errors |= write_errors
        loadable = feeds.mark_deliveries_failed(parsed, errors)
        tasks = {
            step: partial(_try_call, _write_step, warehouse, step, loadable)
            for step in steps
        }
        results = run_concurrently(warehouse.spark, tasks)
        failed_step = next(
            (step for step in steps if isinstance(results[step], Exception)), None
        )
        if failed_step is None:
            warehouse.commit(
                *form_writes,
                *(staged_write for step in steps for staged_write in results[step]),
            )
            return errors
        errors |= _attribute_error_to_forms(
            warehouse, failed_step, loadable, results[failed_step]
        )


def _append_by_form(
    warehouse: Warehouse, changes: Changes
) -> tuple[list[StagedWrite], dict[str, str]]:
    """Stage the appends, excluding forms that fail to write. Returns the staged writes and errors by form ID.

    Each form's rows must be independent of other forms, so isolating failures only has to retry the failed writes.
    """

    def write_forms(
        tables: Mapping[str, DataFrame], forms: Sequence[str]
    ) -> list[StagedWrite]:
        filtered_tables = {
            name: filter_by_forms(rows, forms) for name, rows in tables.items()
        }
        return (
            warehouse.write_all(Changes(append=filtered_tables, forms=forms))
            if forms
            else []
        )

    tasks = {
        name: partial(_try_call, warehouse.write, name, rows, False, changes.forms)
        for name, rows in changes.append.items()
    }
    results = run_concurrently(warehouse.spark, tasks)
    failed_tables = [
        name for name, result in results.items() if isinstance(result, Exception)
    ]
    if not failed_tables:
        return list(results.values()), {}
    staged = {name: _stage_rows(name, changes.append[name]) for name in failed_tables}
    if not (
        errors := _bisect_failing_forms(
            warehouse, partial(write_forms, staged), changes.forms
        )
    ):
        raise results[failed_tables[0]]
    return (
        write_forms(
            {**changes.append, **staged},
            [form for form in changes.forms if form not in errors],
        ),
        errors,
    )


def _stage_rows(name: str, rows: DataFrame) -> DataFrame:
    """Materialize rows in a scratch directory with the table's partitioning, so each form can be read separately."""
    scratch = Warehouse.scratch(rows.sparkSession)
    staged_write = scratch.write(name, rows, replaces=False)
    scratch.root.delete_on_exit()
    return scratch.read_written(staged_write)


def _write_step(
    warehouse: Warehouse,
    step: LoadStep,
    deliveries: DataFrame,
    forms: Collection[str] | None = None,
) -> list[StagedWrite]:
    return warehouse.write_all(step(warehouse, filter_by_forms(deliveries, forms)))


def _try_call(action: Callable[..., T], *arguments: object) -> T | Exception:
    try:
        return action(*arguments)
    except Exception as error:
        return error


def _attribute_error_to_forms(
    warehouse: Warehouse, step: LoadStep, deliveries: DataFrame, error: Exception
) -> dict[str, str]:
    """Return errors for the forms that fail `step` in isolation. Re-raises `error` if there are none."""
    candidates = collect_form_ids(deliveries.filter(feeds.has_elements()))
    if not (
        errors := _bisect_failing_forms(
            warehouse, partial(_write_step, warehouse, step, deliveries), candidates
        )
    ):
        raise error
    return errors


def _bisect_failing_forms(
    warehouse: Warehouse,
    trial_write: Callable[[Sequence[str]], object],
    candidates: Collection[str],
) -> dict[str, str]:
    """Bisect `candidates` to find the forms that fail `trial_write` in isolation. Trial writes are never committed."""
    errors, pending_groups = {}, _split_in_half(tuple(candidates))
    while pending_groups:
        results = run_concurrently(
            warehouse.spark,
            {forms: partial(_try_call, trial_write, forms) for forms in pending_groups},
        )
        failures = {
            forms: result
            for forms, result in results.items()
            if isinstance(result, Exception)
        }
        errors |= {
            forms[0]: str(error)[:_MAX_ERROR_LENGTH]
            for forms, error in failures.items()
            if len(forms) == 1
        }
        pending_groups = [
            half
            for forms in failures
            if len(forms) > 1
            for half in _split_in_half(forms)
        ]
    if errors:
        log.error("setting aside the deliveries of %s", ", ".join(errors))
    return errors


def _split_in_half(forms: Sequence[str]) -> list[Sequence[str]]:
    return [
        half for half in (forms[: len(forms) // 2], forms[len(forms) // 2 :]) if half
    ]


def _read_logged_deliveries(warehouse: Warehouse, source: str) -> DataFrame:
    return warehouse.read("deliveries").filter(F.col("source") == source)
