"""Quality control and storage growth monitoring jobs."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from fieldtally.functions.times import timestamp_literal
from fieldtally.ingest.logs import growth_events
from fieldtally.ingest.registry import active_forms
from fieldtally.operators.merge import upsert
from fieldtally.quality.flags import QualityChecks, to_log_entries, get_new_findings
from fieldtally.quality.scores import score_enumerators
from fieldtally.quality.storage import growth_alerts
from fieldtally.session import materialize
from fieldtally.settings import FIELD_NAMES, THRESHOLDS, FieldNames, Thresholds
from fieldtally.sources.schemas import TABLES
from fieldtally.sources.submissions import filter_by_forms, read_submissions
from fieldtally.sources.warehouse import Changes, Warehouse

log = logging.getLogger(__name__)


def build_quality_checks(
    warehouse: Warehouse,
    forms: Collection[str] | None = None,
    thresholds: Thresholds = THRESHOLDS,
    names: FieldNames = FIELD_NAMES,
) -> QualityChecks:
    """Build quality checks for the given active forms (default: all) using the stored boundaries and sample frames."""
    lookups = warehouse.read("gps_boundaries"), filter_by_forms(
        warehouse.read("respondent_locations"), forms
    )
    submissions = read_submissions(warehouse, forms)
    return QualityChecks(
        submissions, _read_active_forms(warehouse, forms), *lookups, thresholds, names
    )


def run_quality_control(
    warehouse: Warehouse,
    as_of: datetime,
    forms: Collection[str] | None = None,
    thresholds: Thresholds = THRESHOLDS,
    names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Check the full history of the given active forms (default: all), log new flags and recompute enumerator scores.

    Returns the new flags. The `qc_coverage` table records which checks were skipped for each form.
    """
    checks = build_quality_checks(warehouse, forms, thresholds, names)
    coverage = materialize(checks.coverage())
    runnable_checks = set()
    for flag_type, status, form_count in (
        coverage.groupBy("flag_type", "status").count().collect()
    ):
        if status == "runs":
            runnable_checks.add(flag_type)
        else:
            log.info("skipping %s for %d form(s): %s", flag_type, form_count, status)

    existing_flags = warehouse.read("qc_flags")
    findings = materialize(
        get_new_findings(checks.findings(runnable_checks), existing_flags)
    )
    entries = to_log_entries(findings, existing_flags, as_of)
    warehouse.commit(
        Changes(append={"qc_flags": entries}),
        warehouse.replacements(qc_coverage=coverage),
    )
    _store_scores(warehouse, checks.rows, as_of, forms, names)
    return findings


def refresh_scores(
    warehouse: Warehouse,
    as_of: datetime,
    forms: Collection[str] | None = None,
    names: FieldNames = FIELD_NAMES,
) -> None:
    """Upsert enumerator scores for the given active forms (default: all) from the current flag log."""
    _store_scores(warehouse, read_submissions(warehouse, forms), as_of, forms, names)


def audit_dataset_growth(warehouse: Warehouse, threshold_pct: float = 10) -> DataFrame:
    """Record new dataset growth alerts in the audit log. Returns all alerts, including those already logged."""
    alerts = materialize(growth_alerts(warehouse.read("size_history"), threshold_pct))
    warehouse.commit(warehouse.additions(audit_log=growth_events(alerts)))
    return alerts


def _store_scores(
    warehouse: Warehouse,
    submissions: DataFrame,
    as_of: datetime,
    forms: Collection[str] | None,
    names: FieldNames,
) -> None:
    flags, existing = (
        filter_by_forms(warehouse.read(table), forms)
        for table in ("qc_flags", "enumerator_scores")
    )
    scores = score_enumerators(
        submissions, _read_active_forms(warehouse, forms), flags, names
    )
    merged = upsert(
        existing,
        scores.withColumn("computed_at", timestamp_literal(as_of)),
        TABLES["enumerator_scores"].key,
    )
    warehouse.commit(Changes(replace={"enumerator_scores": merged}, forms=forms))


def _read_active_forms(
    warehouse: Warehouse, forms: Collection[str] | None
) -> DataFrame:
    return filter_by_forms(active_forms(warehouse.read("registered_forms")), forms)
