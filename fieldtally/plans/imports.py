"""Import jobs for staff-provided files. Each file is applied atomically and independently of the others."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.ingest import boundaries, frames, logs, quotas, registry, uploads
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.merge import get_earliest_rows
from fieldtally.session import materialize
from fieldtally.sources.warehouse import Changes, Warehouse


def load_uploads(
    warehouse: Warehouse,
    files: DataFrame,
    extensions: Collection[str] = uploads.SUPPORTED_EXTENSIONS,
) -> DataFrame:
    """Archive and load new valid uploads, quarantine failed ones, and audit both. Returns the decoded new files."""
    decoded = materialize(
        uploads.validate_uploads(warehouse.unseen("upload_files", files), extensions)
    )
    if decoded.isEmpty():
        return decoded
    appends = {
        "upload_files": decoded,
        "upload_rows": uploads.upload_rows(decoded, warehouse.read("upload_files")),
        "raw_archive": warehouse.unseen(
            "raw_archive", logs.build_upload_archive_rows(decoded)
        ),
        "failed_uploads": decoded.filter(F.col("status") == "failed"),
        "audit_log": warehouse.unseen("audit_log", logs.file_ingest_events(decoded)),
    }
    warehouse.commit(Changes(append=appends))
    return decoded


def import_quotas(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Upsert targets from valid quota files. Returns the rejected files, each with its first invalid row."""
    accepted, rejected = _split_valid_files(
        quotas.parse_quota_files(files, warehouse.read("registered_forms")), "quotas"
    )
    merged = quotas.merge_quotas(warehouse.read("state_quotas"), accepted)
    warehouse.commit(
        Changes(replace={"state_quotas": merged}),
        warehouse.additions(rejected_files=rejected),
    )
    return rejected


def sync_registry(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Sync the form registry and freshness rules from valid registry files. Returns the rejected files."""
    accepted, rejected = _split_valid_files(
        registry.parse_registry_files(files), "registry"
    )
    forms = materialize(
        registry.merge_registry(warehouse.read("registered_forms"), accepted)
    )
    warehouse.commit(
        Changes(
            replace={
                "registered_forms": forms,
                "freshness_rules": registry.freshness_rules(forms),
            }
        ),
        warehouse.additions(rejected_files=rejected),
    )
    return rejected


def load_frames(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append new, valid sample frame files that contain only new keys. Returns each new file's validation result."""
    rows = materialize(frames.parse_frame_files(warehouse.unseen("frame_files", files)))
    file_results = materialize(
        frames.validate_frame_files(rows, warehouse.read("respondent_locations"))
    )
    appends = {
        "respondent_locations": frames.select_accepted_locations(rows, file_results),
        "frame_files": file_results,
    }
    warehouse.commit(Changes(append=appends))
    return file_results


def import_boundaries(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Upsert regions from valid boundary files. Returns the rejected files, each with its first invalid row."""
    accepted, rejected = _split_valid_files(
        boundaries.parse_boundary_files(files), "boundaries"
    )
    merged = boundaries.merge_boundaries(warehouse.read("gps_boundaries"), accepted)
    warehouse.commit(
        Changes(replace={"gps_boundaries": merged}),
        warehouse.additions(rejected_files=rejected),
    )
    return rejected


def _split_valid_files(rows: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows of fully valid files and one row per rejected file. A non-null `reason` marks an invalid row."""
    rows = materialize(rows)
    invalid_rows = rows.dropna(subset="reason").select(
        "file_id", "file_name", "row_no", "reason"
    )
    rejected = get_earliest_rows(invalid_rows, ["file_id"], ["row_no"]).select(
        F.lit(kind).alias("kind"), "*"
    )
    return (
        join_lookup(rows, rejected.select("file_id"), ["file_id"], "left_anti"),
        rejected,
    )
