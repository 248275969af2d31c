"""Compaction jobs that keep reads fast as loads accumulate, without changing query results."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import functions as F

from fieldtally.operators.joins import fits_broadcast
from fieldtally.operators.validation import compare_counts
from fieldtally.sources.submissions import (
    read_current_revisions,
    collect_form_ids,
    with_form_partition,
    filter_by_forms,
)
from fieldtally.sources.warehouse import Changes, Warehouse

MAX_PARTS = 50
# Rewrite a form once this fraction of its rows is superseded, capping write amplification at five rows per update.
COMPACTION_THRESHOLD_RATIO = 0.2


def compact(warehouse: Warehouse, max_parts: int = MAX_PARTS) -> list[str]:
    """Purge all superseded rows and merge small part directories. Returns the names of the rewritten tables."""
    forms_to_compact = collect_form_ids(warehouse.read("superseded"))
    purge_superseded_rows(warehouse, forms_to_compact)
    return sorted(
        {
            *merge_small_parts(warehouse, max_parts),
            *(["submissions"] if forms_to_compact else []),
        }
    )


def prepare_for_scans(warehouse: Warehouse) -> None:
    """Run any compaction that is due. Superseded rows are purged only when there are too many keys to broadcast."""
    superseded = warehouse.read("superseded")
    if not fits_broadcast(superseded):
        counts = compare_counts(
            superseded,
            filter_by_forms(
                warehouse.read("submissions"), collect_form_ids(superseded)
            ),
            ["form_id"],
        )
        purge_superseded_rows(
            warehouse,
            collect_form_ids(
                counts.filter(
                    F.col("left_rows")
                    >= COMPACTION_THRESHOLD_RATIO * F.col("right_rows")
                )
            ),
        )
    merge_small_parts(warehouse)


def purge_superseded_rows(warehouse: Warehouse, forms: Collection[str]) -> None:
    """Rewrite the given forms without their superseded rows. Data files for other forms are unchanged."""
    if forms:
        current = with_form_partition(read_current_revisions(warehouse, forms))
        empty = warehouse.read("superseded").limit(0)
        warehouse.commit(
            Changes(replace={"submissions": current, "superseded": empty}, forms=forms)
        )


def merge_small_parts(warehouse: Warehouse, max_parts: int = MAX_PARTS) -> list[str]:
    """Compact each table to at most `max_parts` part directories. Returns the names of tables that exceeded it."""
    fragmented_tables = [
        name
        for name, part_count in warehouse.part_counts().items()
        if part_count > max_parts
    ]
    for name in fragmented_tables:
        while warehouse.part_counts()[name] > max(max_parts, 1):
            warehouse.merge_small_parts(name)
    return fragmented_tables
