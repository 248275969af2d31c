"""Merge-on-read access to stored submissions.

Loads are append-only. A corrected submission gets a new row with the next revision, and the `superseded` table records
the key and revision of the old row, which readers filter out until the form is compacted. New submissions supersede
nothing, so they add no merge overhead on read.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.text import folder_name
from fieldtally.operators.joins import broadcast_if_small
from fieldtally.operators.merge import prune_files_by_keys
from fieldtally.sources.schemas import FORM_FOLDER, REVISION, SUBMISSION_KEY, TABLES
from fieldtally.sources.warehouse import Warehouse


def read_submissions(
    warehouse: Warehouse, form_ids: Collection[str] | None = None
) -> DataFrame:
    """Return the current row of each submission for the given forms, or for all forms by default."""
    return read_current_revisions(warehouse, form_ids).drop(REVISION)


def read_current_revisions(
    warehouse: Warehouse,
    form_ids: Collection[str] | None = None,
    covering: DataFrame | None = None,
) -> DataFrame:
    """Return the current submission rows with their revision numbers.

    Pass `covering` to prune the scan by its keys. The result includes all matching rows and may include others.
    """
    if covering is None:
        submissions_df = filter_by_forms(warehouse.read("submissions"), form_ids)
    else:
        submissions_df = read_pruned_by_keys(
            warehouse, "submissions", form_ids, covering
        )
    if REVISION not in submissions_df.columns:
        return submissions_df.withColumn(REVISION, F.lit(0))
    revisions_df = submissions_df.drop(FORM_FOLDER).fillna(0, REVISION)
    superseded_df = broadcast_if_small(
        filter_by_forms(warehouse.read("superseded"), form_ids)
    )
    return revisions_df.join(superseded_df, list(TABLES["superseded"].key), "left_anti")


def read_pruned_by_keys(
    warehouse: Warehouse,
    table_name: str,
    form_ids: Collection[str] | None,
    keys_df: DataFrame,
) -> DataFrame:
    """Read a table for the given forms, pruned to the files needed to cover the submission keys in `keys_df`."""
    return warehouse.scan(
        table_name,
        lambda df: prune_files_by_keys(
            filter_by_forms(df, form_ids), keys_df, SUBMISSION_KEY
        ),
    )


def read_current(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read the user-facing view of a table. For `submissions`, this excludes superseded rows."""
    return (
        read_submissions(warehouse)
        if table_name == "submissions"
        else warehouse.read(table_name)
    )


def with_form_partition(df: DataFrame) -> DataFrame:
    """Add the form partition column. Form IDs are external input, so they cannot be used directly in paths."""
    return df.withColumn(FORM_FOLDER, folder_name("form_id"))


def filter_by_forms(df: DataFrame, form_ids: Collection[str] | None) -> DataFrame:
    """Filter to the given forms, pruning the partitions of other forms. Return all rows if `form_ids` is None."""
    if form_ids is None:
        return df
    if FORM_FOLDER in df.columns:
        df = df.filter(
            F.isnull(FORM_FOLDER)
            | F.col(FORM_FOLDER).isin(
                [folder_name(F.lit(form_id)) for form_id in form_ids]
            )
        )
    return df.filter(F.col("form_id").isin(list(form_ids)))


def collect_form_ids(df: DataFrame) -> list[str]:
    """Return the sorted, distinct form IDs in `df`. Their cardinality is low, so they are safe to collect."""
    return sorted(row.form_id for row in df.select("form_id").distinct().collect())
