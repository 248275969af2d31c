"""Ingestion of boundary files, which define each region's state code and bounding box."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import as_number
from fieldtally.functions.text import empty_to_null
from fieldtally.operators.merge import get_latest_rows, replace_rows
from fieldtally.sources.tabular import parse_csv_rows, get_cell_by_name

_BBOX_COLUMNS = ("min_lat", "max_lat", "min_lon", "max_lon")


def parse_boundary_files(files: DataFrame) -> DataFrame:
    """Parse boundary CSV files into rows, setting `reason` on invalid rows.

    Names and codes are not normalized. Bounding boxes are not validated, but each bound must fit the stored precision.
    """
    text_columns = {
        name: empty_to_null(get_cell_by_name(name)) for name in ("region", "state_code")
    }
    bounds = {
        name: as_number(get_cell_by_name(name), "decimal(9,6)")
        for name in _BBOX_COLUMNS
    }
    errors = (
        F.when(F.isnull(name), f"{'missing' if name in text_columns else 'bad'}_{name}")
        for name in (*text_columns, *bounds)
    )
    return (
        parse_csv_rows(files)
        .withColumns(text_columns | bounds)
        .select(
            "file_id",
            "file_name",
            "landed_at",
            "row_no",
            *text_columns,
            *bounds,
            F.coalesce("error", *errors).alias("reason"),
        )
    )


def merge_boundaries(boundaries: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert rows from accepted files into `boundaries`, keeping the latest row for each region."""
    latest = get_latest_rows(updates, ["region"], ["landed_at", "file_id", "row_no"])
    return replace_rows(boundaries, latest.select(boundaries.columns), ["region"])
