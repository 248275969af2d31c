"""Queries for ingesting files uploaded by staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.text import name_value_pairs
from fieldtally.ingest import uploads
from fieldtally.plans import imports
from fieldtally.sources.warehouse import Warehouse


def quota_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each quota file atomically and return the updated quota table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    imports.import_quotas(warehouse, _read_landed_files(warehouse, "quotas"))
    return warehouse.read("state_quotas").drop("created_at")


def registry_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the registry files and return the updated registry with each form's freshness threshold."""
    warehouse = Warehouse.scratch(spark, data_dir)
    imports.sync_registry(warehouse, _read_landed_files(warehouse, "registry"))
    return warehouse.read("registered_forms").drop(
        "coded_states", "registered_at", "updated_at"
    )


def sample_frame_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sample frame files into the respondent locations table and return each file's load status."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return imports.load_frames(warehouse, _read_landed_files(warehouse, "frames"))


def boundary_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each boundary file atomically and return every region with the file that last updated it."""
    warehouse = Warehouse.scratch(spark, data_dir)
    imports.import_boundaries(
        warehouse,
        warehouse.read("boundary_files").filter(F.col("folder") == "boundaries"),
    )
    regions = warehouse.read("gps_boundaries")
    return regions.withColumns(
        {
            name: F.col(name).cast("double")
            for name, dtype in regions.dtypes
            if "decimal" in dtype
        }
    )


def upload_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV and TSV uploads into tables named after the files and return the numbered rows."""
    warehouse = Warehouse.scratch(spark, data_dir)
    imports.load_uploads(
        warehouse, warehouse.read("landed_files"), uploads.DELIMITED_EXTENSIONS
    )
    cells = name_value_pairs("column_names", "cells").alias("cells")
    return warehouse.read("upload_rows").select(
        "table_name", "file_row_id", "file_id", cells
    )


def workbook_upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded XLSX workbooks and return the cells of each first sheet as strings."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return uploads.upload_cells(
        imports.load_uploads(
            warehouse, warehouse.read("landed_files"), uploads.WORKBOOK_EXTENSIONS
        )
    )


def legacy_binary_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load XLS and SPSS files from the landed and legacy uploads and return each file's load status."""
    warehouse = Warehouse.scratch(spark, data_dir)
    imports.load_uploads(
        warehouse,
        warehouse.read("landed_files").union(warehouse.read("legacy_files")),
        uploads.LEGACY_EXTENSIONS,
    )
    return warehouse.read("upload_files")


def rejected_control_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import quota and registry files and return each rejected file with its first invalid row, for staff to fix."""
    warehouse = Warehouse.scratch(spark, data_dir)
    imports.import_quotas(warehouse, _read_landed_files(warehouse, "quotas"))
    imports.sync_registry(warehouse, _read_landed_files(warehouse, "registry"))
    return warehouse.read("rejected_files")


def _read_landed_files(warehouse: Warehouse, folder: str) -> DataFrame:
    return warehouse.read("landed_files").filter(F.col("folder") == folder)
