"""Publish the dashboard star schema and the analyst extract for consumers outside the data team."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.analysis.extract import analyst_extract
from fieldtally.operators.reshape import union_by_name
from fieldtally.plans.reports import ReportSpec, record_test_failures
from fieldtally.reports.model import Reports
from fieldtally.settings import FIELD_NAMES, FieldNames
from fieldtally.sources.submissions import read_submissions
from fieldtally.sources.warehouse import Changes, Warehouse

NO_QUOTA_NOTE = "No quota is loaded yet, so the quota figures have no targets."

_PROJECT_STATUS_COLUMNS = (
    "project_name",
    "data_status",
    "sync_status",
    "dashboard_status",
)

STAR_SCHEMA = {
    "dim_project": ReportSpec(filled=_PROJECT_STATUS_COLUMNS, unique=("project_name",)),
    "dim_state": ReportSpec(filled=("state_key", "state_name"), unique=("state_key",)),
    "dim_enumerator": ReportSpec(filled=("project_name", "enumerator_name")),
    "fact_state_quota": ReportSpec(filled=("project_name", "state_key", "state_name")),
    "fact_project_daily": ReportSpec(filled=("project_name", "submission_date")),
    "fact_qc_summary": ReportSpec(filled=("project_name",)),
    "fact_enumerator_scorecard": ReportSpec(filled=("project_name", "enumerator_name")),
    "fact_duplicates": ReportSpec(
        filled=("project_name", "respondent_reference", "enumerator_names")
    ),
    "fact_regional_performance": ReportSpec(
        filled=("project_name", "state_key", "state_name")
    ),
    "fact_sync_health": ReportSpec(filled=("project_name",)),
    "project_risk_summary": ReportSpec(
        filled=_PROJECT_STATUS_COLUMNS, unique=("project_name",)
    ),
    "kpi_snapshot": ReportSpec(filled=("snapshot_at",)),
}


def publish_star_schema(
    warehouse: Warehouse, as_of: datetime, names: FieldNames = FIELD_NAMES
) -> None:
    """Replace all star schema tables in one commit, then write the `catalog` table and run the data tests."""
    reports = Reports(warehouse, as_of, names, shared=True)
    warehouse.commit(Changes(replace=reports.tables(STAR_SCHEMA)))
    warehouse.commit(Changes(replace={"catalog": build_catalog(warehouse)}))
    record_test_failures(warehouse, STAR_SCHEMA)


def build_catalog(
    warehouse: Warehouse, table_names: Iterable[str] = STAR_SCHEMA
) -> DataFrame:
    """Return one row per column with its data type and table row count. Raises `LookupError` if a table is missing."""
    if missing := [name for name in table_names if not warehouse.has(name)]:
        raise LookupError(f"not published: {', '.join(missing)}")
    columns = [
        {
            "table_name": name,
            "position": position,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "nullable": field.nullable,
        }
        for name in table_names
        for position, field in enumerate(warehouse.schema(name), start=1)
    ]
    rows_by_table = union_by_name(
        warehouse.read(name).select(F.lit(name).alias("table_name"))
        for name in table_names
    ).groupBy("table_name")
    is_missing_quota = F.lit(warehouse.read("state_quotas").isEmpty()) & (
        F.col("table_name") == "fact_state_quota"
    )
    return (
        warehouse.spark.createDataFrame(pa.Table.from_pylist(columns))
        .join(rows_by_table.agg(F.count("*").alias("row_count")), "table_name", "left")
        .fillna(0, "row_count")
        .withColumn("note", F.when(is_missing_quota, NO_QUOTA_NOTE))
    )


def count_rows_by_project(warehouse: Warehouse) -> DataFrame:
    """Count rows per published table and project, and flag projects visible to dashboards through `dim_project`.

    A table that is empty or has no project column gets a single row with an empty project name.
    """

    def read_project_names(name: str) -> DataFrame:
        table = warehouse.read(name)
        project = (
            F.col("project_name")
            if "project_name" in table.columns
            else F.lit(None).cast("string")
        )
        return table.select(
            F.lit(name).alias("table_name"), project.alias("project_name")
        )

    counts = (
        union_by_name(map(read_project_names, STAR_SCHEMA))
        .groupBy("table_name", "project_name")
        .count()
    )
    known_projects = (
        warehouse.read("dim_project")
        .select("project_name", F.lit(True).alias("known"))
        .distinct()
    )
    return (
        warehouse.spark.createDataFrame(pa.table({"table_name": list(STAR_SCHEMA)}))
        .join(counts, "table_name", "left")
        .join(known_projects, "project_name", "left")
        .select(
            "table_name",
            F.coalesce("project_name", F.lit("")).alias("project_name"),
            F.zeroifnull("count").alias("row_count"),
            F.when(F.col("project_name").isNotNull(), F.col("known").isNotNull()).alias(
                "in_dimension"
            ),
        )
    )


def publish_extract(warehouse: Warehouse, names: FieldNames = FIELD_NAMES) -> None:
    """Replace the `analyst_extract` table."""
    warehouse.commit(
        Changes(
            replace={
                "analyst_extract": analyst_extract(read_submissions(warehouse), names)
            }
        )
    )
