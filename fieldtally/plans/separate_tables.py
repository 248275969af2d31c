"""Build cross-form reports from per-form tables, each with its own schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fieldtally.ingest.registry import active_forms
from fieldtally.operators.questions import QuestionResolver, union_form_tables
from fieldtally.reports import progress, respondents
from fieldtally.reports.harmonize import get_date_questions, harmonize
from fieldtally.session import run_concurrently, create_empty_df, materialize_as_parquet
from fieldtally.settings import FIELD_NAMES, FieldNames
from fieldtally.sources.folders import Folder
from fieldtally.sources.schemas import TABLES
from fieldtally.sources.warehouse import Changes, Warehouse

TABLE_PATH_COLUMNS = ("client_schema", "table_name")

_COLUMN_MAPPING_SCHEMA = "form_id string, table_found boolean, date_column string, phone_column string, name_column string"


def get_table_folder(
    form: Row, path_columns: Sequence[str] = TABLE_PATH_COLUMNS
) -> str:
    """Return the relative table path for a registry row, e.g. `client_schema=client_acme/table_name=water_access`."""
    return "/".join(
        f"{column}={quote(form[column], safe='')}" for column in path_columns
    )


def build_reports_from_tables(
    warehouse: Warehouse,
    folder: str,
    names: FieldNames = FIELD_NAMES,
    path_columns: Sequence[str] = TABLE_PATH_COLUMNS,
) -> None:
    """Overwrite the interviewer, daily and duplicate reports using the active forms' Parquet tables in `folder`.

    Questions are matched to table columns case-insensitively. Forms without a table contribute no report rows.
    The `form_table_columns` table records the date, phone and name columns used for each form.
    """
    spark = warehouse.spark
    root = Folder(warehouse.spark, folder)
    forms = active_forms(warehouse.read("registered_forms"))
    table_paths = {
        form.form_id: get_table_folder(form, path_columns) for form in forms.collect()
    }
    readers = {
        form_id: partial(spark.read.parquet, root / path)
        for form_id, path in table_paths.items()
        if root.has(path)
    }
    tables = run_concurrently(spark, readers)

    def resolve_columns(form_id: str) -> tuple:
        candidates = (
            (*get_date_questions(names), "updated_at"),
            names.phone,
            names.respondent_name,
        )
        present = (
            (
                QuestionResolver(tables[form_id]).present(group)
                if form_id in tables
                else ()
            )
            for group in candidates
        )
        return (
            form_id,
            form_id in tables,
            *(next(iter(columns), None) for columns in present),
        )

    submissions = (
        union_form_tables(tables, names.questions())
        if tables
        else create_empty_df(spark, TABLES["submissions"].columns)
    )
    harmonized = materialize_as_parquet(
        harmonize(submissions, forms, warehouse.read("gps_boundaries"), names)
    )
    reports = {
        "achievements_by_interviewer": progress.achievements_by_interviewer(harmonized),
        "project_daily_submissions": progress.project_daily_submissions(harmonized),
        "duplicate_respondents": respondents.duplicate_respondents(harmonized),
        "form_table_columns": spark.createDataFrame(
            list(map(resolve_columns, table_paths)), _COLUMN_MAPPING_SCHEMA
        ).coalesce(1),
    }
    warehouse.commit(Changes(replace=reports))


def summarize_table_reports(warehouse: Warehouse) -> DataFrame:
    """Return each form's source columns and report totals from the last `build_reports_from_tables` run."""
    sums = (
        F.sum(name).alias(name)
        for name in (
            "total_submissions",
            "missing_state_count",
            "missing_interviewer_count",
        )
    )
    aggregations_by_report = {
        "achievements_by_interviewer": [
            *sums,
            F.count_distinct("interviewer").alias("interviewers"),
        ],
        "project_daily_submissions": [
            F.sum("total_submissions").alias("dated_submissions")
        ],
        "duplicate_respondents": [F.sum("duplicate_count").alias("duplicate_count")],
    }
    summary = warehouse.read("form_table_columns")
    for name, aggregations in aggregations_by_report.items():
        summary = summary.join(
            warehouse.read(name).groupBy("form_id").agg(*aggregations),
            "form_id",
            "left",
        )
    return summary.fillna(0)
