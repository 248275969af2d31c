"""Register warehouse tables as Spark SQL temporary views in the current session."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldtally.functions.text import named, quote_identifier
from fieldtally.ingest.form_tables import answer_columns, other_questions
from fieldtally.reports.harmonize import clean_status_columns
from fieldtally.sources.schemas import OTHER_ANSWERS
from fieldtally.sources.submissions import read_current, read_submissions
from fieldtally.sources.warehouse import Warehouse


def create_table_views(warehouse: Warehouse) -> None:
    """Register each table as a temporary view with the same name."""
    for name in warehouse.names():
        read_current(warehouse, name).createOrReplaceTempView(name)


def create_form_views(warehouse: Warehouse) -> None:
    """Create `raw_<table name>` and `clean_<table name>` views for each registered form, limited to its questions."""
    submissions = read_submissions(warehouse)
    column_names = answer_columns(submissions)
    answer_counts = F.array(*(F.count(named(name)) for name in column_names)).alias(
        "answered"
    )
    form_stats = submissions.groupBy("form_id").agg(
        F.count("*"), answer_counts, F.lit(None).alias("other_questions")
    )
    if OTHER_ANSWERS in submissions.columns:
        form_stats = form_stats.drop("other_questions").join(
            other_questions(submissions), "form_id", "left"
        )

    status_columns = [
        column.alias(name) for name, column in clean_status_columns().items()
    ]
    for form in (
        warehouse.read("registered_forms").join(form_stats, "form_id", "left").collect()
    ):
        populated_columns = {
            name for name, count in zip(column_names, form.answered or ()) if count
        }
        raw = submissions.filter(F.col("form_id") == form.form_id)
        if form.other_questions:
            raw = raw.select(
                "*",
                *(
                    F.col(OTHER_ANSWERS)[name].alias(name)
                    for name in form.other_questions
                ),
            )
        raw = raw.drop(*set(column_names) - populated_columns, OTHER_ANSWERS)
        raw.createOrReplaceTempView(quote_identifier(f"raw_{form.table_name}"))
        raw.select("*", *status_columns).createOrReplaceTempView(
            quote_identifier(f"clean_{form.table_name}")
        )
