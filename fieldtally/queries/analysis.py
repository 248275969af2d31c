"""Queries for survey answer analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.analysis import extract, tabulations, travel
from fieldtally.plans.publish import publish_extract
from fieldtally.queries.snapshot import table
from fieldtally.sources.schemas import SUBMISSION_KEY
from fieldtally.sources.warehouse import Warehouse

BRANDS = (
    "zolvex",
    "quimbra",
    "tarnoo",
    "velqua",
    "brindo",
    "oxmel",
    "pruvia",
    "yendle",
)
CATEGORICAL_FIELDS = (
    "review_status",
    "state",
    "sta",
    "reg",
    "region",
    "household_size",
    "awareness_score",
    "preference_score",
)


def answer_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents aware of each brand, per form and state."""
    return tabulations.choice_crosstab(
        table(spark, data_dir, "submissions"), "brands_known", BRANDS, prefix="knows_"
    )


def answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot answers to one row per submission and question, the long format most statistics tools expect."""
    return tabulations.answers_long(table(spark, data_dir, "submissions"))


def answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables of each form's categorical answers to help identify inconsistent spellings."""
    return tabulations.answer_frequencies(
        table(spark, data_dir, "submissions"), CATEGORICAL_FIELDS
    )


def analyst_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analyst extract, which excludes contact details, and return its keys and derived columns."""
    warehouse = Warehouse.scratch(spark, data_dir)
    publish_extract(warehouse)
    key_cols = (*SUBMISSION_KEY, "row_key", "respondent_key")
    amount_cols = ("income_left", "spend_per_person")
    return warehouse.read("analyst_extract").select(
        *key_cols, "review_status", "region", "comments", *amount_cols
    )


def enumerator_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily travel distance per enumerator, for checking routes and travel claims."""
    return travel.enumerator_travel(table(spark, data_dir, "submissions"))


def attachment_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each interview photo URL into host, path and requested size to show where attachments are stored."""
    return extract.attachment_url_parts(table(spark, data_dir, "submissions"))
