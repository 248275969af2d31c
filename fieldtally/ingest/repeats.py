"""Extract repeat groups: the nested arrays in a submission, such as the members of a household."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.text import folder_name, name_value_pairs, safe_name
from fieldtally.ingest.feeds import RECORD_ORDER, explode_records
from fieldtally.operators.merge import get_earliest_rows
from fieldtally.operators.reshape import expand_map_column
from fieldtally.sources.schemas import TABLES

# Matches every JSON field that holds a non-empty array, so there are no false negatives.
_NON_EMPTY_ARRAY_PATTERN = r":\s*+\[\s*+[^\]]"


def prefilter_repeat_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries whose raw payload may contain a repeat item.

    Spark pushes this filter down to the feed scan, so other deliveries are neither shuffled nor parsed. It has no
    benefit for deliveries that are stored already parsed.
    """
    return deliveries.filter(
        F.col("payload").cast("string").rlike(_NON_EMPTY_ARRAY_PATTERN)
    )


def repeat_items(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivered item per parent, group and index. Non-object elements still consume an index."""
    groups = explode_records(deliveries).select(
        "*", F.explode("record.arrays").alias("field", "items")
    )
    items = groups.select(
        "form_id",
        safe_name("field").alias("group_name"),
        F.col("submission_uuid").alias("parent_uuid"),
        F.posexplode("items").alias("repeat_index", "answers"),
        *RECORD_ORDER,
        "field",
    )
    earliest = get_earliest_rows(
        items.dropna(subset="answers"),
        TABLES["repeat_items"].key,
        [*RECORD_ORDER, "field"],
    )
    return earliest.withColumn(
        "child_table", _child_table_name("form_id", "group_name")
    )


def item_listing(items: DataFrame) -> DataFrame:
    """List the items of all child tables in a common schema, with `answers` as a sorted array of `name=value`."""
    answers = F.sort_array(
        name_value_pairs(F.map_keys("answers"), F.map_values("answers"))
    )
    return items.select(
        *TABLES["repeat_items"].key, "source", "source_id", answers.alias("answers")
    )


def build_child_table(items: DataFrame, form_id: str, group_name: str) -> DataFrame:
    """Build the child table for a form's repeat group, with a column for every question found in any of its items."""
    group_items = items.filter(
        (F.col("child_table") == _child_table_name(F.lit(form_id), F.lit(group_name)))
        & (F.col("form_id") == form_id)
        & (F.col("group_name") == group_name)
    )
    rows = group_items.select("parent_uuid", "repeat_index", "answers").toDF(
        "_parent_uuid", "_repeat_index", "answers"
    )
    return expand_map_column(rows, "answers")


def _child_table_name(form_id: Column | str, group_name: Column | str) -> Column:
    return folder_name(F.concat_ws("_", form_id, group_name))
