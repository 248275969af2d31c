"""Profile the fields of a feed to help set up reporting on a new form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.ingest.feeds import explode_records

# Fields populated by the collection app. Spaces in their values are not multi-select delimiters.
METADATA_FIELDS = (
    "KEY",
    "SubmissionDate",
    "starttime",
    "endtime",
    "deviceid",
    "subscriberid",
    "simid",
    "devicephonenum",
    "username",
    "caseid",
)
DATE_FIELDS = ("SubmissionDate", "submissiondate", "submission_date")


def profile_fields(deliveries: DataFrame) -> DataFrame:
    """Classify each field of each form as `repeat_group`, likely `multi_select` or `scalar`, across all records."""
    field = F.col("field")
    value = F.col("value")
    items = F.col("items")
    record = F.col("record")

    def describe_field(name: Column, text: Column) -> Column:
        is_object = F.array_contains(record["objects"], name)
        return F.struct(
            text.alias("value"),
            record["arrays"][name].alias("items"),
            is_object.alias("is_object"),
        )

    fields = F.explode(F.transform_values(record["texts"], describe_field)).alias(
        "field", "described"
    )
    values = (
        explode_records(deliveries)
        .select("form_id", fields)
        .select("form_id", "field", "described.*")
    )

    has_inner_space = F.trim(value).contains(" ") & items.isNull() & ~F.col("is_object")
    is_multi_select = ~field.isin(*METADATA_FIELDS) & has_inner_space
    child_columns = F.array_distinct(
        F.flatten(F.array_compact(F.transform(items, F.map_keys)))
    )
    grouped = values.groupBy("form_id", "field", child_columns.alias("children"))
    count_exprs = {
        "record_count": F.count("*"),
        "null_count": F.count_if(value.isNull()),
        "array_count": F.count(items),
        "multi_select_count": F.count_if(is_multi_select),
    }
    # Exploding to collect child names duplicates each group's row, so sum only the first copy to avoid overcounting.
    profile = (
        grouped.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .select("*", F.posexplode_outer("children").alias("child_no", "child"))
        .groupBy("form_id", "field")
        .agg(
            *(
                F.sum(F.when(F.zeroifnull("child_no") == 0, F.col(name))).alias(name)
                for name in count_exprs
            ),
            F.sort_array(F.collect_set("child")).alias("child_columns"),
        )
    )

    kind = (
        F.when(F.col("array_count") > 0, "repeat_group")
        .when(F.col("multi_select_count") > 0, "multi_select")
        .otherwise("scalar")
    )
    form_window = Window.partitionBy("form_id")
    return profile.select(
        "form_id",
        "field",
        kind.alias("kind"),
        *count_exprs,
        "child_columns",
        F.bool_or(field.isin(*DATE_FIELDS)).over(form_window).alias("form_has_date"),
        F.bool_or(field == "review_status").over(form_window).alias("form_has_status"),
    )
