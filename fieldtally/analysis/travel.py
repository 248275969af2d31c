"""Enumerator travel distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.geo import EARTH_RADIUS_MILES, KILOMETRES_PER_MILE, haversine
from fieldtally.functions.times import as_time, utc_day
from fieldtally.operators.ordering import with_previous
from fieldtally.operators.questions import QuestionResolver
from fieldtally.operators.reshape import with_computed_columns
from fieldtally.quality.locations import get_geolocated_submissions
from fieldtally.settings import FIELD_NAMES, FieldNames


def enumerator_travel(
    submissions: DataFrame, field_names: FieldNames = FIELD_NAMES
) -> DataFrame:
    """Compute the stop count, total great-circle distance and longest leg per form, enumerator and day."""
    questions = QuestionResolver(submissions)
    group_keys = ["form_id", "enumerator_id", "work_day"]
    enumerator = questions.first_asked(field_names.enumerator).alias("enumerator_id")
    started = questions[field_names.started].alias("started")
    points = get_geolocated_submissions(
        questions.with_layout(field_names.enumerator), field_names, enumerator, started
    )
    valid_points = points.filter(
        (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    )
    stops = (
        with_computed_columns(valid_points, started=as_time("started"))
        .dropna()
        .withColumn("work_day", utc_day("started"))
    )

    routes = with_previous(
        stops, group_keys, ["started", "submission_uuid"], ["latitude", "longitude"]
    )
    point = (F.col("latitude"), F.col("longitude"))
    previous_point = (F.col("previous.latitude"), F.col("previous.longitude"))
    leg_km = F.zeroifnull(
        haversine(previous_point, point, EARTH_RADIUS_MILES) * KILOMETRES_PER_MILE
    )
    return (
        routes.withColumn("leg", leg_km)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("stops"),
            F.sum("leg").alias("total_km"),
            F.max("leg").alias("longest_leg_km"),
        )
    )
