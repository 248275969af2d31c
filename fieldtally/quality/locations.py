"""GPS checks for interviews recorded away from their expected location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.geo import METRES_PER_DEGREE, haversine
from fieldtally.functions.numbers import EXACT_DECIMAL_TYPE, rounded_mean
from fieldtally.operators.joins import join_lookup, broadcast_or_salted_join
from fieldtally.operators.questions import QuestionResolver
from fieldtally.operators.reshape import with_computed_columns
from fieldtally.session import materialize
from fieldtally.settings import FIELD_NAMES, THRESHOLDS, FieldNames
from fieldtally.sources.schemas import SUBMISSION_KEY, TABLES

_BOUNDING_BOX_COLUMNS = ("min_lat", "max_lat", "min_lon", "max_lon")


def get_geolocated_submissions(
    submissions: DataFrame, names: FieldNames, *extra_columns: Column
) -> DataFrame:
    """Return submissions where both coordinates are numeric, with `latitude` and `longitude` as doubles."""
    questions = QuestionResolver(submissions)
    latitude = questions.number(names.latitude)
    longitude = questions.number(names.longitude)
    parsed = submissions.select(
        *SUBMISSION_KEY,
        *extra_columns,
        latitude.alias("latitude"),
        longitude.alias("longitude"),
    )
    points = with_computed_columns(
        parsed, latitude=F.col("latitude"), longitude=F.col("longitude")
    )
    return points.dropna(subset=["latitude", "longitude"])


def flag_out_of_region(
    submissions: DataFrame, boundaries: DataFrame, names: FieldNames = FIELD_NAMES
) -> DataFrame:
    """Return submissions recorded outside the bounding box of their reported region. Bounds are inclusive."""
    points = get_geolocated_submissions(
        submissions, names, QuestionResolver(submissions)[names.region].alias("region")
    )
    bounding_boxes = boundaries.select(
        "region", *(F.col(bound).cast("double") for bound in _BOUNDING_BOX_COLUMNS)
    )
    min_lat, max_lat, min_lon, max_lon = map(F.col, _BOUNDING_BOX_COLUMNS)
    is_in_bounds = F.col("latitude").between(min_lat, max_lat) & F.col(
        "longitude"
    ).between(min_lon, max_lon)
    out_of_bounds = join_lookup(points, bounding_boxes, ["region"]).filter(
        ~is_in_bounds
    )
    return out_of_bounds.select(
        *SUBMISSION_KEY, "region", "latitude", "longitude", *_BOUNDING_BOX_COLUMNS
    )


def flag_wrong_location(
    submissions: DataFrame,
    locations: DataFrame,
    registry: DataFrame,
    names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Return submissions recorded more than `tolerance_metres` from the respondent's location in the sample frame."""
    questions = QuestionResolver(submissions)
    respondent = questions.first_asked(names.respondent_id).alias("respondent_id")
    points = get_geolocated_submissions(
        questions.with_layout(names.respondent_id), names, respondent
    )
    visits = join_lookup(
        points, registry.select("form_id", "client_schema"), ["form_id"]
    )

    recorded = (F.col("latitude"), F.col("longitude"))
    expected = (
        F.col("expected_lat").cast("double"),
        F.col("expected_lon").cast("double"),
    )
    matched = broadcast_or_salted_join(
        visits, locations.drop("created_at"), TABLES["respondent_locations"].key
    )
    with_distance = with_computed_columns(
        matched, distance_metres=F.round(haversine(recorded, expected), 1)
    )
    return with_distance.filter(F.col("distance_metres") > F.col("tolerance_metres"))


def flag_clustered_enumerators(
    submissions: DataFrame,
    min_points: int = THRESHOLDS.cluster_min_located,
    radius_metres: float = THRESHOLDS.cluster_radius_metres,
    names: FieldNames = FIELD_NAMES,
) -> DataFrame:
    """Return all submissions, geolocated or not, by enumerators whose GPS points in a form cluster on both axes."""
    questions = QuestionResolver(submissions)
    with_layout = questions.with_layout(names.enumerator)
    enumerator = questions.first_asked(names.enumerator).alias("enumerator_id")
    # The centre is rounded to device precision, so rounding ties are common and need decimals rather than doubles.
    exact_lat, exact_lon = (
        questions[name].try_cast(EXACT_DECIMAL_TYPE)
        for name in (names.latitude, names.longitude)
    )
    points = get_geolocated_submissions(
        with_layout,
        names,
        enumerator,
        exact_lat.alias("exact_lat"),
        exact_lon.alias("exact_lon"),
    )

    location_stats = points.groupBy("form_id", "enumerator_id").agg(
        F.count("*").alias("located_count"),
        rounded_mean(F.col("exact_lat"), 6).alias("centre_lat"),
        rounded_mean(F.col("exact_lon"), 6).alias("centre_lon"),
        (F.stddev_samp("latitude") * METRES_PER_DEGREE).alias("lat_spread_m"),
        (
            F.stddev_samp("longitude")
            * METRES_PER_DEGREE
            * F.cos(F.radians(F.avg("latitude")))
        ).alias("lon_spread_m"),
    )
    clustered = location_stats.filter(
        (F.col("located_count") >= min_points)
        & (F.greatest("lat_spread_m", "lon_spread_m") < radius_metres)
    ).withColumns(
        {spread: F.round(spread, 1) for spread in ("lat_spread_m", "lon_spread_m")}
    )
    flagged = join_lookup(
        with_layout.select(*SUBMISSION_KEY, enumerator),
        materialize(clustered),
        ["form_id", "enumerator_id"],
    )
    return flagged.select(*SUBMISSION_KEY, *clustered.drop("form_id").columns)
