"""Great-circle distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spherical Earth radii: metres for location checks, miles for travel distances.
EARTH_RADIUS_METRES = 6_371_000
EARTH_RADIUS_MILES = 3961
KILOMETRES_PER_MILE = 1.60934
METRES_PER_DEGREE = 111_320

Point = tuple[Column, Column]


def haversine(start: Point, end: Point, radius: float = EARTH_RADIUS_METRES) -> Column:
    """Return the great-circle distance between two (latitude, longitude) points, in the unit of `radius`."""
    (start_lat, start_lon), (end_lat, end_lon) = start, end
    lat_term = F.sin(F.radians(end_lat - start_lat) / 2) ** 2
    lon_term = F.sin(F.radians(end_lon - start_lon) / 2) ** 2
    hav_angle = (
        lat_term + F.cos(F.radians(start_lat)) * F.cos(F.radians(end_lat)) * lon_term
    )
    # Floating-point error can push the value outside [0, 1]. `least` and `greatest` would turn a null into a distance.
    clamped = F.when(hav_angle > 1, 1.0).when(hav_angle < 0, 0.0).otherwise(hav_angle)
    return 2 * radius * F.asin(F.sqrt(clamped))
