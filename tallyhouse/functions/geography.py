"""Great-circle distance expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two ``lat``/``lng`` structs given in degrees, or null if either is null."""

    def haversine(degrees: Column) -> Column:
        return sin(radians(degrees) / 2) ** 2

    lng_scale = cos(radians(origin["lat"])) * cos(radians(destination["lat"]))
    hav_angle = haversine(destination["lat"] - origin["lat"]) + lng_scale * haversine(
        destination["lng"] - origin["lng"]
    )
    # Clamp to 1: for antipodal points, floating-point error can push the sum above 1 and make asin return NaN.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
