"""Great-circle distance between coordinates, as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance in km on a sphere of radius 6371 km; NULL if any input is NULL.

    The haversine term is capped at 1 so antipodal points give half the
    circumference instead of NaN. The cap uses ``when`` rather than
    ``least`` because ``least(NULL, 1)`` is 1 and would invent a distance
    for a missing coordinate.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    d_phi = F.radians(lat2) - F.radians(lat1)
    d_lambda = F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(d_phi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(d_lambda / 2), 2)
    capped = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(capped))
