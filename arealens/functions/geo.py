"""Great-circle distance and the fixed-size box around a centroid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Kilometres per degree of latitude used by the area boxes.
KM_PER_DEGREE = 111.32


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km from point 1 to point 2 (degrees in, km out).

    a = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlng/2), distance = 6371·2·atan2(√a, √(1−a)).
    ``a`` is capped at 1 against rounding; ``when`` keeps NULL inputs NULL.
    """
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlng / 2), 2
    )
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def bounding_box(lat: Column, lng: Column, radius_km: float = 3.0) -> Column:
    """Box of half-widths r/111.32 degrees of latitude and r/(111.32·cos lat) of longitude."""
    dlat = F.lit(radius_km / KM_PER_DEGREE)
    dlng = F.lit(radius_km) / (F.lit(KM_PER_DEGREE) * F.cos(F.radians(lat)))
    return F.struct(
        (lat - dlat).alias("south"),
        (lng - dlng).alias("west"),
        (lat + dlat).alias("north"),
        (lng + dlng).alias("east"),
    )
