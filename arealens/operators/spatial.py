"""Spatial joins as grid equi-joins: radius (great-circle) and box containment.

Spark has no distance join; a bare inequality join plans as a nested loop. Instead each
point gets one grid cell, each region is expanded to the cells its bounding box touches,
the two sides are equi-joined on the cell, and the exact test runs on the candidates.
A point falls in exactly one cell, so a (region, point) pair meets at most once and no
deduplication is needed. The region side (areas) is small and bounded, so AQE broadcasts
it and the large point side is scanned once without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.functions.geo import EARTH_RADIUS_KM, haversine_km

# Widening of every search box, in degrees, so rounding can never drop a true pair.
_MARGIN_DEG = 1e-7


def _lng_cells(c: float) -> int:
    """Number of longitude cells: as many of at least ``c`` degrees as fit the circle exactly."""
    return max(1, int(360.0 // c))


def point_cell(lat: Column, lng: Column, cell_deg: float) -> tuple[Column, Column]:
    """The single grid cell of a point; longitude cells wrap around the antimeridian."""
    n = _lng_cells(cell_deg)
    return (
        F.floor(lat / F.lit(cell_deg)),
        F.pmod(F.floor((lng + F.lit(180.0)) / F.lit(360.0 / n)), F.lit(n)),
    )


def box_cells(
    south: Column, west: Column, north: Column, east: Column, cell_deg: float, all_lng: Column | None = None
) -> Column:
    """Array of (lat_cell, lng_cell) structs covering a box; ``all_lng`` takes every longitude."""
    n = _lng_cells(cell_deg)
    lat_cells = F.sequence(F.floor(south / F.lit(cell_deg)), F.floor(north / F.lit(cell_deg)))
    lo = F.floor((west + F.lit(180.0)) / F.lit(360.0 / n))
    hi = F.floor((east + F.lit(180.0)) / F.lit(360.0 / n))
    wraps = hi - lo + 1 >= n
    if all_lng is not None:
        wraps = wraps | all_lng
    lng_cells = F.when(wraps, F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))).otherwise(
        F.array_distinct(F.transform(F.sequence(lo, hi), lambda x: F.pmod(x, F.lit(n))))
    )
    return F.flatten(
        F.transform(
            lat_cells,
            lambda a: F.transform(lng_cells, lambda b: F.struct(a.alias("cy"), b.alias("cx"))),
        )
    )


def _cover(regions: DataFrame, cells: Column) -> DataFrame:
    return regions.withColumn("_cell", F.explode(cells)).select(
        "*", F.col("_cell.cy").alias("_cy"), F.col("_cell.cx").alias("_cx")
    ).drop("_cell")


def _cell_size_for_radius(radius_km: float) -> float:
    return max(math.degrees(radius_km / EARTH_RADIUS_KM), 0.005)


def radius_join(
    centres: DataFrame,
    points: DataFrame,
    radius_km: float,
    centre_lat: str = "c_lat",
    centre_lng: str = "c_lng",
    point_lat: str = "p_lat",
    point_lng: str = "p_lng",
    distance_col: str = "distance_km",
    cell_deg: float | None = None,
) -> DataFrame:
    """All (centre, point) pairs within ``radius_km`` great-circle distance, with the distance.

    Column names of the two sides must not clash. Rows with a NULL coordinate match nothing.
    The latitude half-width is degrees(r/R) and the longitude half-width
    degrees(asin(sin(r/R)/cos lat)); a circle holding a pole takes every longitude.
    """
    c = cell_deg or _cell_size_for_radius(radius_km)
    theta = radius_km / EARTH_RADIUS_KM
    lat = F.col(centre_lat)
    lng = F.col(centre_lng)
    dlat = F.lit(math.degrees(theta) + _MARGIN_DEG)
    polar = F.cos(F.radians(lat)) <= F.lit(math.sin(theta))
    ratio = F.lit(math.sin(theta)) / F.cos(F.radians(lat))
    dlng = F.when(polar, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0))))) + F.lit(
        _MARGIN_DEG
    )
    covered = _cover(
        centres.where(lat.isNotNull() & lng.isNotNull()),
        box_cells(lat - dlat, lng - dlng, lat + dlat, lng + dlng, c, polar),
    )
    py, px = point_cell(F.col(point_lat), F.col(point_lng), c)
    located = points.where(F.col(point_lat).isNotNull() & F.col(point_lng).isNotNull()).withColumns(
        {"_py": py, "_px": px}
    )
    dist = haversine_km(F.col(centre_lat), F.col(centre_lng), F.col(point_lat), F.col(point_lng))
    return (
        covered.join(located, (F.col("_cy") == F.col("_py")) & (F.col("_cx") == F.col("_px")))
        .drop("_cy", "_cx", "_py", "_px")
        .withColumn(distance_col, dist)
        .where(F.col(distance_col) <= F.lit(radius_km))
    )


def box_join(
    boxes: DataFrame,
    points: DataFrame,
    south: str = "south",
    west: str = "west",
    north: str = "north",
    east: str = "east",
    point_lat: str = "p_lat",
    point_lng: str = "p_lng",
    cell_deg: float = 0.05,
) -> DataFrame:
    """All (box, point) pairs with the point inside the box, bounds included."""
    covered = _cover(
        boxes.where(F.col(south).isNotNull() & F.col(west).isNotNull()),
        box_cells(
            F.col(south) - F.lit(_MARGIN_DEG),
            F.col(west) - F.lit(_MARGIN_DEG),
            F.col(north) + F.lit(_MARGIN_DEG),
            F.col(east) + F.lit(_MARGIN_DEG),
            cell_deg,
        ),
    )
    py, px = point_cell(F.col(point_lat), F.col(point_lng), cell_deg)
    located = points.where(F.col(point_lat).isNotNull() & F.col(point_lng).isNotNull()).withColumns(
        {"_py": py, "_px": px}
    )
    inside = F.col(point_lat).between(F.col(south), F.col(north)) & F.col(point_lng).between(
        F.col(west), F.col(east)
    )
    return (
        covered.join(located, (F.col("_cy") == F.col("_py")) & (F.col("_cx") == F.col("_px")))
        .drop("_cy", "_cx", "_py", "_px")
        .where(inside)
    )
