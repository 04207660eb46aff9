"""Noise: per-area measures attached to the listed areas, and threshold flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lden limits in dB above which an area is flagged (strictly greater).
ROAD_LIMIT_DB = 53.0
RAIL_LIMIT_DB = 54.0
AIR_LIMIT_DB = 45.0

MEASURES = [
    "road_lden_db", "rail_lden_db", "air_lden_db", "road_lnight_db", "rail_lnight_db",
    "air_lnight_db", "pct_above_55db_road", "pct_above_65db_road",
]


def refresh_noise(noise: DataFrame, areas: DataFrame) -> DataFrame:
    """Inner join of the noise rows (exact repeats once) with the listed areas.

    Coordinates come from the area, the name from the noise row; ``above_who_threshold``
    flags road noise above the limit.
    """
    rows = noise.distinct()
    centroids = areas.select("area_code", "lat", "lng")
    return rows.join(centroids, "area_code").select(
        "area_code",
        F.col("name").alias("area_name"),
        "lat",
        "lng",
        *MEASURES,
        "notes",
        (F.col("road_lden_db") > F.lit(ROAD_LIMIT_DB)).alias("above_who_threshold"),
    )


def noise_flags(noise_rows: DataFrame) -> DataFrame:
    """Road, rail and air flags per area; a NULL measure gives a NULL flag."""
    return noise_rows.select(
        "area_code",
        (F.col("road_lden_db") > F.lit(ROAD_LIMIT_DB)).alias("road_flag"),
        (F.col("rail_lden_db") > F.lit(RAIL_LIMIT_DB)).alias("rail_flag"),
        (F.col("air_lden_db") > F.lit(AIR_LIMIT_DB)).alias("air_flag"),
    )


REFRESH_NOISE_SQL = """
SELECT n.area_code, n.name AS area_name, a.lat, a.lng, n.road_lden_db, n.rail_lden_db, n.air_lden_db,
       n.road_lnight_db, n.rail_lnight_db, n.air_lnight_db, n.pct_above_55db_road, n.pct_above_65db_road,
       n.notes, n.road_lden_db > 53 AS above_who_threshold
FROM (SELECT DISTINCT * FROM noise_levels) n JOIN areas a ON a.area_code = n.area_code
"""

NOISE_FLAGS_SQL = f"""
WITH n AS ({REFRESH_NOISE_SQL})
SELECT area_code, road_lden_db > 53 AS road_flag, rail_lden_db > 54 AS rail_flag, air_lden_db > 45 AS air_flag
FROM n
"""
