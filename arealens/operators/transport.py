"""Transport: rail and metro stations, distances to areas, band counts and journey times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.functions import round_half_even
from arealens.operators.spatial import radius_join

# Stop types and modes that make a stop a rail or metro station.
RAIL_STOP_TYPES = ["NaptanRailStation", "NaptanMetroStation"]
RAIL_MODES = ["tube", "overground", "elizabeth-line", "national-rail"]

# Stations farther than this from an area's centroid are not the area's stations.
MAX_STATION_KM = 5.0
# Distance bands, in km, of the station counts.
BANDS_KM = (1, 2, 5)
# Stations listed per area as nearest.
NEAREST_K = 5


def item_name(item: Column) -> Column:
    """A list item's readable name: a JSON object's modeName, else its name, else ''.

    Plain text items stand for themselves.
    """
    is_object = F.ltrim(item).startswith("{")
    from_object = F.coalesce(
        F.get_json_object(item, "$.modeName"), F.get_json_object(item, "$.name"), F.lit("")
    )
    return F.when(is_object, from_object).otherwise(item)


def rail_stations(stations: DataFrame) -> DataFrame:
    """One row per rail or metro station id with readable modes and lines.

    Among rows sharing an id the first by (name, lat, lon) is kept, chosen with a
    ``min_by`` aggregate; id-less stations all share the id ''.
    """
    return dedup_stations(filter_rail_stations(stations))


def filter_rail_stations(
    stations: DataFrame, stop_types: list[str] = RAIL_STOP_TYPES, modes: list[str] = RAIL_MODES
) -> DataFrame:
    """Readable stop points of the given stop types serving one of the given modes."""
    names = F.transform("modes", item_name)
    lines = F.transform("lines", item_name)
    return stations.select(
        F.coalesce("naptanId", "id", F.lit("")).alias("station_id"),
        F.coalesce("commonName", "name", F.lit("")).alias("name"),
        "lat",
        F.col("lon").alias("lng"),
        F.array_join(names, ", ").alias("modes"),
        F.array_join(lines, ", ").alias("lines"),
        F.coalesce(F.arrays_overlap(names, F.array(*[F.lit(m) for m in modes])), F.lit(False)).alias("_rail"),
        F.col("stopType").isin(stop_types).alias("_stop"),
    ).where(F.col("_rail") & F.col("_stop")).drop("_rail", "_stop")


def dedup_stations(stations: DataFrame) -> DataFrame:
    """One row per station id: the first by (name, lat, lng) ascending, a missing coordinate
    sorting last so a located copy wins; chosen with a partial aggregate."""
    row = F.struct("name", "lat", "lng", "modes", "lines")
    order = F.struct(
        "name",
        F.col("lat").isNull().alias("_no_lat"), "lat",
        F.col("lng").isNull().alias("_no_lng"), "lng",
        "modes", "lines",
    )
    return (
        stations.groupBy("station_id")
        .agg(F.min_by(row, order).alias("_r"))
        .select("station_id", "_r.name", "_r.lat", "_r.lng", "_r.modes", "_r.lines")
    )


def refresh_transport(stations: DataFrame, areas: DataFrame, max_km: float = MAX_STATION_KM) -> DataFrame:
    """(area, station) pairs within ``max_km``, distance rounded half-even to 2 places.

    The test uses the unrounded distance; later bands use the rounded one.
    """
    centres = areas.select("area_code", "area_name", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    points = rail_stations(stations).withColumns({"p_lat": F.col("lat"), "p_lng": F.col("lng")})
    pairs = radius_join(centres, points, max_km, distance_col="_d")
    return pairs.select(
        "area_code", "area_name", "station_id", "name", "lat", "lng", "modes", "lines",
        round_half_even(F.col("_d"), 2).alias("distance_km"),
    )


def nearest_stations(area_stations: DataFrame, k: int = NEAREST_K) -> DataFrame:
    """The ``k`` closest stations per area by rounded distance, ties by station id."""
    w = Window.partitionBy("area_code").orderBy("distance_km", "station_id")
    return (
        area_stations.withColumn("position", F.row_number().over(w).cast("bigint"))
        .where(F.col("position") <= k)
        .select("area_code", "area_name", "position", "station_id", "name", "distance_km")
    )


def station_band_counts(area_stations: DataFrame, areas: DataFrame, bands=BANDS_KM) -> DataFrame:
    """Stations within each band of every listed area, zeros included; empty if no pairs at all."""
    counts = area_stations.groupBy("area_code").agg(
        *[F.count_if(F.col("distance_km") <= b).alias(f"stations_{b}km") for b in bands]
    )
    return (
        areas.select("area_code", "area_name")
        .join(counts, "area_code", "left")
        .where(area_stations.exists())
        .select(
            "area_code", "area_name",
            *[F.coalesce(F.col(f"stations_{b}km"), F.lit(0)).cast("bigint").alias(f"stations_{b}km") for b in bands],
        )
    )


def nearest_station(area_stations: DataFrame) -> DataFrame:
    """Each area's closest station (rounded distance, ties by station id), one real row."""
    return area_stations.groupBy("area_code", "area_name").agg(
        F.min_by("station_id", F.struct("distance_km", "station_id")).alias("from_station")
    )


def journey_stats(area_stations: DataFrame, journeys: DataFrame) -> DataFrame:
    """Shortest and mean (half-even whole minutes) journeys from each area's nearest station.

    Repeated answer rows count once; a missing duration counts as 0; empty lists give no
    itinerary. Itineraries are reduced per (station, destination) before meeting the areas.
    """
    nearest = nearest_station(area_stations)
    legs = (
        journeys.distinct()
        .select("station_id", "destination", F.explode("journeys").alias("j"))
        .select("station_id", "destination", F.coalesce(F.col("j.duration"), F.lit(0)).alias("minutes"))
        .groupBy("station_id", "destination")
        .agg(F.min("minutes").alias("_min"), F.avg("minutes").alias("_avg"))
    )
    return nearest.join(legs, F.col("from_station") == F.col("station_id")).select(
        "area_code",
        "area_name",
        "from_station",
        F.col("destination").alias("to_destination"),
        F.col("_min").cast("bigint").alias("min_duration_min"),
        F.rint("_avg").cast("bigint").alias("avg_duration_min"),
    )


def mean_commute(stats: DataFrame) -> DataFrame:
    """Unweighted mean of an area's per-destination mean minutes."""
    return stats.groupBy("area_code").agg(F.avg("avg_duration_min").alias("avg_duration_min"))


# DuckDB statements stating what the transport queries return.

RAIL_STATIONS_SQL = """
WITH n AS (
  SELECT coalesce(naptanId, id, '') AS station_id, coalesce(commonName, name, '') AS name,
         lat, lon AS lng, stopType,
         list_transform(modes, lambda x: CASE WHEN starts_with(ltrim(x), '{') THEN coalesce(json_extract_string(x, '$.modeName'), json_extract_string(x, '$.name'), '') ELSE x END) AS m,
         list_transform(lines, lambda x: CASE WHEN starts_with(ltrim(x), '{') THEN coalesce(json_extract_string(x, '$.modeName'), json_extract_string(x, '$.name'), '') ELSE x END) AS l
  FROM stations
), k AS (
  SELECT station_id, name, lat, lng, array_to_string(m, ', ') AS modes, array_to_string(l, ', ') AS lines
  FROM n
  WHERE stopType IN ('NaptanRailStation', 'NaptanMetroStation')
    AND coalesce(list_has_any(m, ['tube', 'overground', 'elizabeth-line', 'national-rail']), false)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY name, lat NULLS LAST,
            lng NULLS LAST, modes NULLS FIRST, lines NULLS FIRST) AS rn
  FROM k
)
SELECT station_id, name, lat, lng, modes, lines FROM r WHERE rn = 1
"""

REFRESH_TRANSPORT_SQL = f"""
WITH s AS ({RAIL_STATIONS_SQL}),
p AS (
  SELECT a.area_code, a.area_name, s.*,
         sin(radians(s.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - a.lng) / 2) ** 2 AS h
  FROM areas a, s WHERE s.lat IS NOT NULL AND s.lng IS NOT NULL
), d AS (
  SELECT *, 6371e0 * 2 * atan2(sqrt(least(h, 1e0)), sqrt(1 - least(h, 1e0))) AS dist FROM p
)
SELECT area_code, area_name, station_id, name, lat, lng, modes, lines,
       round_even(dist * 100, 0) / 100 AS distance_km
FROM d WHERE dist <= 5
"""

NEAREST_STATIONS_SQL = f"""
WITH t AS ({REFRESH_TRANSPORT_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY distance_km, station_id)::BIGINT AS position FROM t)
SELECT area_code, area_name, position, station_id, name, distance_km FROM r WHERE position <= 5
"""

STATION_BAND_COUNTS_SQL = f"""
WITH t AS ({REFRESH_TRANSPORT_SQL}),
c AS (
  SELECT area_code, count(*) FILTER (WHERE distance_km <= 1) AS s1, count(*) FILTER (WHERE distance_km <= 2) AS s2,
         count(*) FILTER (WHERE distance_km <= 5) AS s5
  FROM t GROUP BY area_code
)
SELECT a.area_code, a.area_name, coalesce(s1, 0)::BIGINT AS stations_1km,
       coalesce(s2, 0)::BIGINT AS stations_2km, coalesce(s5, 0)::BIGINT AS stations_5km
FROM areas a LEFT JOIN c USING (area_code)
WHERE (SELECT count(*) FROM t) > 0
"""

JOURNEY_STATS_SQL = f"""
WITH t AS ({REFRESH_TRANSPORT_SQL}),
n AS (SELECT area_code, area_name, arg_min(station_id, (distance_km, station_id)) AS from_station FROM t GROUP BY ALL),
j AS (SELECT DISTINCT station_id, destination, journeys FROM journeys),
e AS (SELECT station_id, destination, coalesce(u.duration, 0) AS minutes FROM j, unnest(j.journeys) AS x(u)),
g AS (SELECT station_id, destination, min(minutes) AS mn, avg(minutes) AS av FROM e GROUP BY ALL)
SELECT n.area_code, n.area_name, n.from_station, g.destination AS to_destination,
       g.mn::BIGINT AS min_duration_min, round_even(g.av, 0)::BIGINT AS avg_duration_min
FROM n JOIN g ON g.station_id = n.from_station
"""

MEAN_COMMUTE_SQL = f"""
WITH j AS ({JOURNEY_STATS_SQL})
SELECT area_code, avg(avg_duration_min)::DOUBLE AS avg_duration_min FROM j GROUP BY area_code
"""
