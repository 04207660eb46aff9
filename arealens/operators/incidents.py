"""Police incidents: flattening, labelling, per-area counts, and tying incidents to areas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.functions import lenient_double, trailing_months
from arealens.operators.spatial import radius_join

INCIDENT_COLUMNS = [
    "area_code", "area_name", "month", "category", "category_name", "location_lat",
    "location_lng", "street_name", "outcome",
]


def refresh_incidents(incidents: DataFrame, categories: DataFrame, areas: DataFrame) -> DataFrame:
    """One flat row per landed incident row, labelled, with the requested area's name.

    month falls back to the requested month and category to ``unknown``; the label is the
    category list's name for the raw slug, else the slug, else ``""``; coordinates are parsed
    leniently (0 is valid); street and outcome default to ``""``. Both lookups are small
    fixed tables, so they are broadcast and the incident side is not shuffled.
    """
    area_names = areas.select(F.col("area_code").alias("_code"), "area_name")
    flat = incidents.select(
        "area_code",
        F.coalesce("month", "request_month").alias("month"),
        F.col("category").alias("_raw"),
        lenient_double(F.col("location.latitude")).alias("location_lat"),
        lenient_double(F.col("location.longitude")).alias("location_lng"),
        F.coalesce(F.col("location.street.name"), F.lit("")).alias("street_name"),
        F.coalesce(F.col("outcome_status.category"), F.lit("")).alias("outcome"),
    )
    return (
        incident_labels(flat, categories)
        .join(area_names, F.col("area_code") == F.col("_code"), "left")
        .select(*INCIDENT_COLUMNS)
    )


def incident_labels(flat: DataFrame, categories: DataFrame, slug: str = "_raw") -> DataFrame:
    """Category (else ``unknown``) and its label: the list's name, else the raw slug, else ''."""
    names = categories.select(F.col("url").alias("_slug"), F.col("name").alias("_label")).dropDuplicates(["_slug"])
    return (
        flat.join(names, F.col(slug) == F.col("_slug"), "left")
        .withColumn("category", F.coalesce(F.col(slug), F.lit("unknown")))
        .withColumn("category_name", F.coalesce(F.col("_label"), F.col(slug), F.lit("")))
        .drop("_slug", "_label")
    )


def incidents_by_category(flat: DataFrame) -> DataFrame:
    """Incidents per area, category and label; rows of unlisted areas are left out."""
    return (
        flat.where(F.col("area_name").isNotNull())
        .groupBy("area_code", "area_name", "category", "category_name")
        .count()
    )


def incidents_by_month(flat: DataFrame) -> DataFrame:
    """Incidents per area and ``YYYY-MM`` month; empty months have no row."""
    return flat.where(F.col("area_name").isNotNull()).groupBy("area_code", "area_name", "month").count()


def incident_totals(flat: DataFrame) -> DataFrame:
    """Incidents per listed area; an area without incidents has no row."""
    return (
        flat.where(F.col("area_name").isNotNull())
        .groupBy("area_code", "area_name")
        .agg(F.count("*").alias("total_crimes"))
    )


def ordered_summaries(by_category: DataFrame) -> DataFrame:
    """Category counts with their display position per area: most frequent first."""
    w = Window.partitionBy("area_code").orderBy(
        F.col("count").desc(), F.col("category").asc(), F.col("category_name").asc()
    )
    return by_category.withColumn("position", F.row_number().over(w).cast("bigint"))


def month_list(spark: SparkSession, as_of: dt.date | str, n: int = 12, mode: str = "calendar") -> DataFrame:
    """The listed months as rows (a month listed twice gives two rows)."""
    as_of_col = F.lit(str(as_of)).cast("date")
    return spark.range(1).select(F.explode(trailing_months(as_of_col, n, mode)).alias("listed_month"))


def incidents_for_areas(
    incidents: DataFrame,
    areas: DataFrame,
    radius_km: float,
    as_of: dt.date | str,
    mode: str = "calendar",
    months: int = 12,
) -> DataFrame:
    """Tie incidents to every listed area within ``radius_km`` and to the trailing month window.

    Each incident id is taken once (its row with the smallest requested area and month),
    kept if its month is one of the listed ones (a month listed twice counts twice), located by its
    parsed coordinates, and matched by a grid radius join.
    """
    spark = incidents.sparkSession
    one = (
        incidents.select(
            "id",
            F.struct("area_code", "request_month").alias("_k"),
            F.struct(
                lenient_double(F.col("location.latitude")).alias("p_lat"),
                lenient_double(F.col("location.longitude")).alias("p_lng"),
                F.coalesce("month", "request_month").alias("month"),
                F.coalesce("category", F.lit("unknown")).alias("category"),
            ).alias("_v"),
        )
        .groupBy("id")
        .agg(F.min_by("_v", "_k").alias("_v"))
        .select(F.col("id").alias("incident_id"), "_v.*")
    )
    # the month list has exactly ``months`` rows, so broadcasting it is always safe
    listed = F.broadcast(month_list(spark, as_of, months, mode))
    recent = one.join(listed, F.col("month") == F.col("listed_month")).drop("listed_month")
    centres = areas.select("area_code", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    return radius_join(centres, recent, radius_km).select("area_code", "incident_id", "month", "category", "distance_km")


# DuckDB statements stating what the incident queries return.

REFRESH_INCIDENTS_SQL = """
SELECT i.area_code, a.area_name, coalesce(i.month, i.request_month) AS month,
       coalesce(i.category, 'unknown') AS category,
       coalesce(c.name, i.category, '') AS category_name,
       CASE WHEN isnan(try_cast(i.location.latitude AS DOUBLE)) THEN NULL
            ELSE try_cast(i.location.latitude AS DOUBLE) END AS location_lat,
       CASE WHEN isnan(try_cast(i.location.longitude AS DOUBLE)) THEN NULL
            ELSE try_cast(i.location.longitude AS DOUBLE) END AS location_lng,
       coalesce(i.location.street.name, '') AS street_name,
       coalesce(i.outcome_status.category, '') AS outcome
FROM incidents i
LEFT JOIN (SELECT url, any_value(name) AS name FROM incident_categories GROUP BY url) c ON c.url = i.category
LEFT JOIN areas a ON a.area_code = i.area_code
"""

INCIDENTS_BY_CATEGORY_SQL = f"""
WITH f AS ({REFRESH_INCIDENTS_SQL})
SELECT area_code, area_name, category, category_name, count(*)::BIGINT AS count
FROM f WHERE area_name IS NOT NULL GROUP BY ALL
"""

INCIDENTS_BY_MONTH_SQL = f"""
WITH f AS ({REFRESH_INCIDENTS_SQL})
SELECT area_code, area_name, month, count(*)::BIGINT AS count
FROM f WHERE area_name IS NOT NULL GROUP BY ALL
"""

INCIDENT_TOTALS_SQL = f"""
WITH f AS ({REFRESH_INCIDENTS_SQL})
SELECT area_code, area_name, count(*)::BIGINT AS total_crimes
FROM f WHERE area_name IS NOT NULL GROUP BY ALL
"""

ORDERED_SUMMARIES_SQL = f"""
WITH c AS ({INCIDENTS_BY_CATEGORY_SQL})
SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY count DESC, category ASC,
                                 category_name ASC)::BIGINT AS position
FROM c
"""

# Incidents within 1 km of each area over the twelve calendar months before January 2025,
# the parameters of the named query.
INCIDENTS_FOR_AREAS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY area_code, request_month) AS rn FROM incidents
), one AS (
  SELECT id AS incident_id,
         CASE WHEN isnan(try_cast(location.latitude AS DOUBLE)) THEN NULL
              ELSE try_cast(location.latitude AS DOUBLE) END AS p_lat,
         CASE WHEN isnan(try_cast(location.longitude AS DOUBLE)) THEN NULL
              ELSE try_cast(location.longitude AS DOUBLE) END AS p_lng,
         coalesce(month, request_month) AS month, coalesce(category, 'unknown') AS category
  FROM r WHERE rn = 1
), listed AS (
  SELECT strftime(DATE '2025-01-01' - to_months(CAST(i AS INTEGER)), '%Y-%m') AS m FROM range(1, 13) t(i)
), p AS (
  SELECT a.area_code, o.*,
         sin(radians(o.p_lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(o.p_lat)) * sin(radians(o.p_lng - a.lng) / 2) ** 2 AS h
  FROM areas a, one o WHERE o.p_lat IS NOT NULL AND o.p_lng IS NOT NULL
), d AS (
  SELECT *, 6371e0 * 2 * atan2(sqrt(least(h, 1e0)), sqrt(1 - least(h, 1e0))) AS distance_km FROM p
)
SELECT d.area_code, d.incident_id, d.month, d.category, d.distance_km
FROM d JOIN listed ON listed.m = d.month
WHERE d.distance_km <= 1e0
"""
