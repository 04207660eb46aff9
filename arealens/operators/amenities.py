"""Amenities: classify map elements by tags, place them in area boxes, count and summarise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.functions import bounding_box
from arealens.operators.spatial import box_join

# The 14 amenity categories and the tag rule of each, as Spark SQL predicates over the
# element's ``tags`` map. RLIKE is a case-sensitive, unanchored match; a missing tag
# matches nothing. Rules are data: pass another list to classify differently.
CATEGORY_RULES: list[tuple[str, str]] = [
    ("supermarket", "try_element_at(tags, 'shop') = 'supermarket'"),
    ("supermarket_premium",
     "try_element_at(tags, 'shop') = 'supermarket' AND try_element_at(tags, 'brand') RLIKE 'Waitrose|Marks|M&S'"),
    ("supermarket_budget",
     "try_element_at(tags, 'shop') = 'supermarket' AND try_element_at(tags, 'brand') RLIKE 'Aldi|Lidl'"),
    ("bookshop", "try_element_at(tags, 'shop') = 'books'"),
    ("waterstones", "try_element_at(tags, 'shop') = 'books' AND try_element_at(tags, 'brand') = 'Waterstones'"),
    ("cafe", "try_element_at(tags, 'amenity') = 'cafe'"),
    ("gails_bakery",
     "try_element_at(tags, 'amenity') = 'cafe' AND (try_element_at(tags, 'brand') RLIKE 'GAIL|Gail' "
     "OR try_element_at(tags, 'name') RLIKE 'GAIL|Gail')"),
    ("gp_surgery", "try_element_at(tags, 'amenity') = 'doctors' OR try_element_at(tags, 'healthcare') = 'doctor'"),
    ("park", "try_element_at(tags, 'leisure') = 'park'"),
    ("gym", "try_element_at(tags, 'leisure') IN ('fitness_centre', 'sports_centre')"),
    ("pharmacy", "try_element_at(tags, 'amenity') = 'pharmacy'"),
    ("library", "try_element_at(tags, 'amenity') = 'library'"),
    ("pub", "try_element_at(tags, 'amenity') = 'pub'"),
    ("restaurant", "try_element_at(tags, 'amenity') = 'restaurant'"),
]

CATEGORIES = [c for c, _ in CATEGORY_RULES]

# Half-width of an area's box in km.
BOX_RADIUS_KM = 3.0
# Example names shown per area and category.
DIGEST_LABELS = 10


def categories_of(rules: list[tuple[str, str]] = CATEGORY_RULES) -> Column:
    """Array of the categories whose rule the row's ``tags`` satisfy, in rule order."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(F.expr(rule), F.lit(False)), F.lit(cat)) for cat, rule in rules])
    )


def _point(pois: DataFrame) -> DataFrame:
    own = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return pois.withColumns(
        {
            "p_lat": F.when(own, F.col("lat")).otherwise(F.col("center.lat")),
            "p_lng": F.when(own, F.col("lon")).otherwise(F.col("center.lon")),
        }
    )


def classify_pois(pois: DataFrame, rules: list[tuple[str, str]] = CATEGORY_RULES) -> DataFrame:
    """One row per element and matching category, in a single scan (no union of filters)."""
    return _point(pois).select(
        "osm_type",
        "osm_id",
        F.explode(categories_of(rules)).alias("category"),
        F.coalesce(F.expr("try_element_at(tags, 'name')"), F.lit("")).alias("name"),
        F.coalesce(F.expr("try_element_at(tags, 'brand')"), F.lit("")).alias("brand"),
        F.col("p_lat").alias("lat"),
        F.col("p_lng").alias("lng"),
    )


def area_boxes(areas: DataFrame, radius_km: float = BOX_RADIUS_KM) -> DataFrame:
    return areas.select(
        "area_code", "area_name", "area_ord", bounding_box(F.col("lat"), F.col("lng"), radius_km).alias("box")
    ).select("area_code", "area_name", "area_ord", "box.*")


def pois_in_area_boxes(pois: DataFrame, areas: DataFrame, radius_km: float = BOX_RADIUS_KM) -> DataFrame:
    """(area, element) pairs with the element's point inside the area's box.

    Copies of an element (same type and id) count once; overlapping boxes give an element
    several areas. Copies go after the box test, so elements outside every box are never shuffled.
    """
    pairs = box_join(area_boxes(areas, radius_km), _point(pois))
    return pairs.dropDuplicates(["area_code", "osm_type", "osm_id"]).select(
        "area_code", "area_ord", "osm_type", "osm_id", F.col("p_lat").alias("lat"), F.col("p_lng").alias("lng")
    )


def refresh_amenities(
    pois: DataFrame,
    areas: DataFrame,
    rules: list[tuple[str, str]] = CATEGORY_RULES,
    radius_km: float = BOX_RADIUS_KM,
) -> DataFrame:
    """Each (osm_id, category) once, for the first listed area whose box holds it.

    Within that area a node comes before a way with the same id. The choice is a
    ``min_by`` aggregate keyed by (osm_id, category), combined map-side, so a dense area
    does not concentrate rows in one task. Copies of an element fall together in the same
    aggregate.
    """
    elements = _point(pois).withColumns(
        {
            "name": F.coalesce(F.expr("try_element_at(tags, 'name')"), F.lit("")),
            "brand": F.coalesce(F.expr("try_element_at(tags, 'brand')"), F.lit("")),
            "_cats": categories_of(rules),
        }
    ).where(F.size("_cats") > 0)
    pairs = box_join(area_boxes(areas, radius_km), elements)
    return dedup_pois(pairs)


def dedup_pois(pairs: DataFrame) -> DataFrame:
    """Keep each (osm_id, category) once: the first listed area, a node before a way."""
    type_rank = F.when(F.col("osm_type") == "node", 0).when(F.col("osm_type") == "way", 1).otherwise(2)
    classified = pairs.select(
        "osm_id",
        F.explode("_cats").alias("category"),
        F.struct("area_ord", type_rank.alias("t"), F.col("osm_type").alias("ty")).alias("_k"),
        F.struct(
            "area_code", "area_name", "name", "brand", F.col("p_lat").alias("lat"), F.col("p_lng").alias("lng")
        ).alias("_v"),
    )
    return (
        classified.groupBy("osm_id", "category")
        .agg(F.min_by("_v", "_k").alias("_v"))
        .select("_v.area_code", "_v.area_name", "category", "_v.name", "_v.brand", "_v.lat", "_v.lng", "osm_id")
    )


def amenity_counts(amenities: DataFrame) -> DataFrame:
    """Amenities per area and category."""
    return amenities.groupBy("area_code", "area_name", "category").count()


def amenity_pivot(counts: DataFrame, categories: list[str] = CATEGORIES) -> DataFrame:
    """One row per area, one zero-filled count column per category (pivot values given up front)."""
    wide = counts.groupBy("area_code", "area_name").pivot("category", categories).agg(F.sum("count"))
    return wide.select(
        "area_code", "area_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in categories]
    )


def total_amenities(counts: DataFrame) -> DataFrame:
    """Total count over categories and the park count per area."""
    return counts.groupBy("area_code").agg(
        F.sum("count").cast("bigint").alias("total_amenities"),
        F.sum(F.when(F.col("category") == "park", F.col("count")).otherwise(0)).cast("bigint").alias("park_count"),
    )


def amenity_digest(amenities: DataFrame, shown: int = DIGEST_LABELS) -> DataFrame:
    """Per area and category: a title, the count, the first labels by osm_id, and how many more.

    Only the first ``shown`` rows of a group are collected (a per-group top-k that Spark
    prunes before the shuffle); the count is a separate aggregate, so no group is ever
    gathered whole.
    """
    label = F.coalesce(
        F.when(F.col("name") != "", F.col("name")), F.when(F.col("brand") != "", F.col("brand")), F.lit("Unnamed")
    )
    keys = ["area_code", "category"]
    w = Window.partitionBy(*keys).orderBy("osm_id")
    firsts = (
        amenities.select(*keys, "osm_id", label.alias("label"))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= shown)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("osm_id", "label"))).alias("_firsts"))
    )
    sizes = amenities.groupBy(*keys).agg(F.count("*").alias("n"))
    return sizes.join(firsts, keys).select(
        *keys,
        F.regexp_replace("category", "_", " ").alias("title"),
        "n",
        F.transform("_firsts", lambda x: x["label"]).alias("labels"),
        F.greatest(F.col("n") - shown, F.lit(0)).cast("bigint").alias("more"),
    )


# DuckDB statements stating what the amenity queries return.

_POINT_SQL = """
SELECT *, CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lat ELSE center.lat END AS p_lat,
          CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lon ELSE center.lon END AS p_lng
FROM pois
"""

_CATS_SQL = """
list_filter([
  CASE WHEN tags['shop'] = 'supermarket' THEN 'supermarket' END,
  CASE WHEN tags['shop'] = 'supermarket' AND regexp_matches(tags['brand'], 'Waitrose|Marks|M&S') THEN 'supermarket_premium' END,
  CASE WHEN tags['shop'] = 'supermarket' AND regexp_matches(tags['brand'], 'Aldi|Lidl') THEN 'supermarket_budget' END,
  CASE WHEN tags['shop'] = 'books' THEN 'bookshop' END,
  CASE WHEN tags['shop'] = 'books' AND tags['brand'] = 'Waterstones' THEN 'waterstones' END,
  CASE WHEN tags['amenity'] = 'cafe' THEN 'cafe' END,
  CASE WHEN tags['amenity'] = 'cafe' AND (regexp_matches(tags['brand'], 'GAIL|Gail') OR regexp_matches(tags['name'], 'GAIL|Gail')) THEN 'gails_bakery' END,
  CASE WHEN tags['amenity'] = 'doctors' OR tags['healthcare'] = 'doctor' THEN 'gp_surgery' END,
  CASE WHEN tags['leisure'] = 'park' THEN 'park' END,
  CASE WHEN tags['leisure'] IN ('fitness_centre', 'sports_centre') THEN 'gym' END,
  CASE WHEN tags['amenity'] = 'pharmacy' THEN 'pharmacy' END,
  CASE WHEN tags['amenity'] = 'library' THEN 'library' END,
  CASE WHEN tags['amenity'] = 'pub' THEN 'pub' END,
  CASE WHEN tags['amenity'] = 'restaurant' THEN 'restaurant' END
], lambda x: x IS NOT NULL)
"""

CLASSIFY_POIS_SQL = f"""
WITH p AS ({_POINT_SQL})
SELECT osm_type, osm_id, unnest({_CATS_SQL}) AS category,
       coalesce(tags['name'], '') AS name, coalesce(tags['brand'], '') AS brand, p_lat AS lat, p_lng AS lng
FROM p
"""

POIS_IN_AREA_BOXES_SQL = f"""
WITH p AS (SELECT DISTINCT ON (osm_type, osm_id) * FROM ({_POINT_SQL})),
b AS (
  SELECT area_code, area_ord, lat - 3e0 / 111.32e0 AS s, lat + 3e0 / 111.32e0 AS n,
         lng - 3e0 / (111.32e0 * cos(radians(lat))) AS w, lng + 3e0 / (111.32e0 * cos(radians(lat))) AS e
  FROM areas
)
SELECT b.area_code, b.area_ord, p.osm_type, p.osm_id, p.p_lat AS lat, p.p_lng AS lng
FROM b JOIN p ON p.p_lat BETWEEN b.s AND b.n AND p.p_lng BETWEEN b.w AND b.e
"""

REFRESH_AMENITIES_SQL = f"""
WITH p AS (SELECT DISTINCT ON (osm_type, osm_id) * FROM ({_POINT_SQL})),
b AS (
  SELECT area_code, area_name, area_ord, lat - 3e0 / 111.32e0 AS s, lat + 3e0 / 111.32e0 AS n,
         lng - 3e0 / (111.32e0 * cos(radians(lat))) AS w, lng + 3e0 / (111.32e0 * cos(radians(lat))) AS e
  FROM areas
), c AS (
  SELECT b.area_code, b.area_name, b.area_ord, p.osm_type, p.osm_id, unnest({_CATS_SQL}) AS category,
         coalesce(p.tags['name'], '') AS name, coalesce(p.tags['brand'], '') AS brand, p.p_lat AS lat, p.p_lng AS lng
  FROM b JOIN p ON p.p_lat BETWEEN b.s AND b.n AND p.p_lng BETWEEN b.w AND b.e
), r AS (
  SELECT *, row_number() OVER (PARTITION BY osm_id, category ORDER BY area_ord,
            CASE osm_type WHEN 'node' THEN 0 WHEN 'way' THEN 1 ELSE 2 END, osm_type) AS rn
  FROM c
)
SELECT area_code, area_name, category, name, brand, lat, lng, osm_id FROM r WHERE rn = 1
"""

AMENITY_COUNTS_SQL = f"""
WITH a AS ({REFRESH_AMENITIES_SQL})
SELECT area_code, area_name, category, count(*)::BIGINT AS count FROM a GROUP BY ALL
"""

AMENITY_PIVOT_SQL = f"""
WITH c AS ({AMENITY_COUNTS_SQL})
SELECT area_code, area_name,
""" + ",\n".join(
    f"  coalesce(sum(count) FILTER (WHERE category = '{c}'), 0)::BIGINT AS {c}" for c in CATEGORIES
) + """
FROM c GROUP BY ALL
"""

TOTAL_AMENITIES_SQL = f"""
WITH c AS ({AMENITY_COUNTS_SQL})
SELECT area_code, sum(count)::BIGINT AS total_amenities,
       coalesce(sum(count) FILTER (WHERE category = 'park'), 0)::BIGINT AS park_count
FROM c GROUP BY ALL
"""

AMENITY_DIGEST_SQL = f"""
WITH a AS ({REFRESH_AMENITIES_SQL}),
l AS (
  SELECT area_code, category, osm_id,
         coalesce(nullif(name, ''), nullif(brand, ''), 'Unnamed') AS label,
         row_number() OVER (PARTITION BY area_code, category ORDER BY osm_id) AS rn,
         count(*) OVER (PARTITION BY area_code, category) AS n
  FROM a
)
SELECT area_code, category, replace(category, '_', ' ') AS title, any_value(n)::BIGINT AS n,
       list(label ORDER BY osm_id) FILTER (WHERE rn <= 10) AS labels,
       greatest(any_value(n) - 10, 0)::BIGINT AS more
FROM l GROUP BY area_code, category
"""
