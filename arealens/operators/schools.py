"""Schools: the register conformed and filtered, inspection grades, and district summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.functions import grade_label, lenient_double, postcode_district, rating_points, strip_ws

# Month names as they appear in release file names, read by their first three letters.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Status and phase substrings (case ignored) of schools that count.
OPEN_STATUS = ["open"]
USUAL_PHASES = ["primary", "secondary", "all through", "middle"]

# Highest district number generated after an area code's letters when finding nearby districts.
NEIGHBOUR_DISTRICTS = 29


def release_date_key(file_name: Column) -> Column:
    """yyyymmdd of a release named ``..._as_at_<d>_<month>_<yyyy>...``; NULL if unreadable."""
    pattern = r"as_at_(\d{1,2})_([A-Za-z]+)_(\d{4})"
    day = F.regexp_extract(file_name, pattern, 1).try_cast("int")
    mon = F.lower(F.substring(F.regexp_extract(file_name, pattern, 2), 1, 3))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), mon).cast("int")
    year = F.regexp_extract(file_name, pattern, 3).try_cast("int")
    return F.when((month > 0) & day.isNotNull() & year.isNotNull(), year * 10000 + month * 100 + day)


def latest_inspection_ratings(inspections: DataFrame) -> DataFrame:
    """Decoded grade per school from the newest release; the last valid line per URN wins.

    The newest release is a scalar subquery, so no value is collected to the driver; a
    URN's last line is chosen with ``max_by`` (partial aggregate).
    """
    return dedup_inspections(clean_inspections(latest_release(inspections)))


def latest_release(inspections: DataFrame) -> DataFrame:
    """Lines of the newest inspection release (by the date in its name, then its name)."""
    releases = inspections.where(F.col("file_name").contains("latest_inspections_as_at")).withColumn(
        "_key", F.struct(release_date_key(F.col("file_name")).alias("d"), F.col("file_name").alias("f"))
    )
    newest = releases.agg(F.max("_key")).scalar()
    return releases.where(F.col("_key") == newest).drop("_key")


def clean_inspections(lines: DataFrame) -> DataFrame:
    """Numeric URNs with a grade of 1 to 4, decoded to its label; other lines are dropped."""
    return lines.select(
        F.col("urn").try_cast("bigint").alias("urn"),
        grade_label(F.col("overall_effectiveness")).alias("ofsted_rating"),
        "row_ord",
    ).where(F.col("urn").isNotNull() & F.col("ofsted_rating").isNotNull())


def dedup_inspections(graded: DataFrame) -> DataFrame:
    """The last validly graded line per URN, as a partial aggregate."""
    return graded.groupBy("urn").agg(F.max_by("ofsted_rating", "row_ord").alias("ofsted_rating"))


def _contains_any(c: Column, words: list[str]) -> Column:
    low = F.lower(c)
    out = F.lit(False)
    for w in words:
        out = out | low.contains(w)
    return out


def nearby_district_codes(areas: DataFrame) -> DataFrame:
    """Each area code, plus its leading letters followed by 1..29: the districts schools may lie in."""
    letters = F.regexp_extract("area_code", r"^[A-Z]+", 0)
    generated = F.transform(
        F.sequence(F.lit(1), F.lit(NEIGHBOUR_DISTRICTS)), lambda n: F.concat(letters, n.cast("string"))
    )
    return (
        areas.select(F.explode(F.array_append(generated, F.col("area_code"))).alias("postcode_district"))
        .where(F.col("postcode_district").isNotNull())
        .distinct()
    )


def _blank(c: str) -> Column:
    """Empty text counts as NULL."""
    return F.when(F.col(c) != "", F.col(c))


def conform_schools(register: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Register rows with typed, stripped fields under the names the school tables use, after ``carried`` columns."""
    postcode = strip_ws(_blank("postcode"))
    absent = {c: F.lit(None).cast("string") for c in ("phase_of_education", "establishment_status") if c not in register.columns}
    return register.withColumns(absent).select(
        *(carried or []),
        F.col("urn").try_cast("bigint").alias("urn"),
        _blank("establishment_name").alias("school_name"),
        _blank("phase_of_education").alias("phase"),
        _blank("establishment_status").alias("status"),
        postcode.alias("postcode"),
        postcode_district(postcode).alias("postcode_district"),
        _blank("ofsted_rating").alias("register_rating"),
        lenient_double(_blank("number_of_pupils")).alias("num_pupils"),
    )


def filter_schools(register: DataFrame, statuses: list[str] = OPEN_STATUS, phases: list[str] = USUAL_PHASES) -> DataFrame:
    """Register rows whose status and phase contain one of the given words, case ignored.

    A register without one of these columns skips its test. One that holds several releases says per row
    whether its release has them (``has_status``, ``has_phase``).
    """
    for column, flag, words in (("establishment_status", "has_status", statuses), ("phase_of_education", "has_phase", phases)):
        if column in register.columns:
            absent = ~F.col(flag) if flag in register.columns else F.lit(False)
            register = register.where(absent | _contains_any(F.col(column), words))
    return register


def released_schools(register: DataFrame, areas: DataFrame) -> DataFrame:
    """Open schools of the usual phases near listed areas, release by release, with each release's own rating.

    ``register`` has a ``release`` column.
    """
    placed = school_centroids(schools_near_areas(conform_schools(filter_schools(register), ["release"]), areas), areas)
    return placed.select(
        "release", "urn", "school_name", "phase", "postcode", "postcode_district",
        F.col("register_rating").alias("ofsted_rating"), "num_pupils", "lat", "lng",
    )


def schools_near_areas(schools: DataFrame, areas: DataFrame) -> DataFrame:
    """Semi-join on the listed and neighbouring district codes (a small, bounded table)."""
    return schools.join(nearby_district_codes(areas), "postcode_district", "left_semi")


def school_centroids(schools: DataFrame, areas: DataFrame) -> DataFrame:
    """Each school takes its district's area centroid, NULL outside the listed areas."""
    centroids = areas.select(F.col("area_code").alias("postcode_district"), "lat", "lng")
    return schools.join(centroids, "postcode_district", "left")


def school_ratings(schools: DataFrame, ratings: DataFrame) -> DataFrame:
    """Replace every rating by the latest inspection's when the ratings table has any row."""
    lookup = ratings.select("urn", F.col("ofsted_rating").alias("_latest"))
    return schools.join(lookup, "urn", "left").withColumn(
        "ofsted_rating", F.when(ratings.exists(), F.col("_latest")).otherwise(F.col("register_rating"))
    )


def refresh_schools(register: DataFrame, ratings: DataFrame, areas: DataFrame) -> DataFrame:
    """Open schools of the usual phases in or near listed areas, with the latest ratings.

    When the ratings table has any row it replaces every school's rating (NULL when the
    school is not in it); otherwise the register's own rating stays. The "has rows" test is
    an EXISTS subquery evaluated once.
    """
    near = schools_near_areas(conform_schools(filter_schools(register)), areas)
    rated = school_ratings(school_centroids(near, areas), ratings)
    return rated.select(
        "urn", "school_name", "phase", "postcode", "postcode_district", "ofsted_rating",
        rating_points(F.col("ofsted_rating")).alias("ofsted_score"),
        "num_pupils", "lat", "lng",
    )


def school_rating_counts(schools: DataFrame) -> DataFrame:
    """Schools per district and rating; unrated schools left out."""
    return (
        schools.where(F.col("postcode_district").isNotNull() & F.col("ofsted_rating").isNotNull())
        .groupBy("postcode_district", "ofsted_rating")
        .count()
    )


def school_phase_counts(schools: DataFrame) -> DataFrame:
    """Schools per district and phase."""
    return (
        schools.where(F.col("postcode_district").isNotNull() & F.col("phase").isNotNull())
        .groupBy("postcode_district", "phase")
        .count()
    )


def school_area_stats(schools: DataFrame) -> DataFrame:
    """Mean rating points and school counts per district, the inputs of the school score."""
    return (
        schools.where(F.col("postcode_district").isNotNull())
        .groupBy("postcode_district")
        .agg(
            F.avg("ofsted_score").alias("avg_ofsted"),
            F.count("school_name").alias("total_schools"),
            F.count_if(F.col("ofsted_score") == 4).alias("outstanding_count"),
            F.count_if(F.col("ofsted_score") == 3).alias("good_count"),
        )
    )


# DuckDB statements stating what the school queries return.

LATEST_INSPECTION_RATINGS_SQL = r"""
WITH r AS (
  SELECT *, regexp_extract(file_name, 'as_at_([0-9]{1,2})_([A-Za-z]+)_([0-9]{4})', 1) AS d,
         lower(substr(regexp_extract(file_name, 'as_at_([0-9]{1,2})_([A-Za-z]+)_([0-9]{4})', 2), 1, 3)) AS m,
         regexp_extract(file_name, 'as_at_([0-9]{1,2})_([A-Za-z]+)_([0-9]{4})', 3) AS y
  FROM inspections WHERE contains(file_name, 'latest_inspections_as_at')
), k AS (
  SELECT *, CASE WHEN list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], m) > 0
                 AND try_cast(d AS INT) IS NOT NULL AND try_cast(y AS INT) IS NOT NULL
            THEN try_cast(y AS INT) * 10000
                 + list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], m) * 100
                 + try_cast(d AS INT) END AS dkey
  FROM r
), newest AS (
  SELECT file_name FROM k ORDER BY dkey DESC NULLS LAST, file_name DESC LIMIT 1
), g AS (
  SELECT try_cast(urn AS BIGINT) AS urn,
         CASE overall_effectiveness WHEN '1' THEN 'Outstanding' WHEN '2' THEN 'Good'
              WHEN '3' THEN 'Requires improvement' WHEN '4' THEN 'Inadequate' END AS ofsted_rating,
         row_ord
  FROM k WHERE file_name IN (SELECT file_name FROM newest)
)
SELECT urn, arg_max(ofsted_rating, row_ord) AS ofsted_rating
FROM g WHERE urn IS NOT NULL AND ofsted_rating IS NOT NULL GROUP BY urn
"""

REFRESH_SCHOOLS_SQL = rf"""
WITH ratings AS ({LATEST_INSPECTION_RATINGS_SQL}),
c AS (
  SELECT try_cast(urn AS BIGINT) AS urn, nullif(establishment_name, '') AS school_name,
         nullif(phase_of_education, '') AS phase, nullif(establishment_status, '') AS status,
         regexp_replace(nullif(postcode, ''), '^\s+|\s+$', '', 'g') AS postcode,
         nullif(ofsted_rating, '') AS register_rating,
         CASE WHEN isnan(try_cast(nullif(number_of_pupils, '') AS DOUBLE)) THEN NULL
              ELSE try_cast(nullif(number_of_pupils, '') AS DOUBLE) END AS num_pupils
  FROM school_register
), d AS (
  SELECT *, nullif(regexp_extract(postcode, '^[A-Z]+[0-9]+'), '') AS postcode_district FROM c
  WHERE lower(status) LIKE '%open%'
    AND (lower(phase) LIKE '%primary%' OR lower(phase) LIKE '%secondary%'
         OR lower(phase) LIKE '%all through%' OR lower(phase) LIKE '%middle%')
), codes AS (
  SELECT area_code AS code FROM areas
  UNION SELECT regexp_extract(area_code, '^[A-Z]+', 0) || CAST(n AS VARCHAR) FROM areas, range(1, 30) t(n)
), r AS (
  SELECT d.*, a.lat, a.lng,
         CASE WHEN (SELECT count(*) FROM ratings) > 0 THEN x.ofsted_rating ELSE d.register_rating END AS ofsted_rating
  FROM d LEFT JOIN areas a ON a.area_code = d.postcode_district
         LEFT JOIN ratings x ON x.urn = d.urn
  WHERE d.postcode_district IN (SELECT code FROM codes)
)
SELECT urn, school_name, phase, postcode, postcode_district, ofsted_rating,
       CASE ofsted_rating WHEN 'Outstanding' THEN 4.0 WHEN 'Good' THEN 3.0
            WHEN 'Requires improvement' THEN 2.0 WHEN 'Improvement' THEN 2.0
            WHEN 'Inadequate' THEN 1.0 WHEN 'Serious Weaknesses' THEN 1.0
            WHEN 'Special Measures' THEN 0.0 END::DOUBLE AS ofsted_score,
       num_pupils, lat, lng
FROM r
"""

SCHOOL_RATING_COUNTS_SQL = f"""
WITH s AS ({REFRESH_SCHOOLS_SQL})
SELECT postcode_district, ofsted_rating, count(*)::BIGINT AS count
FROM s WHERE postcode_district IS NOT NULL AND ofsted_rating IS NOT NULL GROUP BY ALL
"""

SCHOOL_PHASE_COUNTS_SQL = f"""
WITH s AS ({REFRESH_SCHOOLS_SQL})
SELECT postcode_district, phase, count(*)::BIGINT AS count
FROM s WHERE postcode_district IS NOT NULL AND phase IS NOT NULL GROUP BY ALL
"""

SCHOOL_AREA_STATS_SQL = f"""
WITH s AS ({REFRESH_SCHOOLS_SQL})
SELECT postcode_district, avg(ofsted_score)::DOUBLE AS avg_ofsted, count(school_name)::BIGINT AS total_schools,
       (count(*) FILTER (WHERE ofsted_score = 4))::BIGINT AS outstanding_count, (count(*) FILTER (WHERE ofsted_score = 3))::BIGINT AS good_count
FROM s WHERE postcode_district IS NOT NULL GROUP BY ALL
"""
