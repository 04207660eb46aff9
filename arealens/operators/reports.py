"""Report tables over the score table: leaders, comparisons, radar vectors, bands and JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.operators.scoring import SCORE_AREAS_SQL, SCORE_COLUMNS, SCORE_TABLE_COLUMNS

# Leader names of the dashboard and the score each is chosen by.
LEADERS = [
    ("best_overall", "composite_score"),
    ("best_value", "property_value_score"),
    ("best_schools", "school_quality_score"),
    ("safest", "crime_safety_score"),
    ("best_transport", "transport_score"),
]

# The metrics compared side by side, in display order.
COMPARED_METRICS = ["composite_score", *SCORE_COLUMNS]

# Radar chart labels of the seven dimension scores, in score order.
RADAR_LABELS = ["Property Value", "Schools", "Safety", "Transport", "Amenities", "Noise", "Green Space"]

# Colour classes of a score: the lowest score of each class, best first.
BANDS = [(70.0, "green"), (55.0, "blue"), (40.0, "yellow")]
BELOW_BANDS = "red"
NO_SCORE = "grey"

# Areas shown when no codes are chosen.
DEFAULT_COMPARED = 4


def _long(scores: DataFrame, metrics: list[str], keep: list[str]) -> DataFrame:
    """Unpivot the given score columns into (metric, metric_ord, value) rows."""
    pairs = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.lit(i + 1).alias("metric_ord"), F.col(m).cast("double").alias("value"))
          for i, m in enumerate(metrics)]
    )
    return scores.select(*keep, F.inline(pairs))


def dashboard_leaders(scores: DataFrame) -> DataFrame:
    """The leading area for each leader score; ties go to the smaller rank."""
    long = _long(scores, [m for _, m in LEADERS], ["area_code", "area_name", "composite_score", "rank"])
    names = F.create_map(*[x for leader, m in LEADERS for x in (F.lit(m), F.lit(leader))])
    picked = (
        long.where(F.col("value").isNotNull())
        .groupBy("metric")
        .agg(
            F.max_by(
                F.struct("area_code", "area_name", "value", "composite_score", "rank"),
                F.struct("value", (-F.col("rank")).alias("r")),
            ).alias("_p")
        )
    )
    return picked.select(
        names[F.col("metric")].alias("leader"),
        "_p.area_code",
        "_p.area_name",
        F.col("_p.value").alias("score"),
        "_p.composite_score",
        "_p.rank",
    )


def chosen_areas(areas: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """The chosen area codes: trimmed, upper-cased, unknown ones ignored, repeats once;
    the first four areas in list order when none are given."""
    if codes:
        wanted = sorted({c.strip().upper() for c in codes if c is not None})
        return areas.where(F.col("area_code").isin(wanted)).select("area_code")
    return areas.orderBy("area_ord").limit(DEFAULT_COMPARED).select("area_code")


def area_slice(df: DataFrame, key: str, code: str | None = None) -> DataFrame:
    """Rows of one area (all rows when ``code`` is None); the code is a value, never SQL text."""
    return df if code is None else df.where(F.col(key) == F.lit(code))


def compare_areas(scores: DataFrame, chosen: DataFrame) -> DataFrame:
    """Score rows of the chosen areas; scores and ranks stay those computed over all areas."""
    return scores.join(chosen, "area_code", "left_semi").select(
        "area_code", "area_name", *SCORE_COLUMNS, "composite_score", "rank"
    )


def comparison_matrix(scores: DataFrame, chosen: DataFrame) -> DataFrame:
    """Eight metrics against the chosen areas, areas positioned by their global rank."""
    picked = compare_areas(scores, chosen).withColumn(
        "area_pos", F.row_number().over(Window.orderBy("rank")).cast("int")
    )
    long = _long(picked, COMPARED_METRICS, ["area_code", "area_pos"])
    return long.select("metric", F.col("metric_ord").cast("int"), "area_code", "area_pos", "value")


def best_per_metric(scores: DataFrame, chosen: DataFrame) -> DataFrame:
    """For each metric, every chosen area that reaches the chosen areas' best value."""
    long = _long(compare_areas(scores, chosen), COMPARED_METRICS, ["area_code"])
    best = F.max("value").over(Window.partitionBy("metric"))
    return long.select(
        "metric", "area_code", "value", F.coalesce(F.col("value") == best, F.lit(False)).alias("is_best")
    )


def ranked_metrics(scores: DataFrame, chosen: DataFrame) -> DataFrame:
    """``best_per_metric`` with every chosen area's rank over all areas."""
    ranks = scores.select("area_code", "rank")
    return best_per_metric(scores, chosen).join(ranks, "area_code").select("metric", "area_code", "rank", "value", "is_best")


def radar_vectors(scores: DataFrame) -> DataFrame:
    """Seven dimension scores per area as an ordered vector with labels."""
    return scores.select(
        "area_code",
        "area_name",
        F.array(*[F.col(c).cast("double") for c in SCORE_COLUMNS]).alias("values"),
        F.array(*[F.lit(x) for x in RADAR_LABELS]).alias("labels"),
    )


def score_band(score: Column) -> Column:
    """Display colour class of a score."""
    out = F.when(score.isNull(), F.lit(NO_SCORE))
    for floor, name in BANDS:
        out = out.when(score >= F.lit(floor), F.lit(name))
    return out.otherwise(F.lit(BELOW_BANDS))


def score_bands(scores: DataFrame) -> DataFrame:
    """Colour class of the composite and each dimension score of every area."""
    long = _long(scores, COMPARED_METRICS, ["area_code"])
    return long.select("area_code", "metric", F.col("value").alias("score"), score_band(F.col("value")).alias("band"))


def score_records(scores: DataFrame) -> DataFrame:
    """One JSON text per area: every score column by name (nulls kept) plus its radar vector."""
    radar = F.struct(
        F.array(*[F.col(c).cast("double") for c in SCORE_COLUMNS]).alias("values"),
        F.array(*[F.lit(x) for x in RADAR_LABELS]).alias("labels"),
    )
    record = F.to_json(
        F.struct(*[F.col(c) for c in SCORE_TABLE_COLUMNS], radar.alias("radar")),
        {"ignoreNullFields": "false"},
    )
    return scores.select("area_code", record.alias("record"))


def store_score_records(records: DataFrame, path: str) -> DataFrame:
    """Write the records as JSON-lines files to ``path``, replacing what was there, and read them back."""
    records.select("record").write.mode("overwrite").text(path)
    lines = records.sparkSession.read.text(path)
    return lines.select(F.get_json_object("value", "$.area_code").alias("area_code"), F.col("value").alias("record"))


# DuckDB statements stating what the report queries return, over the score table statement.

RADAR_VECTORS_SQL = f"""
WITH s AS ({SCORE_AREAS_SQL})
SELECT area_code, area_name,
       [property_value_score, school_quality_score, crime_safety_score, transport_score, amenities_score,
        noise_score, green_space_score]::DOUBLE[] AS values,
       ['Property Value', 'Schools', 'Safety', 'Transport', 'Amenities', 'Noise', 'Green Space'] AS labels
FROM s
"""

SCORE_BANDS_SQL = f"""
WITH s AS ({SCORE_AREAS_SQL}),
l AS (SELECT area_code, u.metric, u.score FROM s,
      unnest([{", ".join(f"{{'metric': '{m}', 'score': {m}::DOUBLE}}" for m in COMPARED_METRICS)}]) t(u))
SELECT area_code, metric, score,
       CASE WHEN score IS NULL THEN 'grey' WHEN score >= 70 THEN 'green' WHEN score >= 55 THEN 'blue'
            WHEN score >= 40 THEN 'yellow' ELSE 'red' END AS band
FROM l
"""

DASHBOARD_LEADERS_SQL = f"""
WITH s AS ({SCORE_AREAS_SQL}),
l AS (SELECT area_code, area_name, composite_score, rank, u.leader, u.score FROM s,
      unnest([{", ".join(f"{{'leader': '{ld}', 'score': {m}::DOUBLE}}" for ld, m in LEADERS)}]) t(u)),
r AS (SELECT *, row_number() OVER (PARTITION BY leader ORDER BY score DESC, rank ASC) AS rn
      FROM l WHERE score IS NOT NULL)
SELECT leader, area_code, area_name, score, composite_score, rank FROM r WHERE rn = 1
"""

_CHOSEN_SQL = "SELECT area_code FROM areas ORDER BY area_ord LIMIT 4"

COMPARE_AREAS_SQL = f"""
WITH s AS ({SCORE_AREAS_SQL})
SELECT area_code, area_name, property_value_score, school_quality_score, crime_safety_score, transport_score,
       amenities_score, noise_score, green_space_score, composite_score, rank
FROM s WHERE area_code IN ({_CHOSEN_SQL})
"""

COMPARISON_MATRIX_SQL = f"""
WITH c AS ({COMPARE_AREAS_SQL}),
p AS (SELECT *, row_number() OVER (ORDER BY rank)::INT AS area_pos FROM c)
SELECT u.metric, u.metric_ord::INT AS metric_ord, area_code, area_pos, u.value
FROM p, unnest([{", ".join(f"{{'metric': '{m}', 'metric_ord': {i + 1}, 'value': {m}::DOUBLE}}" for i, m in enumerate(COMPARED_METRICS))}]) t(u)
"""

BEST_PER_METRIC_SQL = f"""
WITH c AS ({COMPARE_AREAS_SQL}),
l AS (SELECT area_code, u.metric, u.value FROM c,
      unnest([{", ".join(f"{{'metric': '{m}', 'value': {m}::DOUBLE}}" for m in COMPARED_METRICS)}]) t(u))
SELECT metric, area_code, value, coalesce(value = max(value) OVER (PARTITION BY metric), false) AS is_best
FROM l
"""


def _nested(df: DataFrame, key: str, name: str, order: list[str], fields: list[str]) -> DataFrame:
    """One row per key with the key's rows as a sorted array of structs.

    Sorting is by the leading fields of each struct, so the order columns come first.
    """
    cols = [*order, *[f for f in fields if f not in order]]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("area_code"))
        .agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(name))
    )


def area_profiles(
    areas: DataFrame,
    scores: DataFrame,
    recent: DataFrame,
    categories: DataFrame,
    trend: DataFrame,
    schools: DataFrame,
    digest: DataFrame,
    nearest: DataFrame,
    yearly: DataFrame,
    by_type: DataFrame,
    noise_rows: DataFrame,
) -> DataFrame:
    """One nested row per listed area with everything its detail page shows.

    Each table is first reduced to one row per area (a sorted array of its rows), and only
    then joined to the areas, so no join multiplies rows. Every array is bounded by what a
    page lists: the stored recent sales, the categories and months, the district's schools,
    the amenity digest, five stations, the years and the property types.
    """
    parts = [
        _nested(recent, "postcode_district", "recent_sales", ["position"],
                ["date", "price", "postcode", "property_type", "paon", "street", "town"]),
        _nested(categories, "area_code", "crime_categories", ["position"], ["category", "category_name", "count"]),
        _nested(trend, "area_code", "crime_trend", ["month"], ["count"]),
        _nested(schools, "postcode_district", "schools", ["school_name", "urn"],
                ["phase", "postcode", "ofsted_rating", "ofsted_score", "num_pupils"]),
        _nested(digest, "area_code", "amenities", ["category"], ["title", "n", "labels", "more"]),
        _nested(nearest, "area_code", "nearest_stations", ["position"], ["station_id", "name", "distance_km"]),
        _nested(yearly, "postcode_district", "yearly_prices", ["year"],
                ["median_price", "mean_price", "transactions", "prev_median", "yoy_change"]),
        _nested(by_type, "postcode_district", "prices_by_type", ["property_type"],
                ["median_price", "mean_price", "transactions"]),
    ]
    noise_struct = noise_rows.select(
        "area_code",
        F.struct(*[c for c in noise_rows.columns if c not in ("area_code", "area_name", "lat", "lng")]).alias("noise"),
    )
    score_struct = scores.select("area_code", F.struct(*[c for c in scores.columns if c != "area_code"]).alias("score"))
    out = areas.select("area_ord", "area_code", "area_name").join(score_struct, "area_code", "left")
    for p in [*parts, noise_struct]:
        out = out.join(p, "area_code", "left")
    return out.select(
        "area_code", "area_name", "score", "recent_sales", "crime_categories", "crime_trend", "schools",
        "amenities", "nearest_stations", "yearly_prices", "prices_by_type", "noise",
    )
