"""Scoring: join the per-area figures, normalise each dimension to 0-100, weight and rank.

Every statistic (fill medians, minima, maxima) is taken over the listed areas after the
left joins, in one aggregate row that is broadcast back into a single projection; the
per-area figures come from aggregates whose shuffles Spark reuses for both uses.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.functions import lenient_double, round_half_even
from arealens.operators.amenities import TOTAL_AMENITIES_SQL
from arealens.operators.incidents import INCIDENT_TOTALS_SQL
from arealens.operators.noise import REFRESH_NOISE_SQL
from arealens.operators.sales import LATEST_PRICE_SQL
from arealens.operators.schools import SCHOOL_AREA_STATS_SQL
from arealens.operators.transport import MEAN_COMMUTE_SQL, STATION_BAND_COUNTS_SQL

# The seven dimensions in scoring order, with their default weights.
DIMENSIONS = [
    "property_value", "school_quality", "crime_safety", "transport", "amenities", "noise", "green_space",
]
DEFAULT_WEIGHTS = {
    "property_value": 0.20,
    "school_quality": 0.20,
    "crime_safety": 0.15,
    "transport": 0.15,
    "amenities": 0.15,
    "noise": 0.10,
    "green_space": 0.05,
}
SCORE_COLUMNS = [f"{d}_score" for d in DIMENSIONS]

# Values read for missing road, rail and air noise when combining them, and their weights.
NOISE_FILLS = {"road_lden_db": 55.0, "rail_lden_db": 50.0, "air_lden_db": 48.0}
NOISE_WEIGHTS = {"road_lden_db": 0.6, "rail_lden_db": 0.2, "air_lden_db": 0.2}
# Share of the station count and of journey time in the transport score.
STATION_SHARE = 0.4
JOURNEY_SHARE = 0.6
# Score given when a dimension cannot discriminate between areas.
NEUTRAL = 50.0

SCORE_TABLE_COLUMNS = [
    "area_code", "area_name", "lat", "lng", "median_price", "property_value_score", "avg_ofsted",
    "total_schools", "school_quality_score", "total_crimes", "crime_safety_score", "stations_2km",
    "transport_score", "avg_duration_min", "total_amenities", "amenities_score", "road_lden_db",
    "rail_lden_db", "air_lden_db", "combined_noise", "noise_score", "park_count", "green_space_score",
    "composite_score", "rank",
]


def area_features(
    areas: DataFrame,
    latest_price: DataFrame,
    school_stats: DataFrame,
    incident_totals: DataFrame,
    band_counts: DataFrame,
    commute: DataFrame,
    amenity_totals: DataFrame,
    noise_rows: DataFrame,
) -> DataFrame:
    """One row per listed area with every raw figure (NULL where a table has no row) and
    flags saying which source tables have rows at all (EXISTS subqueries, run once each)."""
    f = (
        areas.select("area_ord", "area_code", "area_name", "lat", "lng")
        .join(latest_price.select(F.col("postcode_district").alias("area_code"), "median_price"), "area_code", "left")
        .join(
            school_stats.select(F.col("postcode_district").alias("area_code"), "avg_ofsted", "total_schools"),
            "area_code",
            "left",
        )
        .join(incident_totals.select("area_code", "total_crimes"), "area_code", "left")
        .join(band_counts.select("area_code", "stations_2km"), "area_code", "left")
        .join(commute.select("area_code", "avg_duration_min"), "area_code", "left")
        .join(amenity_totals.select("area_code", "total_amenities", "park_count"), "area_code", "left")
        .join(noise_rows.select("area_code", *NOISE_FILLS), "area_code", "left")
    )
    return f.withColumns(
        {
            "_has_schools": school_stats.exists(),
            "_has_stations": band_counts.exists(),
            "_has_journeys": commute.exists(),
            "_has_amenities": amenity_totals.exists(),
            "_has_noise": noise_rows.exists(),
        }
    )


def _combined_noise() -> Column:
    total = None
    for c, fill in NOISE_FILLS.items():
        term = F.coalesce(F.col(c), F.lit(fill)) * F.lit(NOISE_WEIGHTS[c])
        total = term if total is None else total + term
    return F.when(F.col("_has_noise"), total)


# (score column, figure, fill: "median" or a constant, higher_is_better)
_DIMENSION_SPECS = [
    ("property_value_score", "median_price", "median", False),
    ("school_quality_score", "avg_ofsted", "median", True),
    ("crime_safety_score", "total_crimes", "median", False),
    ("_station_score", "stations_2km", 0.0, True),
    ("_journey_score", "avg_duration_min", "median", False),
    ("amenities_score", "total_amenities", 0.0, True),
    ("noise_score", "combined_noise", None, False),
    ("green_space_score", "park_count", 0.0, True),
]


def impute(x: Column, fill: Column) -> Column:
    """Fill a missing figure for scoring only; the reported figure keeps its NULL."""
    return F.coalesce(x, fill)


def min_max_score(x: Column, lo: Column, hi: Column, higher_is_better: bool) -> Column:
    """(x - min)/(max - min)·100, flipped when lower is better, half-even to 1 place;
    50 everywhere when the filled values hold fewer than two distinct values."""
    scaled = (x - lo) / (hi - lo) * F.lit(100.0)
    if not higher_is_better:
        scaled = F.lit(100.0) - scaled
    return F.when(hi > lo, round_half_even(scaled, 1)).otherwise(F.lit(NEUTRAL))


def dimension_scores(features: DataFrame) -> DataFrame:
    """The seven 0-100 dimension scores of every area, plus the output figures.

    Fills are applied for scoring only; the reported figure keeps its NULL, except that a
    count whose whole source table is empty is reported as 0.
    """
    with_noise = features.withColumn("combined_noise", _combined_noise())
    aggs = []
    for _, fig, fill, _hib in _DIMENSION_SPECS:
        if fill == "median":
            aggs.append((f"_med_{fig}", F.median(fig)))
            filled = F.col(fig)  # a median fill cannot move the minimum or maximum
        elif fill is None:
            filled = F.col(fig)
        else:
            filled = F.coalesce(F.col(fig), F.lit(fill))
        aggs += [(f"_lo_{fig}", F.min(filled)), (f"_hi_{fig}", F.max(filled))]
    everyone = Window.partitionBy()
    joined = with_noise.select("*", *[agg.over(everyone).alias(name) for name, agg in aggs])
    cols = {}
    for score, fig, fill, hib in _DIMENSION_SPECS:
        if fill == "median":
            x = impute(F.col(fig), F.col(f"_med_{fig}"))
        elif fill is None:
            x = F.col(fig)
        else:
            x = impute(F.col(fig), F.lit(fill))
        cols[score] = min_max_score(x, F.col(f"_lo_{fig}"), F.col(f"_hi_{fig}"), hib)
    blended = round_half_even(
        F.col("_station_score") * F.lit(STATION_SHARE) + F.col("_journey_score") * F.lit(JOURNEY_SHARE), 1
    )
    scored = joined.withColumns(cols).withColumn(
        "transport_score", F.when(F.col("_has_journeys"), blended).otherwise(F.col("_station_score"))
    )
    zero_if_empty = {
        "total_schools": "_has_schools",
        "stations_2km": "_has_stations",
        "total_amenities": "_has_amenities",
        "park_count": "_has_amenities",
    }
    return scored.withColumns(
        {
            c: F.when(F.col(flag), F.col(c)).otherwise(F.lit(0)).cast("bigint")
            for c, flag in zero_if_empty.items()
        }
    ).withColumn("total_crimes", F.col("total_crimes").cast("bigint"))


def composite(weights: dict[str, float] | None = None) -> Column:
    """Σ score·weight, added in dimension order, half-even to 1 place; missing weights are 0."""
    w = DEFAULT_WEIGHTS if weights is None else weights
    total = F.lit(0.0)
    for d in DIMENSIONS:
        total = total + F.col(f"{d}_score") * F.lit(float(w.get(d, 0.0)))
    return round_half_even(total, 1)


def rank_areas(scored: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Number areas 1..n by composite descending, ties by list order (``row_number``, not ``rank``)."""
    w = Window.orderBy(F.col("composite_score").desc(), F.col("area_ord").asc())
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.col("composite_score").desc(), F.col("area_ord").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("bigint"))


def score_areas(features: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The score table: figures, seven dimension scores, composite and rank, one row per area."""
    scored = dimension_scores(features).withColumn("composite_score", composite(weights))
    return rank_areas(scored).select("area_ord", *SCORE_TABLE_COLUMNS)


def parse_weight(text: Column, default: float) -> Column:
    """A weight given as text: NULL, blank, non-numeric or non-finite text keeps the default."""
    x = lenient_double(text)
    return F.when(F.abs(x) != F.lit(math.inf), x).otherwise(F.lit(default))


def scenario_weights(scenarios: DataFrame, normalise: bool = False) -> DataFrame:
    """One row per scenario with a numeric weight per dimension, optionally rescaled to sum 1."""
    parsed = scenarios.select(
        "scenario_id", *[parse_weight(F.col(d).cast("string"), DEFAULT_WEIGHTS[d]).alias(d) for d in DIMENSIONS]
    )
    if not normalise:
        return parsed
    total = sum((F.col(d) for d in DIMENSIONS[1:]), F.col(DIMENSIONS[0]))
    return parsed.select(
        "scenario_id", *[F.when(total > 0, F.col(d) / total).otherwise(F.col(d)).alias(d) for d in DIMENSIONS]
    )


def weight_scenarios(dim_scores: DataFrame, weights: DataFrame) -> DataFrame:
    """Composite and rank of every area under every weight scenario.

    Scenarios with identical weights are scored once and joined back by their weight
    vector. Every (scenario, area) pair is part of the answer, so the product with the
    deduplicated weight table is the output itself; Spark broadcasts that table only when
    its measured size allows, and ranks are numbered per scenario.
    """
    vectors = weights.select(F.struct(*DIMENSIONS).alias("_w")).distinct()
    total = F.lit(0.0)
    for d in DIMENSIONS:
        total = total + F.col(f"{d}_score") * F.col(f"_w.{d}")
    scored = dim_scores.select("area_ord", "area_code", *SCORE_COLUMNS).crossJoin(vectors).withColumn(
        "composite_score", round_half_even(total, 1)
    )
    ranked = rank_areas(scored, partition=["_w"])
    ids = weights.select("scenario_id", F.struct(*DIMENSIONS).alias("_w"))
    return ranked.join(ids, "_w").select("scenario_id", "area_code", "composite_score", "rank")


# Weightings that one task ranks all areas under.
WEIGHTINGS_A_TASK = 128


def all_weightings(spark: SparkSession, parts: int) -> DataFrame:
    """Every way to share ``parts`` equal parts of weight among the dimensions, one column each."""
    table = spark.range(1).select(F.lit(parts).alias("left"))
    for d in DIMENSIONS[:-1]:
        shared = table.select("*", F.explode(F.sequence(F.lit(0), F.col("left"))).alias(d))
        table = shared.withColumn("left", F.col("left") - F.col(d))
    return table.withColumnRenamed("left", DIMENSIONS[-1])


def rank_ranges(dim_scores: DataFrame, step: float = 0.1) -> DataFrame:
    """Best, worst and mean rank of every area over all weightings in multiples of ``step`` that sum to one.

    Scores have one decimal and weights are whole parts, so composites are whole numbers: ties are
    true ties, rounded half to even like all composites. Every area is ranked under every weighting, which
    makes the pairs part of the question. The weightings are dealt over tasks and the listed areas sent to each;
    ranking and summing then need no pair to move.
    """
    parts = round(1 / step) if step > 0 else 0
    if parts < 1 or not math.isclose(parts * step, 1):
        raise ValueError(f"step must divide 1 evenly, got {step}")
    name = sum((F.col(d).cast("long") * (parts + 1) ** k for k, d in enumerate(DIMENSIONS[1:], 1)), F.col(DIMENSIONS[0]).cast("long"))
    tasks = math.ceil(math.comb(parts + len(DIMENSIONS) - 1, parts) / WEIGHTINGS_A_TASK)
    weightings = all_weightings(dim_scores.sparkSession, parts).withColumn("weighting", name).repartition(tasks, "weighting")
    tenths = dim_scores.select("area_code", "area_ord", *[F.rint(F.col(f"{d}_score") * 10).cast("long").alias(f"_{d}") for d in DIMENSIONS])
    total = sum((F.col(f"_{d}") * F.col(d) for d in DIMENSIONS[1:]), F.col(f"_{DIMENSIONS[0]}") * F.col(DIMENSIONS[0]))
    pairs = weightings.crossJoin(F.broadcast(tenths)).select("weighting", "area_code", "area_ord", total.alias("total"))
    whole, rest = F.expr(f"total div {parts}"), F.col("total") % parts
    up = (rest * 2 > parts) | ((rest * 2 == parts) & (whole % 2 == 1))
    ranked = rank_areas(pairs.withColumn("composite_score", whole + up.cast("long")), partition=["weighting"])
    return ranked.groupBy("area_code").agg(
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        F.avg("rank").alias("mean_rank"),
        F.count_if(F.col("rank") == 1).alias("times_first"),
    )


# DuckDB statement stating what the score table holds, built from the statements of the
# per-area figures.

def _norm_sql(x: str, lo: str, hi: str, higher_is_better: bool) -> str:
    scaled = f"(({x}) - {lo}) / ({hi} - {lo}) * 100e0"
    if not higher_is_better:
        scaled = f"(100e0 - {scaled})"
    return f"CASE WHEN {hi} > {lo} THEN round_even({scaled} * 10e0, 0) / 10e0 ELSE 50e0 END"


SCORE_AREAS_SQL = f"""
WITH lp AS ({LATEST_PRICE_SQL}), ss AS ({SCHOOL_AREA_STATS_SQL}), it AS ({INCIDENT_TOTALS_SQL}),
bc AS ({STATION_BAND_COUNTS_SQL}), mc AS ({MEAN_COMMUTE_SQL}), ta AS ({TOTAL_AMENITIES_SQL}),
nz AS ({REFRESH_NOISE_SQL}),
flags AS (
  SELECT (SELECT count(*) FROM ss) > 0 AS has_schools, (SELECT count(*) FROM bc) > 0 AS has_stations,
         (SELECT count(*) FROM mc) > 0 AS has_journeys, (SELECT count(*) FROM ta) > 0 AS has_amenities,
         (SELECT count(*) FROM nz) > 0 AS has_noise
),
f AS (
  SELECT a.area_ord, a.area_code, a.area_name, a.lat, a.lng, lp.median_price, ss.avg_ofsted, ss.total_schools,
         it.total_crimes, bc.stations_2km, mc.avg_duration_min, ta.total_amenities, ta.park_count,
         nz.road_lden_db, nz.rail_lden_db, nz.air_lden_db, flags.*,
         CASE WHEN flags.has_noise THEN coalesce(nz.road_lden_db, 55e0) * 0.6e0 + coalesce(nz.rail_lden_db, 50e0) * 0.2e0
                                        + coalesce(nz.air_lden_db, 48e0) * 0.2e0 END AS combined_noise
  FROM areas a
  LEFT JOIN lp ON lp.postcode_district = a.area_code
  LEFT JOIN ss ON ss.postcode_district = a.area_code
  LEFT JOIN it ON it.area_code = a.area_code
  LEFT JOIN bc ON bc.area_code = a.area_code
  LEFT JOIN mc ON mc.area_code = a.area_code
  LEFT JOIN ta ON ta.area_code = a.area_code
  LEFT JOIN nz ON nz.area_code = a.area_code
  CROSS JOIN flags
),
st AS (
  SELECT median(median_price) AS m_p, min(median_price) AS lo_p, max(median_price) AS hi_p,
         median(avg_ofsted) AS m_s, min(avg_ofsted) AS lo_s, max(avg_ofsted) AS hi_s,
         median(total_crimes) AS m_c, min(total_crimes) AS lo_c, max(total_crimes) AS hi_c,
         min(coalesce(stations_2km, 0)) AS lo_t, max(coalesce(stations_2km, 0)) AS hi_t,
         median(avg_duration_min) AS m_j, min(avg_duration_min) AS lo_j, max(avg_duration_min) AS hi_j,
         min(coalesce(total_amenities, 0)) AS lo_a, max(coalesce(total_amenities, 0)) AS hi_a,
         min(combined_noise) AS lo_n, max(combined_noise) AS hi_n,
         min(coalesce(park_count, 0)) AS lo_g, max(coalesce(park_count, 0)) AS hi_g
  FROM f
),
sc AS (
  SELECT f.*,
         {_norm_sql("coalesce(median_price, m_p)", "lo_p", "hi_p", False)} AS property_value_score,
         {_norm_sql("coalesce(avg_ofsted, m_s)", "lo_s", "hi_s", True)} AS school_quality_score,
         {_norm_sql("coalesce(total_crimes, m_c)", "lo_c", "hi_c", False)} AS crime_safety_score,
         {_norm_sql("coalesce(stations_2km, 0)", "lo_t", "hi_t", True)} AS station_score,
         {_norm_sql("coalesce(avg_duration_min, m_j)", "lo_j", "hi_j", False)} AS journey_score,
         {_norm_sql("coalesce(total_amenities, 0)", "lo_a", "hi_a", True)} AS amenities_score,
         {_norm_sql("combined_noise", "lo_n", "hi_n", False)} AS noise_score,
         {_norm_sql("coalesce(park_count, 0)", "lo_g", "hi_g", True)} AS green_space_score
  FROM f CROSS JOIN st
),
tr AS (
  SELECT *, CASE WHEN has_journeys THEN round_even((station_score * 0.4e0 + journey_score * 0.6e0) * 10e0, 0) / 10e0
                 ELSE station_score END AS transport_score
  FROM sc
),
cp AS (
  SELECT *, round_even((0e0 + property_value_score * 0.2e0 + school_quality_score * 0.2e0
                        + crime_safety_score * 0.15e0 + transport_score * 0.15e0 + amenities_score * 0.15e0
                        + noise_score * 0.1e0 + green_space_score * 0.05e0) * 10e0, 0) / 10e0 AS composite_score
  FROM tr
)
SELECT area_code, area_name, lat, lng, median_price, property_value_score, avg_ofsted,
       (CASE WHEN has_schools THEN total_schools ELSE 0 END)::BIGINT AS total_schools, school_quality_score,
       total_crimes::BIGINT AS total_crimes, crime_safety_score,
       (CASE WHEN has_stations THEN stations_2km ELSE 0 END)::BIGINT AS stations_2km, transport_score,
       avg_duration_min, (CASE WHEN has_amenities THEN total_amenities ELSE 0 END)::BIGINT AS total_amenities,
       amenities_score, road_lden_db, rail_lden_db, air_lden_db, combined_noise, noise_score,
       (CASE WHEN has_amenities THEN park_count ELSE 0 END)::BIGINT AS park_count, green_space_score,
       composite_score,
       row_number() OVER (ORDER BY composite_score DESC, area_ord ASC)::BIGINT AS rank
FROM cp
"""
