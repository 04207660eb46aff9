"""Scoring and report queries: every listed area scored from all landed sources."""

from __future__ import annotations

import math
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arealens.functions.numbers import NUMBER_TEXT

from arealens.operators import amenities as amen_ops
from arealens.operators import incidents as inc_ops
from arealens.operators import noise as noise_ops
from arealens.operators import reports as rep
from arealens.operators import sales as sales_ops
from arealens.operators import schools as school_ops
from arealens.operators import scoring as ops
from arealens.operators import transport as tr_ops
from arealens.plans.refresh import SOURCES, write_table
from arealens.session import fresh_folder
from arealens.sources import read_table
from arealens.sources.tables import read_table_or_empty, union_batches


def _details(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Each source's detail rows, built once so every summary derived from them shares the
    same scan and its shuffles."""
    areas = read_table(spark, root, "areas")
    return {
        "areas": areas,
        "sales": sales_ops.refresh_sales(read_table(spark, root, "price_paid"), areas),
        "schools": school_ops.refresh_schools(
            read_table(spark, root, "school_register"),
            school_ops.latest_inspection_ratings(read_table(spark, root, "inspections")),
            areas,
        ),
        "incidents": inc_ops.refresh_incidents(
            read_table(spark, root, "incidents"), read_table(spark, root, "incident_categories"), areas
        ),
        "pairs": tr_ops.refresh_transport(read_table(spark, root, "stations"), areas),
        "journeys": read_table(spark, root, "journeys"),
        "amenities": amen_ops.refresh_amenities(read_table(spark, root, "pois"), areas),
        "noise": noise_ops.refresh_noise(read_table(spark, root, "noise_levels"), areas),
    }


# The stored tables that scores are made of, and the columns they take from them.
SCORED_TABLES = {
    "land_registry_yearly_prices": "postcode_district string, year bigint, median_price double",
    "schools_area_scores": "postcode_district string, avg_ofsted double, total_schools bigint",
    "crime_totals": "area_code string, total_crimes bigint",
    "transport_station_counts": "area_code string, stations_2km bigint",
    "transport_journeys": "area_code string, avg_duration_min bigint",
    "amenities_counts": "area_code string, category string, count bigint",
    "noise_data": "area_code string, road_lden_db double, rail_lden_db double, air_lden_db double",
}


def stored_features(spark: SparkSession, areas: DataFrame, stored: str) -> DataFrame:
    """Every listed area with its raw figures from the summaries stored in a folder.

    A source that has no stored table yet counts as empty.
    """
    t = {name: read_table_or_empty(spark, f"{stored}/{name}", schema) for name, schema in SCORED_TABLES.items()}
    return ops.area_features(
        areas,
        sales_ops.latest_price(t["land_registry_yearly_prices"]),
        t["schools_area_scores"],
        t["crime_totals"],
        t["transport_station_counts"],
        tr_ops.mean_commute(t["transport_journeys"]),
        amen_ops.total_amenities(t["amenities_counts"]),
        t["noise_data"],
    )


def _store_summaries(d: dict[str, DataFrame], out: str) -> None:
    """Store the summaries that scores need, and nothing else, from the sources' detail rows.

    Each landed table is read once. The sources don't depend on each other, so their jobs run side by side.
    """

    def store(name: str, summary: DataFrame) -> None:
        write_table(summary.select(*StructType.fromDDL(SCORED_TABLES[name]).names), out, name)

    def transport() -> None:
        pairs = write_table(d["pairs"].select("area_code", "area_name", "station_id", "distance_km"), out, "area_stations")
        store("transport_station_counts", tr_ops.station_band_counts(pairs, d["areas"]))
        store("transport_journeys", tr_ops.journey_stats(pairs, d["journeys"]))

    jobs = [
        lambda: store("land_registry_yearly_prices", sales_ops.yearly_prices(d["sales"])),
        lambda: store("crime_totals", inc_ops.incident_totals(d["incidents"])),
        lambda: store("amenities_counts", amen_ops.amenity_counts(d["amenities"])),
        transport,
        lambda: store("schools_area_scores", school_ops.school_area_stats(d["schools"])),
        lambda: store("noise_data", d["noise"]),
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()


def _features(spark: SparkSession, d: dict[str, DataFrame]) -> DataFrame:
    out = fresh_folder(spark, "summaries")
    _store_summaries(d, out)
    return stored_features(spark, d["areas"], out)


def area_features(spark: SparkSession, root: str) -> DataFrame:
    """Every listed area with its raw figures, summarised from the landed tables.

    The summaries, a few rows per area, are stored first, so that what is built on them reads no landed table again.
    """
    return _features(spark, _details(spark, root))


def score_stored_areas(spark: SparkSession, root: str, stored: str, weights: dict[str, float] | None = None) -> DataFrame:
    """The score table from the tables that refreshes have stored in ``stored``; missing ones count as empty."""
    return ops.score_areas(stored_features(spark, read_table(spark, root, "areas"), stored), weights).drop("area_ord")


# The order in which sources are refreshed one after another, by the name shown for each.
REFRESH_STEPS = {
    "land_registry": "sales",
    "epc": "certificates",
    "ons_hpi": "price_index",
    "crime": "incidents",
    "schools": "schools",
    "amenities": "amenities",
    "transport": "transport",
    "noise": "noise",
}


def rank_after_each_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refresh all sources one after another and rank all areas after each, to show what a source changes.

    ``out`` is a folder without stored tables (a new one by default). Ranks come from what is stored so
    far and are stored beside it, since the next refresh changes the tables under them.
    """
    out = out or fresh_folder(spark, "refresh-steps")
    steps = []
    for step, (name, source) in enumerate(REFRESH_STEPS.items(), 1):
        SOURCES[source](spark, root, out)
        ranks = score_stored_areas(spark, root, out).select(
            F.lit(step).alias("step"), F.lit(name).alias("source"), "area_code", "composite_score", "rank"
        )
        steps.append(write_table(ranks, out, f"ranks_after_{name}"))
    return union_batches(steps)


def score_areas(spark: SparkSession, root: str, weights: dict[str, float] | None = None) -> DataFrame:
    """The score table of every listed area under the given (default) weights."""
    return ops.score_areas(area_features(spark, root), weights).drop("area_ord")


def weight_scenarios(
    spark: SparkSession, root: str, scenarios: DataFrame, normalise: bool = False
) -> DataFrame:
    """Composite and rank of every area under each row of a table of weight scenarios."""
    dims = ops.dimension_scores(area_features(spark, root))
    return ops.weight_scenarios(dims, ops.scenario_weights(scenarios, normalise))


def rank_ranges(spark: SparkSession, root: str, step: float = 0.1) -> DataFrame:
    """How far each area's rank moves over all weightings of the seven dimensions."""
    return ops.rank_ranges(ops.dimension_scores(area_features(spark, root)), step)


def dashboard_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Leading areas overall and for value, schools, safety and transport."""
    return rep.dashboard_leaders(score_areas(spark, root))


def compare_areas(spark: SparkSession, root: str, codes: list[str] | None = None) -> DataFrame:
    """Score rows of the chosen areas (the first four when none are chosen)."""
    chosen = rep.chosen_areas(read_table(spark, root, "areas"), codes)
    return rep.compare_areas(score_areas(spark, root), chosen)


def comparison_matrix(spark: SparkSession, root: str, codes: list[str] | None = None) -> DataFrame:
    """Eight score metrics against the chosen areas."""
    chosen = rep.chosen_areas(read_table(spark, root, "areas"), codes)
    return rep.comparison_matrix(score_areas(spark, root), chosen)


def best_per_metric(spark: SparkSession, root: str, codes: list[str] | None = None) -> DataFrame:
    """For each metric, the chosen areas reaching the best value among them."""
    chosen = rep.chosen_areas(read_table(spark, root, "areas"), codes)
    return rep.best_per_metric(score_areas(spark, root), chosen)


def radar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Seven dimension scores per area as a labelled vector."""
    return rep.radar_vectors(score_areas(spark, root))


def score_bands(spark: SparkSession, root: str) -> DataFrame:
    """Colour class of every area's composite and dimension scores."""
    return rep.score_bands(score_areas(spark, root))


def compare_with_weights(
    spark: SparkSession, root: str, overrides: dict[str, object] | None = None, codes: list[str] | None = None
) -> DataFrame:
    """Eight metrics of the chosen areas under the user's own weights, with each one's best areas.

    ``overrides`` are laid over the default weights and used as given. Composites and ranks are those over all
    areas, whichever are chosen.
    """
    scores = score_areas(spark, root, user_weights(overrides))
    return rep.ranked_metrics(scores, rep.chosen_areas(read_table(spark, root, "areas"), codes))


def user_weights(overrides: dict[str, object] | None = None) -> dict[str, float]:
    """Default weights overlaid with the given ones; what is blank, no number or not finite is ignored."""
    weights = dict(ops.DEFAULT_WEIGHTS)
    for dim, value in (overrides or {}).items():
        if dim in weights and re.match(NUMBER_TEXT, str(value)) and math.isfinite(float(value)):
            weights[dim] = float(value)
    return weights


def export_weights(overrides: dict[str, object] | None = None) -> dict[str, float]:
    """The user's weights, rescaled to sum to one when their sum is positive."""
    weights = user_weights(overrides)
    total = sum(weights.values())
    return {d: w / total for d, w in weights.items()} if total > 0 else weights


def export_scores_json(
    spark: SparkSession, root: str, overrides: dict[str, object] | None = None, path: str | None = None
) -> DataFrame:
    """Every area's score row and radar vector as a JSON record; stored in ``path`` when given."""
    records = rep.score_records(score_areas(spark, root, export_weights(overrides)))
    return records if path is None else rep.store_score_records(records, path)


def area_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One nested row per listed area with its score and detail tables."""
    d = _details(spark, root)
    scores = ops.score_areas(_features(spark, d)).drop("area_ord")
    return rep.area_profiles(
        d["areas"],
        scores,
        sales_ops.recent_sales(d["sales"]),
        inc_ops.ordered_summaries(inc_ops.incidents_by_category(d["incidents"])),
        inc_ops.incidents_by_month(d["incidents"]),
        d["schools"],
        amen_ops.amenity_digest(d["amenities"]),
        tr_ops.nearest_stations(d["pairs"]),
        sales_ops.yearly_prices(d["sales"]),
        sales_ops.prices_by_type(d["sales"]),
        d["noise"],
    )
