"""Refresh jobs: rebuild each source's stored tables from the landed tables.

Each job writes its detail table first and derives the summaries from the written copy,
so raw text is parsed once and the summaries do not recompute the detail's lineage. Every
stored table is replaced whole; an empty result stores an empty typed table; any error
propagates (a failed refresh never reports success over old tables).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.operators import amenities as amen_ops
from arealens.operators import certificates as cert_ops
from arealens.operators import incidents as inc_ops
from arealens.operators import noise as noise_ops
from arealens.operators import price_index as hpi_ops
from arealens.operators import sales as sales_ops
from arealens.operators import schools as school_ops
from arealens.operators import transport as tr_ops
from arealens.session import fresh_folder
from arealens.sources import read_table


def write_table(df: DataFrame, out: str, name: str, sort_by: list[str] | None = None) -> DataFrame:
    """Replace ``<out>/<name>`` with ``df`` and return a scan of the written table.

    With ``sort_by`` each file holds one range of those columns, so that scans filtered by them
    skip files, and the number of files follows the data. An empty ``df`` writes an empty table
    that still carries its schema.
    """
    rows = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by) if sort_by else df
    rows.write.mode("overwrite").parquet(f"{out}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{out}/{name}")


def refresh_sales(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Sales detail (sorted by year and district for pruning), yearly prices, prices by type, recent sales."""
    return store_sales(read_table(spark, root, "price_paid"), read_table(spark, root, "areas"), out)


def store_sales(records: DataFrame, areas: DataFrame, out: str) -> dict[str, DataFrame]:
    """Clean sale records of listed areas and store them with their summaries."""
    detail = write_table(
        sales_ops.refresh_sales(records, areas), out, "land_registry_transactions", ["year", "postcode_district"]
    )
    return {
        "land_registry_transactions": detail,
        "land_registry_yearly_prices": write_table(sales_ops.yearly_prices(detail), out, "land_registry_yearly_prices"),
        "land_registry_prices_by_type": write_table(sales_ops.prices_by_type(detail), out, "land_registry_prices_by_type"),
        "land_registry_recent_transactions": write_table(
            sales_ops.recent_sales(detail), out, "land_registry_recent_transactions"
        ),
    }


def refresh_certificates(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Certificate detail, floor area statistics and rating counts."""
    return store_certificates(read_table(spark, root, "energy_certificates"), out)


def store_certificates(certificates: DataFrame, out: str) -> dict[str, DataFrame]:
    """Type landed certificates and store them with their summaries."""
    detail = write_table(cert_ops.clean_certificates(certificates), out, "epc_certificates")
    return {
        "epc_certificates": detail,
        "epc_floor_area_by_district": write_table(cert_ops.floor_area_stats(detail), out, "epc_floor_area_by_district"),
        "epc_energy_ratings": write_table(cert_ops.energy_rating_counts(detail), out, "epc_energy_ratings"),
    }


def refresh_price_index(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """The chosen local-area sheet rows of every release."""
    rows = hpi_ops.refresh_price_index(read_table(spark, root, "price_index"))
    return {"ons_hpi": write_table(rows, out, "ons_hpi")}


def refresh_incidents(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Incident detail and the per-area category, month and total counts."""
    return store_incidents(*(read_table(spark, root, t) for t in ("incidents", "incident_categories", "areas")), out)


def store_incidents(incidents: DataFrame, categories: DataFrame, areas: DataFrame, out: str) -> dict[str, DataFrame]:
    """Flatten and label landed incidents and store them with their summaries."""
    detail = write_table(inc_ops.refresh_incidents(incidents, categories, areas), out, "crime_data")
    return {
        "crime_data": detail,
        "crime_by_category": write_table(inc_ops.incidents_by_category(detail), out, "crime_by_category"),
        "crime_monthly_trend": write_table(inc_ops.incidents_by_month(detail), out, "crime_monthly_trend"),
        "crime_totals": write_table(inc_ops.incident_totals(detail), out, "crime_totals"),
    }


def refresh_schools(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Schools with their latest ratings, and the rating, phase and area summaries."""
    return store_schools(*(read_table(spark, root, t) for t in ("school_register", "inspections", "areas")), out)


def store_schools(register: DataFrame, inspections: DataFrame, areas: DataFrame, out: str) -> dict[str, DataFrame]:
    """Rate the register's schools near listed areas and store them with their summaries."""
    detail = write_table(
        school_ops.refresh_schools(register, school_ops.latest_inspection_ratings(inspections), areas), out, "schools"
    )
    return {
        "schools": detail,
        "schools_ofsted_by_area": write_table(school_ops.school_rating_counts(detail), out, "schools_ofsted_by_area"),
        "schools_phase_counts": write_table(school_ops.school_phase_counts(detail), out, "schools_phase_counts"),
        "schools_area_scores": write_table(school_ops.school_area_stats(detail), out, "schools_area_scores"),
    }


def refresh_amenities(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Amenity detail, counts per area and category, and the per-area pivot."""
    return store_amenities(read_table(spark, root, "pois"), read_table(spark, root, "areas"), out)


def store_amenities(pois: DataFrame, areas: DataFrame, out: str) -> dict[str, DataFrame]:
    """Place classified map elements in the areas' boxes and store them with their counts."""
    detail = write_table(amen_ops.refresh_amenities(pois, areas), out, "amenities")
    counts = write_table(amen_ops.amenity_counts(detail), out, "amenities_counts")
    return {
        "amenities": detail,
        "amenities_counts": counts,
        "amenities_density": write_table(amen_ops.amenity_pivot(counts), out, "amenities_density"),
    }


def refresh_transport(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Area-station pairs, nearest stations, band counts, and journey times stored twice."""
    return store_transport(*(read_table(spark, root, t) for t in ("stations", "journeys", "areas")), out)


def store_transport(stations: DataFrame, answers: DataFrame, areas: DataFrame, out: str) -> dict[str, DataFrame]:
    """Pair areas with the stations near them and store the pairs with counts and journey times."""
    pairs = write_table(tr_ops.refresh_transport(stations, areas), out, "transport_stations")
    journeys = write_table(tr_ops.journey_stats(pairs, answers), out, "transport_journeys")
    return {
        "transport_stations": pairs,
        "transport_nearest_stations": write_table(tr_ops.nearest_stations(pairs), out, "transport_nearest_stations"),
        "transport_station_counts": write_table(
            tr_ops.station_band_counts(pairs, areas), out, "transport_station_counts"
        ),
        "transport_journeys": journeys,
        "transport_journey_times": write_table(journeys, out, "transport_journey_times"),
    }


def refresh_noise(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Noise measures of the listed areas."""
    rows = noise_ops.refresh_noise(read_table(spark, root, "noise_levels"), read_table(spark, root, "areas"))
    return {"noise_data": write_table(rows, out, "noise_data")}


SOURCES: dict[str, Callable[[SparkSession, str, str], dict[str, DataFrame]]] = {
    "sales": refresh_sales,
    "certificates": refresh_certificates,
    "price_index": refresh_price_index,
    "incidents": refresh_incidents,
    "schools": refresh_schools,
    "amenities": refresh_amenities,
    "transport": refresh_transport,
    "noise": refresh_noise,
}


class SourceRefreshError(RuntimeError):
    """A source's refresh failed; the message names the source."""


def refresh_source(spark: SparkSession, root: str, source: str, out: str | None = None) -> DataFrame:
    """Refresh one source's tables in ``out`` (a new folder by default) and return its stored detail table."""
    return next(iter(SOURCES[source](spark, root, out or fresh_folder(spark, source)).values()))


def run_sources(jobs: dict[str, Callable], side_by_side: int = 4) -> dict[str, dict[str, DataFrame]]:
    """Run each source's job, a few side by side; the first failure stops the run with an error that names its source."""
    with ThreadPoolExecutor(max_workers=side_by_side) as pool:
        running = {pool.submit(job): name for name, job in jobs.items()}
        for done in as_completed(running):
            if done.exception():
                pool.shutdown(wait=False, cancel_futures=True)
                name = running[done]
                raise SourceRefreshError(f"refresh of source '{name}' failed: {done.exception()}") from done.exception()
        return {name: done.result() for done, name in running.items()}


def refresh_sources(
    spark: SparkSession, root: str, out: str, sources: list[str] | None = None, concurrent: bool = True
) -> DataFrame:
    """Refresh the given sources (all eight by default) into ``out``; row count per stored table.

    Sources do not depend on each other, so their jobs are submitted side by side from a few
    threads (Spark runs concurrent jobs of one session) and small sources do not leave the
    cluster idle. A failing source stops the run with an error that names it. The counts are
    lazy aggregates over the stored tables, one row per table.
    """
    names = sources or list(SOURCES)

    results = run_sources({name: lambda name=name: SOURCES[name](spark, root, out) for name in names}, 4 if concurrent else 1)
    stored: dict[str, DataFrame] = {}
    for tables in results.values():
        stored.update(tables)
    counts = [
        df.agg(F.count("*").alias("rows")).select(F.lit(table).alias("table_name"), "rows")
        for table, df in stored.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def refresh_all(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refresh all eight sources into ``out`` (a new folder under the shared root by default)."""
    return refresh_sources(spark, root, out or fresh_folder(spark, "refresh"))
