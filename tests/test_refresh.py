"""Refresh jobs store every table whole, report row counts, rebuild the same tables on a
rerun, store empty typed tables for empty inputs, and name a failing source."""

from __future__ import annotations

import os
import shutil

import pytest

from arealens.plans import amenities, certificates, incidents, noise, price_index, refresh, sales, schools, scoring, transport
from arealens.sources import read_table

EXPECTED = {
    "land_registry_transactions": sales.refresh_sales,
    "land_registry_yearly_prices": sales.yearly_prices,
    "land_registry_prices_by_type": sales.prices_by_type,
    "land_registry_recent_transactions": sales.recent_sales,
    "epc_certificates": certificates.refresh_certificates,
    "epc_floor_area_by_district": certificates.floor_area_stats,
    "epc_energy_ratings": certificates.energy_rating_counts,
    "ons_hpi": price_index.refresh_price_index,
    "crime_data": incidents.refresh_incidents,
    "crime_by_category": incidents.incidents_by_category,
    "crime_monthly_trend": incidents.incidents_by_month,
    "crime_totals": incidents.incident_totals,
    "schools": schools.refresh_schools,
    "schools_ofsted_by_area": schools.school_rating_counts,
    "schools_phase_counts": schools.school_phase_counts,
    "schools_area_scores": schools.school_area_stats,
    "amenities": amenities.refresh_amenities,
    "amenities_counts": amenities.amenity_counts,
    "amenities_density": amenities.amenity_pivot,
    "transport_stations": transport.refresh_transport,
    "transport_nearest_stations": transport.nearest_stations,
    "transport_station_counts": transport.station_band_counts,
    "transport_journeys": transport.journey_stats,
    "transport_journey_times": transport.journey_stats,
    "noise_data": noise.refresh_noise,
}


def test_refresh_all_counts_every_stored_table(spark, sf0001, scratch):
    out = os.path.join(scratch, "stored")
    counts = {r.table_name: r.rows for r in refresh.refresh_all(spark, sf0001, out).collect()}
    assert set(counts) == set(EXPECTED) and len(counts) == 25
    for table, query in EXPECTED.items():
        assert counts[table] == query(spark, sf0001).count(), table
    again = {r.table_name: r.rows for r in refresh.refresh_all(spark, sf0001, out).collect()}
    assert again == counts
    stored = spark.read.parquet(os.path.join(out, "land_registry_transactions"))
    assert stored.count() == counts["land_registry_transactions"]


def test_empty_input_stores_empty_typed_tables(spark, sf0001, scratch):
    landed = os.path.join(scratch, "landed")
    os.makedirs(landed)
    for name in os.listdir(sf0001):
        if name.endswith(".parquet"):
            os.symlink(os.path.join(sf0001, name), os.path.join(landed, name))
    os.remove(os.path.join(landed, "price_paid.parquet"))
    spark.read.parquet(os.path.join(sf0001, "price_paid.parquet")).limit(0).write.parquet(
        os.path.join(landed, "price_paid.parquet")
    )
    out = os.path.join(scratch, "stored")
    counts = {r.table_name: r.rows for r in refresh.refresh_sources(spark, landed, out, ["sales"]).collect()}
    assert set(counts.values()) == {0}
    yearly = spark.read.parquet(os.path.join(out, "land_registry_yearly_prices"))
    assert "median_price" in yearly.columns and yearly.count() == 0


    detail = spark.read.parquet(os.path.join(out, "land_registry_transactions"))
    assert {"year", "postcode_district"} <= set(detail.columns) and detail.count() == 0


def test_a_source_is_replaced_whole(spark, sf0001, scratch):
    landed, out = os.path.join(scratch, "landed"), os.path.join(scratch, "stored")
    levels = spark.read.parquet(os.path.join(sf0001, "noise_levels.parquet"))
    spark.read.parquet(os.path.join(sf0001, "areas.parquet")).write.parquet(os.path.join(landed, "areas.parquet"))
    for rows in (levels, levels.where("road_lden_db > 53")):
        rows.write.mode("overwrite").parquet(os.path.join(landed, "noise_levels.parquet"))
        refresh.refresh_source(spark, landed, "noise", out)
        stored = spark.read.parquet(os.path.join(out, "noise_data"))
        expected = sorted(map(str, noise.refresh_noise(spark, landed).collect()))
        assert sorted(map(str, stored.collect())) == expected and expected


def test_score_records_are_stored(spark, sf0001, scratch):
    stored = scoring.export_scores_json(spark, sf0001, path=os.path.join(scratch, "scores"))
    files = spark.read.json(os.path.join(scratch, "scores"))
    codes = {r.area_code for r in read_table(spark, sf0001, "areas").collect()}
    assert {r.area_code for r in stored.collect()} == {r.area_code for r in files.collect()} == codes


def test_failing_source_is_named(spark, sf0001, scratch):
    landed = os.path.join(scratch, "landed")
    shutil.copytree(sf0001, landed, ignore=shutil.ignore_patterns("noise_levels.parquet"))
    with pytest.raises(refresh.SourceRefreshError, match="noise"):
        refresh.refresh_sources(spark, landed, os.path.join(scratch, "stored"), ["noise"])
