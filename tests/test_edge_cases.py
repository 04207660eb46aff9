"""Hand-made rows for the documented edge cases of each operator."""

from __future__ import annotations

from pyspark.sql import functions as F

from arealens.functions import trailing_months
from arealens.operators import amenities as amen
from arealens.operators import incidents as inc
from arealens.operators import noise
from arealens.operators import schools
from arealens.operators import transport as tr
from arealens.schemas import INCIDENTS, INSPECTIONS, POIS, SCHOOL_REGISTER, field_names

AREAS = "area_ord int, area_code string, area_name string, lat double, lng double"


def test_thirty_day_months_repeat_and_skip(spark):
    got = spark.range(1).select(trailing_months(F.lit("2025-03-31").cast("date"), 12, "thirty_day").alias("m")).first().m
    assert got[:4] == ["2025-03", "2025-01", "2024-12", "2024-12"] and got[-1] == "2024-04"
    cal = spark.range(1).select(trailing_months(F.lit("2025-03-31").cast("date"), 12).alias("m")).first().m
    assert cal[0] == "2025-02" and cal[-1] == "2024-03" and len(set(cal)) == 12


def test_incident_without_category_is_unknown_with_empty_label(spark):
    rows = [(1, "A1", "2024-05", None, None, None, "Force", "", None, "")]
    df = spark.createDataFrame(rows, INCIDENTS)
    cats = spark.createDataFrame([("burglary", "Burglary")], "url string, name string")
    areas = spark.createDataFrame([(0, "A1", "Alpha", 51.0, 0.0)], AREAS)
    r = inc.refresh_incidents(df, cats, areas).first()
    assert (r.month, r.category, r.category_name, r.street_name, r.outcome) == ("2024-05", "unknown", "", "", "")
    assert r.location_lat is None


def _register(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(field_names(SCHOOL_REGISTER))
        base.update(la_name="LA", type_of_establishment="T", postcode="A1 1AA", establishment_name="School")
        base.update(r)
        full.append(tuple(base[c] for c in field_names(SCHOOL_REGISTER)))
    return spark.createDataFrame(full, SCHOOL_REGISTER)


def test_school_status_and_phase_substrings(spark):
    reg = _register(spark, [
        {"urn": "1", "establishment_status": "Proposed to open", "phase_of_education": "Primary"},
        {"urn": "2", "establishment_status": "Closed", "phase_of_education": "Primary"},
        {"urn": "3", "establishment_status": "Open", "phase_of_education": "All-through"},
        {"urn": "4", "establishment_status": "Open", "phase_of_education": "Middle deemed secondary", "postcode": "A29 1AA"},
        {"urn": "5", "establishment_status": "Open", "phase_of_education": "Primary", "postcode": "A30 1AA"},
    ])
    areas = spark.createDataFrame([(0, "A1", "Alpha", 51.0, 0.0)], AREAS)
    ratings = spark.createDataFrame([], "urn bigint, ofsted_rating string")
    got = {r.urn: (r.lat, r.postcode_district) for r in schools.refresh_schools(reg, ratings, areas).collect()}
    assert got == {1: (51.0, "A1"), 4: (None, "A29")}


def test_last_valid_grade_wins_and_lookup_replaces_register(spark):
    lines = [("1001", "3", "latest_inspections_as_at_30_Sep_2024.csv", 3),
             ("1001", "1", "latest_inspections_as_at_30_Sep_2024.csv", 4),
             ("1001", "9", "latest_inspections_as_at_30_Sep_2024.csv", 5),
             ("1002", "2", "latest_inspections_as_at_31_March_2024.csv", 3),
             ("URN", "Latest OEIF overall effectiveness", "latest_inspections_as_at_30_Sep_2024.csv", 2)]
    ratings = schools.latest_inspection_ratings(spark.createDataFrame(lines, INSPECTIONS))
    assert [tuple(r) for r in ratings.collect()] == [(1001, "Outstanding")]
    reg = _register(spark, [
        {"urn": "1001", "establishment_status": "Open", "phase_of_education": "Primary", "ofsted_rating": "Good"},
        {"urn": "1003", "establishment_status": "Open", "phase_of_education": "Primary", "ofsted_rating": "Good"},
    ])
    areas = spark.createDataFrame([(0, "A1", "Alpha", 51.0, 0.0)], AREAS)
    with_lookup = {r.urn: r.ofsted_rating for r in schools.refresh_schools(reg, ratings, areas).collect()}
    assert with_lookup == {1001: "Outstanding", 1003: None}
    empty = spark.createDataFrame([], "urn bigint, ofsted_rating string")
    without = {r.urn: r.ofsted_rating for r in schools.refresh_schools(reg, empty, areas).collect()}
    assert without == {1001: "Good", 1003: "Good"}


def test_school_area_stats(spark):
    rows = [(1, "Outstanding", 4.0), (2, "Good", 3.0), (3, None, None)]
    df = spark.createDataFrame([(u, f"S{u}", "Primary", "A1 1AA", "A1", r, s, None, None, None) for u, r, s in rows],
                               "urn bigint, school_name string, phase string, postcode string, postcode_district string, "
                               "ofsted_rating string, ofsted_score double, num_pupils double, lat double, lng double")
    r = schools.school_area_stats(df).first()
    assert (r.avg_ofsted, r.total_schools, r.outstanding_count, r.good_count) == (3.5, 3, 1, 1)


def test_premium_brand_is_case_sensitive_and_first_area_keeps_an_element(spark):
    pois = spark.createDataFrame(
        [(1, "node", 51.0, 0.0, None, {"shop": "supermarket", "brand": "Waitrose"}),
         (2, "node", 51.0, 0.001, None, {"shop": "supermarket", "brand": "waitrose"}),
         (2, "way", None, None, (51.0, 0.001), {"shop": "supermarket"})],
        POIS)
    got = sorted((r.osm_id, r.category) for r in amen.classify_pois(pois).collect())
    assert got == [(1, "supermarket"), (1, "supermarket_premium"), (2, "supermarket"), (2, "supermarket")]
    areas = spark.createDataFrame([(1, "B2", "Beta", 51.0, 0.002), (0, "A1", "Alpha", 51.0, 0.0)], AREAS)
    kept = amen.refresh_amenities(pois, areas).collect()
    assert sorted((r.osm_id, r.category, r.area_code) for r in kept) == [
        (1, "supermarket", "A1"), (1, "supermarket_premium", "A1"), (2, "supermarket", "A1")]
    assert len(amen.pois_in_area_boxes(pois, areas).collect()) == 6


def test_journey_minutes(spark):
    pairs = spark.createDataFrame([("A1", "Alpha", "S1", 0.5)], "area_code string, area_name string, station_id string, distance_km double")
    journeys = spark.createDataFrame(
        [("S1", "North", [(30,), (31,)]), ("S1", "South", [(31,), (32,)]), ("S1", "East", [(30,), (None,)]),
         ("S1", "East", [(30,), (None,)]), ("S1", "West", [])],
        "station_id string, destination string, journeys array<struct<duration:int>>")
    got = {r.to_destination: (r.min_duration_min, r.avg_duration_min) for r in tr.journey_stats(pairs, journeys).collect()}
    assert got == {"North": (30, 30), "South": (31, 32), "East": (0, 15)}


def test_noise_flags_are_strict(spark):
    rows = spark.createDataFrame([("A1", 53.0, 54.0, 45.0), ("B2", 54.0, 54.1, None)],
                                 "area_code string, road_lden_db double, rail_lden_db double, air_lden_db double")
    got = {r.area_code: (r.road_flag, r.rail_flag, r.air_flag) for r in noise.noise_flags(rows).collect()}
    assert got == {"A1": (False, False, False), "B2": (True, True, None)}


def test_area_slice_and_union_of_batches(spark):
    from arealens.operators.reports import area_slice
    from arealens.sources import union_batches

    a = spark.createDataFrame([("A1", 1), ("B2", 2)], "area_code string, n int")
    b = spark.createDataFrame([("C3", "x")], "area_code string, note string")
    both = union_batches([a, b])
    assert both.count() == 3 and both.columns == ["area_code", "n", "note"]
    assert [r.area_code for r in area_slice(both, "area_code", "B2").collect()] == ["B2"]
    assert area_slice(both, "area_code", "' OR 1=1 --").count() == 0
    assert area_slice(both, "area_code").count() == 3
