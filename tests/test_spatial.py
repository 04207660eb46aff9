"""Grid spatial joins against brute force, distance edge cases, and plan checks."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arealens.functions import bounding_box
from arealens.operators import transport as tr
from arealens.operators.spatial import box_join, radius_join
from arealens.plans import amenities, certificates, homes, incidents, sales, scoring, transport


def _haversine(lat1, lng1, lat2, lng2):
    dlat, dlng = math.radians(lat2 - lat1), math.radians(lng2 - lng1)
    a = math.sin(dlat / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlng / 2) ** 2
    a = min(a, 1.0)
    return 6371 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def test_station_distance_edge_cases(spark):
    areas = spark.createDataFrame([(0, "C1", "Centre", 51.5, 0.0)], "area_ord int, area_code string, area_name string, lat double, lng double")
    lats = [51.5, 51.50903, 51.51, 51.5449, 51.545, 51.54495]
    stations = spark.createDataFrame(
        [(f"S{i}", None, f"Stop {i}", None, "NaptanRailStation", la, 0.0, ["tube"], ["Red"]) for i, la in enumerate(lats)],
        "naptanId string, id string, commonName string, name string, stopType string, lat double, lon double, modes array<string>, lines array<string>",
    )
    pairs = tr.refresh_transport(stations, areas)
    got = {r.station_id: r.distance_km for r in pairs.collect()}
    assert got == {"S0": 0.0, "S1": 1.0, "S2": 1.11, "S3": 4.99, "S5": 5.0}
    bands = tr.station_band_counts(pairs, areas).collect()[0]
    assert (bands.stations_1km, bands.stations_2km, bands.stations_5km) == (2, 3, 5)


def test_box_half_widths(spark):
    box = spark.range(1).select(bounding_box(F.lit(51.5), F.lit(0.0), 3.0).alias("b")).first().b
    assert round(box.north - 51.5, 6) == 0.026949
    assert round(box.east, 6) == 0.043291


coords = st.tuples(st.floats(-89.9, 89.9), st.floats(-180.0, 179.999))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    centres=st.lists(coords, min_size=1, max_size=6),
    near=st.lists(st.tuples(st.integers(0, 5), st.floats(-0.08, 0.08), st.floats(-0.2, 0.2)), max_size=30),
    far=st.lists(coords, max_size=10),
    radius=st.sampled_from([0.5, 2.0, 5.0, 25.0]),
)
def test_radius_join_equals_brute_force(spark, centres, near, far, radius):
    points = [(c[0] + dy, ((c[1] + dx + 180) % 360) - 180)
              for i, dy, dx in near for c in [centres[i % len(centres)]] if abs(c[0] + dy) < 90]
    points += list(far)
    cdf = spark.createDataFrame([(i, la, ln) for i, (la, ln) in enumerate(centres)], "cid int, c_lat double, c_lng double")
    pdf = spark.createDataFrame([(j, la, ln) for j, (la, ln) in enumerate(points)] or [(0, None, None)],
                                "pid int, p_lat double, p_lng double")
    got = {(r.cid, r.pid) for r in radius_join(cdf, pdf, radius).collect()}
    want = {(i, j) for i, (a, b) in enumerate(centres) for j, (c, d) in enumerate(points) if _haversine(a, b, c, d) <= radius}
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    boxes=st.lists(st.tuples(st.floats(50, 55), st.floats(-3, 2), st.floats(0, 0.2), st.floats(0, 0.2)), min_size=1, max_size=5),
    points=st.lists(st.tuples(st.floats(49.8, 55.3), st.floats(-3.3, 2.3)), max_size=40),
)
def test_box_join_equals_brute_force(spark, boxes, points):
    bdf = spark.createDataFrame(
        [(i, la - h, ln - w, la + h, ln + w) for i, (la, ln, h, w) in enumerate(boxes)],
        "bid int, south double, west double, north double, east double")
    pdf = spark.createDataFrame([(j, la, ln) for j, (la, ln) in enumerate(points)] or [(0, None, None)],
                                "pid int, p_lat double, p_lng double")
    got = {(r.bid, r.pid) for r in box_join(bdf, pdf).collect()}
    want = {(i, j) for i, (la, ln, h, w) in enumerate(boxes) for j, (y, x) in enumerate(points)
            if la - h <= y <= la + h and ln - w <= x <= ln + w}
    assert got == want


BAD_NODES = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def recent_incidents_nearby(spark, root):
    return incidents.incidents_for_areas(spark, root, 1.0, "2025-01-01")


@pytest.mark.parametrize("query", [
    sales.yearly_prices, sales.recent_sales, homes.home_register, certificates.price_per_square_metre,
    recent_incidents_nearby, amenities.refresh_amenities, amenities.amenity_digest,
    transport.refresh_transport, transport.journey_stats, scoring.score_areas,
], ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm_without_pair_explosions(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in BAD_NODES:
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, sf001):
    plan = sales.yearly_prices(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "price_paid" in line and "FileScan" in line][0]
    assert "ReadSchema: struct<price:string,date:string,postcode:string>" in scan
