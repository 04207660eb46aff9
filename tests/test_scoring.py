"""Scoring and reports: DuckDB statements of the same results, the worked example, edge cases."""

from __future__ import annotations

import itertools
import json
from fractions import Fraction

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from arealens.operators import reports as rep
from arealens.operators import scoring as ops
from arealens.plans import scoring as plans

CASES = [
    (plans.score_areas, ops.SCORE_AREAS_SQL),
    (plans.radar_vectors, rep.RADAR_VECTORS_SQL),
    (plans.score_bands, rep.SCORE_BANDS_SQL),
    (plans.dashboard_leaders, rep.DASHBOARD_LEADERS_SQL),
    (plans.compare_areas, rep.COMPARE_AREAS_SQL),
    (plans.comparison_matrix, rep.COMPARISON_MATRIX_SQL),
    (plans.best_per_metric, rep.BEST_PER_METRIC_SQL),
]
IDS = [f.__name__ for f, _ in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_duckdb(spark, sf001, query, sql):
    assert assert_same(query(spark, sf001), sql, sf001) > 0


def test_score_table_matches_duckdb_on_odd_rows(spark, odd):
    assert_same(plans.score_areas(spark, odd), ops.SCORE_AREAS_SQL, odd)


def _features(spark, empty=False):
    areas = spark.createDataFrame(
        [(i, f"ZZ{i + 1}", f"Area {i + 1}", 51.0, 0.0) for i in range(4)],
        "area_ord int, area_code string, area_name string, lat double, lng double",
    )
    def table(rows, ddl):
        return spark.createDataFrame([] if empty else rows, ddl)
    latest = table([("ZZ1", 2024, 400000.0), ("ZZ2", 2024, 600000.0), ("ZZ3", 2024, 800000.0)],
                   "postcode_district string, latest_year bigint, median_price double")
    schools = table([("ZZ1", 3.0, 5), ("ZZ2", 4.0, 5), ("ZZ3", 2.0, 5)],
                    "postcode_district string, avg_ofsted double, total_schools bigint")
    crimes = table([("ZZ1", 100), ("ZZ2", 400), ("ZZ3", 200)], "area_code string, total_crimes bigint")
    bands = table([("ZZ1", 1), ("ZZ2", 4), ("ZZ3", 2)], "area_code string, stations_2km bigint")
    commute = table([("ZZ1", 40.0), ("ZZ2", 20.0), ("ZZ3", 30.0)], "area_code string, avg_duration_min double")
    amen = table([("ZZ1", 10, 0), ("ZZ2", 40, 0), ("ZZ3", 20, 0)],
                 "area_code string, total_amenities bigint, park_count bigint")
    noise = table([("ZZ1", 50.0, 45.0, 45.0), ("ZZ2", 60.0, 50.0, 50.0), ("ZZ3", 55.0, 45.0, 45.0)],
                  "area_code string, road_lden_db double, rail_lden_db double, air_lden_db double")
    return ops.area_features(areas, latest, schools, crimes, bands, commute, amen, noise)


def test_worked_example(spark):
    scores = ops.score_areas(_features(spark))
    got = {r.area_code: (r.property_value_score, r.school_quality_score, r.crime_safety_score, r.transport_score,
                         r.amenities_score, r.noise_score, r.green_space_score, r.composite_score, r.rank)
           for r in scores.collect()}
    assert got == {
        "ZZ1": (100.0, 50.0, 100.0, 10.0, 25.0, 100.0, 50.0, 62.8, 1),
        "ZZ2": (50.0, 100.0, 0.0, 100.0, 100.0, 0.0, 50.0, 62.5, 2),
        "ZZ4": (50.0, 50.0, 66.7, 30.0, 0.0, 42.5, 50.0, 41.3, 3),
        "ZZ3": (0.0, 0.0, 66.7, 50.0, 50.0, 62.5, 50.0, 33.8, 4),
    }
    leaders = {r.leader: r.area_code for r in rep.dashboard_leaders(scores).collect()}
    assert leaders == {"best_overall": "ZZ1", "best_value": "ZZ1", "safest": "ZZ1",
                       "best_schools": "ZZ2", "best_transport": "ZZ2"}


def test_all_sources_empty_scores_neutral(spark):
    rows = ops.score_areas(_features(spark, empty=True)).orderBy("rank").collect()
    assert [r.area_code for r in rows] == ["ZZ1", "ZZ2", "ZZ3", "ZZ4"]
    for r in rows:
        assert [r[c] for c in ops.SCORE_COLUMNS] == [50.0] * 7 and r.composite_score == 50.0
        assert (r.total_schools, r.stations_2km, r.total_amenities, r.park_count) == (0, 0, 0, 0)
        assert r.combined_noise is None and r.total_crimes is None


def test_scores_in_range_and_ranks_a_permutation(spark, sf001):
    rows = plans.score_areas(spark, sf001).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    for r in rows:
        assert all(0.0 <= r[c] <= 100.0 for c in ops.SCORE_COLUMNS)


def test_weight_scenarios(spark):
    dims = ops.dimension_scores(_features(spark))
    scenarios = spark.createDataFrame(
        [("default", None, "", "x", None, None, None, None),
         ("same", "0.2", "0.2", "0.15", "0.15", "0.15", "0.1", "0.05"),
         ("zero", "0", "0", "0", "0", "0", "0", "0"),
         ("inf", "inf", "nan", None, None, None, None, None)],
        "scenario_id string, property_value string, school_quality string, crime_safety string, transport string, "
        "amenities string, noise string, green_space string")
    got = {(r.scenario_id, r.area_code): (r.composite_score, r.rank)
           for r in ops.weight_scenarios(dims, ops.scenario_weights(scenarios, normalise=True)).collect()}
    for sid in ("default", "same", "inf"):
        assert got[(sid, "ZZ1")] == (62.8, 1) and got[(sid, "ZZ3")] == (33.8, 4)
    assert {got[("zero", f"ZZ{i}")] for i in range(1, 5)} == {(0.0, 1), (0.0, 2), (0.0, 3), (0.0, 4)}
    assert got[("zero", "ZZ1")] == (0.0, 1)


def test_compare_selection_never_changes_scores(spark, sf001):
    scores = plans.score_areas(spark, sf001)
    top = scores.orderBy(F.desc("rank")).limit(2).collect()
    codes = [f"  {top[0].area_code.lower()} ", top[1].area_code, top[1].area_code, "NOPE"]
    chosen = plans.compare_areas(spark, sf001, codes).collect()
    assert {r.area_code for r in chosen} == {top[0].area_code, top[1].area_code}
    for r in chosen:
        full = [x for x in top if x.area_code == r.area_code][0]
        assert (r.composite_score, r["rank"]) == (full.composite_score, full["rank"])
    matrix = plans.comparison_matrix(spark, sf001, codes).collect()
    assert len(matrix) == 16 and {r.area_pos for r in matrix} == {1, 2}


def test_export_records_round_trip(spark, sf001, scratch):
    out = f"{scratch}/scores-json"
    records = plans.export_scores_json(spark, sf001, {"noise": "0.5", "green_space": "bad"}, out)
    weights = plans.export_weights({"noise": "0.5", "green_space": "bad"})
    assert abs(sum(weights.values()) - 1.0) < 1e-12
    scores = {r.area_code: r.asDict() for r in plans.score_areas(spark, sf001, weights).collect()}
    written = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert len(written) == len(scores) == records.count()
    for rec in written:
        want = scores[rec["area_code"]]
        for k, v in want.items():
            assert rec[k] == v, k
        assert rec["radar"]["values"] == [want[c] for c in ops.SCORE_COLUMNS]
        assert rec["radar"]["labels"] == rep.RADAR_LABELS


def test_area_profiles_hold_each_areas_detail(spark, sf001):
    from arealens.plans import incidents, transport

    prof = plans.area_profiles(spark, sf001)
    rows = {r.area_code: r for r in prof.collect()}
    assert len(rows) == prof.select("area_code").distinct().count() == spark.read.parquet(f"{sf001}/areas.parquet").count()
    totals = {r.area_code: r.total_crimes for r in incidents.incident_totals(spark, sf001).collect()}
    for code, r in rows.items():
        cats = r.crime_categories or []
        assert sum(c["count"] for c in cats) == totals.get(code, 0)
        assert [c["position"] for c in cats] == list(range(1, len(cats) + 1))
        assert r.score["rank"] >= 1
    near = transport.nearest_stations(spark, sf001).groupBy("area_code").count().collect()
    for n in near:
        assert len(rows[n.area_code].nearest_stations) == n["count"]


def test_ranks_after_each_refresh_end_in_the_full_score_table(spark, sf0001):
    rows = plans.rank_after_each_refresh(spark, sf0001).collect()
    final = {(r.area_code, r.composite_score, r["rank"]) for r in plans.score_areas(spark, sf0001).collect()}
    by_step = {}
    for r in rows:
        by_step.setdefault((r.step, r.source), set()).add((r.area_code, r.composite_score, r["rank"]))
    assert [s for _, s in sorted(by_step)] == list(plans.REFRESH_STEPS)
    after = [by_step[k] for k in sorted(by_step)]
    assert after[7] == final and after[0] == after[1] == after[2] != after[3]
    assert all(len(ranks) == len(final) == len({rank for *_, rank in ranks}) for ranks in after)


def test_nothing_stored_scores_every_area_alike(spark, sf0001, scratch):
    scores = plans.score_stored_areas(spark, sf0001, scratch).collect()
    assert {r[c] for r in scores for c in ops.SCORE_COLUMNS} == {50.0}


def test_weighted_comparison_ranks_over_all_areas(spark, sf0001):
    weights = {"noise": "0.30", "transport": "high", "schools": "1"}
    everywhere = {r.area_code: r["rank"] for r in plans.score_areas(spark, sf0001, ops.DEFAULT_WEIGHTS | {"noise": 0.3}).collect()}
    codes = sorted(everywhere)[:3]
    rows = plans.compare_with_weights(spark, sf0001, weights, codes).collect()
    assert len(rows) == 8 * 3 and all(r["rank"] == everywhere[r.area_code] for r in rows)
    for metric in {r.metric for r in rows}:
        values = {r.area_code: (r.value, r.is_best) for r in rows if r.metric == metric}
        assert {c for c, (v, _) in values.items() if v == max(v for v, _ in values.values())} == {c for c, (_, b) in values.items() if b}


@pytest.mark.parametrize("text", ["0.5d", "0.5f", "1_0", "nan", "inf", "1e999", " ", None])
def test_text_that_is_no_number_keeps_the_default_weight(spark, text):
    parsed = spark.createDataFrame([(text,)], "w string").select(ops.parse_weight(F.col("w"), 0.2).alias("w")).first().w
    assert parsed == 0.2 and plans.user_weights({"noise": text}) == ops.DEFAULT_WEIGHTS


def test_rank_ranges_match_every_weighting(spark):
    """Scores that are made up to tie often, ranked under each weighting with exact fractions."""
    scores = {
        "A": (62.5, 50.0, 10.0, 0.0, 100.0, 50.0, 33.3), "B": (62.4, 50.2, 10.0, 0.0, 100.0, 50.0, 33.3),
        "C": (0.0, 100.0, 50.0, 50.0, 0.0, 12.5, 99.9), "D": (0.0, 100.0, 50.0, 50.0, 0.0, 12.5, 99.9),
        "E": (45.1, 45.3, 45.5, 45.7, 45.9, 45.2, 45.4),
    }
    rows = [(code, k, *values) for k, (code, values) in enumerate(scores.items())]
    dims = ", ".join(f"{d}_score double" for d in ops.DIMENSIONS)
    found = ops.rank_ranges(spark.createDataFrame(rows, f"area_code string, area_ord int, {dims}"), 0.25).collect()
    ranks = {code: [] for code in scores}
    for weights in itertools.product(range(5), repeat=7):
        if sum(weights) == 4:
            composite = {c: round(sum(Fraction(str(s)) * w for s, w in zip(v, weights, strict=True)) / 4, 1) for c, v in scores.items()}
            for rank, code in enumerate(sorted(scores, key=lambda c: (-composite[c], c)), 1):
                ranks[code].append(rank)
    assert len(found) == len(scores) and sum(r.times_first for r in found) == 210
    for r in found:
        own = ranks[r.area_code]
        assert (r.best_rank, r.worst_rank, r.times_first) == (min(own), max(own), own.count(1))
        assert r.mean_rank == pytest.approx(sum(own) / len(own))


@pytest.mark.parametrize("step", [0.3, 0.0, -0.5, 2.0])
def test_rank_ranges_need_an_even_step(spark, step):
    with pytest.raises(ValueError):
        ops.rank_ranges(spark.createDataFrame([], "area_code string"), step)
