"""Similar areas against a brute-force search, k-means fixed-point conditions, and the
quality of the learned estimates on held-out rows."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from arealens.operators import certificates as cert_ops
from arealens.operators import models
from arealens.operators import sales as sales_ops
from arealens.operators import similarity as sim
from arealens.sources import read_table


def _vectors(spark, rows):
    return spark.createDataFrame(
        [(i, f"A{i}", [float(x) for x in v]) for i, v in enumerate(rows)], "area_ord int, area_code string, v array<double>"
    )


def _brute(rows, k):
    out = {}
    for i, a in enumerate(rows):
        d = sorted((math.dist(a, b), j) for j, b in enumerate(rows) if j != i)
        out[f"A{i}"] = [(f"A{j}", dd) for dd, j in d[:k]]
    return out


@pytest.fixture(scope="module")
def odd_profiles():
    rng = random.Random(7)
    rows = [[rng.choice([0, 50, 100, rng.uniform(0, 100)]) for _ in range(7)] for _ in range(60)]
    rows += [rows[0]] * 4 + [[50.0] * 7] * 3 + [[0.0] * 7, [100.0] * 7]  # repeats and extremes
    return rows


def test_similar_areas_equals_brute_force(spark, odd_profiles):
    got = {}
    for r in sim.similar_areas(_vectors(spark, odd_profiles), k=5).collect():
        got.setdefault(r.area_code, []).append((r.position, r.neighbour_code, r.distance))
    want = _brute(odd_profiles, 5)
    assert set(got) == set(want)
    for code, rows in got.items():
        rows.sort()
        assert [p for p, _, _ in rows] == list(range(1, 6))
        assert [(c, round(d, 9)) for _, c, d in rows] == [(c, round(d, 9)) for c, d in want[code]]


def test_similar_areas_with_fewer_areas_than_k(spark):
    rows = [[10.0] * 7, [20.0] * 7, [90.0] * 7]
    got = sim.similar_areas(_vectors(spark, rows), k=5).collect()
    assert len(got) == 6


def test_clusters_are_a_lloyd_fixed_point(spark, odd_profiles):
    k = 6
    vec = _vectors(spark, odd_profiles)
    assigned = {r.area_code: r.cluster for r in sim.cluster_areas(vec, k).collect()}
    assert len(assigned) == len(odd_profiles)
    distinct = {tuple(v) for v in odd_profiles}
    assert len(set(assigned.values())) == min(k, len(distinct))
    members = {}
    for i, v in enumerate(odd_profiles):
        members.setdefault(assigned[f"A{i}"], []).append(v)
    centres = {c: [sum(x) / len(vs) for x in zip(*vs)] for c, vs in members.items()}
    for i, v in enumerate(odd_profiles):
        own = math.dist(v, centres[assigned[f"A{i}"]])
        assert all(own <= math.dist(v, c) + 1e-9 for c in centres.values())
    for (i, a), (j, b) in itertools.combinations(enumerate(odd_profiles), 2):
        if a == b:
            assert assigned[f"A{i}"] == assigned[f"A{j}"]


def test_sale_price_model_learns_from_every_price_with_one_solver(spark, sf0001, monkeypatch):
    sales = sales_ops.clean_sales(read_table(spark, sf0001, "price_paid")).limit(300)
    free = sales.withColumn("price", F.lit(0).cast(sales.schema["price"].dataType))
    seen = []
    fit = models.fit_sale_price_model
    monkeypatch.setattr(models, "fit_sale_price_model", lambda train: seen.append((train, fit(train))) or seen[0][1])
    models.predict_sale_price(sales.unionByName(free))
    train, model = seen[0]
    assert train.filter("price = 0").count() > 0
    assert model.stages[-1].getSolver() == "l-bfgs"


def test_sale_price_model_beats_last_year_medians(spark, sf001):
    sales = sales_ops.refresh_sales(read_table(spark, sf001, "price_paid"), read_table(spark, sf001, "areas"))
    actual = sales.where((F.col("year") == 2024) & F.col("price").isNotNull())
    pred = models.predict_sale_price(sales)
    assert pred.count() == actual.count()
    assert pred.where("predicted_price <= 0 or predicted_price is null").count() == 0
    ours = models.median_relative_error(pred, actual).first()[0]
    base = models.median_relative_error(models.baseline_sale_price(sales), actual).first()[0]
    assert ours <= base


def test_energy_rating_model_predicts_every_latest_certificate(spark, sf001):
    certs = cert_ops.clean_certificates(read_table(spark, sf001, "energy_certificates"), keep_key=True)
    test = certs.where(F.col("current_energy_rating").isin(models.RATINGS) & (F.col("lodgement_date") >= "2023-01-01"))
    pred = models.predict_energy_rating(certs)
    assert pred.count() == test.count()
    assert {r[0] for r in pred.select("predicted_rating").distinct().collect()} <= set(models.RATINGS)
    known = certs.where(F.col("current_energy_rating").isin(models.RATINGS) & (F.col("lodgement_date") < "2023-01-01"))
    usual = known.groupBy("current_energy_rating").count().orderBy(F.desc("count")).first()[0]
    actual = {r.lmk_key: r.current_energy_rating for r in test.collect()}
    guesses = pred.collect()
    right = sum(actual[r.lmk_key] == r.predicted_rating for r in guesses) / len(guesses)
    assert right >= 0.05 + sum(actual[r.lmk_key] == usual for r in guesses) / len(guesses)


def test_clusters_when_fewer_distinct_profiles_than_k(spark):
    rows = [[10.0] * 7] * 4 + [[50.0] * 7] * 3 + [[90.0] * 7]
    got = {r.area_code: r.cluster for r in sim.cluster_areas(_vectors(spark, rows), k=8).collect()}
    assert len(set(got.values())) == 3
    assert len({got["A0"], got["A1"], got["A2"], got["A3"]}) == 1 and len({got["A4"], got["A5"], got["A6"]}) == 1
