"""The register of homes, repeat-sales growth and current values, and the official index beside local medians."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from arealens.operators import homes as ops
from arealens.operators import price_index as index_ops
from arealens.operators import sales as sales_ops
from arealens.plans import homes, price_index
from arealens.schemas import PRICE_PAID, field_names
from arealens.sources import read_table


@pytest.mark.parametrize(
    ("query", "sql"),
    [(homes.home_register, ops.HOME_REGISTER_SQL), (price_index.price_index_trend, index_ops.PRICE_INDEX_TREND_SQL)],
    ids=["home_register", "price_index_trend"],
)
def test_matches_duckdb(spark, sf001, odd, query, sql):
    assert assert_same(query(spark, sf001), sql, sf001) > 0
    assert_same(query(spark, odd), sql, odd)


def test_register_keeps_homes_known_from_one_source(spark, sf001):
    register = homes.home_register(spark, sf001)
    only_sold, only_certified, both = (
        register.where(w).count() for w in ("certificates = 0", "sales = 0", "sales > 0 and certificates > 0")
    )
    assert min(only_sold, only_certified, both) > 0
    assert register.where("sales = 0 and last_price is not null or certificates = 0 and floor_area is not null").isEmpty()


def test_register_takes_the_latest_records_and_shuffles_each_once(spark):
    # Made-up records: equal dates, a missing date, a repeated certificate, and rows without an address.
    sales = spark.createDataFrame(
        [("1", 10, "2020-01-01", "A1 1AA", "1"), ("2", 20, "2020-01-01", "a11aa", "1"), ("3", 30, None, "A1 1AA", "1"),
         ("4", None, None, "A1 1AB", "2"), ("5", 50, "2020-01-01", None, "1"), ("6", 60, "2020-01-01", "A1 1AA", None)],
        "transaction_id string, price bigint, date string, postcode string, paon string",
    ).withColumns({"date": F.col("date").cast("timestamp_ntz"), "street": F.lit("High Street"), "saon": F.lit(None).cast("string")})
    certificates = spark.createDataFrame(
        [("a", "2019-01-01", "A1 1AA", "1 High Street", "B", 70.0), ("b", "2019-01-01", "A1 1AA", "1 high street", None, 80.0),
         ("b", "2019-01-01", "A1 1AA", "1 high street", None, 80.0), ("c", None, "A1 1AC", "3 High Street", "C", None),
         ("d", "2019-01-01", "A1 1AA", None, "D", 90.0)],
        "lmk_key string, lodgement_date string, postcode string, address1 string, current_energy_rating string, total_floor_area double",
    ).withColumn("lodgement_date", F.col("lodgement_date").cast("timestamp_ntz"))
    register = ops.home_register(sales, certificates)
    got = {r.home_postcode: (r.sales, str(r.last_sale)[:10], r.last_price, r.certificates, r.energy_rating, r.floor_area) for r in register.collect()}
    assert got == {
        "A11AA": (3, "2020-01-01", 20, 2, None, 80.0), "A11AB": (1, "None", None, 0, None, None), "A11AC": (0, "None", None, 1, "C", None)
    }
    plan = ops.home_register(sales, certificates)._jdf.queryExecution().executedPlan().initialPlan()
    while plan.nodeName() != "Exchange":
        plan = plan.children().head()
    assert plan.output().size() == 6, "the home, and a count and one record for either source"


def fitted_levels(pairs: list[tuple]) -> dict[int, float]:
    """Index per year by a plain least-squares solve over single pairs (before, after, log ratio)."""
    base = min(y for p in pairs for y in p[:2])
    linked = {base}
    while more := {y for p in pairs for y in p[:2] if linked & set(p[:2])} - linked:
        linked |= more
    years = sorted(linked - {base})
    rows = [[(y == after) - (y == before) for y in years] for before, after, _ in pairs if before in linked]
    level = np.linalg.lstsq(np.array(rows, float), np.array([g for b, _, g in pairs if b in linked]), rcond=None)[0]
    return {base: 100.0, **{y: 100 * math.exp(v) for y, v in zip(years, level)}}


def test_index_matches_a_plain_least_squares_fit(spark, sf001):
    sales = sales_ops.apply_sales_changes(read_table(spark, sf001, "price_paid")).persist()
    sold = defaultdict(list)
    for r in ops.sold_homes(sales.where("price > 0 and date is not null")).collect():
        sold[r.home_postcode, r.home_address].append((r.date, r.transaction_id, r.price, r.county))
    pairs = defaultdict(list)
    for visits in sold.values():
        visits.sort()
        for (d0, _, p0, _), (d1, _, p1, county) in zip(visits, visits[1:]):
            if d0.year != d1.year:
                pairs[county].append((d0.year, d1.year, math.log(p1 / p0)))
    got = defaultdict(dict)
    for r in ops.repeat_sales_index(sales).collect():
        got[r.county][r.year] = r.price_index
        assert r.pairs == sum(r.year in p[:2] for p in pairs[r.county])
    assert got.keys() == pairs.keys() and len(got) > 1
    for county, found in pairs.items():
        assert got[county] == pytest.approx(fitted_levels(found))
    scaled = ops.repeat_sales_index(sales.withColumn("price", F.col("price") * 3)).collect()
    assert {(r.county, r.year): r.price_index for r in scaled} == pytest.approx({(c, y): v for c, t in got.items() for y, v in t.items()})
    sales.unpersist()


# Made-up sales: a home sold three times, two years that no pair links to the first, and a county without pairs.
SALES = [
    ("1", 100, "2015-02-01", "A1 1AA", "1", None, "north"), ("2", 200, "2017-02-01", "a11aa", "1", None, "north"),
    ("3", 150, "2018-02-01", "A1 1AA", " 1 ", None, "north"), ("4", 50, "2020-01-01", "A1 1AB", "2", None, "north"),
    ("5", 60, "2021-01-01", "A1 1AB", "2", None, "north"), ("6", 90, "2016-01-01", "A1 1AC", "3", "FLAT 1", "south"),
    ("7", 80, "2017-01-01", "A1 1AD", "4", None, "north"), ("8", 0, "2017-01-01", "A1 1AE", "4", None, "north"),
]


def test_values_follow_the_index_of_the_county(spark):
    sales = spark.createDataFrame(
        SALES, "transaction_id string, price bigint, date string, postcode string, paon string, saon string, county string"
    ).withColumns({"date": F.col("date").cast("timestamp_ntz"), "street": F.lit("High Street"), "year": F.substring("date", 1, 4).cast("bigint")})
    index = ops.repeat_sales_index(sales)
    assert {(r.county, r.year): round(r.price_index, 6) for r in index.collect()} == {
        ("north", 2015): 100.0, ("north", 2017): 200.0, ("north", 2018): 150.0
    }
    got = {(r.home_postcode, r.home_address): (r.last_price, r.value_year, r.current_value) for r in ops.home_values(sales, index).collect()}
    assert got == {
        ("A11AA", "1 HIGH STREET"): (150, 2018, 150.0),
        ("A11AB", "2 HIGH STREET"): (60, 2018, None),
        ("A11AC", "FLAT 1, 3 HIGH STREET"): (90, None, None),
        ("A11AD", "4 HIGH STREET"): (80, 2018, pytest.approx(60.0)),
    }


def test_values_merge_the_landed_sales_once(spark, scratch):
    # Made-up records: a home sold twice, one record of it repeated, and sales without postcode, street, date or price.
    sold = {"transaction_id": "1", "price": "100", "date": "2015-02-01 00:00", "postcode": "A1 1AA", "paon": "1", "street": "High Street",
            "county": "north", "record_status": "A", "file_name": "pp-complete.csv"}
    later = sold | {"transaction_id": "2", "price": "200", "date": "2017-02-01 00:00"}
    lacking = [sold | {"transaction_id": c, c: None} for c in ("postcode", "street", "date", "price")]
    rows = [tuple(r.get(c) for c in field_names(PRICE_PAID)) for r in (sold, later, later, *lacking)]
    landed = spark.createDataFrame(rows, PRICE_PAID)
    landed.write.parquet(f"{scratch}/some/price_paid.parquet")
    landed.limit(0).write.parquet(f"{scratch}/none/price_paid.parquet")
    values = homes.home_values(spark, f"{scratch}/some")
    assert [(r.home_postcode, r.home_address, r.last_price, r.value_year, r.current_value) for r in values.collect()] == [
        ("A11AA", "1 HIGH STREET", 200, 2017, 200.0)
    ]
    plan = values._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(home_postcode" in plan and "hashpartitioning(transaction_id" not in plan
    assert homes.home_values(spark, f"{scratch}/none").isEmpty()
