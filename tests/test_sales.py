"""Sales queries against DuckDB statements of the same results, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from arealens.operators import sales as ops
from arealens.plans import sales as plans
from arealens.schemas import PRICE_PAID, field_names

CASES = [
    ("clean_sales", ops.CLEAN_SALES_SQL),
    ("refresh_sales", ops.REFRESH_SALES_SQL),
    ("yearly_prices", ops.YEARLY_PRICES_SQL),
    ("prices_by_type", ops.PRICES_BY_TYPE_SQL),
    ("sector_yearly_prices", ops.SECTOR_YEARLY_PRICES_SQL),
    ("homes_in_budget", ops.HOMES_IN_BUDGET_SQL),
    ("latest_price", ops.LATEST_PRICE_SQL),
    ("recent_sales", ops.RECENT_SALES_SQL),
    ("recent_sales_for_area", ops.RECENT_SALES_FOR_AREA_SQL),
    ("listing_labels", ops.LISTING_LABELS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, sql):
    assert assert_same(getattr(plans, name)(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("name,sql", CASES[:7], ids=[c[0] for c in CASES[:7]])
def test_matches_duckdb_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(plans, name)(spark, odd), sql, odd)


def _raw(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict.fromkeys(field_names(PRICE_PAID))
        base.update(transaction_id=f"{{T-{i}}}", date="2024-03-01 00:00", property_type="S",
                    record_status="A", file_name="pp-complete.csv")
        base.update(r)
        full.append(tuple(base[c] for c in field_names(PRICE_PAID)))
    return spark.createDataFrame(full, PRICE_PAID)


def test_postcode_rules(spark):
    raw = _raw(spark, [{"postcode": p} for p in ["EN6 1AB", "EN61AB", "SW1A 1AA", "N2", "en6 1ab", "  EN6 1AB\t", None]])
    got = [(r.postcode_district, r.postcode_sector) for r in ops.clean_sales(raw).collect()]
    assert got == [("EN6", "EN6 1"), ("EN61", "EN61"), ("SW1", None), ("N2", None), (None, None),
                   ("EN6", "EN6 1"), (None, None)]


def test_median_mean_count(spark):
    raw = _raw(spark, [{"postcode": "A1 1AA", "price": p} for p in ["1", "2", "3", "10", "x"]])
    areas = spark.createDataFrame([(0, "A1", "Alpha", 51.0, 0.0)], "area_ord int, area_code string, area_name string, lat double, lng double")
    row = ops.prices_by_type(ops.refresh_sales(raw, areas)).collect()[0]
    assert (row.median_price, row.mean_price, row.transactions) == (2.5, 4.0, 4)


def test_year_on_year_skips_gaps_and_zero_base(spark):
    rows = [("A1", 2020, 200.0), ("A1", 2021, 220.0), ("A1", 2024, 165.0), ("B2", 2020, 0.0), ("B2", 2021, 5.0)]
    raw = _raw(spark, [{"postcode": f"{d} 1AA", "price": str(int(p)), "date": f"{y}-01-01 00:00"} for d, y, p in rows])
    areas = spark.createDataFrame([(0, "A1", "a", 0.0, 0.0), (1, "B2", "b", 0.0, 0.0)], "area_ord int, area_code string, area_name string, lat double, lng double")
    got = {(r.postcode_district, r.year): r.yoy_change for r in ops.yearly_prices(ops.refresh_sales(raw, areas)).collect()}
    assert got == {("A1", 2020): None, ("A1", 2021): 10.0, ("A1", 2024): -25.0, ("B2", 2020): None, ("B2", 2021): None}


def test_latest_price_skips_null_median(spark):
    yearly = spark.createDataFrame([("A1", 2023, 300.0), ("A1", 2024, None)], "postcode_district string, year bigint, median_price double")
    assert [(r.latest_year, r.median_price) for r in ops.latest_price(yearly).collect()] == [(2023, 300.0)]


def test_recent_sales_cut_is_global(spark):
    rows = [{"postcode": "A1 1AA", "price": "100", "date": f"2024-0{1 + i % 9}-01 00:00"} for i in range(500)]
    rows.append({"postcode": "B2 1AA", "price": "100", "date": "2023-01-01 00:00"})
    areas = spark.createDataFrame([(0, "A1", "a", 0.0, 0.0), (1, "B2", "b", 0.0, 0.0)], "area_ord int, area_code string, area_name string, lat double, lng double")
    recent = ops.recent_sales(ops.refresh_sales(_raw(spark, rows), areas))
    assert recent.count() == 500
    assert ops.recent_sales_for_area(recent, "B2").count() == 0
    positions = [r.position for r in recent.orderBy("position").collect()]
    assert positions == list(range(1, 501))


def test_changes_latest_file_and_status_decide(spark):
    # Made-up records: T-1 is changed later, T-2 deleted, T-3 deleted and re-added in one file.
    rows = [
        {"transaction_id": "T-1", "price": "100", "postcode": "A1 1AA"},
        {"transaction_id": "T-1", "price": "150", "record_status": "C", "file_name": "pp-monthly-2024-10.csv"},
        {"transaction_id": "T-1", "price": "140", "record_status": "C", "file_name": "pp-monthly-2024-09.csv"},
        {"transaction_id": "T-2", "price": "200"},
        {"transaction_id": "T-2", "price": "200", "record_status": "D", "file_name": "pp-monthly-2024-09.csv"},
        {"transaction_id": "T-3", "price": "300", "record_status": "A", "file_name": "pp-monthly-2024-11.csv"},
        {"transaction_id": "T-3", "price": "300", "record_status": "D", "file_name": "pp-monthly-2024-11.csv"},
        {"transaction_id": "T-4", "price": "400"},
        {"transaction_id": "T-4", "price": "400"},
    ]
    raw = _raw(spark, rows)
    got = {r.transaction_id: r.price for r in ops.apply_sales_changes(raw).collect()}
    assert got == {"T-1": 150, "T-4": 400}
    # Applying one file at a time, with tombstones kept in the state, gives the same table.
    state = None
    for name in ["pp-complete.csv", "pp-monthly-2024-09.csv", "pp-monthly-2024-10.csv", "pp-monthly-2024-11.csv"]:
        part = ops.clean_sales(raw.where(F.col("file_name") == name))
        state = ops.decide_changes(part) if state is None else ops.merge_changes(state, part)
        state = ops.merge_changes(state, part)  # replaying the same file changes nothing
    live = {r.transaction_id: r.price for r in state.where("record_status <> 'D'").collect()}
    assert live == got


def test_changes_shuffle_one_record_per_row(spark):
    plan = ops.apply_sales_changes(_raw(spark, [{}]))._jdf.queryExecution().executedPlan().initialPlan()
    while plan.nodeName() != "Exchange":
        plan = plan.children().head()
    assert plan.output().size() == 2, "the transaction id and its record, without a second copy as sort key"


def test_changes_settle_ties_by_the_smallest_text_and_count_repeats_once(spark):
    # Made-up records: dates are compared as text, so a year of five digits ("+12020") comes first, and a missing value before any.
    rows = [
        {"transaction_id": "T-1", "price": "5", "date": "2020-01-01 00:00"},
        {"transaction_id": "T-1", "price": "5", "date": "12020-01-01 00:00"},
        {"transaction_id": "T-2", "price": "5", "date": "2020-01-02 10:30", "street": "B"},
        {"transaction_id": "T-2", "price": "5", "date": "2020-01-02 10:30", "street": "A"},
        {"transaction_id": "T-2", "price": "5", "date": "2020-01-02 10:30", "street": "A"},
        {"transaction_id": "T-3", "price": "5", "date": "2020-01-03 00:00"},
        {"transaction_id": "T-3", "price": None, "date": "2020-01-03 00:00"},
        {"transaction_id": None, "price": "7", "date": "no date"},
        {"transaction_id": None, "price": "6", "date": "no date"},
    ]
    sales = ops.apply_sales_changes(_raw(spark, rows))
    got = {r[0]: tuple(r)[1:] for r in sales.select("transaction_id", "price", F.col("date").cast("string"), "street", "year").collect()}
    assert sales.count() == 4
    assert got["T-1"][1] == "+12020-01-01 00:00:00" and got["T-1"][3] == 12020
    assert got["T-2"][1:3] == ("2020-01-02 10:30:00", "A")
    assert got["T-3"][0] is None and got[None][:2] == (6, None)


def test_listing_labels(spark):
    recent = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 1), 1234500, "A1 1AA", "F", "12", "MILL LANE", "T", "A1"),
         (2, dt.datetime(2024, 3, 1), None, "A1 1AA", "Q", None, None, "T", "A1"),
         (3, dt.datetime(2024, 3, 1), 999, "A1 1AA", None, None, "LANE", "T", "A1")],
        "position bigint, date timestamp_ntz, price bigint, postcode string, property_type string, paon string, street string, town string, postcode_district string")
    got = [tuple(r) for r in ops.listing_labels(recent).orderBy("position").collect()]
    assert got == [(1, "£1,234,500", "2024-03-01", "12 MILL LANE", "Flat/Maisonette"),
                   (2, None, "2024-03-01", None, "Q"),
                   (3, "£999", "2024-03-01", "LANE", None)]


def test_approximate_medians_and_deciles_stay_within_rank_bounds(spark, sf001):
    import bisect

    from compare import duckdb_frame

    sales_rows = duckdb_frame(ops.REFRESH_SALES_SQL, sf001)
    prices = {}
    for r in sales_rows.itertuples(index=False):
        if r.price is not None and r.price == r.price:
            prices.setdefault((r.postcode_district, int(r.year)), []).append(int(r.price))
    for r in plans.approx_yearly_prices(spark, sf001).collect():
        vals = sorted(prices.get((r.postcode_district, r.year), []))
        assert r.transactions == len(vals)
        if not vals:
            assert r.median_price is None
            continue
        n = len(vals)
        lo, hi = bisect.bisect_left(vals, r.median_price) + 1, bisect.bisect_right(vals, r.median_price)
        assert lo <= hi, "the median must be one of the prices"
        # a price's rank can miss the half-way rank of an even-sized group by half a place
        assert lo - 0.01 * n - 0.5 - 1e-9 <= (n + 1) / 2 <= hi + 0.01 * n + 0.5 + 1e-9
        assert abs(r.mean_price - sum(vals) / n) < 1e-6
    by_district = {}
    for (d, _), vals in prices.items():
        by_district.setdefault(d, []).extend(vals)
    for r in plans.approx_price_deciles(spark, sf001).collect():
        vals = sorted(by_district[r.postcode_district])
        n = len(vals)
        assert r.n == n and len(r.deciles) == 9 and list(r.deciles) == sorted(r.deciles)
        for i, v in enumerate(r.deciles, start=1):
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert lo <= hi
            assert lo - 0.01 * n - 1 - 1e-9 <= i / 10 * n <= hi + 0.01 * n + 1 + 1e-9
