"""The stored sales table: files applied once each, in any number of runs, with table and file list in step."""

from __future__ import annotations

import os

from compare import assert_same
from pyspark.sql import functions as F

from arealens.operators import sales as ops
from arealens.plans import ledger
from arealens.sources import read_table
from arealens.streaming.versions import list_versions, write_version


def test_files_one_at_a_time_or_late_give_the_same_table(spark, sf0001, scratch):
    landed = read_table(spark, sf0001, "price_paid")
    assert assert_same(ledger.apply_sales_changes(spark, sf0001), ops.APPLY_SALES_CHANGES_SQL, sf0001) > 0
    names = sorted(r.file_name for r in landed.select("file_name").distinct().collect())
    late_first = [names[3:5], names[:2], names[2:3], names[5:]]
    for group in late_first:
        current = ledger.apply_files(landed.where(F.col("file_name").isin(group)), scratch)
    assert ledger.applied_files(spark, scratch) == set(names)
    want = ops.apply_sales_changes(landed)
    assert current.exceptAll(want).isEmpty() and want.exceptAll(current).isEmpty()


def test_a_rerun_applies_nothing_again(spark, sf0001, scratch):
    before = ledger.apply_sales_changes(spark, sf0001, scratch).count()
    versions = list_versions(spark, f"{scratch}/sales")
    assert ledger.apply_sales_changes(spark, sf0001, scratch).count() == before
    assert list_versions(spark, f"{scratch}/sales") == versions == [0]


def test_a_crash_between_list_and_table_changes_neither(spark, sf0001, scratch):
    landed = read_table(spark, sf0001, "price_paid")
    half = ledger.apply_files(landed.where("file_name like '%complete%'"), scratch).count()
    names = spark.createDataFrame([("pp-monthly-2099-01.csv",)], ledger.FILES)
    write_version(names, f"{scratch}/files", 1)
    os.makedirs(f"{scratch}/sales/version=1/_temporary")
    assert ledger.applied_files(spark, scratch) == {"pp-complete.csv"}
    assert ledger.current_sales(spark, scratch).count() == half
    assert ledger.apply_files(landed, scratch).count() == ops.apply_sales_changes(landed).count()
