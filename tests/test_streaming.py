"""Streaming jobs: landed files arrive in several batches and the job is stopped and
restarted; the stored result must equal the batch query over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from arealens.operators import incidents as inc_ops
from arealens.operators import sales as sales_ops
from arealens.schemas import SALES
from arealens.sources import read_table
from arealens.streaming import incidents as inc_stream
from arealens.streaming import sales as sales_stream
from arealens.streaming.versions import read_latest


def _land_in_parts(df, folder, key, parts):
    """Write the rows as several files, one group of key values per file, in key order."""
    keys = sorted(r[0] for r in df.select(key).distinct().collect())
    groups = [keys[i::parts] for i in range(parts)]
    paths = []
    for i, group in enumerate(groups):
        path = os.path.join(folder, f"part-{i:03d}")
        df.where(F.col(key).isin(group)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _move_in(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))


def test_sales_ingest_survives_restart(spark, sf001, scratch):
    raw = read_table(spark, sf001, "price_paid")
    areas = read_table(spark, sf001, "areas")
    parts = _land_in_parts(raw, f"{scratch}/staged", "transaction_id", 4)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/detail", f"{scratch}/ck"
    _move_in(parts[:2], landing)
    sales_stream.start_sales_ingest(spark, landing, areas, out, ck, files_per_batch=1).awaitTermination()
    _move_in(parts[2:], landing)
    sales_stream.start_sales_ingest(spark, landing, areas, out, ck, files_per_batch=1).awaitTermination()
    sales_stream.start_sales_ingest(spark, landing, areas, out, ck, files_per_batch=1).awaitTermination()
    _same(sales_stream.read_ingested(spark, out), sales_ops.refresh_sales(raw, areas))


def test_sales_changes_in_file_order_with_restart(spark, sf001, scratch):
    raw = read_table(spark, sf001, "price_paid")
    names = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    landing, state, ck = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ck"
    os.makedirs(landing)
    for i, name in enumerate(names):
        # each landed file's rows arrive together, files in name order, split into two batches
        rows = raw.where(F.col("file_name") == name)
        rows.where(F.xxhash64("transaction_id") % 2 == 0).coalesce(1).write.parquet(f"{scratch}/s/{i}a")
        rows.where(F.xxhash64("transaction_id") % 2 != 0).coalesce(1).write.parquet(f"{scratch}/s/{i}b")
    staged = [f"{scratch}/s/{i}{h}" for i in range(len(names)) for h in "ab"]
    half = len(staged) // 2
    _move_in(staged[:half], landing)
    sales_stream.start_sales_changes(spark, landing, state, ck, files_per_batch=1, fold_every=3).awaitTermination()
    want_half = sales_ops.apply_sales_changes(spark.read.schema(raw.schema).parquet(*staged[:half]))
    _same(sales_stream.read_current_sales(spark, state), want_half)
    sales_stream.compact_sales_changes(spark, state)
    table = read_latest(spark, f"{state}/table", SALES)
    _same(table.where("record_status <> 'D'"), want_half)
    _move_in(staged[half:], landing)
    sales_stream.start_sales_changes(spark, landing, state, ck, files_per_batch=1).awaitTermination()
    _same(sales_stream.read_current_sales(spark, state), sales_ops.apply_sales_changes(raw))


def test_incident_counts_with_late_batches(spark, sf001, scratch):
    incidents = read_table(spark, sf001, "incidents")
    cats = read_table(spark, sf001, "incident_categories")
    areas = read_table(spark, sf001, "areas")
    # later months land first, the oldest months last (late rows)
    parts = _land_in_parts(incidents, f"{scratch}/staged", "request_month", 3)[::-1]
    landing, out, ck = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ck"
    _move_in(parts[:1], landing)
    inc_stream.start_incident_counts(spark, landing, cats, areas, out, ck, files_per_batch=1).awaitTermination()
    _move_in(parts[1:], landing)
    inc_stream.start_incident_counts(spark, landing, cats, areas, out, ck, files_per_batch=1).awaitTermination()
    want = inc_ops.incidents_by_month(inc_ops.refresh_incidents(incidents, cats, areas))
    _same(inc_stream.read_incident_counts(spark, out), want)
