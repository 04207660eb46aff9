"""Streaming queries run to completion over the landed tables, for whole-table results.

Each run uses a new folder under the shared root for its stored table and checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.session import fresh_folder
from arealens.sources import read_table, table_glob
from arealens.streaming import incidents as inc_stream
from arealens.streaming import sales as sales_stream


def stream_sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed sale file as a stream into the in-area detail table."""
    work = fresh_folder(spark, "sales-ingest")
    q = sales_stream.start_sales_ingest(
        spark, table_glob(root, "price_paid"), read_table(spark, root, "areas"), f"{work}/detail", f"{work}/_checkpoint"
    )
    q.awaitTermination()
    return sales_stream.read_ingested(spark, f"{work}/detail")


def stream_sales_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply every landed sale file's additions, changes and deletions as a stream to the stored sales table."""
    work = fresh_folder(spark, "sales-changes")
    q = sales_stream.start_sales_changes(spark, table_glob(root, "price_paid"), f"{work}/state", f"{work}/_checkpoint")
    q.awaitTermination()
    sales_stream.compact_sales_changes(spark, f"{work}/state")
    return sales_stream.read_current_sales(spark, f"{work}/state")


def stream_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count incidents per area and month from the landed incidents read as a stream."""
    work = fresh_folder(spark, "incident-counts")
    q = inc_stream.start_incident_counts(
        spark,
        table_glob(root, "incidents"),
        read_table(spark, root, "incident_categories"),
        read_table(spark, root, "areas"),
        f"{work}/counts",
        f"{work}/_checkpoint",
    )
    q.awaitTermination()
    return inc_stream.read_incident_counts(spark, f"{work}/counts")
