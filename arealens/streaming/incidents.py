"""Streaming incident counts per area and month, late rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import incidents as ops
from arealens.schemas import INCIDENTS
from arealens.streaming.versions import read_latest, write_version

COUNTS_SCHEMA = "area_code string, area_name string, month string, count bigint"


def start_incident_counts(
    spark: SparkSession,
    source: str,
    categories: DataFrame,
    areas: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start counting incidents per (area, month) as batches land.

    Months are text keys, not event time, and no row may be dropped for arriving late, so
    there is no watermark: the state holds one count per (area, month), a table bounded by
    the areas times the months covered. Each batch writes the complete counts as a new
    version; the state store in the checkpoint carries the counts across restarts.
    """
    reader = spark.readStream.schema(INCIDENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = ops.incidents_by_month(ops.refresh_incidents(reader.parquet(source), categories, areas))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out, batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_incident_counts(spark: SparkSession, out: str) -> DataFrame:
    """The newest stored counts."""
    return read_latest(spark, out, COUNTS_SCHEMA)
