"""Streaming sales: ingest cleaned in-area records, and apply record changes continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.operators import sales as ops
from arealens.schemas import PRICE_PAID, SALES
from arealens.streaming.versions import list_versions, version_path, write_version


def _landed_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(PRICE_PAID)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_sales_ingest(
    spark: SparkSession,
    source: str,
    areas: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start appending cleaned in-area sale records from landed files to ``out``.

    The Parquet file sink commits each batch in its metadata log together with the
    checkpoint, so a restart neither loses nor repeats a batch; exact repeated records
    stay repeats. The area list is a static side of a stream-static semi-join.
    """
    cleaned = ops.refresh_sales(_landed_stream(spark, source, files_per_batch), areas)
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The stored detail table, as committed by the file sink."""
    return spark.read.schema(SALES).parquet(out)


def start_sales_changes(
    spark: SparkSession,
    source: str,
    state: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    fold_every: int = 8,
):
    """Start applying landed sale records' changes to the stored sales table, batch by batch.

    Each batch is reduced to one deciding record per transaction id (deletions kept as
    tombstones, so a record arriving later in the same file still loses to a deletion) and
    appended to a change log as the partition of its batch id. After every ``fold_every`` batches the
    log is folded into the table, so most batches cost work in proportion to their own size and readers
    never merge more than that many. A replayed batch rewrites its own partition with the same rows.
    """

    def record_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(ops.decide_changes(ops.clean_sales(batch)), f"{state}/log", batch_id)
        if len(_unfolded(spark, state)[1]) >= fold_every:
            compact_sales_changes(spark, state)

    writer = (
        _landed_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(record_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _unfolded(spark: SparkSession, state: str) -> tuple[int | None, list[int]]:
    """The last batch folded into the table, and the later ones, which only the log holds."""
    folded = max(list_versions(spark, f"{state}/table"), default=None)
    return folded, [b for b in list_versions(spark, f"{state}/log") if folded is None or b > folded]


def _deciders(spark: SparkSession, state: str) -> DataFrame:
    """Deciding records, tombstones included, of the table and of every later batch, in one scan."""
    folded, batches = _unfolded(spark, state)
    paths = [version_path(f"{state}/log", b) for b in batches]
    if folded is not None:
        paths.append(version_path(f"{state}/table", folded))
    if not paths:
        return spark.createDataFrame([], SALES)
    rows = spark.read.schema(SALES).parquet(*paths)
    return ops.decide_changes(rows) if len(paths) > 1 else rows


def compact_sales_changes(spark: SparkSession, state: str) -> None:
    """Fold the change log into the stored table.

    Earlier tables and log partitions are left in place for the operator's retention policy.
    """
    _, batches = _unfolded(spark, state)
    if batches:
        write_version(_deciders(spark, state), f"{state}/table", batches[-1])


def read_current_sales(spark: SparkSession, state: str) -> DataFrame:
    """The national sales table: every surviving transaction's deciding record."""
    return _deciders(spark, state).where(F.col("record_status") != "D").select(*ops.SALES_COLUMNS)
