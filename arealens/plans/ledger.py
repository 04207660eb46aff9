"""The stored national sales table, kept current by applying landed change files once each.

A version of the table is a folder of deciding records, deletions included, and beside it the list of
files applied so far. The list is written first and counts only once its table is complete, so a crash
between the two leaves the version before in force, table and list alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.operators import sales as ops
from arealens.schemas import SALES
from arealens.session import fresh_folder
from arealens.sources import read_table
from arealens.streaming.versions import list_versions, read_latest, version_path, write_version

FILES = "file_name string"


def applied_files(spark: SparkSession, stored: str) -> set[str]:
    """Names of the files that the newest complete table holds."""
    versions = list_versions(spark, f"{stored}/sales")
    if not versions:
        return set()
    return {r.file_name for r in spark.read.schema(FILES).parquet(version_path(f"{stored}/files", versions[-1])).collect()}


def current_sales(spark: SparkSession, stored: str) -> DataFrame:
    """The stored sales: the deciding record of every transaction that isn't deleted."""
    return read_latest(spark, f"{stored}/sales", SALES).where("record_status <> 'D'")


def apply_files(landed: DataFrame, stored: str) -> DataFrame:
    """Apply the files of ``landed`` that were not applied before, and return the current sales.

    Files may come one at a time, all at once or late: their order is that of their names. A run
    without new files writes nothing. Only file names, one per published file, reach the driver; they
    let the scan skip rows of files already applied.
    """
    spark = landed.sparkSession
    done = applied_files(spark, stored)
    new = sorted({r.file_name for r in landed.select("file_name").distinct().collect()} - done)
    if new:
        records = ops.clean_sales(landed.where(F.col("file_name").isin(new)))
        before = read_latest(spark, f"{stored}/sales", SALES)
        version = max(list_versions(spark, f"{stored}/sales"), default=-1) + 1
        write_version(spark.createDataFrame([(name,) for name in sorted(done.union(new))], FILES), f"{stored}/files", version)
        write_version(ops.merge_changes(before, records), f"{stored}/sales", version)
    return current_sales(spark, stored)


def apply_sales_changes(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Bring the sales table stored in ``stored`` (a new one by default) up to date with all landed files."""
    return apply_files(read_table(spark, root, "price_paid"), stored or fresh_folder(spark, "sales-table"))
