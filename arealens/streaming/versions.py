"""Stored tables written one version per micro-batch.

A micro-batch writes its result to ``<folder>/version=<batch id>``; a replayed batch
overwrites the same version with the same rows, so replays change nothing. A version
counts once Spark's commit marker is in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def list_versions(spark: SparkSession, folder: str) -> list[int]:
    """Version numbers written under ``folder`` (empty when it does not exist yet)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def version_path(folder: str, version: int) -> str:
    return f"{folder}/version={version}"


def read_latest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The newest complete version, or an empty table of ``schema`` when none exists."""
    versions = list_versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(folder, versions[-1]))


def write_version(df: DataFrame, folder: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(folder, version))
