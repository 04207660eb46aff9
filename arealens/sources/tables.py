"""Scans of the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from arealens.schemas import INPUTS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the declared schema of ``name``.

    Column pruning and filters reach the Parquet scan; no schema inference pass is made.
    """
    schema = INPUTS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Scan a stored table; a path that does not exist reads as an empty typed table.

    Only a missing path is forgiven: any other error (corrupt file, wrong schema) propagates.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def table_glob(root: str, name: str) -> str:
    """A glob matching exactly the landed table's file or folder.

    A streaming file source must be given a folder or a glob, never a single file path;
    this glob lets a table landed as one file be read as a stream too.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """UNION ALL of landed batches (pages, areas, months), aligned by column name.

    A column missing from a batch reads as NULL there.
    """
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
