"""Intermediate tables and size checks shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor reaches: the checkpoint folder, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and go on from the written copy.

    The lineage ends there: an executor lost later costs a read, not the work before it.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(side: DataFrame, values: Column | None = None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcast if counted to have at most ``limit`` rows and array values.

    Meant for narrow tables of numbers, so the count bounds the bytes; ``values`` is the number of
    array values in a row. A larger table is returned unmarked, and the join shuffles.
    """
    size = side.agg(F.sum(F.lit(1) if values is None else 1 + values)).first()[0] or 0
    return F.broadcast(side) if size <= limit else side


def whole_rows(documents: DataFrame, text_col: str) -> DataFrame:
    """All columns as ``row``, for a step in Python that reads ``text_of`` each batch.

    A string column travels once, inside ``row``; any other kind also as ``text``, cast to a string.
    """
    row = F.struct("*").alias("row")
    if documents.dtypes.count((text_col, "string")) == 1:
        return documents.select(row)
    return documents.select(row, F.col(text_col).cast("string").alias("text"))


def row_hash(columns: list[Column], table: DataFrame) -> Column:
    """A hash of ``columns`` of ``table``. Maps, which Spark can't hash, count by their JSON text."""
    kinds = table.select(*columns).dtypes
    return F.xxhash64(*[F.to_json(F.struct(c)) if "map<" in kind else c for c, (_, kind) in zip(columns, kinds, strict=True)])
