"""Noise queries over ``noise_levels`` and ``areas``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import noise as ops
from arealens.sources import read_table


def refresh_noise(spark: SparkSession, root: str) -> DataFrame:
    """Noise measures of the listed areas with the road threshold flag."""
    return ops.refresh_noise(read_table(spark, root, "noise_levels"), read_table(spark, root, "areas"))


def noise_flags(spark: SparkSession, root: str) -> DataFrame:
    """Road, rail and air noise flags per listed area."""
    return ops.noise_flags(refresh_noise(spark, root))
