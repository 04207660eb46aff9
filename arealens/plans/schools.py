"""School queries over ``school_register``, ``inspections`` and ``areas``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import schools as ops
from arealens.sources import read_table


def latest_inspection_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each school's grade label from the newest inspection release."""
    return ops.latest_inspection_ratings(read_table(spark, root, "inspections"))


def refresh_schools(spark: SparkSession, root: str) -> DataFrame:
    """Open schools of the usual phases in or near listed areas, with their latest ratings."""
    return ops.refresh_schools(
        read_table(spark, root, "school_register"),
        latest_inspection_ratings(spark, root),
        read_table(spark, root, "areas"),
    )


def school_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Schools per district and rating."""
    return ops.school_rating_counts(refresh_schools(spark, root))


def school_phase_counts(spark: SparkSession, root: str) -> DataFrame:
    """Schools per district and phase."""
    return ops.school_phase_counts(refresh_schools(spark, root))


def school_area_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating points and school counts per district."""
    return ops.school_area_stats(refresh_schools(spark, root))
