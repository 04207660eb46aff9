"""Amenity queries over the landed map elements (``pois``) and ``areas``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import amenities as ops
from arealens.sources import read_table


def classify_pois(spark: SparkSession, root: str) -> DataFrame:
    """Every map element classified into the amenity categories (multi-label)."""
    return ops.classify_pois(read_table(spark, root, "pois"))


def pois_in_area_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Listed areas paired with the map elements inside their 3 km boxes."""
    return ops.pois_in_area_boxes(read_table(spark, root, "pois"), read_table(spark, root, "areas"))


def refresh_amenities(spark: SparkSession, root: str) -> DataFrame:
    """Each element and category once, in the first listed area whose box holds it."""
    return ops.refresh_amenities(read_table(spark, root, "pois"), read_table(spark, root, "areas"))


def amenity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Amenities per area and category."""
    return ops.amenity_counts(refresh_amenities(spark, root))


def amenity_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per area with a count column per category."""
    return ops.amenity_pivot(amenity_counts(spark, root))


def total_amenities(spark: SparkSession, root: str) -> DataFrame:
    """Total amenities and parks per area."""
    return ops.total_amenities(amenity_counts(spark, root))


def amenity_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per area and category: title, count, first ten labels and how many more."""
    return ops.amenity_digest(refresh_amenities(spark, root))
