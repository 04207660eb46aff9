"""Transport queries over ``stations``, ``journeys`` and ``areas``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import transport as ops
from arealens.sources import read_table


def rail_stations(spark: SparkSession, root: str) -> DataFrame:
    """One row per rail or metro station with readable modes and lines."""
    return ops.rail_stations(read_table(spark, root, "stations"))


def refresh_transport(spark: SparkSession, root: str) -> DataFrame:
    """Stations within 5 km of each listed area, with the rounded distance."""
    return ops.refresh_transport(read_table(spark, root, "stations"), read_table(spark, root, "areas"))


def nearest_stations(spark: SparkSession, root: str) -> DataFrame:
    """The five closest stations of each area."""
    return ops.nearest_stations(refresh_transport(spark, root))


def station_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stations within 1, 2 and 5 km of each listed area."""
    return ops.station_band_counts(refresh_transport(spark, root), read_table(spark, root, "areas"))


def journey_stats(spark: SparkSession, root: str) -> DataFrame:
    """Shortest and mean journey minutes from each area's nearest station per destination."""
    return ops.journey_stats(refresh_transport(spark, root), read_table(spark, root, "journeys"))


def mean_commute(spark: SparkSession, root: str) -> DataFrame:
    """Mean journey minutes per area over all destinations."""
    return ops.mean_commute(journey_stats(spark, root))
