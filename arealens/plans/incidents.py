"""Police incident queries over ``incidents``, ``incident_categories`` and ``areas``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import incidents as ops
from arealens.sources import read_table


def refresh_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Flat, labelled incident rows (the incident detail table)."""
    return ops.refresh_incidents(
        read_table(spark, root, "incidents"),
        read_table(spark, root, "incident_categories"),
        read_table(spark, root, "areas"),
    )


def incidents_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per area and category with the category label."""
    return ops.incidents_by_category(refresh_incidents(spark, root))


def incidents_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per area and month."""
    return ops.incidents_by_month(refresh_incidents(spark, root))


def incident_totals(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per area, the figure behind the safety score."""
    return ops.incident_totals(refresh_incidents(spark, root))


def ordered_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Incident categories per area in display order, with their position."""
    return ops.ordered_summaries(ops.incidents_by_category(refresh_incidents(spark, root)))


def incidents_for_areas(
    spark: SparkSession,
    root: str,
    radius_km: float,
    as_of: dt.date | str,
    mode: str = "calendar",
) -> DataFrame:
    """Incidents tied to listed areas by distance and to the twelve months before ``as_of``."""
    return ops.incidents_for_areas(
        read_table(spark, root, "incidents"), read_table(spark, root, "areas"), radius_km, as_of, mode
    )
