"""Energy certificate queries over the landed ``energy_certificates`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import certificates as ops
from arealens.operators import sales as sales_ops
from arealens.sources import read_table


def refresh_certificates(spark: SparkSession, root: str) -> DataFrame:
    """Certificate rows with the used fields typed and the postcode district added."""
    return ops.clean_certificates(read_table(spark, root, "energy_certificates"))


def floor_area_stats(spark: SparkSession, root: str) -> DataFrame:
    """Median and mean floor area per district."""
    return ops.floor_area_stats(refresh_certificates(spark, root))


def energy_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Certificates per district and current energy rating."""
    return ops.energy_rating_counts(refresh_certificates(spark, root))


def price_per_square_metre(spark: SparkSession, root: str) -> DataFrame:
    """Sale price per m² of floor area by district, sales matched to certificates by address."""
    sales = sales_ops.refresh_sales(read_table(spark, root, "price_paid"), read_table(spark, root, "areas"))
    return ops.price_per_square_metre(sales, refresh_certificates(spark, root))
