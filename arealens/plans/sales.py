"""Sales queries over the landed ``price_paid`` and ``areas`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import sales as ops
from arealens.sources import read_table


def _refreshed(spark: SparkSession, root: str) -> DataFrame:
    return ops.refresh_sales(read_table(spark, root, "price_paid"), read_table(spark, root, "areas"))


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every landed sale record typed and cleaned, nationally, without an area filter."""
    return ops.clean_sales(read_table(spark, root, "price_paid"))


def refresh_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sale records of the listed areas (the sales detail table)."""
    return _refreshed(spark, root)


def yearly_prices(spark: SparkSession, root: str) -> DataFrame:
    """Median, mean and count of prices per district and year, with year-on-year change."""
    return ops.yearly_prices(_refreshed(spark, root))


def approx_yearly_prices(spark: SparkSession, root: str) -> DataFrame:
    """Yearly district prices with a sketch-based median for national-scale inputs."""
    return ops.approx_yearly_prices(_refreshed(spark, root))


def approx_price_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price deciles per district."""
    return ops.approx_price_deciles(_refreshed(spark, root))


def prices_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Median, mean and count of prices per district and property type."""
    return ops.prices_by_type(_refreshed(spark, root))


def sector_yearly_prices(spark: SparkSession, root: str) -> DataFrame:
    """Median, mean and count of prices per postcode sector and year."""
    return ops.sector_yearly_prices(_refreshed(spark, root))


def latest_price(spark: SparkSession, root: str) -> DataFrame:
    """Each district's latest non-null yearly median price."""
    return ops.latest_price(ops.yearly_prices(_refreshed(spark, root)))


def recent_sales(spark: SparkSession, root: str, limit: int = 500) -> DataFrame:
    """The newest sales over all listed areas from the last two sale years."""
    return ops.recent_sales(_refreshed(spark, root), limit)


def recent_sales_for_area(
    spark: SparkSession, root: str, area_code: str | None = None, limit: int = 100
) -> DataFrame:
    """The newest stored recent sales of one area, or of all areas."""
    return ops.recent_sales_for_area(recent_sales(spark, root), area_code, limit)


def listing_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display labels for the recent sales listing."""
    return ops.listing_labels(recent_sales(spark, root))


def homes_in_budget(spark: SparkSession, root: str) -> DataFrame:
    """How many sales fit a buyer's budget and wanted property types, per area and year."""
    return ops.homes_in_budget(_refreshed(spark, root))
