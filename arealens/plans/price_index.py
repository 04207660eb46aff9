"""House price index queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import certificates as cert_ops
from arealens.operators import price_index as ops
from arealens.operators import sales as sales_ops
from arealens.sources import read_table


def refresh_price_index(spark: SparkSession, root: str) -> DataFrame:
    """The rows of each release's chosen local-area sheet, unchanged."""
    return ops.refresh_price_index(read_table(spark, root, "price_index"))


def price_index_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each release's index of every listed area's authority beside the area's own yearly median price."""
    areas = read_table(spark, root, "areas")
    authorities = ops.area_authorities(cert_ops.clean_certificates(read_table(spark, root, "energy_certificates")), areas)
    yearly = sales_ops.yearly_prices(sales_ops.refresh_sales(read_table(spark, root, "price_paid"), areas))
    return ops.price_index_trend(refresh_price_index(spark, root), authorities, yearly)
