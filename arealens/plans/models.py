"""Learned estimates over the landed sales and certificates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import certificates as cert_ops
from arealens.operators import models as ops
from arealens.operators import sales as sales_ops
from arealens.sources import read_table


def predict_sale_price(spark: SparkSession, root: str) -> DataFrame:
    """Predicted prices of the latest year's sales from a model of earlier sales."""
    sales = sales_ops.refresh_sales(read_table(spark, root, "price_paid"), read_table(spark, root, "areas"))
    return ops.predict_sale_price(sales)


def predict_energy_rating(spark: SparkSession, root: str) -> DataFrame:
    """Predicted current energy ratings of the latest certificates from earlier ones."""
    certs = cert_ops.clean_certificates(read_table(spark, root, "energy_certificates"), keep_key=True)
    return ops.predict_energy_rating(certs)
