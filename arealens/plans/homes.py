"""Queries over homes: the register of homes, repeat-sales price growth, and current values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import certificates as cert_ops
from arealens.operators import homes as ops
from arealens.operators import sales as sales_ops
from arealens.plans.refresh import write_table
from arealens.session import fresh_folder, materialise
from arealens.sources import read_table


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return sales_ops.apply_sales_changes(read_table(spark, root, "price_paid"))


def home_register(spark: SparkSession, root: str) -> DataFrame:
    """Every home with its latest sale and energy certificate."""
    certificates = cert_ops.clean_certificates(read_table(spark, root, "energy_certificates"), keep_key=True)
    return ops.home_register(_sales(spark, root), certificates)


def repeat_sales_index(spark: SparkSession, root: str) -> DataFrame:
    """Price growth per county from homes sold more than once."""
    return ops.repeat_sales_index(_sales(spark, root))


def home_values(spark: SparkSession, root: str) -> DataFrame:
    """The current value of every home ever sold, by its county's repeat-sales index.

    Index and values both need all sales, so the merged sales are stored once with the columns they use.
    """
    sales = write_table(_sales(spark, root).select(*ops.SALE_COLUMNS), fresh_folder(spark, "home-values"), "sales")
    return ops.home_values(sales, materialise(ops.repeat_sales_index(sales)))
