"""Homes known from sales and energy certificates, price growth from their repeated sales, and current values.

A home is a postcode and an address, written alike whichever source they come from.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.functions import normalise_address, normalise_postcode
from arealens.operators.certificates import REFRESH_CERTIFICATES_SQL
from arealens.operators.sales import APPLY_SALES_CHANGES_SQL

# The solver below travels to the executors by value, so only the driver needs the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOME = ["home_postcode", "home_address"]

# What the index and the values of homes need of a sale.
SALE_COLUMNS = ["transaction_id", "date", "year", "price", "county", "postcode", "saon", "paon", "street"]


def _homes(rows: DataFrame, address: Column) -> DataFrame:
    """Add the home of each row; rows without a postcode or address are left out."""
    homes = rows.withColumns({"home_postcode": normalise_postcode("postcode"), "home_address": normalise_address(address)})
    return homes.where(F.col("home_postcode").isNotNull() & F.col("home_address").isNotNull())


def sold_homes(sales: DataFrame) -> DataFrame:
    """Sales with the home sold: "saon, paon street", without the first part where there is none."""
    street = F.concat("paon", F.lit(" "), "street")
    return _homes(sales, F.concat(F.coalesce(F.concat("saon", F.lit(", ")), F.lit("")), street))


def home_register(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """One row per home with a sale or a certificate: its latest price, energy rating and floor area.

    Both sources are reduced in one aggregate over their union, so a home known from one only needs no
    outer join, and repeated certificates (by ``lmk_key``) count once. The latest sale has the latest date,
    then the largest transaction id; certificates likewise by lodgement date and key. Each record starts
    with what it is chosen by, so the shuffle needs no sort key beside it.
    """
    sold = sold_homes(sales).select(
        *HOME,
        F.struct("date", "transaction_id", "price").alias("sale"),
    )
    certified = _homes(certificates.dropDuplicates(["lmk_key"]), F.col("address1")).select(
        *HOME,
        F.struct("lodgement_date", "lmk_key", "current_energy_rating", "total_floor_area").alias("certificate"),
    )
    return (
        sold.unionByName(certified, allowMissingColumns=True)
        .groupBy(*HOME)
        .agg(
            F.count("sale").alias("sales"),
            F.max("sale").alias("sale"),
            F.count("certificate").alias("certificates"),
            F.max("certificate").alias("certificate"),
        )
        .select(
            *HOME,
            "sales",
            F.col("sale.date").alias("last_sale"),
            F.col("sale.price").alias("last_price"),
            "certificates",
            F.col("certificate.current_energy_rating").alias("energy_rating"),
            F.col("certificate.total_floor_area").alias("floor_area"),
        )
    )


def _priced(sales: DataFrame) -> DataFrame:
    return sold_homes(sales.where(F.col("date").isNotNull() & (F.col("price") > 0)))


def _county_index(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares yearly levels of one county from its pairs, summed by their two years.

    Years that no chain of pairs links to the earliest one have no level.
    """
    years = np.unique(pairs[["before", "after"]])
    first, last = np.searchsorted(years, pairs["before"]), np.searchsorted(years, pairs["after"])
    counts, growth = pairs["pairs"].to_numpy(float), pairs["growth"].to_numpy(float)
    links, pull = np.zeros((len(years), len(years))), np.zeros(len(years))
    np.add.at(links, (first, last), counts)
    links += links.T
    np.add.at(pull, last, growth)
    np.add.at(pull, first, -growth)
    linked = np.arange(len(years)) == 0
    while (more := linked | links[linked].any(axis=0)).sum() > linked.sum():
        linked = more
    free = np.flatnonzero(linked)[1:]
    level = np.zeros(len(years))
    level[free] = np.linalg.solve((np.diag(links.sum(axis=1)) - links)[np.ix_(free, free)], pull[free])
    found = pd.DataFrame({"year": years, "price_index": 100 * np.exp(level), "pairs": links.sum(axis=1).astype(int)})
    found.insert(0, "county", pairs["county"].iloc[0])
    return found[linked]


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Yearly price index per county (first year 100) from homes sold more than once.

    Successive sales of a home in different years form a pair, which belongs to the later one's county. The
    index fits the pairs' price ratios best by least squares of their logarithms, so a changing mix of homes
    doesn't move it. Pairs are summed per county and two years before they are solved: a few numbers per
    county, however many sales there are.
    """
    line = Window.partitionBy(*HOME).orderBy("date", "transaction_id")
    pairs = (
        _priced(sales)
        .select("county", *HOME, "date", "transaction_id", F.col("year").alias("after"), "price")
        .withColumns({"before": F.lag("after").over(line), "paid": F.lag("price").over(line)})
        .where(F.col("before") != F.col("after"))
        .groupBy("county", "before", "after")
        .agg(F.count("*").alias("pairs"), F.sum(F.log("price") - F.log("paid")).alias("growth"))
    )
    return pairs.groupBy("county").applyInPandas(_county_index, "county string, year long, price_index double, pairs long")


def home_values(sales: DataFrame, index: DataFrame) -> DataFrame:
    """What every home ever sold would cost in its county's latest index year.

    The last price grows as the county's index did since the year of that sale. Without an index for
    either year the value is NULL.
    """
    last = (
        _priced(sales)
        .groupBy(*HOME)
        .agg(F.max(F.struct("date", "transaction_id", "county", "price", "year")).alias("sale"))
        .select(*HOME, "sale.*")
    )
    latest = index.groupBy("county").agg(F.max("year").alias("value_year"), F.max_by("price_index", "year").alias("now"))
    then = index.select("county", "year", F.col("price_index").alias("then"))
    return last.join(latest, "county", "left").join(then, ["county", "year"], "left").select(
        *HOME,
        "county",
        F.col("date").alias("last_sale"),
        F.col("price").alias("last_price"),
        "value_year",
        F.when(F.col("year") == F.col("value_year"), F.col("price").cast("double"))
        .otherwise(F.col("price") * F.col("now") / F.col("then"))
        .alias("current_value"),
    )


HOME_REGISTER_SQL = f"""
WITH s AS ({APPLY_SALES_CHANGES_SQL}),
sold AS (
  SELECT upper(regexp_replace(postcode, '\\s+', '', 'g')) AS home_postcode,
         regexp_replace(trim(regexp_replace(upper(coalesce(saon || ', ', '') || paon || ' ' || street), '\\s+', ' ', 'g')), '\\s+', ' ', 'g') AS home_address,
         transaction_id, date, price
  FROM s WHERE postcode IS NOT NULL AND paon IS NOT NULL AND street IS NOT NULL
),
sale AS (
  SELECT home_postcode, home_address, count(*)::BIGINT AS sales,
         first(date ORDER BY date DESC NULLS LAST, transaction_id DESC) AS last_sale,
         first(price ORDER BY date DESC NULLS LAST, transaction_id DESC) AS last_price
  FROM sold GROUP BY ALL
),
c AS (SELECT any_value(postcode) AS postcode, any_value(address1) AS address1, lmk_key,
             first(current_energy_rating) AS rating, first(try_cast(total_floor_area AS DOUBLE)) AS area,
             any_value(try_cast(lodgement_date AS TIMESTAMP)) AS lodged
      FROM energy_certificates GROUP BY lmk_key),
certificate AS (
  SELECT upper(regexp_replace(postcode, '\\s+', '', 'g')) AS home_postcode,
         trim(regexp_replace(upper(address1), '\\s+', ' ', 'g')) AS home_address, count(*)::BIGINT AS certificates,
         first(rating ORDER BY lodged DESC NULLS LAST, lmk_key DESC) AS energy_rating,
         first(area ORDER BY lodged DESC NULLS LAST, lmk_key DESC) AS floor_area
  FROM c WHERE postcode IS NOT NULL AND address1 IS NOT NULL GROUP BY ALL
)
SELECT home_postcode, home_address, coalesce(sales, 0) AS sales, last_sale, last_price,
       coalesce(certificates, 0) AS certificates, energy_rating, floor_area
FROM sale FULL JOIN certificate USING (home_postcode, home_address)
"""
