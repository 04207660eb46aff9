"""Property sales: cleaning, the in-area filter, price summaries and recent listings.

All operators are ``DataFrame -> DataFrame``. Aggregations run partial-then-final, so a
district holding a large share of all sales is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.functions import (
    lenient_long,
    lenient_timestamp,
    postcode_district,
    postcode_sector,
    property_type_label,
    round_half_even,
    strip_ws,
    year_month,
)
from arealens.operators.medians import value_stats

SALES_COLUMNS = [
    "transaction_id", "price", "date", "postcode", "property_type", "old_new", "duration",
    "paon", "saon", "street", "locality", "town", "district", "county", "ppd_category",
    "record_status", "file_name", "postcode_district", "postcode_sector", "year", "month",
]

RECENT_COLUMNS = [
    "date", "price", "postcode", "property_type", "paon", "street", "town", "postcode_district",
]


def clean_sales(raw: DataFrame) -> DataFrame:
    """Type and clean landed sale records, one row out per row in, nothing dropped.

    price becomes a whole number and date a timestamp (NULL when the text does not parse);
    the postcode is stripped; district, sector, year and ``YYYY-MM`` month are added.
    """
    postcode = strip_ws("postcode")
    date = lenient_timestamp("date")
    year, month = year_month(date)
    return raw.select(
        "transaction_id",
        lenient_long("price").alias("price"),
        date.alias("date"),
        postcode.alias("postcode"),
        "property_type", "old_new", "duration", "paon", "saon", "street", "locality",
        "town", "district", "county", "ppd_category", "record_status", "file_name",
        postcode_district(postcode).alias("postcode_district"),
        postcode_sector(postcode).alias("postcode_sector"),
        year.alias("year"),
        month.alias("month"),
    )


def sales_in_areas(sales: DataFrame, areas: DataFrame) -> DataFrame:
    """Semi-join: keep sales whose district equals an upper-cased listed area code.

    The area list is small and fixed in size, so AQE plans this as a broadcast semi-join
    and the sales side is never shuffled.
    """
    codes = areas.select(F.upper("area_code").alias("postcode_district")).where(
        F.col("postcode_district").isNotNull()
    )
    return sales.join(codes, "postcode_district", "left_semi").select(*SALES_COLUMNS)


def refresh_sales(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Cleaned sale records of the listed areas, exact repeats and every record status kept."""
    return sales_in_areas(clean_sales(raw), areas)


def _price_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Exact interpolated median, mean and count of non-null prices per group."""
    return value_stats(df, keys, "price").select(
        *keys, F.col("median").alias("median_price"), F.col("mean").alias("mean_price"), F.col("n").alias("transactions")
    )


def yearly_prices(sales: DataFrame) -> DataFrame:
    """Median, mean and count of prices per district and year, with change on the prior year.

    ``prev_median`` is the district's median in its previous observed year (gaps skipped);
    ``yoy_change`` is the percentage change at 2 places, NULL for a NULL or zero base.
    """
    stats = _price_stats(
        sales.where(F.col("year").isNotNull() & F.col("postcode_district").isNotNull()),
        ["postcode_district", "year"],
    )
    return price_yoy(stats).select(
        "postcode_district", "year", "median_price", "mean_price", "transactions", "prev_median", "yoy_change"
    )


def price_yoy(stats: DataFrame) -> DataFrame:
    """Add each district's previous observed median and the percentage change from it.

    The window is over one row per (district, year), so a hot district costs one row per
    year here, not one per sale.
    """
    by_year = Window.partitionBy("postcode_district").orderBy("year")
    change = F.try_divide(F.col("median_price") - F.col("prev_median"), F.col("prev_median")) * 100
    return stats.withColumn("prev_median", F.lag("median_price").over(by_year)).withColumn(
        "yoy_change", F.when(F.col("prev_median") != 0, round_half_even(change, 2))
    )


def approx_yearly_prices(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Yearly district prices with an approximate median, for national-scale inputs.

    ``percentile_approx`` keeps a bounded sketch per group instead of every distinct price,
    so a hot district cannot exhaust memory; its rank error is at most n/accuracy.
    Means and counts stay exact.
    """
    return (
        sales.where(F.col("year").isNotNull() & F.col("postcode_district").isNotNull())
        .groupBy("postcode_district", "year")
        .agg(
            F.percentile_approx("price", 0.5, accuracy).cast("double").alias("median_price"),
            F.avg("price").alias("mean_price"),
            F.count("price").alias("transactions"),
        )
    )


def approx_price_deciles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th..90th percentile prices per district, from a bounded sketch."""
    qs = [i / 10 for i in range(1, 10)]
    return (
        sales.where(F.col("price").isNotNull() & F.col("postcode_district").isNotNull())
        .groupBy("postcode_district")
        .agg(
            F.count("price").alias("n"),
            F.percentile_approx("price", qs, accuracy).cast("array<bigint>").alias("deciles"),
        )
    )


def prices_by_type(sales: DataFrame) -> DataFrame:
    """Median, mean and count of prices per district and property type over all years."""
    return _price_stats(
        sales.where(F.col("property_type").isNotNull() & F.col("postcode_district").isNotNull()),
        ["postcode_district", "property_type"],
    )


def sector_yearly_prices(sales: DataFrame) -> DataFrame:
    """Median, mean and count of prices per postcode sector and year."""
    return _price_stats(
        sales.where(F.col("postcode_sector").isNotNull() & F.col("year").isNotNull()),
        ["postcode_sector", "year"],
    )


def homes_in_budget(
    sales: DataFrame, low: int = 500_000, high: int = 900_000, property_types: tuple[str, ...] = ("D", "S", "T")
) -> DataFrame:
    """Per district and year, how many priced sales lie in a budget (ends included) and are of a wanted type."""
    fits = F.col("price").between(low, high) & F.coalesce(F.col("property_type").isin(*property_types), F.lit(False))
    priced = sales.where(F.col("price").isNotNull() & F.col("year").isNotNull() & F.col("postcode_district").isNotNull())
    keys = ["postcode_district", "year"]
    return value_stats(priced.select(*keys, F.when(fits, F.col("price")).alias("fitting")), keys, "fitting").select(
        *keys,
        F.col("n_rows").alias("sales"),
        F.col("n").alias("matches"),
        (F.col("n") / F.col("n_rows")).alias("match_share"),
        F.col("median").alias("median_price"),
    )


def latest_price(yearly: DataFrame) -> DataFrame:
    """Each district's median in its latest year with a non-null median."""
    return (
        yearly.where(F.col("median_price").isNotNull())
        .groupBy("postcode_district")
        .agg(
            F.max("year").alias("latest_year"),
            F.max_by("median_price", "year").alias("median_price"),
        )
    )


def recent_sales(sales: DataFrame, limit: int = 500) -> DataFrame:
    """The newest ``limit`` sales over all areas from the last two sale years, numbered.

    The latest year is a scalar subquery (no driver round trip); the cut is a global top-k
    (``TakeOrderedAndProject``), so only ``limit`` rows per task reach the final merge.
    Ties are broken by transaction id and then every output column.
    """
    dated = sales.where(F.col("date").isNotNull())
    last_year = dated.agg(F.max("year")).scalar()
    order: list[Column] = [F.col("date").desc(), F.col("transaction_id").asc()] + [
        F.col(c).asc_nulls_first() for c in RECENT_COLUMNS if c != "date"
    ]
    top = (
        dated.where(F.col("year") >= last_year - 1)
        .orderBy(*order)
        .limit(limit)
    )
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.select(F.col("position").cast("bigint"), *RECENT_COLUMNS)


def recent_sales_for_area(
    recent: DataFrame, area_code: str | None = None, limit: int = 100
) -> DataFrame:
    """Rows of ``recent_sales`` for one district (or all), in listing order, renumbered."""
    rows = recent if area_code is None else recent.where(F.col("postcode_district") == F.lit(area_code))
    top = rows.orderBy("position").limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy("position")).cast("bigint").alias("position"),
        *RECENT_COLUMNS,
    )


def listing_labels(recent: DataFrame) -> DataFrame:
    """Display labels of the recent sales listing: £-price, date, address and type name."""
    address = F.concat_ws(" ", "paon", "street")
    return recent.select(
        "position",
        F.when(F.col("price").isNotNull(), F.concat(F.lit("£"), F.format_number("price", 0))).alias(
            "price_label"
        ),
        F.date_format("date", "yyyy-MM-dd").alias("date_label"),
        F.when(F.col("paon").isNotNull() | F.col("street").isNotNull(), address).alias("address"),
        property_type_label(F.col("property_type")).alias("type_label"),
    )


# ---------------------------------------------------------------------------------------
# Record changes: additions (A), changes (C) and deletions (D) applied in file order.

def _status_rank() -> Column:
    """D beats C beats A (and any other status)."""
    return F.when(F.col("record_status") == "D", 2).when(F.col("record_status") == "C", 1).otherwise(0)


def file_order(file_name: Column) -> Column:
    """Order of landed sale files: the complete file first, then monthly files by month."""
    month = F.regexp_extract(file_name, r"pp-monthly-(\d{4})-(\d{2})", 0)
    y = F.regexp_extract(file_name, r"pp-monthly-(\d{4})-(\d{2})", 1).try_cast("int")
    m = F.regexp_extract(file_name, r"pp-monthly-(\d{4})-(\d{2})", 2).try_cast("int")
    return F.when(month != "", y * 12 + m).otherwise(F.lit(0))


def decide_changes(cleaned: DataFrame) -> DataFrame:
    """The deciding record per transaction id, deletions kept as tombstones.

    The latest file decides; within one file D beats C beats A; remaining ties go to the
    smallest price and then the smallest other columns as text. The record is its own sort key,
    so the shuffle carries each value once, for at most one partial winner per id and map task.
    The date travels as text because that is how it is compared.
    """
    other = [c for c in SALES_COLUMNS if c not in ("transaction_id", "price", "date")]
    record = F.struct(
        (-file_order(F.col("file_name"))).alias("file_rank"),
        (-_status_rank()).alias("status_rank"),
        "price",
        F.col("date").cast("string").alias("date"),
        *other,
    )
    return (
        cleaned.groupBy("transaction_id")
        .agg(F.min(record).alias("r"))
        .select("transaction_id", "r.*")
        .withColumn("date", F.col("date").cast("timestamp_ntz"))
        .select(*SALES_COLUMNS)
    )


def apply_sales_changes(raw: DataFrame) -> DataFrame:
    """The national sales table after applying every landed file in order."""
    decided = decide_changes(clean_sales(raw))
    return decided.where(F.col("record_status") != "D").select(*SALES_COLUMNS)


def merge_changes(current: DataFrame, incoming_cleaned: DataFrame) -> DataFrame:
    """Merge stored deciders (tombstones included) with newly landed cleaned records.

    Applying the same records twice changes nothing, and applying files one at a time or
    all together gives the same deciders.
    """
    return decide_changes(current.select(*SALES_COLUMNS).unionByName(incoming_cleaned.select(*SALES_COLUMNS)))


# ---------------------------------------------------------------------------------------
# DuckDB statements stating what the sales queries return, over views named as the tables.

REFRESH_SALES_SQL = r"""
WITH typed AS (
  SELECT transaction_id, try_cast(price AS BIGINT) AS price,
         try_cast(date AS TIMESTAMP) AS date,
         regexp_replace(postcode, '^\s+|\s+$', '', 'g') AS postcode,
         property_type, old_new, duration, paon, saon, street, locality, town, district, county,
         ppd_category, record_status, file_name
  FROM price_paid
), cleaned AS (
  SELECT *, nullif(regexp_extract(postcode, '^[A-Z]+[0-9]+'), '') AS postcode_district,
         nullif(regexp_extract(postcode, '^[A-Z]+[0-9]+\s?[0-9]'), '') AS postcode_sector,
         CAST(year(date) AS BIGINT) AS year, strftime(date, '%Y-%m') AS month
  FROM typed
)
SELECT * FROM cleaned
WHERE postcode_district IN (SELECT upper(area_code) FROM areas)
"""

CLEAN_SALES_SQL = REFRESH_SALES_SQL.replace(
    "WHERE postcode_district IN (SELECT upper(area_code) FROM areas)", ""
)

YEARLY_PRICES_SQL = f"""
WITH s AS ({REFRESH_SALES_SQL}),
g AS (
  SELECT postcode_district, year, median(price)::DOUBLE AS median_price,
         avg(price)::DOUBLE AS mean_price, count(price)::BIGINT AS transactions
  FROM s WHERE year IS NOT NULL GROUP BY ALL
), l AS (
  SELECT *, lag(median_price) OVER (PARTITION BY postcode_district ORDER BY year) AS prev_median FROM g
)
SELECT postcode_district, year, median_price, mean_price, transactions, prev_median,
       CASE WHEN prev_median <> 0
            THEN round_even((median_price - prev_median) / prev_median * 100 * 100, 0) / 100 END AS yoy_change
FROM l
"""

PRICES_BY_TYPE_SQL = f"""
WITH s AS ({REFRESH_SALES_SQL})
SELECT postcode_district, property_type, median(price)::DOUBLE AS median_price,
       avg(price)::DOUBLE AS mean_price, count(price)::BIGINT AS transactions
FROM s WHERE property_type IS NOT NULL GROUP BY ALL
"""

SECTOR_YEARLY_PRICES_SQL = f"""
WITH s AS ({REFRESH_SALES_SQL})
SELECT postcode_sector, year, median(price)::DOUBLE AS median_price,
       avg(price)::DOUBLE AS mean_price, count(price)::BIGINT AS transactions
FROM s WHERE postcode_sector IS NOT NULL AND year IS NOT NULL GROUP BY ALL
"""

LATEST_PRICE_SQL = f"""
WITH y AS ({YEARLY_PRICES_SQL})
SELECT postcode_district, max(year) AS latest_year, arg_max(median_price, year) AS median_price
FROM y WHERE median_price IS NOT NULL GROUP BY ALL
"""

RECENT_SALES_SQL = f"""
WITH s AS ({REFRESH_SALES_SQL}),
d AS (SELECT * FROM s WHERE date IS NOT NULL),
k AS (SELECT * FROM d WHERE year >= (SELECT max(year) FROM d) - 1),
n AS (
  SELECT row_number() OVER (ORDER BY date DESC, transaction_id ASC, price ASC NULLS FIRST,
           postcode ASC NULLS FIRST, property_type ASC NULLS FIRST, paon ASC NULLS FIRST,
           street ASC NULLS FIRST, town ASC NULLS FIRST, postcode_district ASC NULLS FIRST)::BIGINT AS position,
         date, price, postcode, property_type, paon, street, town, postcode_district
  FROM k
)
SELECT * FROM n WHERE position <= 500
"""

RECENT_SALES_FOR_AREA_SQL = f"""
WITH r AS ({RECENT_SALES_SQL})
SELECT * FROM r WHERE position <= 100
"""

LISTING_LABELS_SQL = f"""
WITH r AS ({RECENT_SALES_SQL})
SELECT position,
       CASE WHEN price IS NOT NULL THEN '£' || format('{{:,}}', price) END AS price_label,
       strftime(date, '%Y-%m-%d') AS date_label,
       CASE WHEN paon IS NULL AND street IS NULL THEN NULL ELSE concat_ws(' ', paon, street) END AS address,
       CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached'
            WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other'
            ELSE property_type END AS type_label
FROM r
"""

HOMES_IN_BUDGET_SQL = f"""
WITH s AS ({REFRESH_SALES_SQL}),
f AS (SELECT *, price BETWEEN 500000 AND 900000 AND coalesce(property_type IN ('D', 'S', 'T'), false) AS fits
      FROM s WHERE price IS NOT NULL AND year IS NOT NULL)
SELECT postcode_district, year, count(*)::BIGINT AS sales, count(*) FILTER (fits)::BIGINT AS matches,
       count(*) FILTER (fits) / count(*) AS match_share, median(price) FILTER (fits)::DOUBLE AS median_price
FROM f GROUP BY ALL
"""

APPLY_SALES_CHANGES_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL}),
o AS (
  SELECT *,
         CASE WHEN regexp_matches(file_name, 'pp-monthly-[0-9]{{4}}-[0-9]{{2}}')
              THEN CAST(regexp_extract(file_name, 'pp-monthly-([0-9]{{4}})-([0-9]{{2}})', 1) AS INT) * 12
                 + CAST(regexp_extract(file_name, 'pp-monthly-([0-9]{{4}})-([0-9]{{2}})', 2) AS INT)
              ELSE 0 END AS f_ord,
         CASE record_status WHEN 'D' THEN 2 WHEN 'C' THEN 1 ELSE 0 END AS s_rank
  FROM c
), r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY f_ord DESC, s_rank DESC,
            price ASC,
            CAST(date AS VARCHAR) NULLS FIRST,
            postcode NULLS FIRST,
            property_type NULLS FIRST,
            old_new NULLS FIRST,
            duration NULLS FIRST,
            paon NULLS FIRST,
            saon NULLS FIRST,
            street NULLS FIRST,
            locality NULLS FIRST,
            town NULLS FIRST,
            district NULLS FIRST,
            county NULLS FIRST,
            ppd_category NULLS FIRST,
            record_status NULLS FIRST,
            file_name NULLS FIRST,
            postcode_district NULLS FIRST,
            postcode_sector NULLS FIRST,
            CAST(year AS VARCHAR) NULLS FIRST,
            month NULLS FIRST) AS rn
  FROM o
)
SELECT transaction_id, price, date, postcode, property_type, old_new, duration, paon, saon, street,
       locality, town, district, county, ppd_category, record_status, file_name, postcode_district,
       postcode_sector, year, month
FROM r WHERE rn = 1 AND record_status <> 'D'
"""
