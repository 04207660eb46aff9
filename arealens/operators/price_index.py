"""House price index: choose each release's local-area sheet and keep its rows unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.functions import lenient_double
from arealens.operators.certificates import REFRESH_CERTIFICATES_SQL
from arealens.operators.sales import YEARLY_PRICES_SQL

# Substrings of a lower-cased sheet name that mark the local-area sheet.
LOCAL_SHEET_MARKERS = ["local", "table_2"]
# A fallback sheet must have more rows than this.
MIN_FALLBACK_ROWS = 10


def choose_sheets(index_rows: DataFrame) -> DataFrame:
    """The chosen (release, sheet) of every release that has one.

    Per release, in sheet order: the first sheet whose name marks it as local, else the first
    with more than ten rows. Sheet sizes are counted with one aggregate, and the choice is a
    ``min_by`` over a (priority, position) key, so many releases are handled in one pass.
    """
    low = F.lower(F.col("sheet"))
    local = F.lit(False)
    for m in LOCAL_SHEET_MARKERS:
        local = local | low.contains(m)
    sheets = index_rows.groupBy("release", "sheet", "sheet_ord").agg(F.count("*").alias("n_rows"))
    priority = F.when(local, 0).when(F.col("n_rows") > MIN_FALLBACK_ROWS, 1)
    return (
        sheets.withColumn("_priority", priority)
        .where(F.col("_priority").isNotNull())
        .groupBy("release")
        .agg(F.min_by(F.struct("sheet", "sheet_ord"), F.struct("_priority", "sheet_ord")).alias("_chosen"))
        .select("release", "_chosen.sheet", "_chosen.sheet_ord")
    )


def refresh_price_index(index_rows: DataFrame) -> DataFrame:
    """Every row of every chosen sheet, unchanged, header lines included."""
    chosen = choose_sheets(index_rows)
    return index_rows.join(chosen, ["release", "sheet", "sheet_ord"], "left_semi").select(
        "release", "sheet", "sheet_ord", "row_ord", "c1", "c2", "c3", "c4", "c5", "c6"
    )


def area_authorities(certificates: DataFrame, areas: DataFrame) -> DataFrame:
    """Each listed area's local authority: the one most of its energy certificates name, ties to the smaller code."""
    named = certificates.where(F.col("local_authority") != "").groupBy("postcode_district", "local_authority").count()
    most = named.groupBy(F.col("postcode_district").alias("area_code")).agg(
        F.min_by("local_authority", F.struct(-F.col("count"), F.col("local_authority"))).alias("local_authority")
    )
    return areas.select("area_code").join(most, "area_code")


def price_index_trend(index_rows: DataFrame, authorities: DataFrame, yearly_prices: DataFrame) -> DataFrame:
    """The official index of each area's authority, release by release, beside the area's own yearly median.

    ``index_rows`` are those of the chosen sheets; the first of a release is its header. Cells that don't parse are NULL.
    """
    header = index_rows.groupBy("release").agg(F.min("row_ord").alias("header_ord"))
    typed = index_rows.join(header, "release").where(F.col("row_ord") > F.col("header_ord")).select(
        "release", "row_ord",
        F.col("c1").alias("local_authority"),
        F.col("c2").alias("authority_name"),
        F.when(F.col("c3").rlike(r"^\d{4}-\d{2}$"), F.concat("c3", F.lit("-01")).try_cast("date")).alias("period"),
        lenient_double("c4").alias("average_price"),
        lenient_double("c5").alias("price_index"),
        lenient_double("c6").alias("annual_change"),
    )
    medians = yearly_prices.select(F.col("postcode_district").alias("area_code"), "year", "median_price", "yoy_change")
    return (
        typed.join(authorities, "local_authority")
        .withColumn("year", F.year("period").cast("bigint"))
        .join(medians, ["area_code", "year"], "left")
        .select(
            "release", "row_ord", "area_code", "local_authority", "authority_name", "period", "average_price",
            "price_index", "annual_change", "median_price", "yoy_change",
        )
    )


REFRESH_PRICE_INDEX_SQL = """
WITH s AS (
  SELECT release, sheet, sheet_ord, count(*) AS n_rows FROM price_index GROUP BY ALL
), p AS (
  SELECT *, CASE WHEN contains(lower(sheet), 'local') OR contains(lower(sheet), 'table_2') THEN 0
                 WHEN n_rows > 10 THEN 1 END AS priority
  FROM s
), c AS (
  SELECT release, arg_min(sheet_ord, (priority, sheet_ord)) AS sheet_ord
  FROM p WHERE priority IS NOT NULL GROUP BY release
)
SELECT i.release, i.sheet, i.sheet_ord, i.row_ord, i.c1, i.c2, i.c3, i.c4, i.c5, i.c6
FROM price_index i JOIN c ON c.release = i.release AND c.sheet_ord = i.sheet_ord
"""

PRICE_INDEX_TREND_SQL = f"""
WITH r AS ({REFRESH_PRICE_INDEX_SQL}), y AS ({YEARLY_PRICES_SQL}), c AS ({REFRESH_CERTIFICATES_SQL}),
n AS (SELECT postcode_district AS area_code, local_authority, count(*) AS n FROM c WHERE local_authority <> '' GROUP BY ALL),
authority AS (
  SELECT area_code, first(local_authority ORDER BY n DESC, local_authority) AS local_authority
  FROM n WHERE area_code IN (SELECT area_code FROM areas) GROUP BY area_code
),
t AS (
  SELECT release, row_ord, c1 AS local_authority, c2 AS authority_name, try_cast(c3 || '-01' AS DATE) AS period,
         try_cast(c4 AS DOUBLE) AS average_price, try_cast(c5 AS DOUBLE) AS price_index, try_cast(c6 AS DOUBLE) AS annual_change
  FROM r QUALIFY row_ord > min(row_ord) OVER (PARTITION BY release)
)
SELECT release, row_ord, a.area_code, local_authority, authority_name, period, average_price, price_index, annual_change,
       y.median_price, y.yoy_change
FROM t JOIN authority a USING (local_authority)
LEFT JOIN y ON y.postcode_district = a.area_code AND y.year = year(t.period)
"""
