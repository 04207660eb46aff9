"""Energy certificates: typing, district summaries, and price per square metre of sold homes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.functions import (
    lenient_double,
    lenient_timestamp,
    normalise_address,
    normalise_postcode,
    postcode_district,
    strip_ws,
)
from arealens.operators.medians import value_stats
from arealens.operators.sales import REFRESH_SALES_SQL

CERTIFICATE_COLUMNS = [
    "postcode", "address1", "address2", "local_authority", "current_energy_rating",
    "potential_energy_rating", "current_energy_efficiency", "potential_energy_efficiency",
    "property_type", "built_form", "total_floor_area", "number_habitable_rooms",
    "construction_age_band", "main_heating_description", "walls_description", "lodgement_date",
    "postcode_district",
]


def clean_certificates(raw: DataFrame, keep_key: bool = False) -> DataFrame:
    """Type the used fields of landed certificate rows; one row out per row in.

    Floor area and current efficiency become doubles and the lodgement date a timestamp,
    unparseable text (``NO DATA!``, ``""``) giving NULL; the postcode is stripped and the
    district added. Every other field stays text as landed.
    """
    postcode = strip_ws("postcode")
    cols = [
        postcode.alias("postcode"),
        "address1", "address2", "local_authority", "current_energy_rating",
        "potential_energy_rating",
        lenient_double("current_energy_efficiency").alias("current_energy_efficiency"),
        "potential_energy_efficiency", "property_type", "built_form",
        lenient_double("total_floor_area").alias("total_floor_area"),
        "number_habitable_rooms", "construction_age_band", "main_heating_description",
        "walls_description",
        lenient_timestamp("lodgement_date").alias("lodgement_date"),
        postcode_district(postcode).alias("postcode_district"),
    ]
    return raw.select(*(["lmk_key"] if keep_key else []), *cols)


def floor_area_stats(certs: DataFrame) -> DataFrame:
    """Exact median, mean and count of parsed floor areas per district."""
    placed = certs.where(F.col("postcode_district").isNotNull())
    return value_stats(placed, ["postcode_district"], "total_floor_area").select(
        "postcode_district", F.col("median").alias("median_m2"), F.col("mean").alias("mean_m2"), F.col("n").alias("n_records")
    )


def energy_rating_counts(certs: DataFrame) -> DataFrame:
    """Certificates per district and current rating, both non-null."""
    return (
        certs.where(F.col("postcode_district").isNotNull() & F.col("current_energy_rating").isNotNull())
        .groupBy("postcode_district", "current_energy_rating")
        .count()
    )


def price_per_square_metre(sales: DataFrame, certs: DataFrame) -> DataFrame:
    """Median and mean sale price per m² by district, matching sales to certificates by address.

    Certificates are first reduced to one per (postcode, address) — the latest lodgement,
    then the larger floor area — with a partial aggregate, so the join is many-to-one and
    never multiplies sales. Both sides shuffle on the normalised address key, which has no
    hot value once NULL keys are filtered out.
    """
    best = (
        certs.where(F.col("total_floor_area") > 0)
        .select(
            normalise_postcode("postcode").alias("pc"),
            normalise_address(F.col("address1")).alias("addr"),
            F.struct(
                F.col("lodgement_date").isNotNull().alias("dated"),
                F.col("lodgement_date").alias("lodged"),
                F.col("total_floor_area").alias("area"),
            ).alias("pick"),
        )
        .where(F.col("pc").isNotNull() & F.col("addr").isNotNull())
        .groupBy("pc", "addr")
        .agg(F.max("pick").alias("pick"))
        .select("pc", "addr", F.col("pick.area").alias("floor_area"))
    )
    street = F.concat(F.col("paon"), F.lit(" "), F.col("street"))
    address = F.concat(F.coalesce(F.concat(F.col("saon"), F.lit(", ")), F.lit("")), street)
    sold = sales.where(F.col("price").isNotNull()).select(
        "postcode_district",
        "price",
        normalise_postcode("postcode").alias("pc"),
        normalise_address(address).alias("addr"),
    ).where(F.col("pc").isNotNull() & F.col("addr").isNotNull())
    matched = sold.join(best, ["pc", "addr"]).select(
        "postcode_district", (F.col("price") / F.col("floor_area")).alias("ppm")
    )
    return value_stats(matched, ["postcode_district"], "ppm").select(
        "postcode_district",
        F.col("n_rows").alias("matched_sales"),
        F.col("median").alias("median_ppm"),
        F.col("mean").alias("mean_ppm"),
    )


# DuckDB statements stating what the certificate queries return.

REFRESH_CERTIFICATES_SQL = r"""
WITH t AS (
  SELECT regexp_replace(postcode, '^\s+|\s+$', '', 'g') AS postcode, address1, address2,
         local_authority, current_energy_rating, potential_energy_rating,
         try_cast(current_energy_efficiency AS DOUBLE) AS cee, potential_energy_efficiency,
         property_type, built_form, try_cast(total_floor_area AS DOUBLE) AS tfa,
         number_habitable_rooms, construction_age_band, main_heating_description,
         walls_description, try_cast(lodgement_date AS TIMESTAMP) AS lodgement_date
  FROM energy_certificates
)
SELECT postcode, address1, address2, local_authority, current_energy_rating, potential_energy_rating,
       CASE WHEN isnan(cee) THEN NULL ELSE cee END AS current_energy_efficiency,
       potential_energy_efficiency, property_type, built_form,
       CASE WHEN isnan(tfa) THEN NULL ELSE tfa END AS total_floor_area,
       number_habitable_rooms, construction_age_band, main_heating_description, walls_description,
       lodgement_date, nullif(regexp_extract(postcode, '^[A-Z]+[0-9]+'), '') AS postcode_district
FROM t
"""

FLOOR_AREA_STATS_SQL = f"""
WITH c AS ({REFRESH_CERTIFICATES_SQL})
SELECT postcode_district, median(total_floor_area)::DOUBLE AS median_m2,
       avg(total_floor_area)::DOUBLE AS mean_m2, count(total_floor_area)::BIGINT AS n_records
FROM c WHERE postcode_district IS NOT NULL GROUP BY ALL
"""

ENERGY_RATING_COUNTS_SQL = f"""
WITH c AS ({REFRESH_CERTIFICATES_SQL})
SELECT postcode_district, current_energy_rating, count(*)::BIGINT AS count
FROM c WHERE postcode_district IS NOT NULL AND current_energy_rating IS NOT NULL GROUP BY ALL
"""


PRICE_PER_SQUARE_METRE_SQL = f"""
WITH s AS ({REFRESH_SALES_SQL}),
c AS ({REFRESH_CERTIFICATES_SQL}),
best AS (
  SELECT pc, addr, arg_max(total_floor_area, (lodgement_date IS NOT NULL, lodgement_date, total_floor_area)) AS floor_area
  FROM (
    SELECT upper(regexp_replace(postcode, '\\s+', '', 'g')) AS pc,
           regexp_replace(regexp_replace(upper(address1), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS addr,
           lodgement_date, total_floor_area
    FROM c WHERE total_floor_area > 0
  )
  WHERE pc IS NOT NULL AND addr IS NOT NULL
  GROUP BY pc, addr
),
sold AS (
  SELECT postcode_district, price, upper(regexp_replace(postcode, '\\s+', '', 'g')) AS pc,
         regexp_replace(regexp_replace(upper(coalesce(saon || ', ', '') || (paon || ' ' || street)), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS addr
  FROM s WHERE price IS NOT NULL
)
SELECT postcode_district, count(*)::BIGINT AS matched_sales,
       median(price / floor_area)::DOUBLE AS median_ppm, avg(price / floor_area)::DOUBLE AS mean_ppm
FROM sold JOIN best USING (pc, addr)
GROUP BY ALL
"""
