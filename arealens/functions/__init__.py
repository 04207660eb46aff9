"""Column expressions shared by the operators. All are native Spark expressions, no Python UDFs."""

from arealens.functions.codes import (
    GRADE_LABELS,
    PROPERTY_TYPE_LABELS,
    RATING_POINTS,
    decode,
    grade_label,
    property_type_label,
    rating_points,
)
from arealens.functions.geo import bounding_box, haversine_km
from arealens.functions.numbers import lenient_double, lenient_long, lenient_timestamp, round_half_even
from arealens.functions.postcode import (
    normalise_address,
    normalise_postcode,
    postcode_district,
    postcode_sector,
    strip_ws,
)
from arealens.functions.time import trailing_months, year_month

__all__ = [
    "GRADE_LABELS",
    "PROPERTY_TYPE_LABELS",
    "RATING_POINTS",
    "bounding_box",
    "decode",
    "grade_label",
    "haversine_km",
    "lenient_double",
    "lenient_long",
    "lenient_timestamp",
    "normalise_address",
    "normalise_postcode",
    "postcode_district",
    "postcode_sector",
    "property_type_label",
    "rating_points",
    "round_half_even",
    "strip_ws",
    "trailing_months",
    "year_month",
]
