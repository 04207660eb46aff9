"""Lookup tables for coded values, applied as native map lookups."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inspection grade codes and their labels.
GRADE_LABELS = {"1": "Outstanding", "2": "Good", "3": "Requires improvement", "4": "Inadequate"}

# Points per inspection rating label, used for mean school quality.
RATING_POINTS = {
    "Outstanding": 4.0,
    "Good": 3.0,
    "Requires improvement": 2.0,
    "Requires Improvement": 2.0,
    "Improvement": 2.0,
    "Inadequate": 1.0,
    "Serious Weaknesses": 1.0,
    "Special Measures": 0.0,
}

# Sale record property type codes and their display names.
PROPERTY_TYPE_LABELS = {
    "D": "Detached",
    "S": "Semi-detached",
    "T": "Terraced",
    "F": "Flat/Maisonette",
    "O": "Other",
}


def decode(c: Column, mapping: dict) -> Column:
    """Look ``c`` up in ``mapping``; NULL when absent."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(m, c)


def grade_label(c: Column) -> Column:
    return decode(c, GRADE_LABELS)


def rating_points(c: Column) -> Column:
    return decode(c, RATING_POINTS).cast("double")


def property_type_label(c: Column) -> Column:
    """The display name of a property type code; other codes unchanged; NULL stays NULL."""
    return F.coalesce(decode(c, PROPERTY_TYPE_LABELS), c)
