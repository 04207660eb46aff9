"""Postcode handling: strip, district, sector and a join-friendly normal form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading letters then digits: the postcode district ("SW1A 1AA" gives "SW1").
DISTRICT_PATTERN = r"^[A-Z]+[0-9]+"
# The district, at most one white-space character, then the sector digit.
SECTOR_PATTERN = r"^[A-Z]+[0-9]+\s?[0-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def postcode_district(c: Column | str) -> Column:
    """Case-sensitive district match at the start of an already stripped postcode, else NULL."""
    return F.regexp_substr(_col(c), F.lit(DISTRICT_PATTERN))


def postcode_sector(c: Column | str) -> Column:
    """Case-sensitive sector match at the start of an already stripped postcode, else NULL."""
    return F.regexp_substr(_col(c), F.lit(SECTOR_PATTERN))


def normalise_postcode(c: Column | str) -> Column:
    """Upper case with every white-space character removed, for joining sources."""
    return F.upper(F.regexp_replace(_col(c), r"\s+", ""))


def normalise_address(c: Column | str) -> Column:
    """Upper case, stripped, inner white-space runs collapsed to one space, for joining sources."""
    return F.regexp_replace(strip_ws(F.upper(_col(c))), r"\s+", " ")
